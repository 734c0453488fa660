"""Compare Spark and DuckDB results for every query that has reference SQL."""

import pytest

from hearthlake.catalogue import discover_queries
from hearthlake.crosscheck import crosscheck_sql
from tests.support import assert_same_rows, query_duckdb, collect_dicts

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if crosscheck_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    expected = query_duckdb(data_dir, crosscheck_sql(query))
    assert expected
    assert_same_rows(collect_dicts(query(spark, data_dir)), expected)
