"""Tests that compare text queries with their SQL equivalents in DuckDB, where one exists."""

import pytest

from hearthlake.crosscheck import crosscheck_sql
from hearthlake.llm import queries
from tests.support import assert_same_rows, query_duckdb, collect_dicts


@pytest.mark.parametrize(
    "query",
    [queries.top_k_search, queries.exact_dedup],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = query_duckdb(data_dir, crosscheck_sql(query))
    assert expected
    assert_same_rows(collect_dicts(query(spark, data_dir)), expected)
