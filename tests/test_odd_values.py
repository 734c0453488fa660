"""The batch queries against DuckDB, on tables sprinkled with boundary values that are made up for the test."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthlake.catalogue import discover_queries
from hearthlake.crosscheck import crosscheck_sql
from hearthlake.schema import FILE_COLUMNS
from tests.support import assert_same_rows, query_duckdb, instant, collect_dicts

BATCH_PACKAGES = ("plans", "reports", "spatial", "entities")
QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] in BATCH_PACKAGES and crosscheck_sql(query)
}

# The columns that are never null, by table.
NON_NULL_COLUMNS = {
    "scraped_listings": (),
    "staged_listings": (),
    "listing_history": (
        "listing_id",
        "price",
        "bedrooms",
        "image_count",
        "property_title",
        "url",
        "validated_timestamp",
    ),
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t",
        "\tnull",
        " N/A ",
        " x ",
        "x\u00a0",
        "É",
        "\U0001f3e0",
        "\uffff",
        "a\vb\fc",
        "a <br /> , b<br>",
    ),
    *(
        "Unknown Locality",
        "READY-TO-MOVE",
        " Owner ",
        "sqft",
        "5.",
        "+.5",
        "-3",
        ".",
        "9223372036854775808",
    ),
    *(
        "dec '99",
        "Feb 29, '23",
        "TODAY",
        "now",
        "2024-02",
        "2024-03-05T01:02:03.123456789+05:30",
    ),
    *("[", "[]", '[1, null, "a", " a", "", ["b"]]', '{"a":1}'),
]


def odd_values(field):
    if field.name in ("latitude", "longitude"):
        limit = 90.0 if field.name == "latitude" else 180.0
        return [0.0, limit, -limit, limit - 0.001]
    if pa.types.is_list(field.type):
        return [[], [None], ["", None, "Lift", "Lift", "\U0001f3e0"]]
    if pa.types.is_floating(field.type):
        return [0.0, -5.0, 0.001, 100.0, 10_000.0, 10_000.01]
    if pa.types.is_integer(field.type):
        return [0, -1, 11, 2**31 - 1]
    if pa.types.is_timestamp(field.type):
        return [instant(-20_000, seconds=-1), instant(182), instant(20_000)]
    if pa.types.is_date(field.type):
        return [date(2024, 6, 30), date(2024, 7, 1), date(2099, 12, 31)]
    return EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd_values")
    for name, required_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        fields = [
            field
            for field in table.schema
            if field.name not in (*FILE_COLUMNS, *required_columns)
        ]
        rows = table.to_pylist()
        for row in rows:
            # Seed by listing ID and source file so that duplicate observations remain identical.
            rng = random.Random(f"{row['listing_id']} {row['source_file_path']}")
            for field in rng.sample(fields, rng.choice([0, 0, 10])):
                row[field.name] = rng.choice([None, *odd_values(field)])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(
        collect_dicts(query(spark, odd_dir)),
        query_duckdb(odd_dir, crosscheck_sql(query)),
    )
