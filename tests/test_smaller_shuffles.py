"""Test that shuffle-size optimizations for the listing master and marts do not change results."""

from datetime import date

import pytest
from pyspark.sql.functions import now

from hearthlake.operators import measures, prefilter
from hearthlake.operators.packing import select_rows_with_packing
from hearthlake.plans.cleaning import clean_listings
from hearthlake.plans.flatten import flatten_pages
from hearthlake.plans.master import listing_master
from hearthlake.sources.landing import RAW_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_shuffle_columns,
    collect_tuples,
)


def test_packed_strings_round_trip_losslessly(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    strings = [
        None,
        b"",
        b" a ",
        "é\U0001f3e0\n".encode(),
        b"\x00",
        b"a\x1cb",
        b"\x1d",
        b"\x1e",
        b"\x1f",
        b"\xff\xc3",
    ]
    arrays = [None, [], [b"", b""], [b"a", None], *([text] for text in strings)]
    cases = [
        (text, values, last_field)
        for text in strings
        for values in arrays
        for last_field in (None, b"")
    ]
    binary_df = spark.createDataFrame(cases, "a binary, b array<binary>, c binary")
    string_df = binary_df.selectExpr(
        "string(a) AS a", "CAST(b AS array<string>) AS b", "string(c) AS c"
    )

    shuffled_df = select_rows_with_packing(
        string_df, lambda packed_df: packed_df.repartition(2), leave=[]
    )
    assert shuffled_df.dtypes == string_df.dtypes
    actual = collect_tuples(
        shuffled_df.selectExpr(
            "binary(a) AS a", "CAST(b AS array<binary>) AS b", "binary(c) AS c"
        )
    )
    assert sorted(actual, key=repr) == sorted(cases, key=repr)


@pytest.mark.parametrize("bits, most", [(1 << 27, 1010), (1 << 10, 9000)])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, bits, most):
    monkeypatch.setattr(prefilter, "BITMAP_BITS", bits)
    df = spark.range(10_000).selectExpr(
        "id", "nullif(id, 0) AS a", "nullif(id % 3, 1) AS b"
    )
    matched_ids = {
        row[0]
        for row in collect_tuples(
            prefilter.prefilter_by_keys(df, df.filter("id % 10 = 0"), ["a", "b"])
        )
    }
    assert matched_ids >= set(range(0, 10_000, 10)) and len(matched_ids) <= most


def test_aggregation_strategies_agree_for_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(measures, "SMALL_GROUP_ROWS", 50)
    df = spark.range(600).selectExpr(
        "if(id < 300, -1, nullif(id % 100, 7)) AS k", "nullif(id % 20, 3) AS v"
    )
    aggs = {
        "kinds": measures.distinct_count("v"),
        "middle": measures.median("v"),
        "mean": measures.mean("v"),
    }
    actual, expected = (
        aggregate(df, ["k"], aggs)
        for aggregate in (measures.summarize_many_groups, measures.summarize)
    )
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_dicts(actual), collect_dicts(expected))


def test_listing_master_packs_short_strings_before_shuffle(spark):
    cleaned = clean_listings(flatten_pages(spark.createDataFrame([], RAW_SCHEMA)))
    sightings = spark.createDataFrame(
        [], cleaned.withColumn("validated_timestamp", now()).schema
    )
    shuffles = get_shuffle_columns(listing_master(sightings, date(2024, 7, 1)))
    assert sum("_packed" in columns for columns in shuffles) == 1
    assert not any("furnished_status" in columns for columns in shuffles)
