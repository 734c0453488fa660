"""Check that listing-level tables use sort-merge joins and are never collected on the driver for a broadcast."""

import re
from datetime import date

from pyspark.sql.functions import col, lit, now

from hearthlake.jobs import tables
from hearthlake.jobs.reconcile import master_with_observation_counts
from hearthlake.plans.cleaning import clean_listings
from hearthlake.plans.flatten import flatten_pages
from hearthlake.plans.master import listing_master
from hearthlake.sources.landing import RAW_SCHEMA
from hearthlake.storage.scratch import materialize_to_parquet
from tests.support import get_executed_plan, settings, collect_tuples


def get_listing_join_strategies(df):
    return re.findall(r"(\w+Join) \[listing_id#", get_executed_plan(df))


def test_master_does_not_broadcast_price_comparisons(spark):
    cleaned_df = clean_listings(flatten_pages(spark.createDataFrame([], RAW_SCHEMA)))
    nulls_df = spark.range(1, 4).select(
        "id", *(lit(None).cast(dtype).alias(name) for name, dtype in cleaned_df.dtypes)
    )
    overrides = {
        "listing_id": col("id"),
        "price": col("id") * 100,
        "validated_timestamp": now(),
    }
    master_df = listing_master(
        materialize_to_parquet(nulls_df.withColumns(overrides), "sightings"),
        date(2024, 7, 1),
    )
    comparison_df = master_df.select("listing_id", "price_vs_locality_median_pct")

    with settings(spark, adaptive_enabled=False, autoBroadcastJoinThreshold=1 << 62):
        assert get_listing_join_strategies(comparison_df) == ["SortMergeJoin"]
    assert sorted(collect_tuples(comparison_df)) == [(1, -50.0), (2, 0.0), (3, 50.0)]


def test_observation_counts_are_joined_without_broadcast(spark, lake):
    lake.replace(
        tables.MASTER,
        spark.range(2).selectExpr("id AS listing_id", "id + 100 AS price"),
    )
    lake.replace(tables.VALIDATED, spark.range(5).selectExpr("id % 2 AS listing_id"))
    counts_df = master_with_observation_counts(lake)

    assert get_listing_join_strategies(counts_df) == ["SortMergeJoin"]
    assert sorted(collect_tuples(counts_df)) == [(0, 100, 3), (1, 101, 2)]
