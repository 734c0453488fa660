"""Mergeable sketches that let dashboards roll up distinct counts and percentiles without scanning source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from hearthlake.functions.dates import utc_month
from hearthlake.plans.current import LOCALITY_KEYS

# 2^14 HyperLogLog buckets: at most 16 kB, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size holds about 3,000 values, with a rank error of about 0.3%.
QUANTILE_SKETCH_SIZE = 1000


def reach_sketches(history_df: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct listings and sellers per source city and month seen."""
    return history_df.groupBy(
        "source_city", utc_month("source_file_modification_time").alias("seen_month")
    ).agg(
        count("*").alias("sighting_count"),
        hll_sketch_agg("listing_id", DISTINCT_SKETCH_BITS).alias("listings"),
        hll_sketch_agg("owner_id", DISTINCT_SKETCH_BITS).alias("sellers"),
    )


def roll_up_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct listing and seller counts per city and month, per city, and overall."""
    return sketches_df.rollup("source_city", "seen_month").agg(
        F.sum("sighting_count").alias("sighting_count"),
        hll_sketch_estimate(hll_union_agg("listings")).alias("approx_listings"),
        hll_sketch_estimate(hll_union_agg("sellers")).alias("approx_sellers"),
    )


def rate_sketches(listings_df: DataFrame) -> DataFrame:
    """Compute the rate count and a KLL sketch of the rate distribution per locality."""
    return (
        listings_df.filter("rate IS NOT NULL")
        .groupBy(*LOCALITY_KEYS)
        .agg(
            count("*").alias("rate_count"),
            kll_sketch_agg_double("rate", QUANTILE_SKETCH_SIZE).alias("rates"),
        )
    )


def roll_up_rates(
    sketches_df: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate rate percentiles per locality, per city, and overall."""
    merged_df = sketches_df.rollup(*LOCALITY_KEYS).agg(
        lit(["locality", "city", "total"])[bit_count(grouping_id())].alias(
            "group_level"
        ),
        F.sum("rate_count").alias("rate_count"),
        kll_merge_agg_double("rates", QUANTILE_SKETCH_SIZE).alias("rates"),
    )
    percentile_columns = (
        kll_sketch_get_quantile_double("rates", lit(percentile / 100)).alias(
            f"p{percentile}_rate"
        )
        for percentile in percentiles
    )
    return merged_df.select(
        "group_level", *LOCALITY_KEYS, "rate_count", *percentile_columns
    )
