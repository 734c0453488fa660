"""Locality and city benchmark rates against which individual listings are compared."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.ranks import exact_median
from hearthlake.plans.current import CITY_KEYS, LOCALITY_KEYS
from hearthlake.plans.derive import UNKNOWN_LOCALITY
from hearthlake.plans.marts import MIN_BENCHMARK_LISTINGS


def rate_benchmarks(listings_df: DataFrame) -> DataFrame:
    """Compute `rate_count` and exact `median_rate` for each known locality and city that meets the minimum sample size.

    City-level rows have a null `locality_name` and include listings from unknown and small localities.
    """
    exploded_df = listings_df.withColumn(
        "locality_name", explode(array("locality_name", lit(None)))
    )
    filtered_df = exploded_df.filter(~col("locality_name").eqNullSafe(UNKNOWN_LOCALITY))
    medians_df = exact_median(
        filtered_df, LOCALITY_KEYS, "rate", "median_rate", "rate_count"
    )
    return medians_df.filter(col("rate_count") >= MIN_BENCHMARK_LISTINGS)


def with_benchmark(listings_df: DataFrame, benchmarks_df: DataFrame) -> DataFrame:
    """Add `benchmark_rate` and `benchmark_level` from each row's locality, falling back to its city."""
    locality_df = benchmarks_df.filter("locality_name IS NOT NULL").selectExpr(
        *LOCALITY_KEYS, "median_rate AS _local"
    )
    city_df = benchmarks_df.filter("locality_name IS NULL").selectExpr(
        *CITY_KEYS, "median_rate AS _city_wide"
    )
    joined_df = join_on_keys(
        join_on_keys(listings_df, locality_df, LOCALITY_KEYS, "left"),
        city_df,
        CITY_KEYS,
        "left",
    )
    level = (
        when(isnotnull("_local"), "locality")
        .when(isnotnull("_city_wide"), "city")
        .otherwise("none")
    )
    benchmark_columns = {
        "benchmark_rate": coalesce("_local", "_city_wide"),
        "benchmark_level": level,
    }
    return joined_df.withColumns(benchmark_columns).drop("_local", "_city_wide")
