"""Reports on price per square foot (rate) by location, by amenity and relative to comparable listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from hearthlake.functions.arrays import text_set
from hearthlake.functions.numbers import cents
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.ranks import (
    exact_median,
    exact_percentiles,
    with_descending_rank,
)
from hearthlake.operators.trimming import trim_outliers
from hearthlake.plans.current import (
    CITY_KEYS,
    HOME_TYPE_KEYS,
    LOCALITY_KEYS,
    SEGMENT_KEYS,
)
from hearthlake.plans.derive import UNKNOWN_LOCALITY, carpet_sqft
from hearthlake.plans.marts import MIN_BENCHMARK_LISTINGS
from hearthlake.reports.benchmarks import rate_benchmarks, with_benchmark
from hearthlake.storage.scratch import checkpoint_dataframe


def city_percentiles(
    listings_df: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact rate percentiles per city, for validating the approximate percentiles in the marts."""
    columns = {f"p{percentile}_rate": percentile for percentile in percentiles}
    return exact_percentiles(listings_df, CITY_KEYS, "rate", columns, "rate_count")


def locality_ranking(listings_df: DataFrame) -> DataFrame:
    """Rank each city's localities by descending median rate and add their premium over the city median."""
    benchmarks_df = checkpoint_dataframe(rate_benchmarks(listings_df))
    ranked_df = with_descending_rank(
        benchmarks_df.filter("locality_name IS NOT NULL"),
        CITY_KEYS,
        "median_rate",
        "rate_rank",
    )
    city_medians_df = benchmarks_df.filter("locality_name IS NULL").selectExpr(
        *CITY_KEYS, "median_rate AS city_median_rate"
    )
    return join_on_keys(ranked_df, city_medians_df, CITY_KEYS).selectExpr(
        "* EXCEPT (rate_rank)",
        "100 * (median_rate - city_median_rate) / city_median_rate AS premium_pct",
        "rate_rank",
    )


def find_underpriced_listings(
    listings_df: DataFrame, max_percent_of_median: int = 80
) -> DataFrame:
    """Find listings with a rate well below their segment median, skipping segments under the minimum sample size."""
    eligible_df = listings_df.filter(
        col("rate").isNotNull() & (col("locality_name") != UNKNOWN_LOCALITY)
    )
    rates_df = checkpoint_dataframe(
        eligible_df.select("listing_id", *SEGMENT_KEYS, "rate")
    )
    medians_df = exact_median(
        rates_df, SEGMENT_KEYS, "rate", "segment_median_rate", "segment_rate_count"
    )
    joined_df = join_on_keys(
        rates_df,
        medians_df.filter(col("segment_rate_count") >= MIN_BENCHMARK_LISTINGS),
        SEGMENT_KEYS,
    )
    is_underpriced = (
        cents(col("rate")) * 100
        <= cents(col("segment_median_rate")) * max_percent_of_median
    )
    return joined_df.filter(is_underpriced).selectExpr(
        "listing_id",
        *LOCALITY_KEYS,
        "rate AS price_per_sqft",
        "segment_median_rate",
        "segment_rate_count",
        "100 * (1 - rate / segment_median_rate) AS discount_pct",
    )


def amenity_premiums(listings_df: DataFrame) -> DataFrame:
    """Compare the mean rate of listings with and without each amenity, per city."""
    # Append a null amenity to every listing so that the same aggregation also produces city totals.
    amenities = array_append(
        text_set("amenities", "lux_amenities"), lit(None).cast("string")
    )
    totals_df = checkpoint_dataframe(
        listings_df.filter("rate IS NOT NULL")
        .select(
            *CITY_KEYS,
            cents(col("rate")).cast("bigint").alias("cents"),
            explode(amenities).alias("amenity"),
        )
        .groupBy(*CITY_KEYS, "amenity")
        .agg(count("*").alias("listings"), F.sum("cents").alias("cents"))
    )
    city_totals_df = totals_df.filter("amenity IS NULL").selectExpr(
        *CITY_KEYS, "listings AS all_listings", "cents AS all_cents"
    )
    comparison_df = join_on_keys(
        totals_df.filter("amenity IS NOT NULL"), city_totals_df, CITY_KEYS
    ).selectExpr(
        *CITY_KEYS,
        "amenity",
        "listings AS with_count",
        "all_listings - listings AS without_count",
        "cents / listings / 100 AS avg_rate_with",
        "try_divide(all_cents - cents, all_listings - listings) / 100 AS avg_rate_without",
    )
    return comparison_df.withColumn(
        "rate_ratio", expr("avg_rate_with / avg_rate_without")
    )


def trimmed_benchmarks(listings_df: DataFrame, max_deviations: int = 3) -> DataFrame:
    """Compute the mean, min and max rate per locality after iteratively removing outliers until none remain."""
    rates_df = listings_df.select(*LOCALITY_KEYS, cents(col("rate")).alias("cents"))
    return trim_outliers(rates_df, LOCALITY_KEYS, "cents", max_deviations).selectExpr(
        *LOCALITY_KEYS,
        "value_count AS rate_count",
        "kept_count",
        "steps AS rounds",
        "kept_mean / 100 AS mean_rate",
        "kept_min / 100 AS min_rate",
        "kept_max / 100 AS max_rate",
    )


def find_likely_typos(listings_df: DataFrame, outlier_factor: float = 4.0) -> DataFrame:
    """Find listings whose price per square foot is more than `outlier_factor` times above or below their benchmark.

    The first matching rule sets the suspect column and its likely value ("close" means within a factor of two):
    1. If the site's stated rate is close to the benchmark, flag the area and estimate it from that rate.
    2. If the area is close to the median for the property type and bedroom count, flag the price.
    3. If the area implied by the price and benchmark rate is close to that median, flag the area.
    If no rule matches, the suspect column is `unknown` and the likely value is null.
    """
    base_columns = ("listing_id", *LOCALITY_KEYS, "price", "covered_area_sqft")
    base_df = checkpoint_dataframe(
        listings_df.select(*base_columns, *HOME_TYPE_KEYS, "sqft_price", "rate")
    )
    benchmarked_df = with_benchmark(
        base_df.filter("covered_area_sqft > 0"),
        checkpoint_dataframe(rate_benchmarks(base_df)),
    )
    benchmarked_df = benchmarked_df.withColumn(
        "times_benchmark", expr("try_divide(price, covered_area_sqft) / benchmark_rate")
    )
    median_areas_df = exact_median(
        base_df.filter("rate IS NOT NULL"),
        HOME_TYPE_KEYS,
        "covered_area_sqft",
        "usual_area",
        "area_count",
    )
    outliers_df = benchmarked_df.filter(
        ~col("times_benchmark").between(1 / outlier_factor, outlier_factor)
    )
    outliers_df = join_on_keys(
        outliers_df,
        median_areas_df.filter(col("area_count") >= MIN_BENCHMARK_LISTINGS),
        HOME_TYPE_KEYS,
        "left",
    )

    def suggest_correction(ratio_expr: str, column: str, value_expr: str) -> Column:
        correction = struct(
            lit(column).alias("column"), floor(expr(value_expr) + 0.5).alias("value")
        )
        return when(expr(ratio_expr).between(0.5, 2.0), correction)

    correction = coalesce(
        suggest_correction(
            "sqft_price / benchmark_rate", "covered_area_sqft", "price / sqft_price"
        ),
        suggest_correction(
            "covered_area_sqft / usual_area",
            "price",
            "benchmark_rate * covered_area_sqft",
        ),
        suggest_correction(
            "price / benchmark_rate / usual_area",
            "covered_area_sqft",
            "price / benchmark_rate",
        ),
    )
    suspect_column = coalesce(correction["column"], lit("unknown")).alias(
        "suspect_column"
    )
    return outliers_df.select(
        *base_columns,
        "benchmark_rate",
        "times_benchmark",
        suspect_column,
        correction["value"].alias("likely_value"),
    )


def carpet_rates(listings_df: DataFrame, min_carpet_ratio: float = 0.4) -> DataFrame:
    """Compute the ratio of carpet (usable) area to covered area per locality, and the price per square foot of each.

    Only includes listings with a rate, a carpet area in a known unit and a ratio between `min_carpet_ratio` and 1.
    """
    with_carpet_df = listings_df.filter("rate IS NOT NULL").withColumn(
        "carpet_sqft", carpet_sqft()
    )
    valid_df = with_carpet_df.filter(
        expr("try_divide(carpet_sqft, covered_area_sqft)").between(
            min_carpet_ratio, 1.0
        )
    )
    return valid_df.groupBy(*LOCALITY_KEYS).agg(
        count("*").alias("listing_count"),
        expr("sum(carpet_sqft) / sum(covered_area_sqft)").alias("carpet_share"),
        expr("sum(price) / sum(covered_area_sqft)").alias("covered_rate"),
        expr("sum(price) / sum(carpet_sqft)").alias("carpet_rate"),
    )
