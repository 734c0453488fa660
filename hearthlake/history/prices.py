"""Asking-price trends based on event time (when a listing was scraped) rather than ingestion time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, product, struct, unix_date

from hearthlake.functions.dates import utc_month, utc_week
from hearthlake.operators.latest import latest_per_key
from hearthlake.operators.ranks import exact_median
from hearthlake.operators.timelines import value_runs
from hearthlake.plans.derive import measured_rate
from hearthlake.schema import SEEN_AT

_OBSERVATION_ORDER = (SEEN_AT, "source_file_path")


def price_versions(observations: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history, with the validity period and price change of each version."""
    deduplicated = observations.select(
        "listing_id", *_OBSERVATION_ORDER, "price"
    ).distinct()
    return value_runs(
        deduplicated, ["listing_id"], *_OBSERVATION_ORDER, "price"
    ).selectExpr(
        "listing_id",
        "run_no AS version_no",
        "price",
        "event_count AS sighting_count",
        "start_time AS valid_from",
        "end_time AS valid_to",
        "price - previous_value AS price_change",
    )


def weekly_rates(observations: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute the median rate, week-over-week ratio and moving average per source city and week.

    Uses each listing's latest observation of the week.
    """
    rates = _latest_per_period(
        observations, "week_start", utc_week(SEEN_AT)
    ).withColumn("rate", measured_rate())
    weekly_medians = exact_median(
        rates, ["source_city", "week_start"], "rate", "median_rate", "listing_count"
    )
    city_window = Window.partitionBy("source_city").orderBy(unix_date("week_start"))
    return weekly_medians.withColumns(
        {
            "weekly_ratio": col("median_rate")
            / F.max("median_rate").over(city_window.rangeBetween(-7, -7)),
            "moving_avg_rate": avg("median_rate").over(
                city_window.rangeBetween(-7 * (window_weeks - 1), 0)
            ),
        }
    )


def repeat_listing_index(observations: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per source city from listings observed in consecutive months.

    Comparing each listing with its own previous price controls for changes in the property mix.
    """
    latest_per_month = _latest_per_period(
        observations, "index_month", utc_month(SEEN_AT)
    )
    listing_window = Window.partitionBy("listing_id").orderBy("index_month")
    previous = lag(struct("index_month", "source_city", "price")).over(listing_window)
    pairs = latest_per_month.withColumn("before", previous).filter(
        "before.index_month = add_months(index_month, -1) AND before.source_city = source_city "
        "AND before.price > 0 AND price > 0"
    )
    monthly_stats = pairs.groupBy("source_city", "index_month").agg(
        count("*").alias("pair_count"),
        expr("count_if(price < before.price)").alias("cut_count"),
        expr("count_if(price > before.price)").alias("rise_count"),
        expr("exp(avg(ln(price / before.price)))").alias("monthly_ratio"),
    )
    cumulative_window = Window.partitionBy("source_city").orderBy("index_month")
    return monthly_stats.withColumn(
        "price_index", product("monthly_ratio").over(cumulative_window) * 100
    )


def _latest_per_period(
    observations: DataFrame, period_name: str, period: Column
) -> DataFrame:
    return latest_per_key(
        observations.withColumn(period_name, period),
        ["listing_id", period_name],
        _OBSERVATION_ORDER,
    )
