"""Point-in-time snapshots of the current listings."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from hearthlake.functions.dates import utc_date, utc_midnight
from hearthlake.operators.latest import latest_per_key
from hearthlake.plans.current import RECENCY_COLUMNS, recency
from hearthlake.plans.derive import place_names

# Columns tracked by the change feed, in the order they appear in `changed_columns`.
TRACKED_COLUMNS = (
    "price",
    "covered_area_sqft",
    "city_name",
    "locality_name",
    "possession_status",
    "owner_id",
    "amenities",
    "all_image_paths",
)


def daily_city_snapshots(
    observations: DataFrame, start: date, end: date, stale_after_days: int = 30
) -> DataFrame:
    """Compute each city's listing count, average price and stale count as of the start of each date.

    All snapshots are derived from cumulative sums of deltas. Each listing version is added on its effective
    date and subtracted when it is superseded, so the cost does not grow with the number of dates.
    """
    versions = _versions_by_day(observations, start, end)
    stale_date = date_add(utc_date("posted_date_raw"), stale_after_days + 1)
    stale_from = when(stale_date < col("until"), greatest(stale_date, "since"))
    deltas = versions.withColumn("stale_from", stale_from).selectExpr(
        "city_name",
        """stack(3,
            since, 1, price, 0,
            stale_from, 0, 0L, 1,
            until, -1, -price, -int(stale_from IS NOT NULL)
        ) AS (day, listings, prices, stale)""",
    )
    metrics = ("listings", "prices", "stale")
    window = Window.partitionBy("city_name").orderBy("day")
    running_totals = (
        deltas.filter("day IS NOT NULL")
        .groupBy("city_name", "day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns(
            {
                **{name: F.sum(name).over(window) for name in metrics},
                "next_day": lead("day").over(window),
            }
        )
    )
    return running_totals.filter("listings > 0").selectExpr(
        "explode(sequence(day, next_day - 1)) AS snapshot_date",
        "city_name",
        "listings AS listing_count",
        "prices / listings AS avg_price",
        f"stale AS stale_{stale_after_days}d_count",
    )


def _versions_by_day(observations: DataFrame, start: date, end: date) -> DataFrame:
    """Return the versions that appear in any snapshot, valid from `since` (inclusive) to `until` (exclusive)."""
    visible = observations.filter(
        col("ingestion_time") < utc_midnight(lit(end))
    ).withColumn("since", greatest(date_add(utc_date("ingestion_time"), 1), lit(start)))
    # Deduplicate to one row per listing and date first, so frequently observed listings don't inflate the window.
    window = Window.partitionBy("listing_id").orderBy("since")
    return (
        latest_per_key(visible, ["listing_id", "since"], RECENCY_COLUMNS)
        .withColumn("takes_over", recency() == F.max(recency()).over(window))
        .filter("takes_over")
        .withColumn(
            "until", coalesce(lead("since").over(window), date_add(lit(end), 1))
        )
        .withColumn("city_name", place_names()["city_name"])
    )


def backfill_snapshots(
    observations: DataFrame, path: str, start: date, end: date
) -> DataFrame:
    """Write snapshots for an inclusive date range, preserving other partitions, and return the full table."""
    spark = observations.sparkSession
    snapshots = daily_city_snapshots(observations, start, end)
    num_partitions = max(
        1, min((end - start).days + 1, spark.sparkContext.defaultParallelism)
    )
    writer = snapshots.repartition(num_partitions, "snapshot_date").write.partitionBy(
        "snapshot_date"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def changes_since(
    observations: DataFrame, cutoff: datetime, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return listings that are new or differ in any of `columns`, relative to the data ingested before `cutoff`.

    Both snapshots are computed in a single scan and aggregation.
    """
    values = struct(*dict.fromkeys([*columns, "price"]))
    snapshots = observations.groupBy("listing_id").agg(
        max_by(values, when(col("ingestion_time") < cutoff, recency())).alias("old"),
        max_by(values, recency()).alias("new"),
    )
    diff_exprs = (
        expr(f"if(old IS NOT NULL AND NOT old.{name} <=> new.{name}, '{name}', NULL)")
        for name in columns
    )
    return snapshots.select(
        "listing_id",
        expr("if(old IS NULL, 'insert', 'update')").alias("change_type"),
        array_compact(array(*diff_exprs)).alias("changed_columns"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
    ).filter("change_type = 'insert' OR size(changed_columns) > 0")
