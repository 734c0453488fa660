"""Streaming jobs that monitor data volume and late-arriving files for each source."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
)
from pyspark.sql.types import StructType

from hearthlake.functions.dates import utc_date, utc_midnight
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import top_per_key
from hearthlake.operators.timelines import with_earlier_max
from hearthlake.schema import SEEN_AT
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.keyed import KeyedTable
from hearthlake.storage.scratch import checkpoint_dataframe
from hearthlake.streaming.flows import for_each_batch

_WINDOW_METRICS_SCHEMA = (
    "source_name string, window_start timestamp, window_end timestamp, "
    "row_count bigint, missing_id_rows bigint, file_count bigint"
)
_HIGH_WATER_MARKS_SCHEMA = (
    "source_name string, ingestion_time timestamp, newest timestamp"
)
_LATE_FILES_SCHEMA = (
    "source_name string, ingestion_time timestamp, source_file_path string, "
    "high_water_mark timestamp, late_rows bigint, seconds_behind bigint"
)


def track_source_volume(
    listings: DataFrame, folder: str, window_days: int = 7
) -> DataFrame:
    """Maintain row and file counts per source over sliding scrape-time windows starting at each UTC midnight.

    Streaming aggregations do not support exact distinct counts. Instead, each batch appends one row per file
    and day to a log, and the windows overlapping the batch's date range are recomputed from that part of the log.
    """
    spark = listings.sparkSession
    daily_log = BatchFolder(spark, f"{folder}/file_days")
    metrics_table = KeyedTable(
        spark,
        f"{folder}/windows",
        _WINDOW_METRICS_SCHEMA,
        ["source_name", "window_start"],
    )
    window = F.window(utc_midnight(col("day")), f"{window_days} days", "1 day")
    overlap = timedelta(days=window_days - 1)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        daily_df = batch_df.groupBy(
            "source_name", "source_file_path", utc_date(SEEN_AT).alias("day")
        ).agg(
            count("*").alias("row_count"),
            count_if(isnull("listing_id")).alias("missing_id_rows"),
        )
        daily_log.write(daily_df, batch_label)
        min_day, max_day = (
            daily_log.read_label(batch_label, daily_df.schema)
            .agg(F.min("day"), F.max("day"))
            .first()
        )
        if min_day is None:
            return
        log_df = daily_log.read(daily_df.schema).filter(
            col("day").between(min_day - overlap, max_day + overlap)
        )
        metrics_df = log_df.groupBy("source_name", window).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("missing_id_rows").alias("missing_id_rows"),
            count_distinct("source_file_path").alias("file_count"),
        )
        updates_df = metrics_df.filter(
            utc_date("window.start").between(min_day - overlap, max_day)
        )
        metrics_table.upsert(
            updates_df.selectExpr(
                "*", "window.start AS window_start", "window.end AS window_end"
            ),
            batch_label,
        )

    scraped_df = listings.select(
        "source_name", "source_file_path", SEEN_AT, "listing_id"
    )
    for_each_batch(scraped_df, f"{folder}/checkpoint", folder, process_batch)
    return metrics_table.read()


def flag_late_files(
    listings: DataFrame, folder: str, grace_hours: int = 24
) -> DataFrame:
    """Record files whose scrape time is over `grace_hours` behind the source's high-water mark from earlier loads.

    Loads must arrive in `ingestion_time` order, but a load or even a file may span batches. State holds each
    source's latest scrape time as of its last two loads, so all batches of a load use the same high-water mark.
    """
    spark = listings.sparkSession
    state_table = KeyedTable(
        spark, f"{folder}/high_water_marks", _HIGH_WATER_MARKS_SCHEMA, ["source_name"]
    )
    sink = BatchFolder(spark, f"{folder}/late_files")
    load_keys = ["source_name", "ingestion_time"]
    lag_sql = f"unix_micros(high_water_mark) - unix_micros({SEEN_AT})"

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        files_df = checkpoint_dataframe(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("rows"))
        )
        # The state summarizes all previous batches as two loads per source.
        scrape_times_df = state_table.read(before=batch_label).union(
            files_df.select(*load_keys, SEEN_AT)
        )
        loads_df = scrape_times_df.groupBy(*load_keys).agg(
            F.max("newest").alias("newest")
        )
        high_water_marks_df = with_earlier_max(
            loads_df,
            ["source_name"],
            "ingestion_time",
            col("newest"),
            "high_water_mark",
        )
        high_water_marks_df = checkpoint_dataframe(high_water_marks_df)
        late_files_df = (
            join_on_keys(files_df, high_water_marks_df, load_keys)
            .filter(f"{lag_sql} > {grace_hours * 3_600_000_000}")
            .groupBy(*load_keys, "source_file_path", "high_water_mark")
            .agg(
                F.sum("rows").alias("late_rows"),
                expr(f"max({lag_sql}) DIV 1000000").alias("seconds_behind"),
            )
        )
        sink.write(late_files_df, batch_label)
        last_two_df = top_per_key(
            high_water_marks_df, ["source_name"], [desc("ingestion_time")], 2, "place"
        )
        state_table.upsert(
            last_two_df.withColumn("newest", greatest("newest", "high_water_mark")),
            batch_label,
        )

    for_each_batch(
        listings.select(*load_keys, "source_file_path", SEEN_AT),
        f"{folder}/checkpoint",
        folder,
        process_batch,
    )
    grouped_by_file = sink.read(StructType.fromDDL(_LATE_FILES_SCHEMA)).groupBy(
        *load_keys, "source_file_path", "high_water_mark"
    )
    return grouped_by_file.agg(
        F.sum("late_rows").alias("late_rows"),
        F.max("seconds_behind").alias("seconds_behind"),
    )
