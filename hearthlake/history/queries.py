"""Query entry points that build incremental tables, snapshots and price trends from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthlake.history import prices, snapshots
from hearthlake.history.current_table import CurrentTable, merge_by_month, merge_batch
from hearthlake.history.locality_mart import LocalityMart
from hearthlake.history.survival import survival_curves
from hearthlake.periods import (
    FIRST_SNAPSHOT_DATE,
    INTERIM_RUN_TIME,
    LAST_LOAD_START,
    RUN_TIME,
    SNAPSHOT_DATE,
)
from hearthlake.sources.tables import read_table
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.scratch import generate_scratch_path


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_history")


def current_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history month by month and return the current listings with their insert month and update count."""
    history = _read_history(spark, data_dir)
    table = CurrentTable(
        spark, generate_scratch_path(spark, "current_listings"), history.schema
    )
    merge_by_month(table, history)
    return table.read().selectExpr(
        "listing_id",
        "source_file_path",
        "price",
        "modified_ts",
        "date(inserted_in) AS inserted_month",
        "update_count",
    )


def merge_staged_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current table from history, merge the valid staged rows, and return each listing's merge action."""
    history = _read_history(spark, data_dir)
    scratch_dir = generate_scratch_path(spark, "delivery")
    table = CurrentTable(spark, f"{scratch_dir}/current_listings", history.schema)
    table.merge(history, "1-history")
    staged = read_table(spark, data_dir, "staged_listings")
    return merge_batch(
        table,
        BatchFolder(spark, f"{scratch_dir}/quarantine"),
        staged,
        "2-staged",
        RUN_TIME,
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locality mart from earlier data, apply the latest batch, and report the action for each locality."""
    history = _read_history(spark, data_dir)
    mart = LocalityMart(
        spark, generate_scratch_path(spark, "locality_mart"), history.schema
    )
    is_before_last_load = col("ingestion_time") < LAST_LOAD_START
    mart.apply(history.filter(is_before_last_load), "1-earlier")
    mart.apply(history.filter(~is_before_last_load), "2-latest")
    return mart.report("2-latest")


def daily_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily city snapshots for the crawl period, each using only data ingested before its date."""
    path = generate_scratch_path(spark, "city_snapshots")
    return snapshots.backfill_snapshots(
        _read_history(spark, data_dir), path, FIRST_SNAPSHOT_DATE, SNAPSHOT_DATE
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings inserted or updated since the interim run, with the columns that changed."""
    return snapshots.changes_since(_read_history(spark, data_dir), INTERIM_RUN_TIME)


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking prices with their validity periods."""
    return prices.price_versions(_read_history(spark, data_dir))


def weekly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's weekly median price per square foot."""
    return prices.weekly_rates(_read_history(spark, data_dir))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly asking-price index, with counts of price decreases and increases."""
    return prices.repeat_listing_index(_read_history(spark, data_dir))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's survival curve: the share of listings still active by number of days on the market."""
    return survival_curves(_read_history(spark, data_dir))
