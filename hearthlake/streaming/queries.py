"""Run the streaming jobs on a data folder. Stateful jobs replay the data in three increments, restarting for each."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.plans.current import RECENCY_COLUMNS, market_listings
from hearthlake.plans.quality import RULE_INPUTS
from hearthlake.reports.benchmarks import rate_benchmarks
from hearthlake.schema import SEEN_AT
from hearthlake.sources.replay import replay
from hearthlake.sources.tables import read_table, stream_table
from hearthlake.storage.scratch import generate_scratch_path, materialize_to_parquet
from hearthlake.streaming import deliveries, listings, recovery, scoring, sellers


def _read_listing_history(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the listing history, selecting only `ingestion_time` and the columns the job needs."""
    return read_table(spark, data_dir, "listing_history").select(
        *dict.fromkeys(["ingestion_time", *columns])
    )


def _read_scraped_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    scraped_df = read_table(spark, data_dir, "scraped_listings")
    return scraped_df.select(
        "ingestion_time", "source_name", "source_file_path", SEEN_AT, *columns
    )


def stream_city_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of current listings for each city."""
    sightings_df = _read_listing_history(
        spark,
        data_dir,
        "listing_id",
        *RECENCY_COLUMNS,
        "city_name",
        "price",
        "user_type"
    )
    return replay(listings.track_city_inventory, sightings_df)


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated versions of each listing."""
    return replay(
        listings.pass_new_versions,
        _read_listing_history(spark, data_dir, *listings.VERSION_COLUMNS),
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each load that lowered a listing's current price by at least 5%."""
    return replay(
        listings.alert_on_price_drops,
        _read_listing_history(spark, data_dir, "listing_id", *RECENCY_COLUMNS, "price"),
    )


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's on-market spells, split at gaps of more than two weeks between sightings."""
    return replay(
        listings.track_spells,
        _read_listing_history(spark, data_dir, "listing_id", SEEN_AT, "price"),
    )


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped row and file counts per source over sliding seven-day windows."""
    return replay(
        deliveries.track_source_volume,
        _read_scraped_listings(spark, data_dir, "listing_id"),
    )


def stream_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped files that arrived more than a day behind their source's high-water mark."""
    return replay(deliveries.flag_late_files, _read_scraped_listings(spark, data_dir))


def stream_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejection in the staged rows with the listing's next valid sighting within two weeks, if any."""
    staged_df = read_table(spark, data_dir, "staged_listings").select(
        "ingestion_time", SEEN_AT, *RULE_INPUTS
    )
    return replay(
        recovery.track_recoveries,
        staged_df,
        _read_listing_history(spark, data_dir, "listing_id", SEEN_AT),
    )


def stream_score_against_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize benchmarks from the listing history, then score the valid staged rows against them."""
    benchmarks_df = rate_benchmarks(
        market_listings(read_table(spark, data_dir, "listing_history"))
    )
    staged_df = stream_table(spark, data_dir, "staged_listings")
    return scoring.score_stream(
        staged_df,
        generate_scratch_path(spark, "scoring"),
        materialize_to_parquet(benchmarks_df, "rate_benchmarks"),
    )


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with at least 0.5% of all sightings. Counts are accurate to within 0.1% of the total."""
    return replay(
        sellers.track_heavy_sellers, _read_listing_history(spark, data_dir, "owner_id")
    )
