"""Queries that run individual stages or the full pipeline on a data directory, each in a fresh lakehouse."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hearthlake.history.current_table import split_by_ingestion_month
from hearthlake.jobs import bronze, silver, tables
from hearthlake.jobs.gold import refresh_gold
from hearthlake.jobs.reconcile import (
    master_with_observation_counts,
    reconcile_files,
    gold_totals,
    row_counts,
)
from hearthlake.jobs.refresh import load_new_files, rebuild_from_raw, refresh_lakehouse
from hearthlake.jobs.withdrawal import BadLoads, withdraw_loads, withdrawal_report
from hearthlake.periods import (
    ARCHIVE_CUTOFF,
    INTERIM_RUN_TIME,
    RUN_TIME,
    SNAPSHOT_DATE,
    START_OF_JUNE,
    START_OF_MAY,
)
from hearthlake.plans.cleaning import CONVERSIONS, TIMESTAMPS
from hearthlake.plans.quality import LISTING_RULES, relax_rules
from hearthlake.schema import PAYLOAD_FIELDS, SECONDARY_COLUMNS, PayloadField
from hearthlake.session import run_concurrently
from hearthlake.sources.landing import locate_files, restore_files
from hearthlake.sources.registry import Source, get_registered_sources
from hearthlake.sources.tables import read_table, stream_table
from hearthlake.storage.lakehouse import Lakehouse, Table
from hearthlake.storage.scratch import checkpoint_dataframe

# The master table stores all input columns; only these are returned alongside the derived columns.
_MASTER_INPUTS_SHOWN = {
    "source_file_path",
    "listing_id",
    "city_name",
    "locality_name",
    "price",
    "covered_area_sqft",
    "property_type",
    "bedrooms",
    "bathrooms",
    "floor_no",
    "total_floors",
    "furnished_status",
    "user_type",
    "owner_id",
    "owner_name",
    "company_name",
    "dev_id",
    "dev_name",
    "project_name",
}

# Payload fields that the site added after the schema was declared.
_UPGRADE_FIELDS = (
    PayloadField("isBoosted", "is_boosted", "boolean"),
    PayloadField("energyScore", "energy_score", "bigint"),
    PayloadField("videoTour.seconds", "video_tour_seconds", "bigint"),
)


def _read_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    return get_registered_sources(read_table(spark, data_dir, "source_registry"))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _split_archive_by_arrival(
    spark: SparkSession, data_dir: str, cutoff: datetime = INTERIM_RUN_TIME
) -> tuple[DataFrame, ...]:
    """Split the archive into files that arrived before `cutoff` and files that arrived at or after it."""
    archive_df = _read_archive(spark, data_dir)
    is_early = col("arrival_time") < cutoff
    return archive_df.filter(is_early), archive_df.filter(~is_early)


def _build_landed_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    restore_files(_read_archive(spark, data_dir), lake.landing_root)
    return lake


def _build_ingested_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _build_landed_lake(spark, data_dir)
    bronze.ingest_pages(lake, _read_sources(spark, data_dir))
    return lake


def _build_routed_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    silver.route_stream(lake, stream_table(spark, data_dir, "staged_listings"))
    return lake


def _build_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    refresh_gold(
        lake, read_table(spark, data_dir, "listing_history"), SNAPSHOT_DATE, [mart]
    )
    return lake.read(mart)


def _select_main_columns(listings_df: DataFrame, *extra_columns: str) -> DataFrame:
    return listings_df.drop(
        *(name for name in SECONDARY_COLUMNS if name not in extra_columns)
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all files, run the full pipeline once, and return the city summary."""
    lake = _build_landed_lake(spark, data_dir)
    refresh_lakehouse(
        spark,
        lake.root,
        _read_sources(spark, data_dir),
        RUN_TIME,
        lake.catalog,
        lake.prefix,
    )
    return lake.read(tables.CITY_SUMMARY)


def end_to_end_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after each of three runs: with early files, late files, and no new files."""
    lake = Lakehouse.scratch(spark)
    sources = _read_sources(spark, data_dir)
    early_df, late_df = _split_archive_by_arrival(spark, data_dir)
    count_dfs = []
    for run_no, (files_df, run_time) in enumerate(
        [(early_df, INTERIM_RUN_TIME), (late_df, RUN_TIME), (None, RUN_TIME)], 1
    ):
        if files_df is not None:
            restore_files(files_df, lake.landing_root)
        refresh_lakehouse(
            spark, lake.root, sources, run_time, lake.catalog, lake.prefix
        )
        count_dfs.append(
            checkpoint_dataframe(
                row_counts(lake).select(lit(run_no).alias("run_no"), "*")
            )
        )
    return reduce(DataFrame.union, count_dfs)


def end_to_end_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city summary after two incremental runs, each merging only new rows into the current listings."""
    lake = Lakehouse.scratch(spark)
    sources = _read_sources(spark, data_dir)
    for files_df, run_time in zip(
        _split_archive_by_arrival(spark, data_dir), (INTERIM_RUN_TIME, RUN_TIME)
    ):
        restore_files(files_df, lake.landing_root)
        refresh_lakehouse(
            spark,
            lake.root,
            sources,
            run_time,
            lake.catalog,
            lake.prefix,
            incremental=True,
        )
    return lake.read(tables.CITY_SUMMARY)


def end_to_end_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three fields between two runs, backfill them from the raw pages, and return them for each listing."""
    lake = Lakehouse.scratch(spark)
    sources = _read_sources(spark, data_dir)
    fields = PAYLOAD_FIELDS + _UPGRADE_FIELDS
    early_df, late_df = _split_archive_by_arrival(spark, data_dir, START_OF_JUNE)
    restore_files(early_df, lake.landing_root)
    refresh_lakehouse(
        spark, lake.root, sources, START_OF_JUNE, lake.catalog, lake.prefix
    )
    rebuild_from_raw(lake, START_OF_JUNE, fields=fields)
    refresh_gold(lake, lake.read(tables.VALIDATED), START_OF_JUNE.date())
    restore_files(late_df, lake.landing_root)
    refresh_lakehouse(
        spark, lake.root, sources, RUN_TIME, lake.catalog, lake.prefix, fields=fields
    )

    columns = (
        "listing_id",
        "source_file_path",
        "ingestion_time",
        "price",
        *(field.column for field in _UPGRADE_FIELDS),
    )
    return master_with_observation_counts(lake).select(*columns, "sighting_count")


def landing_archive_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive older files between two runs, and return each file's location and raw row count."""
    lake = Lakehouse.scratch(spark)
    sources = _read_sources(spark, data_dir)
    early_df, late_df = _split_archive_by_arrival(spark, data_dir)
    restore_files(early_df, lake.landing_root)
    bronze.ingest_pages(lake, sources, INTERIM_RUN_TIME)
    run_concurrently(
        spark,
        [
            partial(bronze.put_away_loaded_files, lake, source, ARCHIVE_CUTOFF)
            for source in sources
        ],
    )
    restore_files(late_df, lake.landing_root)
    bronze.ingest_pages(lake, sources, RUN_TIME)

    run_no = when(F.min("ingestion_time") == INTERIM_RUN_TIME, 1).otherwise(2)
    by_file = lake.read(tables.RAW).groupBy(col("source_file_path").alias("file_path"))
    load_stats_df = by_file.agg(
        count("*").alias("stored_rows"), run_no.alias("loaded_in_run")
    )
    locations_df = locate_files(_read_archive(spark, data_dir), lake.landing_root)
    return locations_df.join(load_stats_df, "file_path", "left").fillna(
        0, "stored_rows"
    )


def retract_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and current listings, withdraw the object store's May loads, and report the changes."""
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "listing_history")
    lake.declare_batched(tables.VALIDATED, history_df.schema)
    batches = split_by_ingestion_month(history_df).items()
    run_concurrently(
        spark,
        [
            partial(lake.append_batch, tables.VALIDATED, df, month)
            for month, df in batches
        ],
    )
    silver.update_current_listings(lake)
    withdraw_loads(lake, BadLoads("object_store", START_OF_MAY, START_OF_JUNE))
    return withdrawal_report(lake)


def landing_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all files through to silver and reconcile the listing counts per file."""
    lake = _build_landed_lake(spark, data_dir)
    load_new_files(lake, _read_sources(spark, data_dir))
    return reconcile_files(lake)


def bronze_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest all files, and return the raw table."""
    return _build_ingested_lake(spark, data_dir).read(tables.RAW)


def bronze_resume_add_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice, adding the push sources for the second run, and report which run loaded each file."""
    lake = Lakehouse.scratch(spark)
    sources = _read_sources(spark, data_dir)
    early_df, late_df = _split_archive_by_arrival(spark, data_dir)
    restore_files(early_df, lake.landing_root)
    bronze.ingest_pages(
        lake,
        [source for source in sources if source.type != "rest_push"],
        INTERIM_RUN_TIME,
    )
    restore_files(late_df, lake.landing_root)
    bronze.ingest_pages(lake, sources, RUN_TIME)
    run_no = when(col("ingestion_time") == INTERIM_RUN_TIME, 1).otherwise(2)
    raw_df = lake.read(tables.RAW)
    return raw_df.select(
        "source_file_path",
        "source_name",
        "source_file_size",
        run_no.alias("loaded_in_run"),
    )


def bronze_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw rows per source that passed and failed each expectation during ingestion."""
    return bronze.expectation_report(
        _build_ingested_lake(spark, data_dir),
        read_table(spark, data_dir, "source_registry"),
    )


def bronze_flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the archived files, and stream it into flattened listings."""
    lake = Lakehouse.scratch(spark)
    bronze.import_archive(
        lake,
        _read_archive(spark, data_dir),
        read_table(spark, data_dir, "source_registry"),
    )
    bronze.flatten_raw(lake)
    extra_columns = (
        "min_price",
        "max_price",
        "water_status",
        "psm_amenity_desc",
        *TIMESTAMPS.columns,
    )
    return _select_main_columns(lake.read(tables.FLATTENED), *extra_columns).drop(
        "seo_desc"
    )


def silver_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scraped listings into the cleaned table, and return its main and converted columns."""
    lake = Lakehouse.scratch(spark)
    silver.clean_stream(lake, stream_table(spark, data_dir, "scraped_listings"))
    converted_columns = (
        name for conversion in CONVERSIONS for name in conversion.columns
    )
    cleaned_df = _select_main_columns(
        lake.read(tables.CLEANED), *converted_columns, "price_display"
    )
    return cleaned_df.drop("sqft_price", "owner_name", "company_name")


def silver_validated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the staged listings and return those that pass every rule."""
    return _select_main_columns(
        _build_routed_lake(spark, data_dir).read(tables.VALIDATED)
    )


def silver_quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the staged listings and return the quarantined rows with their failed rules."""
    return _select_main_columns(
        _build_routed_lake(spark, data_dir).read(tables.QUARANTINE)
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the staged listings, replay the quarantine with images and bedrooms optional, and flag released rows."""
    relaxed_rules = relax_rules(
        LISTING_RULES, drop=["has_images"], make_optional=["bedrooms_valid"]
    )
    return silver.replay_quarantine(
        _build_routed_lake(spark, data_dir), relaxed_rules
    ).selectExpr(
        "source_file_path",
        "listing_id",
        "old_failures",
        "failed_expectations AS new_failures",
        "is_valid AS released",
    )


def gold_listing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history and return its main and derived columns."""
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "listing_history")
    refresh_gold(lake, history_df, SNAPSHOT_DATE, marts=())
    return lake.read(tables.MASTER).drop(
        *(name for name in history_df.columns if name not in _MASTER_INPUTS_SHOWN)
    )


def gold_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the city mart."""
    return _build_mart(spark, data_dir, tables.CITY_SUMMARY)


def gold_locality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the locality mart."""
    return _build_mart(spark, data_dir, tables.LOCALITY_SUMMARY)


def gold_market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the inventory mart."""
    return _build_mart(spark, data_dir, tables.MARKET_INVENTORY)


def gold_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the price benchmark mart."""
    return _build_mart(spark, data_dir, tables.PRICE_BENCHMARK)


def gold_project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the project mart."""
    return _build_mart(spark, data_dir, tables.PROJECT_SUMMARY)


def gold_freshness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the freshness mart."""
    return _build_mart(spark, data_dir, tables.FRESHNESS_SUMMARY)


def gold_quality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the listing history, then build and return the coverage mart."""
    return _build_mart(spark, data_dir, tables.QUALITY_COVERAGE)


def gold_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all gold tables for the interim and final snapshot dates, and return the final totals."""
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "listing_history")
    refresh_gold(
        lake,
        history_df.filter(col("ingestion_time") < INTERIM_RUN_TIME),
        INTERIM_RUN_TIME.date(),
    )
    refresh_gold(lake, history_df, SNAPSHOT_DATE)
    return gold_totals(lake)
