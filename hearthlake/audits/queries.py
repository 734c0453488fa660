"""Named audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.audits import columns, landing, payload, quarantine
from hearthlake.jobs.tables import RESCUED_FIELDS
from hearthlake.schema import FILE_COLUMNS
from hearthlake.sources.tables import read_table
from hearthlake.storage.lakehouse import Lakehouse


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's validation status, its listing count and whether it is a duplicate upload."""
    registry = read_table(spark, data_dir, "source_registry")
    return landing.audit_files(read_table(spark, data_dir, "landed_files"), registry)


def crawl_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages missing from each crawl and whether the scraper logged them as failed."""
    return landing.find_missing_pages(read_table(spark, data_dir, "landed_files"))


def source_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page delivery lag per source and week."""
    return landing.delivery_lags(read_table(spark, data_dir, "landed_files"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the declared and undeclared keys found in landed listings, with their JSON types."""
    return payload.schema_drift(read_table(spark, data_dir, "landed_files"))


def rescue_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing fields that flattening would drop to a side table and return it."""
    lake = Lakehouse.scratch(spark)
    lake.replace(
        RESCUED_FIELDS,
        payload.rescued_fields(read_table(spark, data_dir, "landed_files")),
    )
    return lake.read(RESCUED_FIELDS)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped values that cleaning sets to null, per converted column."""
    return columns.conversion_loss_stats(
        read_table(spark, data_dir, "scraped_listings")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and range of every staged listing column, per source."""
    staged = read_table(spark, data_dir, "staged_listings")
    return columns.profile_columns(
        staged,
        "source_name",
        [name for name in staged.columns if name not in FILE_COLUMNS],
    )


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules cause staged rows to be quarantined, per source."""
    return quarantine.rule_failures(read_table(spark, data_dir, "staged_listings"))


def quarantine_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's daily quarantine rate, flagging days above twice the rate of the previous four weeks."""
    return quarantine.quarantine_rates(read_table(spark, data_dir, "staged_listings"))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 failing rows per source and rule for manual review."""
    return quarantine.review_sample(read_table(spark, data_dir, "staged_listings"))
