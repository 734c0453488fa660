"""Individual cleaning, validation and enrichment steps, each run on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthlake.functions.text import clean_text
from hearthlake.operators.columns import Conversion
from hearthlake.periods import SNAPSHOT_DATE
from hearthlake.plans import cleaning, current, derive
from hearthlake.plans.master import priced_listings, with_local_medians
from hearthlake.plans.quality import evaluate_rules
from hearthlake.schema import SECONDARY_COLUMNS
from hearthlake.sources.tables import read_table

# Passed through unchanged so that each output row can be traced back to its input.
_LINEAGE_COLUMNS = ("source_file_path", "listing_id")


def _read_converted_columns(
    spark: SparkSession, data_dir: str, *conversions: Conversion
) -> DataFrame:
    columns = [name for conversion in conversions for name in conversion.columns]
    scraped_df = read_table(spark, data_dir, "scraped_listings").select(
        *dict.fromkeys([*_LINEAGE_COLUMNS, *columns])
    )
    return cleaning.convert_columns(
        scraped_df,
        conversions,
        [name for name in columns if name in cleaning.TEXT_COLUMNS],
    )


def _read_derived_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    staged_df = read_table(spark, data_dir, "staged_listings")
    return staged_df.select(
        *_LINEAGE_COLUMNS, *(column.alias(name) for name, column in columns.items())
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and convert null placeholders to null in the 60 scraped text columns."""
    scraped_df = read_table(spark, data_dir, "scraped_listings").selectExpr(
        *cleaning.TEXT_COLUMNS
    )
    return cleaning.convert_columns(scraped_df, conversions=())


def parse_modified_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped last-modified label with its parsed timestamp."""
    scraped_df = read_table(spark, data_dir, "scraped_listings")
    labeled_df = scraped_df.withColumn("_label", clean_text(col("modified_date_raw")))
    return labeled_df.select(
        *_LINEAGE_COLUMNS,
        "modified_date_raw",
        cleaning.modified_time(col("_label")).alias("modified_ts")
    )


def cast_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scraped IDs, room counts and floors to 64-bit integers."""
    return _read_converted_columns(spark, data_dir, cleaning.INTEGERS)


def parse_listing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped posting, access and contact times into timestamps."""
    return _read_converted_columns(spark, data_dir, cleaning.TIMESTAMPS)


def parse_available_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped availability labels into first-of-month dates."""
    return _read_converted_columns(spark, data_dir, cleaning.MONTHS)


def clean_amenity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped amenity JSON strings into cleaned, deduplicated arrays."""
    return _read_converted_columns(spark, data_dir, cleaning.AMENITY_LISTS)


def clean_links_and_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove whitespace from URLs and deduplicate image lists."""
    return _read_converted_columns(
        spark, data_dir, cleaning.LINKS, cleaning.PHOTO_LISTS
    )


def clean_addresses_and_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize commas in addresses and remove line-break tags from titles and descriptions."""
    return _read_converted_columns(
        spark, data_dir, cleaning.ADDRESSES, cleaning.DESCRIPTIONS
    )


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the case of the eight categorical columns."""
    return _read_converted_columns(spark, data_dir, cleaning.CATEGORIES)


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality rules that each staged row fails."""
    evaluated_df = evaluate_rules(read_table(spark, data_dir, "staged_listings"))
    return evaluated_df.select(
        *_LINEAGE_COLUMNS, "failed_expectations", "failed_expectation_count", "is_valid"
    )


def derive_price_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive prices per square foot and benchmark eligibility for each staged row."""
    return _read_derived_columns(spark, data_dir, derive.price_rates())


def derive_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive location names, attribute presence flags and seller flags for each staged row."""
    return _read_derived_columns(
        spark,
        data_dir,
        derive.place_names() | derive.presence_flags() | derive.seller_flags(),
    )


def derive_dates_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive possession status, age and staleness for each staged row as of the snapshot date."""
    return _read_derived_columns(spark, data_dir, derive.dates_and_age(SNAPSHOT_DATE))


def derive_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dashboard price, area and bedroom buckets for each staged row."""
    return _read_derived_columns(spark, data_dir, derive.buckets())


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each listing in the history table."""
    return current.current_listings(
        read_table(spark, data_dir, "listing_history")
    ).drop(*SECONDARY_COLUMNS)


def compare_to_local_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current listing with the median price and rate of its locality and segment."""
    priced_df = priced_listings(read_table(spark, data_dir, "listing_history")).select(
        "listing_id",
        *current.SEGMENT_KEYS,
        "price",
        "price_per_sqft",
        "benchmark_price_per_sqft"
    )
    return with_local_medians(priced_df).drop("benchmark_price_per_sqft")
