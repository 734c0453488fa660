"""Data quality rules for raw files and cleaned listings, and the split into validated and quarantined rows."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from hearthlake.functions.dates import processing_time
from hearthlake.operators.rules import Rule, failed_rules

# Expectations for raw rows. Failing rows are counted but not dropped.
RAW_EXPECTATIONS = (
    Rule("raw_json_not_empty", "trim(raw_json) <> ''"),
    Rule("city_present", "city IS NOT NULL"),
    Rule("source_file_present", "source_file_name IS NOT NULL"),
    Rule("source_path_present", "source_file_path IS NOT NULL"),
    Rule("ingestion_time_present", "ingestion_time IS NOT NULL"),
)

# Business rules and their thresholds. A cleaned listing that fails any of them is quarantined.
LISTING_RULES = (
    Rule("listing_id_exists", "listing_id IS NOT NULL"),
    Rule("listing_id_positive", "listing_id > 0"),
    Rule("price_reasonable", "price BETWEEN 500000 AND 1000000000"),
    Rule("covered_area_valid", "covered_area_sqft >= 100", required=False),
    Rule("bedrooms_valid", "bedrooms BETWEEN 1 AND 10"),
    Rule("bathrooms_valid", "bathrooms BETWEEN 1 AND 10", required=False),
    Rule("floor_within_building", "floor_no <= total_floors", required=False),
    Rule("title_length", "length(trim(property_title)) >= 15"),
    Rule("url_valid", "url RLIKE '^(http|[0-9])'"),
    Rule(
        "coordinates_valid_if_present",
        "abs(latitude) <= 90 AND abs(longitude) <= 180",
        required=False,
    ),
    Rule("has_images", "image_count > 0"),
)

# Columns referenced by LISTING_RULES.
RULE_INPUTS = (
    "listing_id",
    "price",
    "covered_area_sqft",
    "bedrooms",
    "bathrooms",
    "floor_no",
    "total_floors",
    "property_title",
    "url",
    "latitude",
    "longitude",
    "image_count",
)


def relax_rules(
    rules: Sequence[Rule],
    drop: Collection[str] = (),
    make_optional: Collection[str] = (),
) -> list[Rule]:
    """Return the rules not named in `drop`, with those in `make_optional` set to pass on null input."""
    unknown_names = {*drop, *make_optional} - {rule.name for rule in rules}
    if unknown_names:
        raise ValueError(f"No such rules: {sorted(unknown_names)}")
    remaining_rules = (rule for rule in rules if rule.name not in drop)
    return [
        replace(rule, required=False) if rule.name in make_optional else rule
        for rule in remaining_rules
    ]


def evaluate_rules(
    listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES
) -> DataFrame:
    """Add `failed_expectations`, `failed_expectation_count` and `is_valid` to every row."""
    failure_count = size("failed_expectations")
    evaluated = listings.withColumn("failed_expectations", failed_rules(rules))
    return evaluated.withColumns(
        {"failed_expectation_count": failure_count, "is_valid": failure_count == 0}
    )


def validated_rows(evaluated: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return the rows that passed validation, with the validated table's schema."""
    return (
        evaluated.filter("is_valid")
        .drop("is_valid")
        .withColumn("validated_timestamp", processing_time(run_time))
    )


def quarantined_rows(
    evaluated: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the rows that failed validation, with the quarantine table's schema."""
    return evaluated.filter("NOT is_valid").withColumn(
        "quarantine_timestamp", processing_time(run_time)
    )
