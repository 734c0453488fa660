"""Deduplication of sightings (scraped listing records) to the latest record per listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from hearthlake.operators.latest import latest_per_key
from hearthlake.plans.derive import measured_rate, normalized_names

# Modification time takes precedence over ingestion time. A file contains only one version of a listing,
# so using the path as the final tie-breaker gives a total ordering.
RECENCY_COLUMNS = (
    "modified_ts",
    "ingestion_time",
    "validated_timestamp",
    "enc_id",
    "source_file_path",
)

CITY_KEYS = ("city_name",)
LOCALITY_KEYS = (*CITY_KEYS, "locality_name")
HOME_TYPE_KEYS = ("property_type", "bedrooms")
SEGMENT_KEYS = (*LOCALITY_KEYS, *HOME_TYPE_KEYS)


def recency() -> Column:
    """Return a struct sort key that orders a listing's sightings by recency. Null fields sort lowest."""
    return struct(*RECENCY_COLUMNS)


def current_listings(sightings: DataFrame, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Return the latest full row for each listing, breaking ties by the highest `tie_breaks` values."""
    return latest_per_key(sightings, ["listing_id"], [*RECENCY_COLUMNS, *tie_breaks])


def market_listings(sightings: DataFrame) -> DataFrame:
    """Return current listings with normalised names and a range-checked `rate`, as input for reports and models.

    Column pruning ensures that only the columns used downstream are read and shuffled.
    """
    return current_listings(sightings).withColumns(
        {**normalized_names(), "rate": measured_rate()}
    )
