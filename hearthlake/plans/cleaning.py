"""Cleaning and type conversion of flattened listings. Rows are processed independently and never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col

from hearthlake.functions.arrays import parse_text_list
from hearthlake.functions.dates import (
    parse_edit_label,
    parse_instant,
    parse_month_label,
)
from hearthlake.functions.numbers import to_integer
from hearthlake.functions.text import (
    clean_text,
    remove_space,
    replace_line_break_tags,
    tighten_commas,
    title_case,
)
from hearthlake.operators.columns import Conversion, map_columns
from hearthlake.schema import FLATTENED_COLUMNS, SEEN_AT

# The displayed price is kept exactly as the site showed it.
TEXT_COLUMNS = tuple(
    name
    for name, dtype in FLATTENED_COLUMNS.items()
    if dtype == "string" and name != "price_display"
)

# Listing columns grouped by conversion. Conversions run after text cleaning.
INTEGERS = Conversion(
    to_integer,
    (
        "listing_id",
        "bedrooms",
        "bathrooms",
        "balconies",
        "floor_no",
        "total_floors",
        "owner_id",
        "dev_id",
        "psm_id",
    ),
)
TIMESTAMPS = Conversion(
    parse_instant,
    ("posted_date_raw", "last_access_date_raw", "last_contacted_date_raw"),
)
MONTHS = Conversion(parse_month_label, ("available_from",))
AMENITY_LISTS = Conversion(parse_text_list, ("amenities", "lux_amenities"))
LINKS = Conversion(remove_space, ("url", "seo_url", "image"))
PHOTO_LISTS = Conversion(array_distinct, ("all_image_paths",))
ADDRESSES = Conversion(tighten_commas, ("address_google", "address_full", "landmark"))
DESCRIPTIONS = Conversion(
    replace_line_break_tags, ("property_title", "auto_desc", "seo_desc", "detail_desc")
)
CATEGORIES = Conversion(
    title_case,
    (
        "property_type",
        "furnished_status",
        "transaction_type",
        "transaction_category",
        "ownership_type",
        "user_type",
        "facing",
        "flooring_type",
    ),
)

CONVERSIONS = (
    INTEGERS,
    TIMESTAMPS,
    MONTHS,
    AMENITY_LISTS,
    LINKS,
    PHOTO_LISTS,
    ADDRESSES,
    DESCRIPTIONS,
    CATEGORIES,
)


def convert_columns(
    listings: DataFrame,
    conversions: Sequence[Conversion] = CONVERSIONS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Clean the text columns, then apply the conversions. Columns missing from the input are skipped."""
    return map_columns(
        map_columns(listings, [Conversion(clean_text, tuple(text_columns))]),
        conversions,
    )


def modified_time(cleaned_label: Column) -> Column:
    """Parse a listing's last-modified label into a timestamp, relative to its file's scrape date."""
    return parse_edit_label(cleaned_label, SEEN_AT)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Run the cleaning stage: apply all conversions, cast `price` to bigint and add `modified_ts`."""
    return convert_columns(listings).withColumns(
        {
            "price": col("price").try_cast("bigint"),
            "modified_ts": modified_time(col("modified_date_raw")),
        }
    )
