"""Derived business columns computed from a single listing row.

Each function returns one expression, or a mapping of column names to expressions for `DataFrame.withColumns`.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)

from hearthlake.functions.arrays import size_or_zero
from hearthlake.functions.dates import parse_month_label, utc_date
from hearthlake.functions.geo import is_usable_position
from hearthlake.functions.numbers import band, ratio, to_number
from hearthlake.functions.text import has_text, trimmed_or
from hearthlake.schema import SEEN_AT

UNKNOWN = "Unknown"
UNKNOWN_CITY = "Unknown City"
UNKNOWN_LOCALITY = "Unknown Locality"
READY_TO_MOVE = "Ready to Move"
UNDER_CONSTRUCTION = "Under Construction"

# A price per square foot is valid if it is within this range and the covered area does not exceed the maximum.
MIN_RATE = 500
MAX_RATE = 100_000
MAX_BENCHMARK_AREA = 10_000

# Lower-case spellings that the site uses for units, possession statuses and seller types.
SQUARE_FEET = ("sq-ft", "sqft", "sq ft", "square feet")
READY_SPELLINGS = ("ready to move", "ready-to-move")
UNDER_CONSTRUCTION_SPELLINGS = ("under construction", "under-construction")
SELLER_TYPES = {
    "owner": ("owner",),
    "broker": ("agent", "broker"),
    "builder": ("builder",),
}

# Conversion factors to square feet, keyed by normalised unit name (lower-case letters only).
AREA_UNITS = {"sqft": 1.0, "squarefeet": 1.0, "sqyrd": 9.0, "sqyd": 9.0, "sqm": 10.7639}

STALE_AFTER_DAYS = (30, 60, 90)

# Dashboard bands, keyed by lower bound. L is a lakh (100,000) and Cr a crore (10,000,000).
LOWEST_PRICE_BAND = "<50L"
PRICE_BANDS = {
    5_000_000: "50L-1Cr",
    10_000_000: "1Cr-2Cr",
    20_000_000: "2Cr-5Cr",
    50_000_000: "5Cr-10Cr",
    100_000_000: "10Cr+",
}
LOWEST_AREA_BAND = "<500 sqft"
AREA_BANDS = {
    500: "500-999 sqft",
    1000: "1000-1499 sqft",
    1500: "1500-2499 sqft",
    2500: "2500-4999 sqft",
    5000: "5000+ sqft",
}
TOP_BEDROOM_BUCKET_MIN = 5


def place_names() -> dict[str, Column]:
    """Return trimmed city and locality names, with placeholders for missing values. Case is preserved."""
    return {
        "city_name": trimmed_or("city_name", UNKNOWN_CITY),
        "locality_name": trimmed_or("locality_name", UNKNOWN_LOCALITY),
    }


def normalized_names() -> dict[str, Column]:
    """Return the place names plus trimmed versions of the other name columns that reports group by."""
    return place_names() | {
        name: trim(name)
        for name in ("project_name", "dev_name", "property_type", "user_type")
    }


def has_coordinates() -> Column:
    """Return whether the listing has usable coordinates. Never null."""
    return is_usable_position(col("latitude"), col("longitude"))


def measured_rate() -> Column:
    """Return price divided by covered area, to 2 decimals; null if an input is missing or the range checks fail."""
    rate = expr("round(try_divide(price, covered_area_sqft), 2)")
    return when(
        expr(f"covered_area_sqft <= {MAX_BENCHMARK_AREA}")
        & rate.between(MIN_RATE, MAX_RATE),
        rate,
    )


def carpet_sqft() -> Column:
    """Parse the carpet area, allowing thousands separators, and convert it to square feet."""
    factors = map_from_arrays(lit(list(AREA_UNITS)), lit(list(AREA_UNITS.values())))
    unit = regexp_replace(lower("carpet_area_unit"), "[^a-z]", "")
    area = to_number(replace("carpet_area_raw", lit(","))) * try_element_at(
        factors, unit
    )
    return when(area < float("inf"), area)


def price_rates() -> dict[str, Column]:
    """Return the price-per-square-foot columns and the outlier flag for the covered-area rate.

    If the covered area is missing, the rate falls back to the site's value, which cannot be verified and is
    excluded from benchmarks. The outlier flag is then null, unless that value is also missing or out of range.
    """
    price = col("price")
    area = col("covered_area_sqft")
    rate = F.round(when(area > 0, price / area).otherwise(col("sqft_price")), 2)
    is_valid_rate = (
        rate.isNotNull()
        & rate.between(MIN_RATE, MAX_RATE)
        & (area <= MAX_BENCHMARK_AREA)
    )
    carpet_area = when(
        lower("carpet_area_unit").isin(*SQUARE_FEET), to_number(col("carpet_area_raw"))
    )
    return {
        "price_per_sqft": rate,
        "carpet_area_sqft": carpet_area,
        "carpet_price_per_sqft": ratio(price, carpet_area, 2),
        "is_ppsf_outlier": ~is_valid_rate,
        "benchmark_price_per_sqft": when(is_valid_rate, rate),
    }


def presence_flags() -> dict[str, Column]:
    """Return flags for which listing attributes are populated, plus amenity counts."""
    return {
        "has_coordinates": has_coordinates(),
        "has_project": has_text("project_name"),
        "has_developer": has_text("dev_name"),
        "has_landmark": has_text("landmark"),
        "has_description": has_text("auto_desc")
        | has_text("seo_desc")
        | has_text("detail_desc"),
        "has_images": expr("image_count > 0"),
        "amenity_count": size_or_zero("amenities"),
        "lux_amenity_count": size_or_zero("lux_amenities"),
    }


def seller_flags() -> dict[str, Column]:
    """Return one flag per seller type. All flags are null if `user_type` is null."""
    user_type = lower(trim("user_type"))
    return {
        f"is_{seller_type}_listing": user_type.isin(*spellings)
        for seller_type, spellings in SELLER_TYPES.items()
    }


def possession_month() -> Column:
    """Parse the expected completion month from `possession_status`, if it specifies one."""
    return parse_month_label(col("possession_status"))


def possession_category() -> Column:
    """Classify the possession status. A status that specifies a month counts as under construction."""
    status = lower("possession_status")
    is_unfinished = (
        status.isin(*UNDER_CONSTRUCTION_SPELLINGS) | possession_month().isNotNull()
    )
    return (
        when(status.isin(*READY_SPELLINGS), READY_TO_MOVE)
        .when(is_unfinished, UNDER_CONSTRUCTION)
        .otherwise(UNKNOWN)
    )


def available_from_date() -> Column:
    """Return the move-in date from `available_from`, falling back to the possession month."""
    return coalesce("available_from", possession_month())


def dates_and_age(snapshot_date: date) -> dict[str, Column]:
    """Return the date, possession, listing age and staleness columns as of the snapshot date."""
    as_of_date = lit(snapshot_date)
    posted_date = utc_date("posted_date_raw")
    age_days = datediff(as_of_date, posted_date)
    return {
        "snapshot_date": as_of_date,
        "possession_month": possession_month(),
        "possession_category": possession_category(),
        "posted_date": posted_date,
        "available_from_date": available_from_date(),
        "listing_age_days": age_days,
        "days_since_modified": datediff(
            as_of_date, utc_date(coalesce("modified_ts", SEEN_AT))
        ),
        **{f"is_stale_{days}d": age_days > days for days in STALE_AFTER_DAYS},
    }


def buckets() -> dict[str, Column]:
    """Return non-null dashboard buckets for price, area and bedrooms. A null price falls into the top bucket."""
    price = band(col("price"), LOWEST_PRICE_BAND, PRICE_BANDS)
    area = band(col("covered_area_sqft"), LOWEST_AREA_BAND, AREA_BANDS)
    bedrooms = expr(
        f"if(bedrooms >= {TOP_BEDROOM_BUCKET_MIN}, '{TOP_BEDROOM_BUCKET_MIN}+', string(bedrooms)) || ' BHK'"
    )
    return {
        "price_bucket": coalesce(price, lit(PRICE_BANDS[max(PRICE_BANDS)])),
        "covered_area_bucket": coalesce(area, lit(UNKNOWN)),
        "bedroom_bucket": coalesce(bedrooms, lit(UNKNOWN)),
    }
