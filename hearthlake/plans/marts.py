"""The seven dashboard marts, each aggregated from the listing master."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthlake.functions.numbers import band, cents, percent_above, ratio
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.measures import (
    Measure,
    count_where,
    distinct_count,
    mean,
    mean_amount,
    median,
    percent_where,
    percentile,
    share_where,
    standard_deviation,
    summarize,
    summarize_many_groups,
)
from hearthlake.plans.current import (
    CITY_KEYS,
    HOME_TYPE_KEYS,
    LOCALITY_KEYS,
    SEGMENT_KEYS,
)
from hearthlake.plans.derive import READY_TO_MOVE, STALE_AFTER_DAYS, UNDER_CONSTRUCTION

# Thresholds for benchmark confidence (listing count) and data quality (coverage score).
MIN_BENCHMARK_LISTINGS = 5
CONFIDENCE_BANDS = {MIN_BENCHMARK_LISTINGS: "Medium", 20: "High"}
QUALITY_BANDS = {65: "Medium", 85: "High"}

RECENT_DAYS = (7, 30)

# SQL predicates for the listing categories counted in the marts.
CATEGORY_CONDITIONS = {
    "apartment": "property_type = 'Apartment'",
    "villa": "property_type = 'Villa'",
    "house_or_builder_floor": "property_type IN ('Residential House', 'Builder Floor Apartment')",
    "ready_to_move": f"possession_category = '{READY_TO_MOVE}'",
    "under_construction": f"possession_category = '{UNDER_CONSTRUCTION}'",
    "owner": "is_owner_listing",
    "broker": "is_broker_listing",
    "builder": "is_builder_listing",
    "furnished": "furnished_status = 'Furnished'",
    "semi_furnished": "furnished_status = 'Semi-furnished'",
    "unfurnished": "furnished_status = 'Unfurnished'",
}

# The fifteen listing completeness checks, keyed by output column.
COVERAGE_CONDITIONS = {
    "pct_with_coordinates": "has_coordinates",
    "pct_with_images": "has_images",
    "pct_with_project_name": "has_project",
    "pct_with_developer_name": "has_developer",
    "pct_with_landmark": "has_landmark",
    "pct_with_description": "has_description",
    "pct_with_amenities": "amenity_count > 0",
    "pct_with_lux_amenities": "lux_amenity_count > 0",
    "pct_with_floor_info": "floor_no IS NOT NULL AND total_floors IS NOT NULL",
    "pct_with_bathrooms": "bathrooms IS NOT NULL",
    "pct_with_covered_area": "covered_area_sqft IS NOT NULL",
    "pct_with_carpet_area": "carpet_area_sqft IS NOT NULL",
    "pct_with_owner_name": "trim(owner_name) <> ''",
    "pct_with_company_name": "trim(company_name) <> ''",
    "pct_usable_for_ppsf_benchmark": "NOT is_ppsf_outlier",
}

_RATE_COLUMN = "benchmark_price_per_sqft"
_SEGMENT_MART_KEYS = (*SEGMENT_KEYS, "bedroom_bucket")


def _category_measures(
    measure_func, name_pattern: str, *categories: str
) -> dict[str, Measure]:
    return {
        name_pattern.format(category): measure_func(CATEGORY_CONDITIONS[category])
        for category in categories
    }


def _coverage_measures(*names: str) -> dict[str, Measure]:
    return {name: percent_where(COVERAGE_CONDITIONS[name]) for name in names}


_PROJECTS = {"distinct_project_count": distinct_count("project_name")}
_DEVELOPERS = {"distinct_developer_count": distinct_count("dev_id")}
_SELLERS = {"distinct_seller_count": distinct_count("owner_id")}
_TYPICAL_PRICE = {"avg_price": mean("price"), "median_price": median("price")}
_PRICE_RANGE = {"min_price": Measure("min(price)"), "max_price": Measure("max(price)")}
_TYPICAL_RATE = {
    "avg_price_per_sqft": mean_amount(_RATE_COLUMN),
    "median_price_per_sqft": median(_RATE_COLUMN),
}
_TYPICAL_AREA = {
    "avg_covered_area_sqft": mean("covered_area_sqft"),
    "median_covered_area_sqft": median("covered_area_sqft"),
}
_POSSESSION_MIX = _category_measures(
    count_where, "{}_count", "ready_to_move", "under_construction"
)
_SELLER_MIX = _category_measures(
    count_where, "{}_listing_count", "owner", "broker", "builder"
)


def _build_mart(
    master: DataFrame,
    keys: Sequence[str],
    *measure_sets: Mapping[str, Measure],
    by=summarize,
) -> DataFrame:
    measures = {"listing_count": Measure("count(*)")}
    for measure_set in measure_sets:
        measures.update(measure_set)
    return by(master, ["snapshot_date", *keys], measures)


def _with_confidence(mart: DataFrame) -> DataFrame:
    listing_count = col("listing_count")
    return mart.withColumns(
        {
            "benchmark_confidence": band(listing_count, "Low", CONFIDENCE_BANDS),
            "is_dashboard_benchmark": listing_count >= MIN_BENCHMARK_LISTINGS,
        }
    )


def city_summary(master: DataFrame) -> DataFrame:
    """Aggregate inventory, prices, areas, and the property type, seller and furnishing mix by city."""
    return _build_mart(
        master,
        CITY_KEYS,
        {"locality_count": distinct_count("locality_name")},
        _PROJECTS | _DEVELOPERS | _SELLERS,
        _TYPICAL_PRICE | _PRICE_RANGE | _TYPICAL_RATE | _TYPICAL_AREA,
        _category_measures(count_where, "{}_listing_count", "apartment", "villa"),
        _category_measures(count_where, "{}_count", "house_or_builder_floor"),
        _POSSESSION_MIX | _SELLER_MIX,
        _category_measures(
            count_where,
            "{}_listing_count",
            "furnished",
            "semi_furnished",
            "unfurnished",
        ),
        _coverage_measures("pct_with_coordinates", "pct_with_project_name"),
    )


def locality_summary(master: DataFrame) -> DataFrame:
    """Aggregate inventory, price quartiles, and seller, possession status and property type shares by locality."""
    return _build_mart(
        master,
        LOCALITY_KEYS,
        _PROJECTS | _DEVELOPERS | _SELLERS | _TYPICAL_PRICE,
        {f"p{percent}_price": percentile("price", percent) for percent in (25, 75)},
        _PRICE_RANGE | _TYPICAL_RATE | _TYPICAL_AREA,
        _category_measures(
            share_where,
            "{}_share",
            "owner",
            "broker",
            "builder",
            "ready_to_move",
            "under_construction",
        ),
        _category_measures(share_where, "{}_share", "apartment", "villa", "furnished"),
        _coverage_measures("pct_with_coordinates", "pct_with_project_name"),
        by=summarize_many_groups,
    )


def market_inventory(master: DataFrame) -> DataFrame:
    """Aggregate supply and prices by locality, property type and bedroom count, and add a confidence band."""
    inventory = _build_mart(
        master,
        _SEGMENT_MART_KEYS,
        _SELLERS | _PROJECTS,
        _TYPICAL_PRICE | _TYPICAL_RATE | _TYPICAL_AREA,
        _POSSESSION_MIX | _SELLER_MIX,
        by=summarize_many_groups,
    )
    return _with_confidence(inventory)


def price_benchmark(master: DataFrame) -> DataFrame:
    """Compute each locality segment's price distribution and its premium over the same segment city-wide.

    Listings with a null property type are not comparable, so they have no city-wide benchmark.
    """
    segments = _build_mart(
        master,
        _SEGMENT_MART_KEYS,
        _TYPICAL_PRICE
        | {"stddev_price": standard_deviation("price")}
        | _PRICE_RANGE
        | _TYPICAL_RATE,
        {
            f"p{percent}_price_per_sqft": percentile(_RATE_COLUMN, percent)
            for percent in (10, 25, 75, 90)
        },
        by=summarize_many_groups,
    )
    city_keys = ["snapshot_date", *CITY_KEYS, *HOME_TYPE_KEYS]
    city_rate_col = "city_median_ppsf_for_same_segment"
    city_medians = summarize(
        master.filter("property_type IS NOT NULL"),
        city_keys,
        {city_rate_col: median(_RATE_COLUMN)},
    )
    local_rate = col("median_price_per_sqft")
    iqr_cents = cents(col("p75_price_per_sqft")) - cents(col("p25_price_per_sqft"))
    benchmarks = join_on_keys(segments, city_medians, city_keys, "left").withColumns(
        {
            "locality_ppsf_premium_vs_city_pct": percent_above(
                local_rate, col(city_rate_col)
            ),
            "price_dispersion_index": ratio(iqr_cents, cents(local_rate), 4),
        }
    )
    return _with_confidence(benchmarks)


def project_summary(master: DataFrame) -> DataFrame:
    """Aggregate inventory, prices and seller mix by housing project and developer."""
    return _build_mart(
        master.filter("project_name <> ''"),
        (*LOCALITY_KEYS, "project_name", "dev_id", "dev_name"),
        _SELLERS,
        {
            "property_type_count": distinct_count("property_type"),
            "bedroom_config_count": distinct_count("bedrooms"),
        },
        _TYPICAL_PRICE | _PRICE_RANGE | _TYPICAL_RATE | _TYPICAL_AREA,
        _POSSESSION_MIX | _SELLER_MIX,
        _coverage_measures("pct_with_coordinates"),
        by=summarize_many_groups,
    )


def freshness_summary(master: DataFrame) -> DataFrame:
    """Count new, recently modified and stale listings by locality. A null posting date is neither new nor stale."""
    is_new = {days: f"listing_age_days <= {days}" for days in RECENT_DAYS}
    return _build_mart(
        master,
        LOCALITY_KEYS,
        {f"new_last_{days}d_count": count_where(is_new[days]) for days in RECENT_DAYS},
        {
            f"modified_last_{days}d_count": count_where(
                f"days_since_modified <= {days}"
            )
            for days in RECENT_DAYS
        },
        {
            f"stale_{days}d_count": count_where(f"is_stale_{days}d")
            for days in STALE_AFTER_DAYS
        },
        {"avg_listing_age_days": mean("listing_age_days")},
        {
            f"median_{column}": median(column)
            for column in ("listing_age_days", "days_since_modified")
        },
        {"new_30d_share": share_where(is_new[30])},
        {f"stale_{days}d_share": share_where(f"is_stale_{days}d") for days in (60, 90)},
    )


def quality_coverage(master: DataFrame) -> DataFrame:
    """Compute listing completeness percentages by locality and average them into a quality score."""
    score = expr(
        f"round(({' + '.join(COVERAGE_CONDITIONS)}) / {len(COVERAGE_CONDITIONS)}, 2)"
    )
    scored = _build_mart(
        master, LOCALITY_KEYS, _coverage_measures(*COVERAGE_CONDITIONS)
    ).withColumn("quality_score", score)
    return scored.withColumn(
        "quality_band", band(col("quality_score"), "Low", QUALITY_BANDS)
    )
