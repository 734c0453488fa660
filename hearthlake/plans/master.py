"""The listing master: one enriched row per listing, used as the source for all marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthlake.functions.numbers import percent_above
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.measures import median, summarize
from hearthlake.operators.packing import select_rows_with_packing
from hearthlake.operators.prefilter import prefilter_by_keys
from hearthlake.plans import derive
from hearthlake.plans.current import (
    LOCALITY_KEYS,
    RECENCY_COLUMNS,
    SEGMENT_KEYS,
    current_listings,
)

# Dashboard aliases for the three timestamps that order a listing's sightings.
_TIME_ALIASES = {
    "ingestion_ts": "ingestion_time",
    "validated_ts": "validated_timestamp",
    "modified_ts_clean": "modified_ts",
}

_MEDIAN_INPUTS = ("price", "covered_area_sqft", "sqft_price", *SEGMENT_KEYS)

# The columns needed for deduplication, plus the one long text column, which does not benefit from packing.
_UNPACKED_COLUMNS = (*RECENCY_COLUMNS, *_MEDIAN_INPUTS, "listing_id", "detail_desc")


def priced_listings(sightings: DataFrame) -> DataFrame:
    """Return current listings with normalised names and prices per square foot, as input for `with_local_medians`.

    That function reads them in several plan branches. Using its input columns as tie-breakers gives every branch
    the same values, even if a page has two versions of a listing, and lets the branches reuse one scan and shuffle.
    """
    return _with_names_and_rates(_current(sightings))


def local_medians(listings: DataFrame) -> DataFrame:
    """Return one row per segment with the median price and benchmark rate at locality and segment level."""

    def compute_medians(level: str, keys: tuple[str, ...]) -> DataFrame:
        measures = {
            f"{level}_median_price": median("price"),
            f"{level}_median_price_per_sqft": median("benchmark_price_per_sqft"),
        }
        return summarize(listings, keys, measures)

    return join_on_keys(
        compute_medians("locality", LOCALITY_KEYS),
        compute_medians("segment", SEGMENT_KEYS),
        LOCALITY_KEYS,
    )


def with_local_medians(listings: DataFrame) -> DataFrame:
    """Add locality and segment medians, and each listing's percentage difference from the locality medians.

    The medians are aggregated from a few columns and joined back, so a large locality is not processed in one task.
    """
    return join_on_keys(
        listings, local_medians(listings), SEGMENT_KEYS, "left"
    ).withColumns(
        {
            "price_vs_locality_median_pct": percent_above(
                col("price"), col("locality_median_price")
            ),
            "ppsf_vs_locality_median_pct": percent_above(
                col("price_per_sqft"), col("locality_median_price_per_sqft")
            ),
        }
    )


def listing_master(
    sightings: DataFrame, snapshot_date: date, mostly_current: bool = False
) -> DataFrame:
    """Return each listing's latest row with all input columns and 38 derived columns, as of the snapshot date.

    Full rows are shuffled once, by `listing_id`. Median comparisons use a narrow projection and join on that key.
    Set `mostly_current` when few rows are superseded: skipping prefiltering and packing is faster, with the same result.
    """
    # The join would otherwise infer this filter on only one plan branch, preventing shuffle reuse.
    sightings = sightings.filter("listing_id IS NOT NULL")
    listings = priced_listings(sightings)
    comparisons = with_local_medians(listings).drop(
        *(name for name in listings.columns if name != "listing_id")
    )
    enriched = (
        listings
        if mostly_current
        else _with_names_and_rates(_current_full_rows(sightings))
    ).withColumns(
        {
            **{alias: col(name) for alias, name in _TIME_ALIASES.items()},
            **derive.presence_flags(),
            **derive.seller_flags(),
            **derive.dates_and_age(snapshot_date),
            **derive.buckets(),
        }
    )
    output_columns = dict.fromkeys(
        [*sightings.columns, *_TIME_ALIASES, *enriched.columns, *comparisons.columns]
    )
    # Use a sort-merge join, since a broadcast would collect one row per listing on the driver.
    joined = enriched.join(comparisons.hint("merge"), "listing_id", "left")
    return joined.selectExpr(*(f"`{name}`" for name in output_columns))


def _current(sightings: DataFrame) -> DataFrame:
    return current_listings(sightings, _MEDIAN_INPUTS)


def _current_full_rows(sightings: DataFrame) -> DataFrame:
    """Apply `_current` to full rows, prefiltering most superseded rows and packing columns to reduce shuffle size."""
    candidates = prefilter_by_keys(
        sightings, _current(sightings), ["listing_id", *RECENCY_COLUMNS]
    )
    return select_rows_with_packing(candidates, _current, _UNPACKED_COLUMNS)


def _with_names_and_rates(listings: DataFrame) -> DataFrame:
    return listings.withColumns(derive.normalized_names() | derive.price_rates())
