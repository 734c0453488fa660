"""Smoothed benchmark rates for segments with few listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, log

from hearthlake.operators.effects import with_additive_fit
from hearthlake.plans.current import CITY_KEYS, HOME_TYPE_KEYS, SEGMENT_KEYS


def smoothed_rates(listings: DataFrame) -> DataFrame:
    """Return each segment's geometric mean rate and the rate predicted from its locality and home type.

    Within each city, the log rate is fitted as a locality effect plus a home-type effect, so a sparse
    segment borrows strength from other homes in its locality and from the same home type elsewhere.
    """
    segments = (
        listings.filter("rate IS NOT NULL")
        .groupBy(*SEGMENT_KEYS)
        .agg(count("*").alias("rate_count"), avg(log("rate")).alias("observed"))
    )
    fitted = with_additive_fit(
        segments,
        CITY_KEYS,
        ["locality_name"],
        HOME_TYPE_KEYS,
        "observed",
        "rate_count",
        "fitted",
    )
    return fitted.selectExpr(
        *SEGMENT_KEYS,
        "rate_count",
        "exp(observed) AS observed_rate",
        "exp(fitted) AS fitted_rate"
    )
