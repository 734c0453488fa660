"""Survival analysis of listings' time on the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, desc, expr, product, unix_micros

from hearthlake.functions.dates import MICROS_PER_DAY, utc_date
from hearthlake.history.spells import MAX_GAP_DAYS, market_spells
from hearthlake.operators.joins import join_on_keys
from hearthlake.schema import SEEN_AT


def survival_curves(
    observations: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Estimate the share of market spells that exceed each duration in days, per source city.

    A listing is considered delisted once it is unobserved for more than `max_gap_days` while its city is still crawled.
    If it reappears, a new spell begins. Ongoing spells are right-censored, so a simple mean would underestimate their
    duration. The Kaplan-Meier estimator counts them as at risk for their observed duration, but never as delisted.
    """
    last_crawls = observations.groupBy("source_city").agg(
        F.max(SEEN_AT).alias("last_crawled")
    )
    spells = market_spells(observations, ["source_city", "listing_id"], max_gap_days)
    spells = join_on_keys(spells, last_crawls, ["source_city"])
    is_delisted = (
        unix_micros("last_crawled") - unix_micros("last_seen")
        > max_gap_days * MICROS_PER_DAY
    )
    duration_days = datediff(utc_date("last_seen"), utc_date("first_seen"))
    event_counts = spells.groupBy(
        "source_city", duration_days.alias("days_on_market")
    ).agg(
        count_if(is_delisted).alias("left_count"),
        count_if(~is_delisted).alias("still_listed_count"),
    )
    # Window partition size is bounded by the number of days, regardless of how many listings a city has.
    city_window = Window.partitionBy("source_city")
    at_risk = F.sum(expr("left_count + still_listed_count")).over(
        city_window.orderBy(desc("days_on_market"))
    )
    survival_prob = product(expr("1 - left_count / at_risk_count")).over(
        city_window.orderBy("days_on_market")
    )
    return event_counts.withColumn("at_risk_count", at_risk).withColumn(
        "surviving_share", survival_prob
    )
