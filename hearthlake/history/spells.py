"""Sessionization of listing observations into market spells: active periods separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, unix_micros

from hearthlake.functions.dates import MICROS_PER_DAY
from hearthlake.schema import SEEN_AT

MAX_GAP_DAYS = 14

SPELL_COLUMNS = "first_seen timestamp, last_seen timestamp, sighting_count bigint, min_price bigint, max_price bigint"


def market_spells(
    observations: DataFrame,
    keys: Sequence[str],
    max_gap_days: int = MAX_GAP_DAYS,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return one row per spell with `keys` and `SPELL_COLUMNS`. Observations may extend or merge `existing` spells."""
    gap_micros = max_gap_days * MICROS_PER_DAY
    point_intervals = observations.selectExpr(
        *keys,
        f"{SEEN_AT} AS first_seen",
        f"{SEEN_AT} AS last_seen",
        "1L AS sighting_count",
        "price AS min_price",
        "price AS max_price",
    )
    # Observations in the same gap-sized time bucket share a spell, so pre-aggregate to a few intervals per listing.
    intervals = _merge_spells(
        point_intervals.withColumn(
            "part", floor(unix_micros("first_seen") / gap_micros)
        ),
        keys,
    )
    if existing is not None:
        intervals = intervals.unionByName(existing)
    window = Window.partitionBy(*keys).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap", unix_micros("first_seen") - unix_micros(previous_end) > gap_micros
    )
    return _merge_spells(
        flagged.withColumn("part", count_if("after_gap").over(window)), keys
    )


def _merge_spells(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = intervals.groupBy(*keys, "part").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sighting_count").alias("sighting_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return merged.drop("part")
