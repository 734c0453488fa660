"""Track rejected listings that later pass validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, timestamp_micros, unix_micros

from hearthlake.functions.dates import MICROS_PER_DAY
from hearthlake.history.current_table import LISTING_BUCKETS
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.rules import Rule, passes_all
from hearthlake.operators.timelines import with_later_min
from hearthlake.plans.quality import LISTING_RULES
from hearthlake.schema import SEEN_AT
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.keyed import KeyedTable
from hearthlake.storage.scratch import checkpoint_dataframe
from hearthlake.streaming.flows import for_each_batch

_OUTCOMES_SCHEMA = "listing_id bigint, rejected_at timestamp, recovered_at timestamp"


def track_recoveries(
    cleaned: DataFrame,
    validated: DataFrame,
    folder: str,
    within_days: int = 14,
    rules: Sequence[Rule] = LISTING_RULES,
) -> DataFrame:
    """Match each rejection in the cleaned stream to the listing's next valid sighting within `within_days`, if any.

    Either stream may run ahead of the other. Both append to one event log, and each batch recomputes only the
    rejections close in time to its events. A forward lookup over a listing's events finds the first match
    directly, whereas a stream-stream join would pair every rejection with every sighting.

    The log is partitioned by event type and `within_days` period. A batch reads only its own and adjacent periods.
    """
    spark = cleaned.sparkSession
    rejected_df = cleaned.filter((col("listing_id") > 0) & ~passes_all(rules))
    events_df = _events(rejected_df, rejected=True).union(
        _events(validated, rejected=False)
    )
    event_log = BatchFolder(
        spark, f"{folder}/events", partition_by=["rejected", "period"]
    )
    rejection_keys = ["listing_id", "rejected_at"]
    outcomes_table = KeyedTable(
        spark,
        f"{folder}/recoveries",
        _OUTCOMES_SCHEMA,
        rejection_keys,
        buckets=LISTING_BUCKETS,
    )
    window_micros = within_days * MICROS_PER_DAY

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        entries_df = batch_df.distinct().withColumn(
            "period", floor(col("seen_at") / window_micros)
        )
        event_log.write(entries_df, batch_label)
        incoming_df = event_log.read_label(batch_label, entries_df.schema)
        time_ranges_df = incoming_df.groupBy("listing_id").agg(
            F.min("seen_at").alias("first_news"), F.max("seen_at").alias("last_news")
        )
        # New events can affect rejections in the same or previous period, and those need one period of lookahead.
        affected_periods = {
            period - offset
            for (period,) in incoming_df.select("period").distinct().collect()
            for offset in (0, 1)
        }
        periods_to_read = affected_periods | {period + 1 for period in affected_periods}
        log_df = event_log.read(entries_df.schema).filter(
            col("period").isin(periods_to_read)
        )
        affected_ranges_df = time_ranges_df.join(
            log_df.filter("rejected").select("listing_id").distinct(),
            "listing_id",
            "left_semi",
        )
        in_range_df = join_on_keys(log_df, affected_ranges_df, ["listing_id"]).filter(
            f"seen_at BETWEEN first_news - {window_micros} AND last_news + {window_micros}"
        )
        timeline_df = checkpoint_dataframe(
            in_range_df.distinct().withColumn("instant", timestamp_micros("seen_at"))
        )
        matched_df = with_later_min(
            timeline_df,
            ["listing_id"],
            "instant",
            expr("if(rejected, NULL, seen_at)"),
            "valid_at",
        )
        updates_df = matched_df.filter("rejected AND seen_at <= last_news").filter(
            col("period").isin(affected_periods)
        )
        updates_df = updates_df.selectExpr(
            "listing_id",
            "instant AS rejected_at",
            f"timestamp_micros(if(valid_at - seen_at <= {window_micros}, valid_at, NULL)) AS recovered_at",
        )
        outcomes_table.upsert(updates_df, batch_label)

    for_each_batch(events_df, f"{folder}/checkpoint", folder, process_batch)
    return outcomes_table.read()


def _events(sightings_df: DataFrame, rejected: bool) -> DataFrame:
    """Convert sightings to events, using epoch microseconds so a day is 24 hours in any session time zone."""
    return sightings_df.select(
        "listing_id",
        unix_micros(SEEN_AT).alias("seen_at"),
        lit(rejected).alias("rejected"),
    )
