"""Roll back bad loads from the validated and current listings tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    struct,
    when,
)

from hearthlake.jobs.silver import current_table
from hearthlake.jobs.tables import VALIDATED, WITHDRAWN
from hearthlake.plans.current import recency
from hearthlake.session import WIDE_SCHEMA_SETTINGS, run_concurrently, session_settings
from hearthlake.storage.batches import BATCH_LABEL
from hearthlake.storage.lakehouse import Lakehouse


@dataclass(frozen=True)
class BadLoads:
    """Loads of one source type ingested between `start` (inclusive) and `end` (exclusive)."""

    source_type: str
    start: datetime
    end: datetime

    @property
    def name(self) -> str:
        """A short, deterministic identifier for these loads, stable across reruns."""
        return sha256(
            repr(
                (self.source_type, self.start.timestamp(), self.end.timestamp())
            ).encode()
        ).hexdigest()[:10]

    def include_row(self) -> Column:
        """Return a predicate that matches rows from these loads. It never evaluates to null."""
        ingestion_time = col("ingestion_time")
        in_period = (ingestion_time >= self.start) & (ingestion_time < self.end)
        return (
            col("source_type").eqNullSafe(self.source_type)
            & ingestion_time.isNotNull()
            & in_period
        )


def withdraw_loads(lake: Lakehouse, loads: BadLoads) -> None:
    """Move the loads' rows to the withdrawn table and revert current listings to their latest remaining observation.

    Only affected batches are rewritten. The job is idempotent, and a rerun completes a failed withdrawal.
    Gold is updated on the next refresh. Raw pages are retained, so rebuilding from them restores the loads,
    which must then be withdrawn again.
    """
    schema = lake.read(VALIDATED).schema
    is_bad = loads.include_row()
    validated_folder = lake.declare_batched(VALIDATED, schema)
    lake.declare_batched(WITHDRAWN, schema)

    def withdraw_from_batch(label: str) -> None:
        batch_df = validated_folder.read_label(label, schema)
        lake.append_batch(WITHDRAWN, batch_df.filter(is_bad), f"{loads.name}.{label}")
        validated_folder.revise(batch_df.filter(~is_bad), label)

    affected_labels_df = (
        validated_folder.read_batches(schema, validated_folder.live())
        .filter(is_bad)
        .select(BATCH_LABEL)
        .distinct()
    )
    with session_settings(lake.spark, WIDE_SCHEMA_SETTINGS):
        run_concurrently(
            lake.spark,
            [
                partial(withdraw_from_batch, label)
                for (label,) in affected_labels_df.collect()
            ],
        )
    lake.publish(VALIDATED)
    current_table(lake).roll_back(is_bad, lake.read(VALIDATED))


def withdrawal_report(lake: Lakehouse) -> DataFrame:
    """Return each listing's withdrawn and remaining row counts, current-row `action`, and old and new price."""
    observation = struct(recency().alias("recency"), "price")
    withdrawn_df = lake.read(WITHDRAWN).select(
        "listing_id", observation.alias("withdrawn")
    )
    combined_df = withdrawn_df.unionByName(
        lake.read(VALIDATED).select("listing_id"), allowMissingColumns=True
    )
    listing_stats_df = combined_df.groupBy("listing_id").agg(
        count("withdrawn").alias("withdrawn_rows"),
        count_if(isnull("withdrawn")).alias("remaining_rows"),
        F.max("withdrawn").alias("best_withdrawn"),
    )
    current_df = (
        current_table(lake).read().select("listing_id", observation.alias("now"))
    )
    action = (
        when(col("withdrawn_rows") == 0, "untouched")
        .when(col("remaining_rows") == 0, "deleted")
        .when(expr("best_withdrawn > now"), "restored")
        .otherwise("kept")
    )
    return listing_stats_df.join(current_df, "listing_id", "left").select(
        "listing_id",
        action.alias("action"),
        "withdrawn_rows",
        "remaining_rows",
        greatest("best_withdrawn", "now").price.alias("previous_price"),
        "now.recency.source_file_path",
        "now.recency.modified_ts",
        "now.price",
    )
