"""Silver layer: clean listings, then route them to the validated or quarantine table."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthlake.functions.dates import processing_time
from hearthlake.history.current_table import CurrentTable
from hearthlake.jobs.tables import CLEANED, QUARANTINE, RECHECKS, VALIDATED
from hearthlake.operators.rules import Rule
from hearthlake.plans.cleaning import clean_listings
from hearthlake.plans.quality import (
    LISTING_RULES,
    evaluate_rules,
    quarantined_rows,
    validated_rows,
)
from hearthlake.session import (
    WIDE_SCHEMA_SETTINGS,
    run_concurrently,
    session_settings,
    get_small_partition_settings,
)
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.lakehouse import Lakehouse
from hearthlake.streaming.flows import for_each_batch


def clean_stream(lake: Lakehouse, flattened_df: DataFrame) -> None:
    """Clean a stream of flattened listings and append the new rows to the cleaned table."""
    lake.append_stream(CLEANED, clean_listings(flattened_df))


def route_stream(
    lake: Lakehouse,
    cleaned_df: DataFrame,
    run_time: datetime | None = None,
    rules: Sequence[Rule] = LISTING_RULES,
) -> None:
    """Validate a stream of cleaned listings and append each new row to either the validated or quarantine table.

    A single streaming query writes both tables, which keeps them in sync.
    """
    evaluated_df = evaluate_rules(cleaned_df, rules)
    routes = {VALIDATED: validated_rows, QUARANTINE: quarantined_rows}
    for table, select_rows in routes.items():
        lake.declare_batched(table, select_rows(evaluated_df).schema)
    _apply_last_recheck(lake)

    def write_batch(df: DataFrame, label: str) -> None:
        writes = [
            partial(lake.append_batch, table, select_rows(df, run_time), label)
            for table, select_rows in routes.items()
        ]
        run_concurrently(lake.spark, writes)

    with session_settings(lake.spark, WIDE_SCHEMA_SETTINGS):
        for_each_batch(
            evaluated_df,
            lake.checkpoint(lake.in_build("silver_routing")),
            lake.location(VALIDATED),
            write_batch,
        )


def current_table(lake: Lakehouse) -> CurrentTable:
    """Return the current listings table, which is empty until `update_current_listings` has run."""
    path = f"{lake.root}/silver/{lake.in_build('current_listings')}"
    return CurrentTable(lake.spark, path, lake.read(VALIDATED).schema)


def update_current_listings(lake: Lakehouse) -> DataFrame:
    """Upsert the rows validated since the last call into the current listings table, and return its contents.

    It yields the same gold tables as the full validated table, without rescanning superseded observations.
    """
    validated_df = lake.read_stream(VALIDATED)
    target = current_table(lake)
    with session_settings(lake.spark, get_small_partition_settings(lake.spark)):
        for_each_batch(
            validated_df,
            lake.checkpoint(lake.in_build("current_listings")),
            target.path,
            target.merge,
        )
    return target.read().selectExpr(*validated_df.columns)


def replay_quarantine(
    lake: Lakehouse, rules: Sequence[Rule], run_time: datetime | None = None
) -> DataFrame:
    """Revalidate quarantined rows against updated rules, and move those that now pass to the validated table.

    Returns every rechecked row with `old_failures` and its new validation result. Results are persisted
    before either table is modified, so the next replay or routing run completes an interrupted replay.
    """
    _apply_last_recheck(lake)
    quarantined_df = lake.read(QUARANTINE).withColumns(
        {
            "old_failures": col("failed_expectations"),
            "recheck_timestamp": processing_time(run_time),
        }
    )
    results_df = evaluate_rules(quarantined_df, rules)
    recheck_folder = lake.declare_batched(RECHECKS, results_df.schema)
    label = f"replay-{len(recheck_folder.finished()):06d}"
    with session_settings(lake.spark, WIDE_SCHEMA_SETTINGS):
        recheck_folder.write(results_df, label)
        lake.publish(RECHECKS)
        _apply_last_recheck(lake)
    return recheck_folder.read_label(label, results_df.schema)


def _apply_last_recheck(lake: Lakehouse) -> None:
    recheck_folder, validated_folder, quarantine_folder = (
        BatchFolder(lake.spark, lake.location(table))
        for table in (RECHECKS, VALIDATED, QUARANTINE)
    )
    committed_batches = recheck_folder.finished()
    if not committed_batches:
        return
    label = committed_batches[-1].label
    if not quarantine_folder.has(label):
        results_df = recheck_folder.read_label(label).drop("old_failures")
        released_df = results_df.filter("is_valid").drop(
            "is_valid", "quarantine_timestamp"
        )
        validated_folder.write(
            released_df.withColumnRenamed("recheck_timestamp", "validated_timestamp"),
            label,
        )
        quarantine_folder.write(
            results_df.filter("NOT is_valid").drop("recheck_timestamp"),
            label,
            replace=True,
        )
    lake.publish(VALIDATED)
    lake.publish(QUARANTINE)
