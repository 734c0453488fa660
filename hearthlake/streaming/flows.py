"""Helpers for running streaming queries with the `availableNow` trigger."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthlake.storage import files

# Per-listing state outgrows the heap, so use RocksDB, with changelog checkpointing to upload only the changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_OWNER_MARKER_PREFIX = "_written_by_"


def read_checkpoint_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    """Return the query ID that uniquely identifies a checkpoint, or None if the query has never started."""
    metadata_path = f"{checkpoint_path}/metadata"
    return (
        json.loads(files.read_text(spark, metadata_path))["id"]
        if files.exists(spark, metadata_path)
        else None
    )


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    output_path: str | None,
) -> None:
    """Process all data that has arrived since the checkpoint, then stop.

    `output_path` is bound to its checkpoint, and a mismatch raises RuntimeError. A new checkpoint restarts
    batch IDs at zero, so its batches would be skipped as already written and their rows lost.
    Likewise, reusing a checkpoint with a new output path would omit the rows it has already processed.
    """
    if output_path is not None:
        owner_ids = {
            path.rsplit(_OWNER_MARKER_PREFIX, 1)[1]
            for path in files.glob(spark, output_path, f"{_OWNER_MARKER_PREFIX}*")
        }
        has_started = owner_ids or files.glob(spark, checkpoint_path, "commits/[0-9]*")
        if has_started and owner_ids != {read_checkpoint_id(spark, checkpoint_path)}:
            raise RuntimeError(
                f"{output_path} was written under another checkpoint than {checkpoint_path}. "
                "Restore that checkpoint, or rebuild the output."
            )
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        if output_path is not None:
            files.make_folder(spark, f"{output_path}/{_OWNER_MARKER_PREFIX}{query.id}")
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    output_path: str | None,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch(batch_df, batch_label)` for each new micro-batch, then stop.

    Labels sort in batch order. After a crash, the last batch is replayed with the same rows and label,
    which lets batch folders and keyed tables skip committed writes. See `run_available_now` for `output_path`.
    """
    writer = stream_df.writeStream.outputMode(output_mode)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{batch_id:010d}")
    )
    run_available_now(stream_df.sparkSession, writer, checkpoint_path, output_path)
