"""Bronze layer: ingest landing files into the raw table and flatten raw rows into listings."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hearthlake.jobs.tables import EXPECTATION_COUNTS, FLATTENED, RAW
from hearthlake.operators.rules import Rule, failure_counts
from hearthlake.plans.flatten import flatten_pages
from hearthlake.plans.quality import RAW_EXPECTATIONS
from hearthlake.schema import PAYLOAD_FIELDS, PayloadField
from hearthlake.session import run_concurrently, session_settings
from hearthlake.sources import arrivals, landing
from hearthlake.sources.registry import Source
from hearthlake.storage import files
from hearthlake.storage.batches import Batch, BatchFolder
from hearthlake.storage.lakehouse import Lakehouse
from hearthlake.streaming.flows import read_checkpoint_id, for_each_batch

# Micro-batch labels have the format `<source>.<checkpoint ID>.<batch ID>`.
_STREAMED_LABEL = re.compile(r"(?P<source>.+)\.(?P<checkpoint>[0-9a-f-]{36})\.\d+")

# Subdirectory of a source's checkpoint where tasks write file manifests.
_MANIFESTS_DIR = "arrivals"

_COUNT_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "expectation": pa.string(),
        "passed_rows": pa.int64(),
        "failed_rows": pa.int64(),
    }
)


def ingest_pages(
    lake: Lakehouse,
    sources: Sequence[Source],
    run_time: datetime | None = None,
    expectations: Sequence[Rule] = RAW_EXPECTATIONS,
) -> None:
    """Append new files to the raw table and record each batch's pass and fail counts per expectation.

    Each source has its own stream and checkpoint, so sources can be added or removed independently.
    Losing or replacing a checkpoint is safe: paths already imported or ingested under another checkpoint are skipped.

    Executor tasks discover and read the files, falling back to Spark's file source for storage they cannot access.
    """
    spark = lake.spark
    schema = StructType.fromDDL(landing.RAW_SCHEMA)
    landing.create_landing_folders(spark, lake.landing_root, sources)
    raw_table = ensure_raw_table(lake)
    lake.declare_batched(EXPECTATION_COUNTS, from_arrow_schema(_COUNT_SCHEMA))
    prior_batches = raw_table.finished()

    def write_batch(
        source: Source, checkpoint: str, pages: DataFrame, batch_id: str
    ) -> None:
        checkpoint_id = read_checkpoint_id(spark, checkpoint)
        if untracked := [
            batch
            for batch in prior_batches
            if _may_have_untracked_files(batch, source, checkpoint_id)
        ]:
            loaded_paths = raw_table.read_batches(schema, untracked).select(
                "source_file_path"
            )
            pages = pages.join(
                landing.filter_to_batch_files(loaded_paths, pages),
                "source_file_path",
                "left_anti",
            ).select(schema.names)
        pages = landing.with_restored_mtimes(
            pages, landing.get_source_root(spark, lake.landing_root, source)
        )

        label = f"{source.name}.{checkpoint_id}.{batch_id}"
        observation = Observation()
        metrics = failure_counts(expectations)
        # Collect metrics during the write. Only a batch replayed after a crash needs a separate scan.
        written = lake.append_batch(RAW, pages.observe(observation, *metrics), label)
        failures = (
            observation.get
            if written
            else raw_table.read_label(label, schema).agg(*metrics).first().asDict()
        )
        lake.append_batch(
            EXPECTATION_COUNTS,
            _build_expectation_counts(spark, source, failures),
            label,
        )

    def ingest_source(source: Source, use_manifests: bool) -> None:
        checkpoint = _resolve_checkpoint(lake, source, use_manifests)
        manifest_dir = f"{checkpoint}/{_MANIFESTS_DIR}" if use_manifests else None
        if manifest_dir is not None:
            files.make_folder(spark, manifest_dir)
            landing.register_new_pages(spark, lake.landing_root, source, manifest_dir)
        pages = landing.stream_pages(
            spark, lake.landing_root, source, run_time, manifest_dir
        )
        for_each_batch(
            pages, checkpoint, None, partial(write_batch, source, checkpoint)
        )

    reachable = [
        arrivals.is_reachable(
            landing.get_source_root(spark, lake.landing_root, s), s.name
        )
        for s in sources
    ]
    with session_settings(
        spark, _small_file_settings(spark, len(sources), all(reachable))
    ):
        run_concurrently(
            spark, [partial(ingest_source, *args) for args in zip(sources, reachable)]
        )


def reset_source(lake: Lakehouse, source: Source) -> None:
    """Rotate a source's streaming checkpoint. Previously ingested rows and other sources are unaffected."""
    files.make_folder(
        lake.spark, _checkpoint_path(lake, source, _rotation_count(lake, source) + 1)
    )


def put_away_loaded_files(
    lake: Lakehouse, source: Source, modified_before: datetime | None = None
) -> None:
    """Rotate a source's checkpoint and archive its ingested files, optionally only those older than `modified_before`.

    Every run lists the landing directory, and a checkpoint tracks each file for the checkpoint's lifetime.
    Calling this periodically limits both costs to the files that arrive between calls. Files not yet ingested stay
    in place regardless of age. Nothing is deleted, and the operation is safe to retry after a failure.
    """
    reset_source(lake, source)
    loaded = lake.read(RAW).where(col("source_name") == source.name)
    if modified_before is not None:
        loaded = loaded.where(col("source_mod_time") < modified_before)
    landing.put_away(
        loaded, landing.get_source_root(lake.spark, lake.landing_root, source), source
    )


def ensure_raw_table(lake: Lakehouse) -> BatchFolder:
    """Register the raw table in the catalog if it does not exist."""
    return lake.declare_batched(RAW, StructType.fromDDL(landing.RAW_SCHEMA))


def import_archive(
    lake: Lakehouse, archive: DataFrame, registry: DataFrame, label: str = "archive"
) -> None:
    """Backfill the raw table from registered sources' archived files, timestamped by arrival. Idempotent per label."""
    ensure_raw_table(lake)
    lake.append_batch(RAW, landing.build_raw_from_archive(archive, registry), label)


def flatten_raw(
    lake: Lakehouse, fields: Sequence[PayloadField] = PAYLOAD_FIELDS
) -> None:
    """Flatten unprocessed raw rows into listings and append them to the flattened table."""
    lake.append_stream(FLATTENED, flatten_pages(lake.read_stream(RAW), fields))


def expectation_report(
    lake: Lakehouse,
    registry: DataFrame,
    expectations: Sequence[Rule] = RAW_EXPECTATIONS,
) -> DataFrame:
    """Sum pass and fail counts across batches per source and expectation. Sources without files report zeros."""
    expectation_names = explode(
        lit([rule.name for rule in expectations]).cast("array<string>")
    )
    zero_counts = registry.select(
        "source_name", expectation_names.alias("expectation"), lit(0), lit(0)
    )
    return (
        lake.read(EXPECTATION_COUNTS)
        .union(zero_counts)
        .groupBy("source_name", "expectation")
        .agg(
            F.sum("passed_rows").alias("passed_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
    )


def _checkpoint_path(lake: Lakehouse, source: Source, rotations: int) -> str:
    return lake.checkpoint(
        f"{RAW.name}/{source.name}" + (f"+{rotations}" if rotations else "")
    )


def _resolve_checkpoint(lake: Lakehouse, source: Source, use_manifests: bool) -> str:
    """Return the source's checkpoint path, rotating it if a change of file discovery mode invalidated its progress."""
    checkpoint = _checkpoint_path(lake, source, _rotation_count(lake, source))
    if (
        files.glob(lake.spark, checkpoint, "*")
        and files.exists(lake.spark, f"{checkpoint}/{_MANIFESTS_DIR}") != use_manifests
    ):
        reset_source(lake, source)
        return _checkpoint_path(lake, source, _rotation_count(lake, source))
    return checkpoint


def _rotation_count(lake: Lakehouse, source: Source) -> int:
    rotated_paths = files.glob(
        lake.spark, lake.checkpoint(RAW.name), f"{source.name}+*"
    )
    return max((int(path.rsplit("+", 1)[1]) for path in rotated_paths), default=0)


def _may_have_untracked_files(batch: Batch, source: Source, checkpoint_id: str) -> bool:
    """Return whether a raw batch may contain files from this source that the given checkpoint does not track."""
    label_match = _STREAMED_LABEL.fullmatch(batch.label)
    return not label_match or (
        label_match["source"] == source.name
        and label_match["checkpoint"] != checkpoint_id
    )


def _build_expectation_counts(
    spark: SparkSession, source: Source, metrics: Mapping[str, int]
) -> DataFrame:
    failures = dict(metrics)
    total_rows = failures.pop("checked_rows")
    rows = [
        {
            "source_name": source.name,
            "expectation": name,
            "passed_rows": total_rows - failed,
            "failed_rows": failed,
        }
        for name, failed in failures.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _COUNT_SCHEMA)).coalesce(1)


def _small_file_settings(
    spark: SparkSession, num_streams: int, manifests_only: bool
) -> dict[str, str]:
    """Return Spark settings tuned for small files.

    By default Spark lists each file in its own task and reads 32 per task: too few for pages, too many for manifests.
    """
    stream_parallelism = str(
        max(2, spark.sparkContext.defaultParallelism * 4 // max(num_streams, 1))
    )
    return {
        "spark.sql.files.openCostInBytes": str(
            arrivals.MANIFEST_TARGET_BYTES if manifests_only else 64 << 10
        ),
        "spark.sql.files.minPartitionNum": stream_parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": stream_parallelism,
    }
