"""Distributed discovery and reading of many small files, so that no single process holds the full file listing.

Spark's file source collects the status of every file in a folder on the driver, several times per run. Here,
tasks list the folder and record new files in Parquet *manifests*, roughly one per thousand pages. A streaming
query consumes the manifests, and its tasks read the files that they reference.
"""

import math
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hearthlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from hearthlake.storage import files
from hearthlake.storage.scratch import materialize_to_parquet

# Target read cost per manifest. Each file costs its size plus `_FILE_OPEN_COST_BYTES`.
MANIFEST_TARGET_BYTES = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10
_FILES_PER_MANIFEST = 2_500

# Maximum folders a task lists beyond those assigned to it. Any others it finds are redistributed in the next pass.
FOLDERS_PER_TASK = 1_000

_ARROW_BATCH_ROWS = 10_000
_ARROW_BATCH_BYTES = 4 << 20

_FILE_METADATA_SCHEMA = "path string, length bigint, millis bigint"
_FILE_METADATA_ARROW_TYPE = pa.struct(
    {"path": pa.string(), "length": pa.int64(), "millis": pa.int64()}
)


def resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to the PyArrow filesystem that tasks use and the path within it."""
    return (
        (LocalFileSystem(), root.removeprefix("file:"))
        if root.startswith("file:")
        else FileSystem.from_uri(root)
    )


def is_reachable(root: str, folder: str) -> bool:
    """Check whether PyArrow can access the folder. Some schemes and credentials are available only to Spark's readers."""
    try:
        fs, base_path = resolve_filesystem(root)
        return fs.get_file_info(f"{base_path}/{folder}").type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, root: str, folder: str, suffix: str) -> DataFrame:
    """Recursively list a folder's files with their root-relative `path`, `length` and modification time in `millis`.

    Only names ending in `suffix` are included. Hidden files and folders are skipped, as in Spark's readers.
    """
    pending_df = spark.range(1, numPartitions=1).select(lit(folder).alias("path"))
    pass_dfs = []
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(
            partial(_list_file_batches, root, suffix, FOLDERS_PER_TASK),
            _FILE_METADATA_SCHEMA,
        )
        pass_dfs.append(
            materialize_to_parquet(
                entries_df.observe(
                    observation, expr("count_if(length IS NULL) AS folders")
                ),
                "listing",
            )
        )
        if not (pending_count := observation.get["folders"]):
            return reduce(DataFrame.union, pass_dfs).filter("length IS NOT NULL")
        num_partitions = max(
            math.ceil(pending_count / FOLDERS_PER_TASK),
            min(pending_count, spark.sparkContext.defaultParallelism),
        )
        pending_df = (
            pass_dfs[-1]
            .filter("length IS NULL")
            .select("path")
            .repartition(num_partitions, "path")
        )


def register_new_files(files_df: DataFrame, lists: str, files_per_batch: int) -> None:
    """Write manifests to the `lists` folder for the files in `files_df` that are not yet registered.

    Each manifest is valid on its own, so files missed by an interrupted call are registered by the next call.
    """
    spark = files_df.sparkSession
    if files.glob(spark, lists, "*"):
        registered_df = spark.read.schema(_FILE_METADATA_SCHEMA).parquet(
            lists, recursiveFileLookup=True
        )
        # Use a sort-merge join, because a broadcast would collect all paths on the driver.
        files_df = files_df.join(registered_df.hint("merge"), "path", "left_anti")
    observation = Observation()
    new_files_df = materialize_to_parquet(
        files_df.observe(
            observation, F.sum(col("length") + _FILE_OPEN_COST_BYTES).alias("weight")
        ),
        "new_files",
    )
    if read_cost_bytes := observation.get["weight"]:
        partitioned_df = new_files_df.repartition(
            math.ceil(read_cost_bytes / MANIFEST_TARGET_BYTES), "path"
        ).sortWithinPartitions("path")
        partitioned_df.write.option(
            "maxRecordsPerFile", min(_FILES_PER_MANIFEST, files_per_batch)
        ).parquet(f"{lists}/{uuid4().hex}")


def stream_files(
    spark: SparkSession, root: str, lists: str, files_per_batch: int
) -> DataFrame:
    """Stream the registered files with their `path`, `modificationTime`, `length` and full `content`."""
    reader = spark.readStream.schema(_FILE_METADATA_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
    )
    manifest_df = reader.option(
        "maxFilesPerTrigger", max(1, files_per_batch // _FILES_PER_MANIFEST)
    ).parquet(lists)
    contents_df = manifest_df.mapInArrow(
        partial(_read_file_batches, root), f"{_FILE_METADATA_SCHEMA}, content binary"
    )
    return contents_df.selectExpr(
        "path",
        "timestamp_millis(millis) AS modificationTime",
        "bigint(octet_length(content)) AS length",
        "content",
    )


def _list_file_batches(
    root: str, suffix: str, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    assigned_folders = [path for batch in batches for path in batch["path"].to_pylist()]
    entries = _walk_folders(
        root, suffix, deque(assigned_folders), len(assigned_folders) + allowance
    )
    while chunk := list(islice(entries, _ARROW_BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, _FILE_METADATA_ARROW_TYPE)
        )


def _walk_folders(
    root: str, suffix: str, folder_queue: deque[str], remaining_visits: int
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield files from up to `remaining_visits` folders, breadth-first, then any unvisited folders with a null length."""
    fs, base_path = resolve_filesystem(root)
    while folder_queue and remaining_visits:
        folder, remaining_visits = folder_queue.popleft(), remaining_visits - 1
        for entry in fs.get_file_info(
            FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        ):
            name = entry.base_name
            if (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                continue
            if entry.is_file and name.endswith(suffix):
                yield f"{folder}/{name}", entry.size, entry.mtime_ns // 1_000_000
            elif entry.type == FileType.Directory:
                folder_queue.append(f"{folder}/{name}")
    yield from ((folder, None, None) for folder in folder_queue)


def _read_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with fs.open_input_file(f"{base_path}/{path}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _ARROW_BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
