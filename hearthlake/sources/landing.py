"""Stream whole files from landing folders and restore landing files from an archive.

An archive is a table with one row per file: `file_path` (relative to the landing root), `source_name`,
`modified_time`, `arrival_time` and `content`.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
)

from hearthlake.functions.dates import processing_time
from hearthlake.sources import arrivals
from hearthlake.sources.registry import Source
from hearthlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from hearthlake.storage import files
from hearthlake.storage.scratch import checkpoint_dataframe

PAGE_SUFFIX = ".json"

# Maximum files per micro-batch. This keeps a batch's paths small enough to broadcast.
FILES_PER_BATCH = 200_000

# Destination for ingested files, next to the source folders. Not a valid source name, so it cannot collide.
LOADED_FOLDER = "_loaded"

RAW_SCHEMA = (
    "raw_json string, source_file_name string, source_file_path string, source_file_size bigint, "
    "source_mod_time timestamp, city string, source_name string, source_type string, ingestion_time timestamp"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PAGE_READ_OPTIONS = {
    "pathGlobFilter": f"*{PAGE_SUFFIX}",
    "recursiveFileLookup": "true",
}
_RESTORED_MTIMES_FILE = "restored_times.parquet"


def create_landing_folders(
    spark: SparkSession, landing_root: str, sources: Sequence[Source]
) -> None:
    """Create any missing folders for sources that deliver to the landing root."""
    for source in sources:
        if source.root is None:
            files.make_folder(spark, f"{landing_root}/{source.name}/listings")


def get_source_root(spark: SparkSession, landing_root: str, source: Source) -> str:
    """Return the parent of the source's folder. The source's file paths are relative to it."""
    return files.qualify_path(spark, source.root or landing_root).rstrip("/")


def register_new_pages(
    spark: SparkSession, landing_root: str, source: Source, lists: str
) -> None:
    """List a source's files on executors and record new pages in the manifest folder `lists` for `stream_pages`."""
    source_files = arrivals.list_files(
        spark, get_source_root(spark, landing_root, source), source.name, PAGE_SUFFIX
    )
    arrivals.register_new_files(
        source_files.filter("length > 0"), lists, FILES_PER_BATCH
    )


def stream_pages(
    spark: SparkSession,
    landing_root: str,
    source: Source,
    run_time: datetime | None = None,
    lists: str | None = None,
) -> DataFrame:
    """Stream one raw row per non-empty JSON file under a source's folder, with file and source metadata.

    Reads the pages registered in the manifest folder `lists`. If it is omitted, Spark's file source discovers
    them instead, which supports any file system but keeps every file name on the driver.
    """
    root = get_source_root(spark, landing_root, source)
    if lists is not None:
        file_stream = arrivals.stream_files(spark, root, lists, FILES_PER_BATCH)
    else:
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**_PAGE_READ_OPTIONS)
        )
        file_stream = reader.load(
            f"{root}/{source.name}",
            maxFilesPerTrigger=FILES_PER_BATCH,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        file_stream = file_stream.withColumn("path", _relative_path(col("path"), root))
    return file_stream.filter("length > 0").select(
        col("content").cast("string").alias("raw_json"),
        substring_index("path", "/", -1).alias("source_file_name"),
        col("path").alias("source_file_path"),
        col("length").alias("source_file_size"),
        col("modificationTime").alias("source_mod_time"),
        lit(source.city).alias("city"),
        lit(source.name).alias("source_name"),
        lit(source.type).alias("source_type"),
        processing_time(run_time).alias("ingestion_time"),
    )


def filter_to_batch_files(file_metadata: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter metadata to a micro-batch's files, deduplicate by `source_file_path` and add a broadcast hint.

    Filtering on the batch's path range lets the scan skip other crawls, and the pages are never shuffled.
    """
    paths = pages.select("source_file_path")
    min_path, max_path = paths.agg(
        F.min("source_file_path"), F.max("source_file_path")
    ).first()
    candidates = file_metadata.filter(
        col("source_file_path").between(min_path, max_path)
    )
    return broadcast(
        candidates.join(
            broadcast(paths), "source_file_path", "left_semi"
        ).dropDuplicates(paths.columns)
    )


def with_restored_mtimes(pages: DataFrame, root: str) -> DataFrame:
    """Apply the original modification times to pages restored to a file system that sets its own timestamps."""
    spark = pages.sparkSession
    if not files.exists(spark, f"{root}/{_RESTORED_MTIMES_FILE}"):
        return pages
    restored = spark.read.parquet(f"{root}/{_RESTORED_MTIMES_FILE}")
    mtimes = restored.groupBy(col("file_path").alias("source_file_path")).agg(
        F.max("modified_time").alias("_time")
    )
    joined = pages.join(
        filter_to_batch_files(mtimes, pages), "source_file_path", "left"
    )
    return joined.withColumn(
        "source_mod_time", coalesce("_time", "source_mod_time")
    ).select(*pages.columns)


def put_away(loaded_files: DataFrame, root: str, source: Source) -> None:
    """Move the source's files whose `source_file_path` is in `loaded_files` to the same path under `LOADED_FOLDER`."""
    spark = loaded_files.sparkSession
    path = col("path")
    if arrivals.is_reachable(root, source.name):
        source_files = arrivals.list_files(spark, root, source.name, PAGE_SUFFIX)
    else:
        source_files = (
            spark.read.format("binaryFile")
            .options(**_PAGE_READ_OPTIONS)
            .load(f"{root}/{source.name}")
        )
        path = _relative_path(path, root)
    # Use a sort-merge join, since a broadcast would collect all paths on the driver.
    files_to_move = source_files.select(path.alias("source_file_path")).join(
        loaded_files.hint("merge"), "source_file_path", "left_semi"
    )
    _run_on_executors(checkpoint_dataframe(files_to_move), _move_files, root)


def locate_files(paths: DataFrame, root: str) -> DataFrame:
    """Return each location (`landing` or `archive`) where a `file_path` exists, with the file's size there."""
    prefixes = {"landing": "", "archive": f"{LOADED_FOLDER}/"}

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = arrivals.resolve_filesystem(root)
        for batch in batches:
            for location, prefix in prefixes.items():
                file_infos = store.get_file_info(
                    [
                        f"{folder}/{prefix}{path}"
                        for path in batch["file_path"].to_pylist()
                    ]
                )
                sizes = pa.array([info.size for info in file_infos], pa.int64())
                columns = {
                    "file_path": batch["file_path"],
                    "location": [location] * len(file_infos),
                    "size_bytes": sizes,
                }
                yield pa.record_batch(columns).drop_null()

    return paths.select("file_path").mapInArrow(
        stat_files, "file_path string, location string, size_bytes bigint"
    )


def build_raw_from_archive(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Build raw rows from an archive as if each file had been ingested at its arrival time."""
    pages = archive.filter(
        col("file_path").endswith(PAGE_SUFFIX) & (col("content") != "")
    )
    return pages.join(
        registry.select("source_name", "city", "source_type"), "source_name"
    ).select(
        col("content").alias("raw_json"),
        substring_index("file_path", "/", -1).alias("source_file_name"),
        col("file_path").alias("source_file_path"),
        octet_length("content").cast("bigint").alias("source_file_size"),
        col("modified_time").alias("source_mod_time"),
        "city",
        "source_name",
        "source_type",
        col("arrival_time").alias("ingestion_time"),
    )


def restore_files(archive: DataFrame, landing_root: str) -> None:
    """Write archived files to the landing folders from the executors, preserving modification times.

    Tasks can only set modification times on a mounted file system. Otherwise the times are saved to a sidecar
    table, which ingestion uses in preference to the file system's timestamps.
    """
    root = files.qualify_path(archive.sparkSession, landing_root)
    mounted = is_mounted(root)
    if not mounted:
        archive.select("file_path", "modified_time").write.mode("append").parquet(
            f"{root}/{_RESTORED_MTIMES_FILE}"
        )
    contents = archive.selectExpr(
        "file_path", "CAST(content AS BINARY)", "unix_micros(modified_time) AS micros"
    )
    _run_on_executors(contents, partial(_write_files, mounted), root)


def is_mounted(root: str) -> bool:
    """Return whether a qualified path is on a local or mounted file system."""
    return urlparse(root).scheme == "file"


def _run_on_executors(
    rows: DataFrame,
    handler: Callable[[FileSystem, str, pa.RecordBatch], None],
    root: str,
) -> None:
    """Call `handler(store, folder, batch)` on executors, first checking that they share `root` if it is mounted."""
    mount_path = root.removeprefix("file:") if is_mounted(root) else None
    probe_path = f"{mount_path}/_probe_{uuid4().hex}"

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if mount_path and not os.path.isdir(probe_path):
            raise OSError(f"{root} is not shared by all executors.")
        store, folder = arrivals.resolve_filesystem(root)
        for batch in batches:
            handler(store, folder, batch)
        yield from ()

    if mount_path:
        os.makedirs(probe_path)
    try:
        rows.mapInArrow(process_partition, rows.schema).write.format("noop").mode(
            "append"
        ).save()
    finally:
        if mount_path:
            os.rmdir(probe_path)


def _write_files(
    set_times: bool, store: FileSystem, folder: str, batch: pa.RecordBatch
) -> None:
    for row in zip(*batch.columns):
        path, content, mtime_micros = (value.as_py() for value in row)
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(
                f"An archived path must stay inside the landing root: {path!r}"
            )
        parent = f"{folder}/{path}".rsplit("/", 1)[0]
        store.create_dir(parent)
        # Streams ignore the hidden temp file, so they never read a partial write, even if a task runs twice.
        temp_path = f"{parent}/.{uuid4().hex}"
        with store.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        if set_times:
            os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
        store.move(temp_path, f"{folder}/{path}")


def _move_files(store: FileSystem, folder: str, batch: pa.RecordBatch) -> None:
    for path in batch["source_file_path"].to_pylist():
        # An earlier attempt of this task may have moved the file already.
        if store.get_file_info(f"{folder}/{path}").type == FileType.File:
            target = f"{folder}/{LOADED_FOLDER}/{path}"
            store.create_dir(target.rsplit("/", 1)[0])
            # A redelivered file must not overwrite the original.
            target_exists = store.get_file_info(target).type != FileType.NotFound
            store.move(
                f"{folder}/{path}",
                f"{target}.{uuid4().hex}" if target_exists else target,
            )


def _relative_path(path: Column, root: str) -> Column:
    """Make `path` relative by stripping the scheme, host and as many leading segments as `root` has."""
    depth = len([segment for segment in urlparse(root).path.split("/") if segment])
    return regexp_replace(path, rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", "")
