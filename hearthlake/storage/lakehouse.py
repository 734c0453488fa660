"""Catalog tables in the raw, bronze, silver and gold namespaces."""

import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthlake.session import WIDE_SCHEMA_SETTINGS, session_settings
from hearthlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from hearthlake.storage import files
from hearthlake.storage.batches import (
    BATCH_LABEL,
    GENERATION,
    Batch,
    BatchFolder,
    with_batch_columns,
)
from hearthlake.storage.scratch import generate_scratch_path
from hearthlake.streaming.flows import run_available_now

LAYERS = ("raw", "bronze", "silver", "gold")

_VERSION_PREFIX = "version_"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's layer, name and catalog metadata. Tables with `rebuilt` set are stored separately per build."""

    layer: str
    name: str
    comment: str
    properties: Mapping[str, str] = field(default_factory=dict)
    rebuilt: bool = False


class Lakehouse:
    """Manages the landing folders, tables and streaming checkpoints under one storage root.

    Tables are external Parquet tables named `<catalog>.<prefix><layer>.<name>`. All state is stored under the
    root, so a session with a non-persistent catalog recovers it on the next refresh or through `attach`.

    A *build* consists of the tables between the raw table and gold, plus their checkpoints. A new build is staged
    alongside the active one and replaces it only once complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.catalog = catalog or spark.catalog.currentCatalog()
        self.prefix = prefix
        self.build = max(self._builds("complete"), default=0)

    @classmethod
    def scratch(cls, spark: SparkSession, catalog: str | None = None) -> "Lakehouse":
        """Create an empty lakehouse with isolated namespaces in the shared scratch folder."""
        root = generate_scratch_path(spark, "lake")
        lake = cls(spark, root, catalog, prefix=root.rsplit("/", 1)[1] + "_")
        lake.create_namespaces()
        return lake

    @property
    def landing_root(self) -> str:
        """The parent path of the per-source landing folders."""
        return f"{self.root}/raw"

    def namespace(self, layer: str) -> str:
        """Return the quoted, fully qualified namespace of a layer."""
        return f"{_quote_identifier(self.catalog)}.{_quote_identifier(self.prefix + layer)}"

    def name(self, table: Table) -> str:
        """Return the quoted, fully qualified name of a table."""
        return f"{self.namespace(table.layer)}.{_quote_identifier(table.name)}"

    def location(self, table: Table) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{table.layer}/{self._folder_name(table)}"

    def in_build(self, name: str) -> str:
        """Append this build's number, if nonzero, to a table folder name or flow name."""
        return f"{name}+{self.build}" if self.build else name

    def begin_build(self) -> "Lakehouse":
        """Start an empty build in separate namespaces, so readers continue to see the active build."""
        build_number = max(self._builds("begun"), default=0) + 1
        files.make_folder(self.spark, f"{self.root}/builds/{build_number}.begun")
        staging_lake = Lakehouse(
            self.spark, self.root, self.catalog, f"{self.prefix}build{build_number}_"
        )
        staging_lake.build = build_number
        staging_lake.create_namespaces()
        return staging_lake

    def adopt(self, staging_lake: "Lakehouse", *tables: Table) -> None:
        """Promote a completed build and register its tables. The previous build's files are retained."""
        files.make_folder(
            self.spark, f"{self.root}/builds/{staging_lake.build}.complete"
        )
        self.build = staging_lake.build
        for table in tables:
            self._show(
                table, self.spark.table(staging_lake.name(table)), self.location(table)
            )

    def checkpoint(self, flow_name: str) -> str:
        """Return the checkpoint location of a streaming flow."""
        return f"{self.root}/checkpoints/{flow_name}"

    def create_namespaces(self) -> None:
        """Create each layer's namespace if it does not exist."""
        for layer in LAYERS:
            location = _quote_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )

    def attach(self, *tables: Table) -> None:
        """Register stored tables in the catalog so they can be read without a refresh."""
        self.create_namespaces()
        for table in tables:
            success_markers = files.glob(
                self.spark, self.location(table), f"{_VERSION_PREFIX}*/_SUCCESS"
            )
            path = (
                max(success_markers).removesuffix("/_SUCCESS")
                if success_markers
                else self.location(table)
            )
            self._show(table, self.spark.read.parquet(path), path)

    def read(self, table: Table) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.table(self.name(table)).drop(GENERATION, BATCH_LABEL)

    def read_stream(self, table: Table, max_batch_bytes: int = 512 << 30) -> DataFrame:
        """Stream the committed batches of an append-only table. The table must have no active writers.

        A backlog is split into micro-batches of `max_batch_bytes`, so a failure reprocesses only one of them.
        """
        batch_folder = BatchFolder(self.spark, self.location(table))
        batch_folder.hide_unfinished()
        reader = self.spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=max_batch_bytes
        )
        stream_df = reader.table(self.name(table))
        if superseded := set(batch_folder.finished()) - set(batch_folder.live()):
            stream_df = stream_df.filter(
                ~col(BATCH_LABEL).isin([batch.label for batch in superseded])
            )
        return stream_df.drop(GENERATION, BATCH_LABEL)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite a table's data. Its catalog entry is preserved unless the schema has changed.

        Data is written to a new version folder, and the table location changes only after the write completes.
        Previous versions remain available to in-flight readers until a retention policy expires them.
        """
        version_paths = files.glob(
            self.spark, self.location(table), f"{_VERSION_PREFIX}*"
        )
        next_version = (
            int(max(version_paths).rsplit("_", 1)[1]) + 1 if version_paths else 1
        )
        path = f"{self.location(table)}/{_VERSION_PREFIX}{next_version:08d}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._point_at(table, df, path)

    def append_stream(self, table: Table, stream_df: DataFrame) -> None:
        """Append a stream's new records to a table exactly once. The table must have no other writers."""
        schema_marker = f"{self.location(table)}/_columns_{zlib.crc32(repr(stream_df.dtypes).encode()):08x}"
        if set(files.glob(self.spark, self.location(table), "_columns_*")) - {
            schema_marker
        }:
            raise ValueError(
                f"{self.name(table)} was written with other columns. Rebuild it to change them."
            )
        files.make_folder(self.spark, schema_marker)
        if not self._is_declared(table):
            self._create(table, stream_df.schema, self.location(table))
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.location(table)
        )
        with session_settings(self.spark, WIDE_SCHEMA_SETTINGS):
            run_available_now(
                self.spark,
                writer,
                self.checkpoint(self._folder_name(table)),
                self.location(table),
            )
        self.spark.catalog.refreshTable(self.name(table))

    def declare_batched(self, table: Table, schema: StructType) -> BatchFolder:
        """Register a batch-partitioned table that supports multiple writers, including any existing batches."""
        if not self._is_declared(table):
            partition_clause = f"PARTITIONED BY ({GENERATION}, {BATCH_LABEL})"
            has_batches = files.exists(self.spark, self.location(table))
            self._create(
                table,
                with_batch_columns(schema),
                self.location(table),
                partition_clause,
            )
            if has_batches:
                self.publish(table)
        return BatchFolder(self.spark, self.location(table))

    def append_batch(self, table: Table, df: DataFrame, batch_label: str) -> bool:
        """Append a batch to a registered table and add its partition. Return False if the label was already written."""
        batch_folder = BatchFolder(self.spark, self.location(table))
        was_written = batch_folder.write(df, batch_label)
        for batch in batch_folder.finished(batch_label, batch_folder.live_generation()):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {_format_partition_spec(batch)}"
            )
        return was_written

    def publish(self, table: Table) -> None:
        """Sync a batched table's catalog partitions with its live batches. This requires listing every batch."""
        table_name = self.name(table)
        batch_folder = BatchFolder(self.spark, self.location(table))
        registered = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        live_batches = set(batch_folder.live())
        to_drop = [
            batch
            for batch in batch_folder.finished()
            if batch not in live_batches and batch.partition in registered
        ]
        to_add = [
            batch for batch in sorted(live_batches) if batch.partition not in registered
        ]
        if to_drop:
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP {', '.join(map(_format_partition_spec, to_drop))}"
            )
        if to_add:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(map(_format_partition_spec, to_add))}"
            )

    def _is_declared(self, table: Table) -> bool:
        """Return whether the table is registered. An earlier build's entry is dropped, leaving its files intact.

        A table with the same name at an unrelated location raises ValueError and is never overwritten.
        """
        table_name = self.name(table)
        if not self.spark.catalog.tableExists(table_name):
            return False
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }
        location = files.qualify_path(self.spark, metadata.get("Location", "/"))
        if f"{location}/".startswith(f"{self.location(table)}/"):
            return True
        if not re.fullmatch(
            rf"{re.escape(f'{self.root}/{table.layer}/{table.name}')}(\+\d+)?", location
        ):
            raise ValueError(
                f"{table_name} exists outside {self.root}. Choose another catalog or prefix."
            )
        self.spark.sql(f"DROP TABLE {table_name}")
        return False

    def _folder_name(self, table: Table) -> str:
        return self.in_build(table.name) if table.rebuilt else table.name

    def _builds(self, status: str) -> list[int]:
        marker_paths = files.glob(self.spark, f"{self.root}/builds", f"*.{status}")
        return [int(path.rsplit("/", 1)[1].split(".")[0]) for path in marker_paths]

    def _show(self, table: Table, df: DataFrame, path: str) -> None:
        if BATCH_LABEL in df.columns:
            self.declare_batched(table, df.drop(GENERATION, BATCH_LABEL).schema)
            self.publish(table)
        else:
            self._point_at(table, df, path)

    def _point_at(self, table: Table, df: DataFrame, path: str) -> None:
        table_name = self.name(table)
        if not self._is_declared(table):
            self._create(table, df.schema, path)
        elif self.spark.table(table_name).dtypes != df.dtypes:
            self.spark.sql(f"DROP TABLE {table_name}")
            self._create(table, df.schema, path)
        else:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_quote_literal(path)}"
            )

    def _create(
        self, table: Table, schema: StructType, path: str, partition_clause: str = ""
    ) -> None:
        columns_ddl = ", ".join(
            f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
            for column in schema
        )
        properties = {"quality": table.layer, **table.properties}
        properties_ddl = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        files.make_folder(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(path)} COMMENT {_quote_literal(table.comment)} "
            f"TBLPROPERTIES ({properties_ddl})"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(batch: Batch) -> str:
    return f"PARTITION ({GENERATION} = {batch.generation}, {BATCH_LABEL} = {_quote_literal(batch.label)})"
