"""Parquet folders with exactly-once writes, keyed by batch label."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.storage import files

GENERATION = "generation"
BATCH_LABEL = "batch_label"

_REVISION_SEPARATOR = ".r"
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_BATCH_PATH_PATTERN = re.compile(
    rf"/{GENERATION}=(\d+)/{BATCH_LABEL}=([^/]+)(/_SUCCESS)?$"
)


class Batch(NamedTuple):
    """One partition of a `BatchFolder`."""

    generation: int
    label: str

    @property
    def partition(self) -> str:
        """The partition path, relative to the table root."""
        return f"{GENERATION}={self.generation}/{BATCH_LABEL}={self.label}"


def with_batch_columns(schema: StructType) -> StructType:
    """Return the schema with the generation and batch label partition columns appended."""
    return (
        StructType(list(schema)).add(GENERATION, "integer").add(BATCH_LABEL, "string")
    )


class BatchFolder:
    """A Parquet table with one partition per batch.

    A batch is committed once its `_SUCCESS` marker exists and is never rewritten, so a job can safely retry a
    write after a crash. Replacing the table starts a new generation, which atomically supersedes all earlier
    batches. Old generations remain available to active readers until a retention policy expires them.

    Within each batch, rows may be further partitioned by the `partition_by` columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)

    def finished(self, label: str = "*", generation: int | str = "*") -> list[Batch]:
        """List committed batches, optionally filtered by label and generation."""
        return self._matching(
            f"{GENERATION}={generation}/{BATCH_LABEL}={label}/_SUCCESS"
        )

    def hide_unfinished(self) -> None:
        """Move uncommitted batches to a folder that Spark ignores.

        Streams read every file they find, so retrying an interrupted write would otherwise produce duplicates.
        """
        for batch in set(self._matching(f"{GENERATION}=*/{BATCH_LABEL}=*")) - set(
            self.finished()
        ):
            self._hide(batch)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label was committed in any generation."""
        return bool(self.finished(label))

    def live(self, before: str | None = None) -> list[Batch]:
        """List the batches in the current snapshot, or in the snapshot preceding the label `before`."""
        batches = [
            batch for batch in self.finished() if before is None or batch.label < before
        ]
        superseded_labels = {
            batch.label.removesuffix(_REVISION_SEPARATOR)
            for batch in batches
            if batch.label.endswith(_REVISION_SEPARATOR)
        }
        return [
            batch
            for batch in batches
            if batch.generation == batches[-1].generation
            and batch.label not in superseded_labels
        ]

    def write(self, df: DataFrame, label: str, replace: bool = False) -> bool:
        """Append a batch or replace the table with it. Skip and return False if the label is already committed."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A batch label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.has(label):
            return False
        self._store(df, Batch(self.live_generation() + int(replace), label))
        return True

    def revise(self, df: DataFrame, label: str) -> None:
        """Write a revision of a live batch, which supersedes the original as soon as it commits."""
        self.write(df, label + _REVISION_SEPARATOR)

    def consume(self, df: DataFrame, label: str, replace: bool = False) -> None:
        """Like `write`, but also evaluate an already committed batch so a stateful stream can commit its state."""
        if not self.write(df, label, replace):
            df.write.format("noop").mode("append").save()

    def read(self, schema: StructType) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.read_batches(schema, self.live()).drop(BATCH_LABEL)

    def read_batches(self, schema: StructType, batches: list[Batch]) -> DataFrame:
        """Read the given batches, including the `batch_label` column."""
        stored_schema = with_batch_columns(schema)
        if not batches:
            # limit(0) tells the optimizer the result is empty, so it plans no joins or tasks for it.
            return (
                self.spark.createDataFrame([], stored_schema).limit(0).drop(GENERATION)
            )
        reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{batch.partition}" for batch in batches)
        ).drop(GENERATION)

    def read_label(self, label: str, schema: StructType | None = None) -> DataFrame:
        """Read the batch written under `label`, even if it has since been superseded."""
        batch = self.finished(label)[0]
        return self.spark.read.load(f"{self.path}/{batch.partition}", "parquet", schema)

    def live_generation(self) -> int:
        """Return the generation visible to readers. Avoids listing batches if the table was never replaced."""
        generations = (
            int(path.rsplit("=", 1)[1])
            for path in files.glob(self.spark, self.path, f"{GENERATION}=*")
        )
        return next(
            (
                generation
                for generation in sorted(generations, reverse=True)
                if generation and self.finished("*", generation)
            ),
            0,
        )

    def _matching(self, pattern: str) -> list[Batch]:
        matches = (
            _BATCH_PATH_PATTERN.search(path)
            for path in files.glob(self.spark, self.path, pattern)
        )
        return sorted(Batch(int(match[1]), match[2]) for match in matches)

    def _hide(self, batch: Batch) -> None:
        files.move(
            self.spark,
            f"{self.path}/{batch.partition}",
            f"{self.path}/_unfinished/{uuid4().hex}",
        )

    def _store(self, df: DataFrame, batch: Batch) -> None:
        if files.exists(self.spark, f"{self.path}/{batch.partition}"):
            self._hide(batch)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(self.partition_by).parquet(f"{self.path}/{batch.partition}")
