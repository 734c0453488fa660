"""Upserts on plain Parquet."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hearthlake.storage import files
from hearthlake.storage.batches import BATCH_LABEL, Batch, BatchFolder

_IS_DELETED = "is_deleted"
# For each bucket, a batch holds either a delta or a full snapshot (`_IS_FULL_SNAPSHOT`).
# A full snapshot also includes the unchanged rows, flagged with `_IS_CARRIED_FORWARD`.
_IS_FULL_SNAPSHOT = "is_whole"
_IS_CARRIED_FORWARD = "is_carried"
_BUCKET_PATH_PATTERN = re.compile(
    rf"/bucket_of_(\d+)=(\d+)/{_IS_FULL_SNAPSHOT}=(true|false)$"
)


class KeyedTable:
    """A merge-on-read table in which an upsert writes only the affected keys.

    Each upsert is one batch of a `BatchFolder`, and a key's current rows come from the latest batch containing
    it. Upserts are therefore atomic and idempotent per label. Labels must be in ascending order.

    Rows are hash-partitioned into `buckets` by the first key column, and lookups read only the matching buckets.
    Once a bucket spans `max_batches` batches, the next upsert compacts it without rewriting the other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_batches: int = 24,
        buckets: int = 1,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = path
        self.keys = list(keys)
        self.max_batches = max_batches
        self.buckets = buckets
        self._bucket = f"bucket_of_{buckets}"
        self._folder = BatchFolder(spark, path, [self._bucket, _IS_FULL_SNAPSHOT])
        metadata_schema = StructType.fromDDL(
            f"{_IS_DELETED} boolean, {_IS_CARRIED_FORWARD} boolean, {self._bucket} int, {_IS_FULL_SNAPSHOT} boolean"
        )
        self._stored_schema = StructType([*self.schema, *metadata_schema])

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return self._folder.has(label)

    def last_label(self) -> str:
        """Return the label of the latest upsert. Requires at least one committed upsert."""
        return self._folder.live()[-1].label

    def read(
        self, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the upsert labelled `before`.

        `only` filters the result to rows matching its non-null values. It must include the first key column.
        """
        batches = self._folder.live(before)
        buckets = range(self.buckets)
        if only is not None and batches and self.buckets > 1:
            buckets = [
                bucket
                for (bucket,) in only.select(self._bucket_number()).distinct().collect()
            ]
        return self._current(self._chains(batches, buckets), only)

    def versions(self) -> DataFrame:
        """Return the current rows, possibly with superseded versions. Unlike `read`, this needs no shuffle."""
        return self._without_deletions(
            self._scan(self._chains(self._folder.live(), range(self.buckets)))
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the given upsert."""
        return self._without_deletions(
            self._folder.read_label(label, self._stored_schema).filter(
                f"NOT {_IS_CARRIED_FORWARD}"
            )
        )

    def upsert(self, df: DataFrame, label: str, delete_where: str = "false") -> None:
        """Replace all stored rows for each key in `df`. A row matching `delete_where` deletes its key."""
        if self.has(label):
            return
        live_batches = self._folder.live()
        if live_batches and label < live_batches[-1].label:
            raise ValueError(
                f"Upsert {label!r} is out of order: the table already holds {live_batches[-1].label!r}."
            )
        batches_by_bucket = (
            self._chains(live_batches, range(self.buckets))
            if len(live_batches) >= self.max_batches
            else {}
        )
        buckets_to_compact = {
            bucket: batches
            for bucket, batches in batches_by_bucket.items()
            if len(batches) >= self.max_batches
        }
        batch_df = self._as_batch(df, delete_where, carried=False)
        if buckets_to_compact:
            batch_df = self._first_by(
                batch_df.union(
                    self._as_batch(
                        self._current(buckets_to_compact), "false", carried=True
                    )
                ),
                _IS_CARRIED_FORWARD,
            )
        batch_df = batch_df.withColumn(self._bucket, self._bucket_number())
        batch_df = batch_df.withColumn(
            _IS_FULL_SNAPSHOT, col(self._bucket).isin([*buckets_to_compact])
        )
        self._folder.write(
            batch_df.hint("rebalance", self._bucket) if self.buckets > 1 else batch_df,
            label,
        )

    def _bucket_number(self) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(self.buckets)
        ).cast("int")

    def _chains(
        self, batches: list[Batch], buckets: Iterable[int]
    ) -> dict[int, list[Batch]]:
        """Map each requested non-empty bucket to its batches, from the newest back to its latest full snapshot."""
        batches_by_bucket = {}
        pending_buckets = set(buckets)
        for batch in reversed(batches):
            if not pending_buckets:
                break
            for path in files.glob(
                self._folder.spark, f"{self.path}/{batch.partition}", "bucket_of_*/*"
            ):
                num_buckets, bucket, snapshot_flag = _BUCKET_PATH_PATTERN.search(
                    path
                ).groups()
                if int(num_buckets) != self.buckets:
                    raise ValueError(
                        f"{self.path} has {num_buckets} buckets, not {self.buckets}."
                    )
                if int(bucket) in pending_buckets:
                    batches_by_bucket.setdefault(int(bucket), []).append(batch)
                    if snapshot_flag == "true":
                        pending_buckets.remove(int(bucket))
        return batches_by_bucket

    def _scan(self, batches_by_bucket: dict[int, list[Batch]]) -> DataFrame:
        df = self._folder.read_batches(
            self._stored_schema, sorted(set().union(*batches_by_bucket.values()))
        )
        predicates = (
            f"{self._bucket} = {bucket} AND {BATCH_LABEL} >= '{batches[-1].label}'"
            for bucket, batches in batches_by_bucket.items()
        )
        return df.filter(" OR ".join(predicates) or "false")

    def _current(
        self, batches_by_bucket: dict[int, list[Batch]], only: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(batches_by_bucket)
        if only is not None:
            df = df.join(only.distinct(), only.columns, "left_semi")
        if any(len(batches) > 1 for batches in batches_by_bucket.values()):
            df = self._first_by(df, desc(BATCH_LABEL))
        return self._without_deletions(df)

    def _first_by(self, df: DataFrame, order_by: Column | str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(order_by))
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _as_batch(self, df: DataFrame, delete_where: str, carried: bool) -> DataFrame:
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return df.selectExpr(
            *cast_exprs,
            f"({delete_where}) IS TRUE AS {_IS_DELETED}",
            f"{carried} AS {_IS_CARRIED_FORWARD}",
        )

    def _without_deletions(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {_IS_DELETED}").selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )
