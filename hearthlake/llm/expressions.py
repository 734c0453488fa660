"""Column expression helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda x: body(x))[0]


def pack_rows(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` plus a `row` struct that isolates all input columns. Unpack it with `select("row.*")`."""
    return documents.select(struct("*").alias("row"), *columns)


def first_row_per_key(
    packed_df: DataFrame, keys: list[Column | str], *order_by: Column
) -> DataFrame:
    """Return the first row per key of `pack_rows` output, sorted by `order_by` with a full-row hash as tiebreaker.

    Each task drops its lower-ranked rows before the shuffle, so skewed keys are not a bottleneck.
    """
    window = Window.partitionBy(*keys).orderBy(
        *order_by, xxhash64(col("row").cast("string"))
    )
    return (
        packed_df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a bucket in `[0, num_buckets)`. Deterministic, so task retries assign rows to the same buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in `[0, count)`. `count` must be positive."""
    return explode(sequence(lit(0).cast("long"), lit(count).cast("long") - 1))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id`, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
