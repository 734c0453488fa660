"""Iterative per-group outlier removal (sigma clipping) using exact integer arithmetic."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import top_per_key
from hearthlake.storage.scratch import checkpoint_dataframe, materialize_to_parquet

TAIL_VALUES = 900

_RESULT_SCHEMA = pa.schema(
    [
        ("settled", pa.bool_()),
        ("steps", pa.int32()),
        ("kept_count", pa.int64()),
        ("kept_mean", pa.float64()),
        ("kept_min", pa.int64()),
        ("kept_max", pa.int64()),
    ]
)
_RESULT_DDL = "settled boolean, steps int, kept_count bigint, kept_mean double, kept_min bigint, kept_max bigint"


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    deviations: int = 3,
    tail_values: int = TAIL_VALUES,
) -> DataFrame:
    """Drop values more than `deviations` sample standard deviations from their group's mean, until convergence.

    `value_col` must be an integer column. Returns the keys, `value_count`, the number of `steps` that removed
    values, and the `kept_count`, `kept_mean`, `kept_min` and `kept_max` of the remaining values.

    Trimming only removes a group's extremes, so each pass sends a task just the group's sums and its
    `tail_values` smallest and largest distinct values. The task runs as many steps as those allow.
    Groups that exhaust a tail before converging resume from their current bounds in the next pass.
    """
    value_counts = df.filter(f"`{value_col}` IS NOT NULL").groupBy(
        *keys, col(value_col).cast("bigint").alias("value")
    )
    value_counts = checkpoint_dataframe(
        value_counts.agg(F.count("*").alias("copies"), lit(0).alias("steps"))
    )
    totals = value_counts.groupBy(*keys).agg(F.sum("copies").alias("value_count"))
    converged_dfs = []
    while True:
        result = checkpoint_dataframe(
            _trim_tails(value_counts, keys, deviations, tail_values)
        )
        converged_dfs.append(result.filter("settled"))
        unconverged = result.filter("NOT settled").select(
            *keys, "steps", "kept_min", "kept_max"
        )
        if unconverged.isEmpty():
            return join_on_keys(
                totals, reduce(DataFrame.union, converged_dfs).drop("settled"), keys
            )
        in_bounds = join_on_keys(value_counts.drop("steps"), unconverged, keys).filter(
            "value BETWEEN kept_min AND kept_max"
        )
        value_counts = materialize_to_parquet(
            in_bounds.drop("kept_min", "kept_max"), "untrimmed_values"
        )


def _trim_tails(
    value_counts: DataFrame, keys: Sequence[str], deviations: int, tail_values: int
) -> DataFrame:
    group_stats = value_counts.groupBy(*keys).agg(
        F.max("steps").alias("steps"),
        F.sum("copies").alias("count"),
        expr("sum(CAST(value AS DECIMAL(19)) * copies)").alias("total"),
        expr("sum(CAST(value AS DECIMAL(19)) * value * copies)").alias("squares"),
    )
    with_direction = value_counts.withColumn("_direction", explode(lit([1, -1])))
    tails = (
        top_per_key(
            with_direction,
            [*keys, "_direction"],
            [expr("value * _direction")],
            tail_values,
            "_position",
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_set(struct("value", "copies"))).alias("_tails"),
            expr("max(value) FILTER (WHERE _direction = 1)").alias("low_tail_end"),
            expr("min(value) FILTER (WHERE _direction = -1)").alias("high_tail_start"),
        )
        .selectExpr(
            "* EXCEPT (_tails)", "_tails.value AS values", "_tails.copies AS copies"
        )
    )
    key_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in value_counts.select(*keys).dtypes
    )
    trim_func = partial(_trim_batches, list(keys), deviations)
    return join_on_keys(group_stats, tails, keys).mapInArrow(
        trim_func, f"{key_ddl}, {_RESULT_DDL}"
    )


def _trim_batches(
    keys: list[str], deviations: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.drop_columns(keys).to_struct_array()
        results = [
            dict(zip(_RESULT_SCHEMA.names, _trim_group(deviations, **group.as_py())))
            for group in groups
        ]
        columns = (
            batch.select(keys).columns
            + pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA).columns
        )
        yield pa.record_batch(columns, names=keys + _RESULT_SCHEMA.names)


def _trim_group(
    deviations,
    steps,
    count,
    total,
    squares,
    values,
    copies,
    low_tail_end,
    high_tail_start,
) -> tuple:
    """Trim one group until it converges or exhausts a tail. An unconverged result has only steps and bounds."""
    total, squares = int(total), int(squares)
    start, stop = 0, len(values)
    while count > 1:
        # A value v is retained if |count * v - total| <= threshold.
        threshold = isqrt(
            deviations**2 * count * (count * squares - total**2) // (count - 1)
        )
        lower_bound = max(values[start], -((threshold - total) // count))
        upper_bound = min(values[stop - 1], (total + threshold) // count)
        if (lower_bound, upper_bound) == (values[start], values[stop - 1]):
            break
        steps += 1
        if lower_bound > low_tail_end or upper_bound < high_tail_start:
            return False, steps, None, None, lower_bound, upper_bound
        next_start = bisect_left(values, lower_bound)
        next_stop = bisect_right(values, upper_bound)
        for index in (*range(start, next_start), *range(next_stop, stop)):
            count -= copies[index]
            total -= copies[index] * values[index]
            squares -= copies[index] * values[index] ** 2
        start, stop = next_start, next_stop
    return True, steps, count, total / count, values[start], values[stop - 1]
