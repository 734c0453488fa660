"""Rounded group statistics, declared by name and computed together."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from hearthlake.operators.joins import join_on_keys

# All percentiles of a column share one sketch. It is exact below 10,000 values;
# above that, the relative rank error is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000
SKETCH_PERCENTS = (10, 25, 50, 75, 90)

# Groups are hashed into buckets. Groups in a bucket with more rows than this are treated as too large for one task.
SMALL_GROUP_ROWS = 100_000
_SLOTS = 1 << 14


class Measure(NamedTuple):
    """A SQL aggregate expression, with an optional cheaper equivalent that holds a group's values in memory."""

    sql: str
    counts_distinct: bool = False
    small_group_sql: str | None = None


def distinct_count(column: str) -> Measure:
    """The exact number of distinct non-null values."""
    set_size_sql = f"bigint(size(collect_set({column})))"
    return Measure(
        f"count(DISTINCT {column})", counts_distinct=True, small_group_sql=set_size_sql
    )


def count_where(condition: str) -> Measure:
    """The number of rows that meet a condition, treating null as false."""
    return Measure(f"count_if({condition})")


def share_where(condition: str) -> Measure:
    """The fraction of all rows that meet a condition, rounded to 4 decimals."""
    return Measure(f"round(count_if({condition}) / count(*), 4)")


def percent_where(condition: str) -> Measure:
    """The percentage of all rows that meet a condition, rounded to 2 decimals."""
    return Measure(f"round(100 * count_if({condition}) / count(*), 2)")


def mean(column: str) -> Measure:
    """The mean, rounded to 2 decimals."""
    return Measure(f"round(avg({column}), 2)")


def mean_amount(column: str) -> Measure:
    """The mean of two-decimal amounts, summed as whole hundredths so that row order cannot affect rounding."""
    return Measure(f"round(avg(rint({column} * 100))) / 100")


def standard_deviation(column: str) -> Measure:
    """The sample standard deviation, rounded to 2 decimals; null for a single value."""
    return Measure(f"round(stddev_samp({column}), 2)")


def percentile(column: str, percent: int) -> Measure:
    """The value at rank ceil(percent x n / 100), in the column's type. `percent` must be in `SKETCH_PERCENTS`."""
    fractions = ", ".join(str(p / 100) for p in SKETCH_PERCENTS)
    sketch = f"percentile_approx({column}, array({fractions}), {SKETCH_ACCURACY})"
    return Measure(f"round({sketch}[{SKETCH_PERCENTS.index(percent)}], 2)")


def median(column: str) -> Measure:
    """The lower median."""
    return percentile(column, 50)


def summarize(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate to one row per group, with the keys followed by the measures.

    Distinct counts are aggregated separately. In a shared aggregate Spark would build and
    shuffle an empty percentile sketch for every distinct value of every group.
    """

    def aggregate(counts_distinct: bool) -> DataFrame:
        names = (
            name
            for name, measure in measures.items()
            if measure.counts_distinct == counts_distinct
        )
        return rows.groupBy(*keys).agg(
            *(expr(f"{measures[name].sql} AS `{name}`") for name in names)
        )

    parts = [
        aggregate(is_distinct)
        for is_distinct in sorted(
            {measure.counts_distinct for measure in measures.values()}
        )
    ]
    summary = parts[0] if len(parts) == 1 else join_on_keys(*parts, keys)
    return summary.selectExpr(*(f"`{name}`" for name in (*keys, *measures)))


def summarize_many_groups(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Like `summarize`, but for high-cardinality keys where most groups have few rows.

    A task sees only a row or two of a small group, so its partial sketches and counts are several times larger than
    the rows. Small groups are therefore shuffled once as raw rows. Large groups still use map-side aggregation.
    """
    bucketed = rows.withColumn("_slot", xxhash64(*keys).bitwiseAND(_SLOTS - 1))
    hot_buckets = broadcast(
        bucketed.groupBy("_slot")
        .count()
        .filter(col("count") > SMALL_GROUP_ROWS)
        .select("_slot")
    )
    small_groups = (
        bucketed.join(hot_buckets, "_slot", "left_anti")
        .repartition(*keys)
        .groupBy(*keys)
    )
    aggregates = (
        expr(f"{measure.small_group_sql or measure.sql} AS `{name}`")
        for name, measure in measures.items()
    )
    return small_groups.agg(*aggregates).union(
        summarize(bucketed.join(hot_buckets, "_slot", "left_semi"), keys, measures)
    )
