"""Exact percentiles and ranks for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    percentile_approx,
)

from hearthlake.operators.joins import join_on_keys

# For n values, the percentile sketch's rank error is at most n / BRACKET_ACCURACY, rounded to the nearest rank.
BRACKET_ACCURACY = 20_000

# Values are bucketed into log-scale ranges for ranking. Each range spans about 0.4% of the value.
_RANGES_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    count_col: str,
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Return each group's non-null count n and, for each percent p, the value at rank ceil(p x n / 100).

    The first pass sketches each group to get tight lower and upper bounds on every percentile. The second
    clamps all values to those bounds. This preserves the percentile and leaves few enough distinct values
    for one task to sort: at most a fraction 6 / `accuracy` of the group, regardless of distribution.
    The sketch uses doubles, so integer values must not exceed 2^53. Groups with only nulls are omitted.
    """
    values = df.select(*keys, col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    bracketed = join_on_keys(
        values, _brackets(values, keys, sorted(set(percents.values())), accuracy), keys
    )
    candidates = (
        bracketed.select(*keys, "_total", "_value", inline("_brackets"))
        .groupBy(
            *keys,
            "_total",
            "_percent",
            expr("least(greatest(_value, _low), _high)").alias("_value"),
        )
        .agg(count("*").alias("_copies"))
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_percent").orderBy("_value")
    )
    aggregates = (
        expr(f"min(_value) FILTER (WHERE _percent = {p})").alias(name)
        for name, p in percents.items()
    )
    return (
        candidates.repartition(*keys)
        .withColumn("_reached", running_count)
        .filter("_reached * 100 >= _total * _percent")
        .groupBy(*keys)
        .agg(F.max("_total").alias(count_col), *aggregates)
    )


def _brackets(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int], accuracy: int
) -> DataFrame:
    """Return each group's `_total` count and bounds on each percentile, at twice the sketch error on either side."""
    fractions = [
        min(max(percent / 100 + sign * 2 / accuracy, 0.0), 1.0)
        for percent in percents
        for sign in (-1, 1)
    ]
    sketched = values.groupBy(*keys).agg(
        count("*").alias("_total"),
        percentile_approx("_value", fractions, accuracy).alias("_ends"),
    )
    brackets = (
        expr(
            f"struct({percent} AS _percent, _ends[{2 * index}] AS _low, _ends[{2 * index + 1}] AS _high)"
        )
        for index, percent in enumerate(percents)
    )
    return sketched.select(*keys, "_total", array(*brackets).alias("_brackets"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str, count_col: str
) -> DataFrame:
    """Return each group's non-null count n and the value at rank ceil(n / 2), omitting groups with only nulls."""
    return exact_percentiles(df, keys, value_col, {median_col: 50}, count_col)


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank in its group, as SQL `RANK` does, or null for a null value. Scans `df` twice.

    Intended for rounded amounts, where a narrow range has few distinct values. Each range's distinct values
    are sorted separately, so only a group's few thousand range totals are sent to a single task.
    """
    value_range = expr(
        f"floor(signum(`{value_col}`) * log1p(abs(double(`{value_col}`))) * {_RANGES_PER_LOG_UNIT})"
    )
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    value_counts = value_counts.withColumn("_range", value_range)

    ranges = value_counts.groupBy(*keys, "_range").agg(
        F.sum("_copies").alias("_copies")
    )
    running_range_count = F.sum("_copies").over(
        Window.partitionBy(*keys).orderBy(desc("_range"))
    )
    ranges = ranges.select(
        *keys, "_range", (running_range_count - col("_copies")).alias("_above_range")
    )

    running_value_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_range").orderBy(desc(value_col))
    )
    rank = (running_value_count + expr("_above_range - _copies + 1")).cast("int")
    ranks = join_on_keys(value_counts, ranges, [*keys, "_range"]).select(
        *keys, value_col, rank.alias(rank_col)
    )
    return join_on_keys(df, ranks, [*keys, value_col], "left")
