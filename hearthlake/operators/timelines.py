"""Time-ordered window operations over each key's events.

A window partitioned only by key would sort all events of a hot key in one task. To avoid this skew, these
operators split events into time slices, sort each (key, slice) separately, and propagate one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    unix_micros,
    when,
)

from hearthlake.operators.joins import join_on_keys

# Ten minutes: short enough to split a single crawl, while producing only about 50,000 slices per year.
_SLICE_MICROS = 600_000_000


def with_earlier_max(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum value over strictly earlier rows with the same key, or null if there is none."""
    return _with_preceding(df, keys, unix_micros(time_col), value, F.max, output_col)


def with_later_min(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum value over strictly later rows with the same key, or null if there is none."""
    return _with_preceding(df, keys, -unix_micros(time_col), value, F.min, output_col)


def _with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    micros: Column,
    value: Column,
    agg_func,
    output_col: str,
) -> DataFrame:
    events = df.withColumns(
        {"_tick": micros, "_slice": floor(micros / _SLICE_MICROS), "_value": value}
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with one extra row holding the aggregate of all preceding slices, ordered before its first event.
    seed_rows = (
        events.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"), (F.min("_tick") - 1).alias("_tick"))
        .withColumns(
            {"_value": agg_func("_value").over(preceding_slices), "_carried": lit(True)}
        )
        .filter("_value IS NOT NULL")
    )
    preceding_events = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_tick")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(preceding_events))
        .filter("_carried IS NULL")
        .drop("_tick", "_slice", "_value", "_carried")
    )


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per maximal run of consecutive events with the same non-null value, for each key.

    Output columns: the keys, `run_no` (1-based), the value column, `previous_value`, `event_count`, `start_time`,
    and `end_time` (the next run's start time, or null for the last run).
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(time_col, tie_break_col)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A slice's first event is only a candidate run start, since it may continue the previous slice's last run.
    run_starts = (
        df.select(
            *keys,
            time_col,
            tie_break_col,
            value_col,
            floor(unix_micros(time_col) / _SLICE_MICROS).alias("_slice"),
        )
        .withColumns(
            {
                "_position": row_number().over(slice_window),
                "_before": lag(value_col).over(slice_window),
                "_slice_events": count("*").over(full_slice_window),
            }
        )
        .filter(f"NOT _before <=> `{value_col}`")
        .withColumns(
            {
                "_start_no": row_number().over(slice_window),
                "_next": lead(_position_time_struct("_position", time_col)).over(
                    slice_window
                ),
            }
        )
    )
    slice_summaries = _summarize_slice_boundaries(run_starts, keys, time_col, value_col)
    position = expr("_events_before + _position")
    next_position = expr(
        "coalesce(_events_before + _next.position, _later.position, _all_events + 1)"
    )
    return (
        join_on_keys(run_starts, slice_summaries, slice_keys)
        .filter("_start_no > _continued")
        .select(
            *keys,
            expr("CAST(_runs_before + _start_no - _continued AS INT)").alias("run_no"),
            value_col,
            coalesce("_before", "_carried_value").alias("previous_value"),
            (next_position - position).alias("event_count"),
            col(time_col).alias("start_time"),
            coalesce("_next.time", "_later.time").alias("end_time"),
        )
    )


def _position_time_struct(position_expr: str, time_col: str) -> Column:
    return expr(f"named_struct('position', {position_expr}, 'time', {time_col})")


def _summarize_slice_boundaries(
    run_starts: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the event and run offsets, previous value, run continuation flag and next run start per key and slice."""
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_slices = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summaries = (
        run_starts.groupBy(*keys, "_slice")
        .agg(
            F.max("_slice_events").alias("_events"),
            count("*").alias("_starts"),
            min_by(value_col, "_position").alias("_first_value"),
            max_by(value_col, "_position").alias("_last_value"),
            F.min(time_col).alias("_first_time"),
            F.min("_next.position").alias("_second_position"),
            F.min("_next.time").alias("_second_time"),
        )
        .withColumns(
            {
                "_carried_value": lag("_last_value").over(key_window),
                "_events_before": coalesce(
                    F.sum("_events").over(preceding_slices), lit(0)
                ),
                "_all_events": F.sum("_events").over(Window.partitionBy(*keys)),
            }
        )
        .withColumn("_continued", expr("CAST(_carried_value <=> _first_value AS INT)"))
    )
    first_new_run = when(
        expr("_continued = 0"),
        _position_time_struct("_events_before + 1", "_first_time"),
    ).when(
        expr("_starts > 1"),
        _position_time_struct("_events_before + _second_position", "_second_time"),
    )
    return slice_summaries.select(
        *keys,
        "_slice",
        "_carried_value",
        "_events_before",
        "_all_events",
        "_continued",
        coalesce(
            F.sum(expr("_starts - _continued")).over(preceding_slices), lit(0)
        ).alias("_runs_before"),
        F.min(first_new_run).over(following_slices).alias("_later"),
    )
