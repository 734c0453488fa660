"""Test helpers for building small inputs and comparing results regardless of row order."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pytest

from hearthlake.crosscheck import expand_includes
from hearthlake.storage.batches import BatchFolder


def instant(days=0.0, **offset):
    """Return the UTC timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days, **offset)


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def evaluate_column_function(spark, function, values, sql_type="string"):
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {sql_type}"
    )
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("position", function(df.value).alias("result")))
        )
    ]


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(expand_includes(sql)).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of row dictionaries are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, actual_row


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected and type(actual) is type(expected)


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [value for value in values if not isinstance(value, float)]
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_floats
    ]
    return repr(normalized), [value for value in values if isinstance(value, float)]


@contextmanager
def settings(spark, **overrides):
    """Temporarily override `spark.sql.*` settings. Underscores in keyword names map to dots."""
    new_conf = {
        "spark.sql." + name.replace("_", "."): str(value)
        for name, value in overrides.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in new_conf}
    for key, value in new_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the plan, as one string per shuffle."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput (.*)", explain_output.getvalue())


def count_scanned_files(df):
    """Count the files read by the plan's Parquet scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@contextmanager
def crash_on_write(monkeypatch, folder_name, finished=False):
    """Inject and expect a batch write failure in `folder_name`, just before commit (or just after, if `finished`)."""
    original_store = BatchFolder._store

    def store_and_crash(self, df, batch):
        if not self.path.endswith(folder_name):
            return original_store(self, df, batch)
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        )
        writer.partitionBy(self.partition_by).parquet(f"{self.path}/{batch.partition}")
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made up for the test"
    ):
        patch.setattr(BatchFolder, "_store", store_and_crash)
        yield


def get_stream_tracked_files(lake):
    """Return the file paths that the lakehouse's streams track in their checkpoints, and therefore in memory."""
    source_logs = Path(lake.checkpoint("").removeprefix("file:")).rglob(
        "sources/0/[0-9]*"
    )
    return [
        path
        for log in source_logs
        for path in re.findall(r'"path":"([^"]*)"', log.read_text())
    ]
