"""Test that results stay correct when tasks fail partway through and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import xxhash64

from hearthlake.history.current_table import CurrentTable
from hearthlake.jobs import bronze, silver, tables
from hearthlake.jobs.gold import refresh_gold
from hearthlake.periods import SNAPSHOT_DATE
from hearthlake.sources import landing
from hearthlake.sources.landing import restore_files, stream_pages
from hearthlake.sources.registry import get_registered_sources
from hearthlake.sources.tables import read_table, stream_table
from tests.support import assert_same_rows, query_duckdb, collect_dicts


@pytest.fixture
def unreliable(tmp_path):
    """Provide a DataFrame wrapper that fails each task's first attempt after it has emitted all its rows."""
    failure_marker = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("failure made up for the test")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_each_file_is_landed_stored_and_counted_once(
    spark, data_dir, lake, unreliable, monkeypatch
):
    registry = read_table(spark, data_dir, "source_registry")
    restore_files(
        unreliable(read_table(spark, data_dir, "landed_files")), lake.landing_root
    )
    monkeypatch.setattr(
        landing, "stream_pages", lambda *args: unreliable(stream_pages(*args))
    )
    bronze.ingest_pages(lake, get_registered_sources(registry))

    raw_df = lake.read(tables.RAW).selectExpr(
        "source_file_path AS file_path", "raw_json AS content"
    )
    assert_same_rows(
        collect_dicts(raw_df),
        query_duckdb(
            data_dir, "SELECT file_path, content FROM ({{jobs/accepted_files}})"
        ),
    )
    counts = bronze.expectation_report(lake, registry)
    assert_same_rows(
        collect_dicts(counts),
        query_duckdb(data_dir, "{{jobs/bronze_expectation_report}}"),
    )


def test_each_row_is_cleaned_and_routed_once(spark, data_dir, lake, unreliable):
    silver.clean_stream(
        lake, unreliable(stream_table(spark, data_dir, "scraped_listings"))
    )
    silver.route_stream(lake, unreliable(lake.read_stream(tables.CLEANED)))
    routed_count = (
        lake.read(tables.VALIDATED).count() + lake.read(tables.QUARANTINE).count()
    )
    assert (
        lake.read(tables.CLEANED).count()
        == routed_count
        == read_table(spark, data_dir, "scraped_listings").count()
    )


def test_mart_refresh_is_unaffected_by_task_retries(spark, data_dir, lake, unreliable):
    refresh_gold(
        lake,
        unreliable(read_table(spark, data_dir, "listing_history")),
        SNAPSHOT_DATE,
        [tables.CITY_SUMMARY],
    )
    assert_same_rows(
        collect_dicts(lake.read(tables.CITY_SUMMARY)),
        query_duckdb(data_dir, "{{jobs/gold_city_summary}}"),
    )


def test_merges_are_unaffected_by_task_retries(spark, data_dir, tmp_path, unreliable):
    history = read_table(spark, data_dir, "listing_history")
    table = CurrentTable(spark, f"{tmp_path}/current", history.schema)
    in_first_batch = xxhash64("source_file_path") < 0
    table.merge(unreliable(history.filter(in_first_batch)), "1")
    table.merge(unreliable(history.filter(~in_first_batch)), "2")
    expected = query_duckdb(data_dir, "{{plans/current_rows listing_history}}")
    assert_same_rows(collect_dicts(table.read().select(history.columns)), expected)
