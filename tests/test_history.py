"""Tests that incrementally maintained tables match a full rebuild, including after reruns and crashes."""

from datetime import date

from pyspark.sql.functions import col, lit

from hearthlake.history.current_table import CurrentTable, merge_by_month, merge_batch
from hearthlake.history.locality_mart import LocalityMart
from hearthlake.history.snapshots import backfill_snapshots
from hearthlake.periods import RUN_TIME
from hearthlake.sources.tables import read_table
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.scratch import materialize_to_parquet
from tests.support import (
    assert_same_rows,
    crash_on_write,
    query_duckdb,
    get_executed_plan,
    instant,
    collect_dicts,
    collect_tuples,
)


def sightings(spark, *rows):
    """Build a listing history DataFrame from (listing ID, modified day, ingestion day, city, locality, price) tuples."""
    schema = (
        "listing_id long, modified_ts timestamp, ingestion_time timestamp, "
        "city_name string, locality_name string, price long"
    )
    timestamped_rows = [
        (listing_id, instant(modified_day), instant(ingestion_day), *rest)
        for listing_id, modified_day, ingestion_day, *rest in rows
    ]
    constants = {
        "validated_timestamp": instant(),
        "enc_id": "",
        "source_file_path": "",
        "posted_date_raw": instant(-28),
    }
    return spark.createDataFrame(timestamped_rows, schema).withColumns(
        {name: lit(value) for name, value in constants.items()}
    )


def test_monthly_merges_resume_after_crash_and_preserve_full_rows(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    history_df = read_table(spark, data_dir, "listing_history")
    table = CurrentTable(spark, f"{tmp_path}/current", history_df.schema)
    merge_by_month(table, history_df.filter(col("ingestion_time") < instant(91)))
    rows_before_crash = collect_dicts(table.read())
    with crash_on_write(monkeypatch, "current"):
        merge_by_month(table, history_df)
    assert_same_rows(collect_dicts(table.read()), rows_before_crash)

    merge_by_month(table, history_df)
    assert table.merge(history_df, "everything-again").isEmpty()
    assert_same_rows(
        collect_dicts(table.read().select(history_df.columns)),
        query_duckdb(data_dir, "{{plans/current_rows listing_history}}"),
    )


def test_merge_batch_is_idempotent(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    staged_df = read_table(spark, data_dir, "staged_listings")
    table = CurrentTable(
        spark,
        f"{tmp_path}/current",
        read_table(spark, data_dir, "listing_history").schema,
    )
    quarantine = BatchFolder(spark, f"{tmp_path}/quarantine")
    for label, expected_action in (
        ("1", "inserted"),
        ("1", "inserted"),
        ("2", "ignored"),
    ):
        report_df = merge_batch(table, quarantine, staged_df, label, RUN_TIME)
        assert collect_tuples(report_df.select("action").distinct()) == [
            (expected_action,)
        ]
    invalid_rows = query_duckdb(
        data_dir, "SELECT * FROM ({{plans/evaluated_rows}}) WHERE NOT is_valid"
    )
    assert_same_rows(
        collect_dicts(quarantine.read_label("1").drop("quarantine_timestamp")),
        invalid_rows,
    )


def test_merge_breaks_timestamp_ties_within_batch_by_highest_price(spark, tmp_path):
    batch_df = sightings(spark, *((1, 0, 0, "A", "x", price) for price in (5, 9, 7)))
    table = CurrentTable(spark, str(tmp_path), batch_df.schema)
    assert collect_tuples(table.merge(batch_df, "1").select("price")) == [(9,)]
    assert table.merge(sightings(spark, (1, 0, 0, "A", "x", 10)), "2").isEmpty()


def test_incremental_load_rewrites_only_affected_localities(spark, tmp_path):
    initial_df = sightings(
        spark,
        (1, 5, 5, "A", "left", 10),
        (2, 5, 5, "A", "quiet", 20),
        (3, 5, 5, "A", "busy", 30),
    )
    mart = LocalityMart(spark, str(tmp_path), initial_df.schema)
    mart.apply(initial_df, "1")
    mart.apply(
        sightings(
            spark,
            (1, 6, 9, "A", " ", 11),
            (2, 4, 9, "A", "older", 1),
            (4, 6, 9, "A", "busy", 50),
        ),
        "2",
    )

    assert sorted(collect_tuples(mart.report("2"))) == [
        ("A", "Unknown Locality", "added", 1, 11.0, 11, 11),
        ("A", "busy", "recomputed", 2, 40.0, 30, 50),
        ("A", "left", "removed", 0, None, None, None),
        ("A", "quiet", "kept", 1, 20.0, 20, 20),
    ]
    assert (mart.totals.read().count(), mart.totals.written_by("2").count()) == (3, 2)


def test_locality_lookup_does_not_shuffle_other_localities(spark, tmp_path):
    initial_df = sightings(
        spark,
        *(
            (listing_id, 5, 5, "A", f"place {listing_id % 50}", 10)
            for listing_id in range(100)
        ),
    )
    mart = LocalityMart(spark, str(tmp_path), initial_df.schema)
    mart.listings.merge(initial_df, "1")
    mart.listings.merge(
        sightings(spark, (3, 6, 9, "A", "place 4", 11), (4, 6, 9, "A", "place 3", 12)),
        "2",
    )

    locality_df = materialize_to_parquet(
        spark.createDataFrame([("A", "place 3")], ["city_name", "locality_name"]),
        "place",
    )
    listings_df = mart.listings_in(locality_df)
    assert sorted(collect_tuples(listings_df.select("listing_id", "price"))) == [
        (4, 12),
        (53, 10),
    ]
    plan_above_scan = get_executed_plan(listings_df).split("FileScan")[0]
    assert (
        "Exchange" not in plan_above_scan[plan_above_scan.rindex("BroadcastHashJoin") :]
    )


def test_snapshot_backfill_overwrites_only_requested_dates(spark, tmp_path):
    path = f"{tmp_path}/snapshots"
    backfill_snapshots(
        sightings(spark, (1, 0, 1, "A", "x", 10)),
        path,
        date(2024, 1, 2),
        date(2024, 1, 5),
    )
    corrected_df = sightings(spark, (1, 0, 1, "A", "x", 10), (1, 1, 1.5, "B", "x", 30))
    assert sorted(
        collect_tuples(
            backfill_snapshots(corrected_df, path, date(2024, 1, 4), date(2024, 1, 4))
        )
    ) == [
        (date(2024, 1, 3), "A", 1, 10.0, 0),
        (date(2024, 1, 4), "B", 1, 30.0, 1),
        (date(2024, 1, 5), "A", 1, 10.0, 1),
    ]
