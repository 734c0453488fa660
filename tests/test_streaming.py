"""Test stateful streams with out-of-order data, arbitrary batch boundaries and crashes."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from hearthlake.operators.rules import Rule
from hearthlake.schema import SEEN_AT
from hearthlake.sources.tables import read_table
from hearthlake.streaming import (
    deliveries,
    listings,
    queries,
    recovery,
    scoring,
    sellers,
)
from tests.support import (
    assert_same_rows,
    crash_on_write,
    query_duckdb,
    instant,
    collect_dicts,
    collect_tuples,
)

SIGHTING_SCHEMA = "listing_id long, source_file_modification_time timestamp, price long"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a DataFrame to a Parquet source and returns that source as a stream."""

    def append(df, source_name="feed"):
        df.write.mode("append").parquet(str(tmp_path / source_name))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / source_name))

    return append


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def scattered_halves(table):
    """Split a table in two by hash, ignoring load, file and time boundaries."""
    in_first_batch = xxhash64("listing_id", "source_file_path") % 2 == 0
    return table.filter(in_first_batch), table.filter(~in_first_batch)


def ordered_halves(table):
    in_first_batch = col("ingestion_time") < instant(130)
    return table.filter(in_first_batch), table.filter(~in_first_batch)


CRASH_RECOVERY_CASES = {
    "stream_city_inventory": (
        listings.track_city_inventory,
        "listing_history",
        scattered_halves,
        "city_totals",
    ),
    "stream_distinct_versions": (
        listings.pass_new_versions,
        "listing_history",
        scattered_halves,
        "versions",
    ),
    "stream_listing_spells": (
        listings.track_spells,
        "listing_history",
        scattered_halves,
        "spells",
    ),
    "stream_price_drop_alerts": (
        listings.alert_on_price_drops,
        "listing_history",
        ordered_halves,
        "alerts",
    ),
    "stream_source_volume": (
        deliveries.track_source_volume,
        "scraped_listings",
        scattered_halves,
        "windows",
    ),
    "stream_late_files": (
        deliveries.flag_late_files,
        "scraped_listings",
        ordered_halves,
        "high_water_marks",
    ),
}


@pytest.mark.parametrize("name", CRASH_RECOVERY_CASES)
def test_results_are_unchanged_by_rebatching_and_crash_recovery(
    spark, data_dir, deliver, folder, monkeypatch, name
):
    job, table, split, sink_name = CRASH_RECOVERY_CASES[name]
    first_batch, second_batch = split(read_table(spark, data_dir, table))
    job(deliver(first_batch), folder)
    stream = deliver(second_batch)
    with crash_on_write(monkeypatch, sink_name):
        job(stream, folder)
    assert_same_rows(
        collect_dicts(job(stream, folder)),
        query_duckdb(data_dir, "{{streaming/" + name + "}}"),
    )


def test_crash_after_write_does_not_duplicate_versions(
    spark, deliver, folder, monkeypatch
):
    df = spark.createDataFrame(
        [(1, None, 5), (1, None, 5)],
        "listing_id long, modified_ts timestamp, price long",
    )
    stream = deliver(df)
    with crash_on_write(monkeypatch, "versions", finished=True):
        listings.pass_new_versions(stream, folder)
    listings.pass_new_versions(stream, folder)
    assert collect_tuples(listings.pass_new_versions(deliver(df), folder)) == [
        (1, None, 5)
    ]


@pytest.mark.parametrize("ahead", [0, 1])
def test_quarantine_recovery_is_independent_of_stream_arrival_order(
    spark, data_dir, deliver, folder, ahead
):
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("staged_listings", "listing_history")
    ]
    for active_side in (ahead, 1 - ahead):
        streams = [
            deliver(table if side == active_side else table.limit(0), f"feed_{side}")
            for side, table in enumerate(inputs)
        ]
        outcomes = recovery.track_recoveries(*streams, folder)
    assert_same_rows(
        collect_dicts(outcomes),
        query_duckdb(data_dir, "{{streaming/stream_quarantine_recovery}}"),
    )


def test_late_sighting_merges_spells_exactly_at_gap_threshold(spark, deliver, folder):
    sightings = [
        (1, instant(0), 5),
        (1, instant(28), 7),
        (1, instant(42, microseconds=1), 9),
    ]
    assert (
        listings.track_spells(
            deliver(spark.createDataFrame(sightings, SIGHTING_SCHEMA)), folder
        ).count()
        == 3
    )
    spells = listings.track_spells(
        deliver(spark.createDataFrame([(1, instant(14), 3)] * 2, SIGHTING_SCHEMA)),
        folder,
    )
    assert sorted(collect_tuples(spells)) == [
        (1, instant(0), instant(28), 4, 3, 7),
        (1, sightings[2][1], sightings[2][1], 1, 9, 9),
    ]


def priced(spark, rows):
    """Build a listing history DataFrame from (listing ID, ingestion day, modified day, price) tuples."""
    records = [
        (listing_id, instant(ingestion_day), instant(modified_day), price)
        for listing_id, ingestion_day, modified_day, price in rows
    ]
    df = spark.createDataFrame(
        records,
        "listing_id long, ingestion_time timestamp, modified_ts timestamp, price long",
    )
    return df.selectExpr(
        "*",
        "ingestion_time AS validated_timestamp",
        "'' AS enc_id",
        "'' AS source_file_path",
    )


@pytest.mark.parametrize("split", [False, True])
def test_price_drop_alerts_compare_complete_loads_across_batches(
    spark, deliver, folder, split
):
    # Cases by listing ID: a drop of exactly 5% (1), a drop just under 5% (2), a stale update (3),
    # an initial load (4), and drops that are reversed (5) or increased (6) within the same load.
    first_batch = [(1, 1, 1, 1000), (2, 1, 1, 1000), (3, 1, 1, 1000), (4, 2, 1, 1000)]
    first_batch += [(5, 1, 1, 1000), (5, 2, 2, 500), (6, 1, 1, 1000), (6, 2, 2, 970)]
    second_batch = [
        (1, 2, 2, 950),
        (2, 2, 2, 951),
        (3, 2, 0, 500),
        (4, 2, 2, 500),
        (5, 2, 3, 990),
        (6, 2, 3, 940),
    ]
    for batch in [first_batch, second_batch] if split else [first_batch + second_batch]:
        alerts = listings.alert_on_price_drops(deliver(priced(spark, batch)), folder)
    assert sorted(collect_tuples(alerts)) == [
        (1, instant(2), 1000, 950, ""),
        (6, instant(2), 1000, 940, ""),
    ]


SCRAPED_SCHEMA = f"source_name string, ingestion_time timestamp, source_file_path string, {SEEN_AT} timestamp"


@pytest.mark.parametrize("split", [False, True])
def test_files_are_late_only_when_over_a_day_behind_high_water_mark(
    spark, deliver, folder, split
):
    late_row = ("a", instant(21), "late", instant(9, seconds=-1))
    first_batch = [
        ("a", instant(20), "mark", instant(10)),
        ("a", instant(21), "new", instant(19)),
        late_row,
    ]
    first_batch += [("b", instant(21), "new", instant(19))]
    second_batch = [
        late_row,
        ("a", instant(21), "just in time", instant(9)),
        ("b", instant(21), "first load", instant(0)),
    ]
    for batch in [first_batch, second_batch] if split else [first_batch + second_batch]:
        late_files = deliveries.flag_late_files(
            deliver(spark.createDataFrame(batch, SCRAPED_SCHEMA)), folder
        )
    assert collect_tuples(late_files) == [
        ("a", instant(21), "late", instant(10), 2, 86_401)
    ]


def test_window_start_is_inclusive_and_files_are_counted_once_across_batches(
    spark, deliver, folder
):
    for rows in (
        [("one", instant(10), "7")],
        [("one", instant(10), None), ("two", instant(17), "8")],
    ):
        batch = spark.createDataFrame(
            [("a", instant(), *row) for row in rows],
            f"{SCRAPED_SCHEMA}, listing_id string",
        )
        windows = deliveries.track_source_volume(deliver(batch), folder)
    counts = {day: (2, 1, 1) if day <= 10 else (1, 0, 1) for day in range(4, 18)}
    assert sorted(collect_tuples(windows)) == [
        ("a", instant(day), instant(day + 7), *counts[day]) for day in counts
    ]


def test_quarantine_recovery_matches_within_two_weeks_and_prunes_old_events(
    spark, deliver, folder, tmp_path
):
    def run_batch(rejected_events, valid_events):
        inputs = (
            [(listing_id, event_time, 0) for listing_id, event_time in events]
            for events in (rejected_events, valid_events)
        )
        streams = [
            deliver(spark.createDataFrame(rows, SIGHTING_SCHEMA), f"feed_{n}")
            for n, rows in enumerate(inputs)
        ]
        return sorted(
            collect_tuples(
                recovery.track_recoveries(
                    *streams, folder, rules=[Rule("priced", "price > 0")]
                )
            )
        )

    valid_events = [(1, instant(0)), (1, instant(14)), (2, instant(14, microseconds=1))]
    expected_initial = [(1, instant(0), instant(14)), (2, instant(0), None)]
    assert (
        run_batch([(1, instant(0)), (2, instant(0)), (-3, instant(0))], valid_events)
        == expected_initial
    )

    # Deliberately corrupt the earlier event files so the test fails if they are read again.
    for file in tmp_path.glob("job/events/**/*.parquet"):
        file.write_bytes(b"junk")
    actual = run_batch([(1, instant(90))], [(1, instant(93)), (1, instant(91))])
    assert actual == sorted([*expected_initial, (1, instant(90), instant(91))])


def test_scores_fall_back_to_city_benchmark_and_are_appended_once(
    spark, deliver, folder
):
    benchmarks = spark.createDataFrame(
        [("A", "x", 1000.1), ("A", None, 2000.0)],
        "city_name string, locality_name string, median_rate double",
    )
    cases = {
        ("A", " x", 800_080): ("locality", "near"),
        ("A", "x", 800_070): ("locality", "below"),
        ("A", "y", 2_400_000): ("city", "near"),
        ("A", None, 2_400_010): ("city", "above"),
        (None, "x", 1_000_000): ("none", None),
    }
    schema = "listing_id long, city_name string, locality_name string, price long"
    df = spark.createDataFrame(
        [(listing_id, *case) for listing_id, case in enumerate(cases)], schema
    )
    df = df.withColumns(
        {"covered_area_sqft": lit(1000.0), "source_file_path": lit("page")}
    )
    scoring.score_stream(
        deliver(df.filter("listing_id < 2")), folder, benchmarks, rules=()
    )
    scores = scoring.score_stream(
        deliver(df.filter("listing_id >= 2")), folder, benchmarks, rules=()
    )
    assert collect_tuples(
        scores.orderBy("listing_id").select("benchmark_level", "verdict")
    ) == list(cases.values())


def assert_heavy_sellers(actual, true_counts):
    total = sum(true_counts.values())
    assert {
        seller for seller, count in true_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for seller, estimate, reported_total in actual:
        assert reported_total == total
        assert true_counts[seller] >= 0.004 * total
        assert abs(estimate - true_counts[seller]) <= 0.001 * total


def test_heavy_sellers_in_listing_history(spark, data_dir):
    counts = query_duckdb(
        data_dir,
        "SELECT owner_id, count(*) AS n FROM listing_history WHERE owner_id IS NOT NULL GROUP BY 1",
    )
    assert_heavy_sellers(
        collect_tuples(queries.approx_heavy_sellers(spark, data_dir)),
        {row["owner_id"]: row["n"] for row in counts},
    )


def test_heavy_sellers_when_cardinality_exceeds_sketch_capacity(spark, deliver, folder):
    seller_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 WHEN id % 999 > 1 THEN id END"
    df = spark.range(400_000).selectExpr("id", f"{seller_expr} AS owner_id")
    sellers.track_heavy_sellers(deliver(df.filter("id < 150000")), folder)
    actual = sellers.track_heavy_sellers(deliver(df.filter("id >= 150000")), folder)
    assert_heavy_sellers(
        collect_tuples(actual),
        dict(collect_tuples(df.dropna().groupBy("owner_id").count())),
    )
