"""Compare stage queries on a full dataset with reference results from Python's JSON parser and DuckDB."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthlake.jobs import queries
from hearthlake.periods import INTERIM_RUN_TIME, RUN_TIME, START_OF_JUNE
from tests import brute_force
from tests.support import assert_same_rows, query_duckdb, collect_dicts

RAW_ROWS_SQL = """
    SELECT content AS raw_json, parse_filename(file_path) AS source_file_name, file_path AS source_file_path,
        strlen(content) AS source_file_size, modified_time AS source_mod_time, city, source_name, source_type,
        arrival_time AS ingestion_time
    FROM ({{jobs/accepted_files}})
"""
COLUMN_RENAMES = {
    "source_mod_time": "source_file_modification_time",
    "city": "source_city",
}


@pytest.fixture(scope="module")
def flattened(data_dir):
    return [
        {
            COLUMN_RENAMES.get(name, name): value
            for name, value in raw_row.items()
            if name != "raw_json"
        }
        | listing
        for raw_row in query_duckdb(data_dir, RAW_ROWS_SQL)
        for listing in brute_force.flatten_page(raw_row["raw_json"])
    ]


def write_expected_stage_tables(output_dir, data_dir, flattened, get_run_time):
    """Write the scraped, staged and history tables expected from the landed files, and return their directory."""

    def write_table(name, rows):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    write_table(
        "scraped_listings",
        [
            row | {"ingestion_time": get_run_time(row["ingestion_time"])}
            for row in flattened
        ],
    )
    write_table("staged_listings", query_duckdb(output_dir, "{{plans/cleaned_rows}}"))
    valid_rows = query_duckdb(
        output_dir, "SELECT * FROM ({{plans/evaluated_rows}}) WHERE is_valid"
    )
    write_table(
        "listing_history",
        [row | {"validated_timestamp": row["ingestion_time"]} for row in valid_rows],
    )
    return output_dir


@pytest.fixture(scope="module")
def staged_dir(data_dir, flattened, tmp_path_factory):
    return write_expected_stage_tables(
        tmp_path_factory.mktemp("stages"),
        data_dir,
        flattened,
        lambda arrival_time: RUN_TIME,
    )


def collect_without_timestamp(df, column):
    assert df.filter(df[column].isNull()).isEmpty()
    return collect_dicts(df.drop(column))


def test_ingestion_returns_every_accepted_file_unchanged(spark, data_dir):
    actual = collect_without_timestamp(
        queries.bronze_ingest_files(spark, data_dir), "ingestion_time"
    )
    assert_same_rows(
        actual,
        query_duckdb(
            data_dir, f"SELECT * EXCLUDE (ingestion_time) FROM ({RAW_ROWS_SQL})"
        ),
    )


def test_flattening(spark, data_dir, flattened):
    actual = queries.bronze_flatten_listings(spark, data_dir)
    columns = actual.columns
    assert_same_rows(
        collect_dicts(actual),
        [{name: row[name] for name in columns} for row in flattened],
    )


def test_validated_rows(spark, data_dir):
    actual = collect_without_timestamp(
        queries.silver_validated_listings(spark, data_dir), "validated_timestamp"
    )
    sql = "SELECT * EXCLUDE (is_valid, {{plans/secondary_columns}}) FROM ({{plans/evaluated_rows}}) WHERE is_valid"
    assert_same_rows(actual, query_duckdb(data_dir, sql))


def test_quarantined_rows(spark, data_dir):
    actual = collect_without_timestamp(
        queries.silver_quarantine_listings(spark, data_dir), "quarantine_timestamp"
    )
    sql = "SELECT * EXCLUDE ({{plans/secondary_columns}}) FROM ({{plans/evaluated_rows}}) WHERE NOT is_valid"
    assert_same_rows(actual, query_duckdb(data_dir, sql))


def test_listing_counts_reconcile_per_file(spark, data_dir, staged_dir):
    sql = """
        SELECT source_file_path, source_name, count(*) AS listing_rows, count(*) FILTER (is_valid) AS validated_rows,
            count(*) FILTER (NOT is_valid) AS quarantined_rows,
            list_sort(list_distinct(flatten(list(failed_expectations)))) AS failed_rules
        FROM ({{plans/evaluated_rows}}) GROUP BY ALL
    """
    assert_same_rows(
        collect_dicts(queries.landing_to_silver_stream(spark, data_dir)),
        query_duckdb(staged_dir, sql),
    )


def test_full_refresh_produces_expected_city_summary(spark, data_dir, staged_dir):
    assert_same_rows(
        collect_dicts(queries.end_to_end_refresh(spark, data_dir)),
        query_duckdb(staged_dir, "{{jobs/gold_city_summary}}"),
    )


def test_incremental_city_summary_matches_full_refresh(
    spark, data_dir, flattened, tmp_path
):
    def get_run_time(arrival_time):
        return INTERIM_RUN_TIME if arrival_time < INTERIM_RUN_TIME else RUN_TIME

    expected = query_duckdb(
        write_expected_stage_tables(tmp_path, data_dir, flattened, get_run_time),
        "{{jobs/gold_city_summary}}",
    )
    assert_same_rows(
        collect_dicts(queries.end_to_end_incremental(spark, data_dir)), expected
    )


def test_schema_upgrade_backfills_new_fields(spark, data_dir, flattened, tmp_path):
    def get_run_time(arrival_time):
        return START_OF_JUNE if arrival_time < START_OF_JUNE else RUN_TIME

    sql = """
        SELECT listing_id, source_file_path, ingestion_time, price, sighting_count
        FROM ({{plans/current_rows listing_history}})
        JOIN (SELECT listing_id, count(*) AS sighting_count FROM listing_history GROUP BY 1) USING (listing_id)
    """
    pages = {
        row["file_path"]: row["content"]
        for row in query_duckdb(data_dir, "FROM landed_files")
    }
    expected = query_duckdb(
        write_expected_stage_tables(tmp_path, data_dir, flattened, get_run_time), sql
    )
    for row in expected:
        listings = filter(
            None, json.loads(pages[row["source_file_path"]])["resultList"]
        )
        listing = next(
            listing
            for listing in listings
            if str(row["listing_id"]) in str(listing.get("id"))
        )
        row["is_boosted"], row["energy_score"] = listing.get("isBoosted"), listing.get(
            "energyScore"
        )
        row["video_tour_seconds"] = listing.get("videoTour", {}).get("seconds")
    assert any(row["video_tour_seconds"] for row in expected)
    assert_same_rows(
        collect_dicts(queries.end_to_end_schema_upgrade(spark, data_dir)), expected
    )


def test_files_are_ingested_exactly_once_across_restarts(
    spark, data_dir, flattened, staged_dir
):
    counts_by_run = {run_no: Counter() for run_no in (1, 2, 3)}
    for row in collect_dicts(queries.end_to_end_restart(spark, data_dir)):
        counts_by_run[row["run_no"]][row["table_name"]] = row["row_count"]
    assert counts_by_run[2] == counts_by_run[3]
    first_run_rows = [
        row for row in flattened if row["ingestion_time"] < INTERIM_RUN_TIME
    ]
    for row_counts, rows in (
        (counts_by_run[1], first_run_rows),
        (counts_by_run[2], flattened),
    ):
        assert len(row_counts) == 13
        assert row_counts["bronze_raw"] == len(
            {row["source_file_path"] for row in rows}
        )
        routed_count = row_counts["silver_validated"] + row_counts["silver_quarantine"]
        assert (
            row_counts["bronze_flattened"]
            == row_counts["silver_cleaned"]
            == routed_count
            == len(rows)
        )
    assert counts_by_run[2]["listing_master"] == len(
        query_duckdb(staged_dir, "SELECT DISTINCT listing_id FROM listing_history")
    )
