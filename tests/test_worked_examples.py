"""Named queries on a few listings that are made up for the tests, with answers worked out by hand."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from hearthlake.audits import queries as audits
from hearthlake.history import queries as history
from hearthlake.periods import SNAPSHOT_DATE
from hearthlake.plans import marts
from hearthlake.plans.master import listing_master
from hearthlake.reports import queries as reports
from hearthlake.sources.tables import read_table
from hearthlake.spatial import queries as spatial
from hearthlake.storage.scratch import materialize_to_parquet
from tests.support import instant, collect_tuples

MILLION = 1_000_000
SNAPSHOT_DAY = 182

# A valid apartment listing of 1,000 sqft, so its price per sqft is price / 1,000.
DEFAULT_LISTING = {
    "source_name": "s",
    "source_city": "A",
    "source_file_path": "page",
    "source_file_modification_time": instant(),
    "ingestion_time": instant(),
    "city_name": "A",
    "locality_name": "x",
    "property_type": "Apartment",
    "property_title": "A flat with a view",
    "url": "http://homes.example",
    "price": 5 * MILLION,
    "covered_area_sqft": 1000.0,
    "bedrooms": 2,
    "image_count": 1,
}
# These overrides populate all 15 fields in the coverage score. The default listing populates only 3.
COMPLETE_LISTING_FIELDS = {
    **dict.fromkeys(
        [
            "project_name",
            "dev_name",
            "landmark",
            "detail_desc",
            "owner_name",
            "company_name",
        ],
        "Name",
    ),
    **dict.fromkeys(
        ["floor_no", "total_floors", "bathrooms", "latitude", "longitude"], 1
    ),
    **dict.fromkeys(["amenities", "lux_amenities"], ["Lift"]),
    "carpet_area_raw": "800",
    "carpet_area_unit": "sqft",
}


@pytest.fixture(scope="module")
def folder_of(data_dir, tmp_path_factory):
    """Return a factory that writes one Parquet table to a temporary directory and returns the directory path.

    Each row is `DEFAULT_LISTING` with overrides applied. Listing IDs default to a sequence starting at 1.
    """

    def write_table(row_overrides, table_name="listing_history"):
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(f"{data_dir}/{table_name}.parquet")
        )
        rows = [
            {**DEFAULT_LISTING, "listing_id": listing_id, **overrides}
            for listing_id, overrides in enumerate(row_overrides, 1)
        ]
        output_dir = tmp_path_factory.mktemp("tables")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
        return str(output_dir)

    return write_table


@pytest.fixture(scope="module")
def master(spark, folder_of):
    """Build a listing master with city A for price tests, B for freshness tests and C for coverage tests."""
    listings = [
        {
            "price": n * MILLION,
            "owner_id": n % 2,
            "user_type": "Owner" if n < 3 else "Agent",
        }
        for n in range(1, 6)
    ]
    listings += [
        {"locality_name": "y", "price": n * MILLION, "project_name": "P", "dev_id": 7}
        for n in (6, 8)
    ]
    listings += [{"locality_name": "y", "property_type": None, "project_name": ""}]
    listings += [
        {"city_name": "B", "posted_date_raw": instant(SNAPSHOT_DAY - age)}
        for age in (-1, 7, 8, 30, 31, 90, 91)
    ]
    listings += [{"city_name": "B", "modified_ts": instant(SNAPSHOT_DAY - 7)}]
    for complete_count, total_count in ((13, 16), (9, 16), (16, 20), (11, 20)):
        location = {
            "city_name": "C",
            "locality_name": f"{complete_count} of {total_count}",
        }
        listings += [location | COMPLETE_LISTING_FIELDS] * complete_count + [
            location
        ] * (total_count - complete_count)
    return materialize_to_parquet(
        listing_master(
            read_table(spark, folder_of(listings), "listing_history"), SNAPSHOT_DATE
        ),
        "master",
    )


def collect_sorted_rows(df, columns, condition="true"):
    return collect_tuples(
        df.filter(condition).select(columns.split()).orderBy(columns.split())
    )


def test_locality_summary(master):
    columns = "listing_count distinct_seller_count distinct_project_count p25_price median_price p75_price"
    summary_df = marts.locality_summary(master).filter("city_name = 'A'")
    assert collect_sorted_rows(summary_df, columns) == [
        (3, 0, 2, 5e6, 6e6, 8e6),
        (5, 2, 0, 2e6, 3e6, 4e6),
    ]
    assert collect_sorted_rows(
        summary_df,
        "avg_price owner_share broker_share apartment_share pct_with_project_name",
    ) == [
        (3e6, 0.4, 0.6, 1.0, 0.0),
        (6_333_333.33, 0.0, 0.0, 0.6667, 66.67),
    ]


def test_market_inventory_confidence_thresholds_are_5_and_20_listings(master):
    inventory_df = marts.market_inventory(master).dropDuplicates(["listing_count"])
    assert collect_sorted_rows(
        inventory_df, "listing_count benchmark_confidence is_dashboard_benchmark"
    ) == [
        *((count, "Low", False) for count in (1, 2)),
        *((count, "Medium", True) for count in (5, 8, 16)),
        (20, "High", True),
    ]


def test_price_benchmark_city_median_is_null_for_unknown_property_type(master):
    columns = (
        "median_price_per_sqft p10_price_per_sqft p90_price_per_sqft stddev_price "
        "city_median_ppsf_for_same_segment locality_ppsf_premium_vs_city_pct price_dispersion_index"
    )
    assert collect_sorted_rows(
        marts.price_benchmark(master), columns, "city_name = 'A'"
    ) == [
        (3000, 1000, 5000, 1_581_138.83, 4000, -25.0, 0.6667),
        (5000, 5000, 5000, None, None, None, 0.0),
        (6000, 6000, 8000, 1_414_213.56, 4000, 50.0, 0.3333),
    ]


def test_project_summary_excludes_unnamed_projects(master):
    columns = (
        "project_name dev_id dev_name listing_count avg_price median_price max_price"
    )
    assert collect_sorted_rows(
        marts.project_summary(master), columns, "city_name = 'A'"
    ) == [("P", 7, None, 2, 7e6, 6e6, 8e6)]


def test_freshness_summary_handles_boundary_and_null_ages(master):
    summary_df = marts.freshness_summary(master).filter("city_name = 'B'")
    assert collect_sorted_rows(
        summary_df, "new_last_7d_count new_last_30d_count modified_last_7d_count"
    ) == [(2, 4, 1)]
    assert collect_sorted_rows(
        summary_df, "stale_30d_count stale_60d_count stale_90d_count"
    ) == [(3, 2, 1)]
    age_columns = "avg_listing_age_days median_listing_age_days median_days_since_modified new_30d_share stale_90d_share"
    assert collect_sorted_rows(summary_df, age_columns) == [
        (36.57, 30, SNAPSHOT_DAY, 0.5, 0.125)
    ]


def test_quality_bands_begin_at_exactly_65_and_85(master):
    bands = collect_sorted_rows(
        marts.quality_coverage(master),
        "quality_score quality_band pct_with_landmark",
        "city_name = 'C'",
    )
    assert bands == [
        (64.0, "Low", 55.0),
        (65.0, "Medium", 56.25),
        (84.0, "Medium", 80.0),
        (85.0, "High", 81.25),
    ]


def test_tied_developers_share_a_rank(spark, folder_of):
    rows = [
        (1, "b", 10),
        (1, " a ", 11),
        (2, "", 12),
        (2, None, 12),
        (3, "c", None),
        (None, "d", 13),
    ]
    input_dir = folder_of(
        dict(zip(("dev_id", "dev_name", "psm_id"), row)) for row in rows
    )
    ranking_df = reports.developer_league(spark, input_dir)
    assert collect_sorted_rows(
        ranking_df,
        "dev_id dev_name listing_count project_count market_share supply_rank",
    ) == [
        (1, "a", 2, 2, 0.4, 1),
        (2, None, 2, 1, 0.4, 1),
        (3, "c", 1, 0, 0.2, 3),
    ]


def test_seller_concentration_breaks_ties_at_top_n_cutoff(spark, folder_of):
    input_dir = folder_of(
        {"owner_id": seller_id} for seller_id in (9, 9, 9, 8, 8, 8, 1, 2, 3, 4, None)
    )
    assert collect_tuples(reports.seller_concentration(spark, input_dir)) == [
        ("A", "x", 10, 6, 8, 0.9, approx(0.22))
    ]


def test_rollup_distinguishes_null_property_type_from_total(spark, folder_of):
    listings = [
        {},
        {"property_type": None, "covered_area_sqft": None},
        {"city_name": "B", "price": 8 * MILLION},
    ]
    rollup_df = reports.executive_rollup(
        spark, folder_of(listing | {"owner_id": 1} for listing in listings)
    )
    columns = "group_level property_type listing_count seller_count avg_price avg_price_per_sqft"
    assert collect_sorted_rows(rollup_df, columns, "city_name IS NULL") == [
        ("total", None, 3, 1, 6e6, 6500),
        ("type", None, 1, 1, 5e6, None),
        ("type", "Apartment", 2, 1, 6.5e6, 6500),
    ]


def test_price_bands_include_lower_bound(spark, folder_of):
    listings = [
        {"price": price} for price in (5 * MILLION - 1, 5 * MILLION, 100 * MILLION)
    ] + [{"bedrooms": 5}]
    assert sorted(
        collect_tuples(reports.inventory_price_matrix(spark, folder_of(listings)))
    ) == [
        ("A", "2 BHK", 3, 1, 1, 0, 0, 0, 1, 0.75),
        ("A", "5+ BHK", 1, 0, 1, 0, 0, 0, 0, 0.25),
    ]


def test_supply_calendar_fills_missing_months(spark, folder_of):
    input_dir = folder_of(
        {"available_from": date(2024, month, 1)} for month in (6, 8, 8, 10)
    )
    calendar_df = reports.possession_supply_calendar(spark, input_dir)
    expected = {
        7: (0, 0, 0),
        8: (2, 10 * MILLION, 2),
        9: (0, 0, 2),
        10: (1, 5 * MILLION, 3),
    }
    assert sorted(collect_tuples(calendar_df)) == [
        ("A", date(2024, month, 1), *row) for month, row in expected.items()
    ]


def test_search_breaks_ties_by_id_and_counts_matches_before_pagination(
    spark, folder_of
):
    match = {
        "possession_status": "READY-TO-MOVE",
        "amenities": ["Security", "Lift"],
        "price": 20 * MILLION,
    }
    mismatches = [
        {"price": 20 * MILLION + 1},
        {"amenities": ["lift", "Security"]},
        {"bedrooms": 4},
    ]
    listings = (
        [match] * 26
        + [match | {"price": MILLION}]
        + [match | mismatch for mismatch in mismatches]
    )
    actual = collect_sorted_rows(
        reports.explorer_listing_search(spark, folder_of(listings)),
        "result_no listing_id match_count",
    )
    assert actual == [
        (result_no, listing_id, 27)
        for result_no, listing_id in enumerate([27, *range(1, 25)], 1)
    ]


def test_underpriced_listings_are_at_or_below_80_percent_of_median(spark, folder_of):
    listings = [
        {"price": price}
        for price in (800_080, 800_090, 1_000_100, 1_000_100, 1_000_100)
    ]
    listings += [listing | {"locality_name": None} for listing in listings] + [
        listing | {"bedrooms": 3} for listing in listings[::2]
    ]
    underpriced_df = reports.underpriced_listings(spark, folder_of(listings))
    assert collect_tuples(underpriced_df) == [
        (1, "A", "x", 800.08, 1000.1, 5, approx(20))
    ]


def test_amenity_counts_once_per_listing_with_price_per_sqft(spark, folder_of):
    listings = [
        {
            "amenities": ["Lift", "Pool", "Pool"],
            "lux_amenities": ["Pool"],
            "price": 10 * MILLION,
        },
        {"amenities": ["", None], "lux_amenities": ["Lift"]},
        {"amenities": ["Gym"], "covered_area_sqft": None},
    ]
    assert sorted(
        collect_tuples(reports.amenity_price_premium(spark, folder_of(listings)))
    ) == [
        ("A", "Lift", 2, 0, 7500, None, None),
        ("A", "Pool", 1, 1, 10_000, 5000, 2.0),
    ]


def test_change_feed_detects_array_reordering_and_ignores_untracked_columns(
    spark, folder_of
):
    before = [{"amenities": ["Lift", "Pool"]}, {}]
    after = [{"amenities": ["Pool", "Lift"], "price": MILLION}, {"bedrooms": 3}, {}]
    after = [
        listing | {"listing_id": listing_id, "ingestion_time": instant(91)}
        for listing_id, listing in enumerate(after, 1)
    ]
    assert sorted(
        collect_tuples(history.snapshot_change_feed(spark, folder_of(before + after)))
    ) == [
        (1, "update", ["price", "amenities"], 5 * MILLION, MILLION),
        (3, "insert", [], None, 5 * MILLION),
    ]


def make_sighting(listing_id, day, price_millions):
    return {
        "listing_id": listing_id,
        "source_file_modification_time": instant(day),
        "price": price_millions * MILLION,
    }


def test_weekly_rates_use_latest_observation_and_skip_empty_weeks(spark, folder_of):
    input_dir = folder_of(
        [
            make_sighting(1, 0, 9),
            make_sighting(1, 6.9, 1),
            make_sighting(1, 7, 2),
            make_sighting(1, 28, 4),
        ]
    )
    assert collect_sorted_rows(
        history.weekly_rate_trend(spark, input_dir),
        "week_start median_rate weekly_ratio moving_avg_rate",
    ) == [
        (date(2024, 1, 1), 1000, None, 1000),
        (date(2024, 1, 8), 2000, 2.0, 1500),
        (date(2024, 1, 29), 4000, None, 3000),
    ]


def test_price_index_chains_geometric_means_of_consecutive_months(spark, folder_of):
    observations = [
        make_sighting(1, 0, 1),
        make_sighting(1, 31, 8),
        make_sighting(2, 30, 2),
        make_sighting(2, 59, 1),
        make_sighting(1, 91, 4),
        make_sighting(1, 121, 3),
    ]
    assert sorted(
        collect_tuples(
            history.repeat_listing_price_index(spark, folder_of(observations))
        )
    ) == [
        ("A", date(2024, 2, 1), 2, 1, 1, approx(2), approx(200)),
        ("A", date(2024, 5, 1), 1, 1, 0, approx(0.75), approx(150)),
    ]


def test_heatmap_cell_indices_round_down(spark, folder_of):
    points = [
        (0.25, -0.01, 1),
        (0.49, -0.25, 3),
        (0.24, 0.0, 5),
        (0.0, 0.0, 7),
        (91.0, 0.0, 7),
    ]
    input_dir = folder_of(
        {"latitude": lat, "longitude": lon, "price": price_millions * MILLION}
        for lat, lon, price_millions in points
    )
    cells_df = spatial.geo_grid_heatmap(spark, input_dir).filter("cells_per_degree = 4")
    assert sorted(collect_tuples(cells_df)) == [
        (4, 0, 0, 1, 5 * MILLION, 5000),
        (4, 1, -1, 2, MILLION, 2000),
    ]


def test_quarantine_alert_fires_when_rate_exceeds_twice_four_week_baseline(
    spark, folder_of
):
    counts_by_day = {0: (1, 10), 28: (2, 10), 29: (5, 10), 30: (9, 9), 59: (10, 10)}
    rows = [
        {"ingestion_time": instant(day), "image_count": int(row_index >= failed_count)}
        for day, (failed_count, total_count) in counts_by_day.items()
        for row_index in range(total_count)
    ]
    alerts_df = audits.quarantine_rate_alerts(spark, folder_of(rows, "staged_listings"))
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            alerts_df, "load_date quarantine_rate baseline_rate is_alert"
        )
    ]
    assert actual == [
        (0.1, None, False),
        (0.2, 0.1, False),
        (0.5, 0.2, True),
        (1.0, 0.35, False),
        (1.0, None, False),
    ]


def test_rule_failure_report_counts_single_and_multiple_rule_failures(spark, folder_of):
    rows = [
        {"image_count": 0},
        {"listing_id": 1, "image_count": 0, "price": 1},
        {"listing_id": None},
        {},
    ]
    report_df = audits.rule_failure_report(spark, folder_of(rows, "staged_listings"))
    assert report_df.count() == 11
    columns = "rule_name failed_rows sole_failure_rows failed_listings failed_share"
    assert collect_sorted_rows(report_df, columns, "failed_rows > 0") == [
        ("has_images", 2, 1, 1, 0.5),
        ("listing_id_exists", 1, 0, 0, 0.25),
        ("listing_id_positive", 1, 0, 0, 0.25),
        ("price_reasonable", 1, 0, 1, 0.25),
    ]


def test_cleaning_loss_report_assigns_one_outcome_per_scraped_value(spark, folder_of):
    rows = [
        {"listing_id": "1", "bedrooms": raw_value}
        for raw_value in (None, " N/A ", "5+", "\t", "Studio", "3.0")
    ]
    report_df = audits.cleaning_loss_report(spark, folder_of(rows, "scraped_listings"))
    assert sorted(
        collect_tuples(report_df.filter("column_name IN ('bedrooms', 'listing_id')"))
    ) == [
        ("bedrooms", 1, 1, 3, 1, "", 1),
        ("listing_id", 0, 0, 0, 6, None, 0),
    ]
