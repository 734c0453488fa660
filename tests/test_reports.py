"""Test market reports on small hand-built datasets with known results."""

from datetime import date

import pytest

from hearthlake.history.survival import survival_curves
from hearthlake.plans.derive import measured_rate
from hearthlake.reports import pricing, supply
from hearthlake.reports.benchmarks import rate_benchmarks
from hearthlake.spatial.nearby import repair_positions
from tests.support import instant, collect_tuples


def test_city_benchmark_includes_localities_without_a_benchmark(spark):
    rows = (
        [("A", "x", 10.0)] * 5
        + [("A", "Unknown Locality", 30.0)] * 7
        + [("A", "y", 20.0), ("A", "y", None)]
    )
    listings = spark.createDataFrame(
        rows + [("B", "x", 5.0)] * 4, ["city_name", "locality_name", "rate"]
    )
    assert set(collect_tuples(rate_benchmarks(listings))) == {
        ("A", "x", 5, 10.0),
        ("A", None, 13, 30.0),
    }


def test_typo_detection_identifies_suspect_column_from_stated_rate_or_typical_area(
    spark,
):
    homes = [
        (5_000_000, 9000.0, 5000.0),
        (50_000_000, 1000.0, 50_000.0),
        (500_000, 1000.0, None),
    ]
    homes += [(6_000_000, 10_000.0, None), (500_000, 9000.0, None)]
    homes += [
        (20_000_000, 1000.0, None),
        (5_000_000, None, 5000.0),
        (5_000_000, 0.0, 0.0),
    ]
    homes += [(5_000_000, 1000.0, 5000.0)] * 5
    base_columns = [
        "listing_id",
        "city_name",
        "locality_name",
        "property_type",
        "bedrooms",
    ]
    rows = [
        (listing_id, "A", "x", "Apartment", 2, *home)
        for listing_id, home in enumerate(homes)
    ]
    listings = spark.createDataFrame(
        rows, [*base_columns, "price", "covered_area_sqft", "sqft_price"]
    )
    typos = pricing.find_likely_typos(listings.withColumn("rate", measured_rate()))
    assert sorted(
        collect_tuples(typos.select("listing_id", "suspect_column", "likely_value"))
    ) == [
        (0, "covered_area_sqft", 1000),
        (1, "price", 5_000_000),
        (2, "price", 5_000_000),
        (3, "covered_area_sqft", 1200),
        (4, "unknown", None),
    ]


def test_carpet_rates_use_only_plausible_areas_in_known_units(spark):
    areas = [
        ("1,100", "sq.ft."),
        ("100", "Sq-yrd"),
        ("2001", "sqft"),
        ("0", "sqft"),
        ("900", None),
        ("big", "sqft"),
    ]
    columns = [
        "city_name",
        "locality_name",
        "price",
        "covered_area_sqft",
        "carpet_area_raw",
        "carpet_area_unit",
    ]
    listings = spark.createDataFrame(
        [("A", "x", 4_000_000, 2000.0, *area) for area in areas], columns
    )
    rates = pricing.carpet_rates(listings.withColumn("rate", measured_rate()))
    assert collect_tuples(rates) == [("A", "x", 2, 0.5, 2000.0, 4000.0)]


def test_permit_is_valid_until_month_end(spark):
    homes = [
        (1, "Dec '24", "Jun '24"),
        (10, "Dec '24", "Jul '24"),
        (100, "Dec '24", "Dec '24"),
    ]
    homes += [
        (1000, "Under Construction", "soon"),
        (10_000, "Ready to Move", "Jan '20"),
    ]
    listings = spark.createDataFrame(
        homes, ["price", "possession_status", "rera_validity"]
    ).selectExpr("*", "'A' AS city_name", "7 AS psm_id", "date(NULL) AS available_from")
    risks = supply.permit_risks(listings, date(2024, 7, 1))
    assert collect_tuples(risks) == [
        (7, "A", 4, 1, 1, 1, 11, date(2024, 6, 30), date(2024, 12, 1))
    ]


def test_permit_risks_return_one_row_per_project_across_city_spellings(spark):
    cities = ["Unknown City"] * 3 + ["Northby"] * 2 + ["NORTHBY"]
    listings = spark.createDataFrame(
        [(city, 7, 10) for city in cities], ["city_name", "psm_id", "price"]
    ).selectExpr(
        "*",
        "'Under Construction' AS possession_status",
        '"Jan \'20" AS rera_validity',
        "date(NULL) AS available_from",
    )
    risks = supply.permit_risks(listings, date(2024, 7, 1))
    assert collect_tuples(
        risks.select("psm_id", "city_name", "expired_count", "exposed_price")
    ) == [(7, "Northby", 6, 60)]


def compute_survival_curve(spark, sighting_days):
    """Return sorted (days on market, ended spells, censored spells, spells at risk, survival probability) tuples."""
    rows = [
        ("A", listing_id, instant(day), 1)
        for listing_id, days in sighting_days.items()
        for day in days
    ]
    columns = ["source_city", "listing_id", "source_file_modification_time", "price"]
    return sorted(
        collect_tuples(
            survival_curves(spark.createDataFrame(rows, columns)).drop("source_city")
        )
    )


def test_relisting_ends_previous_spell_and_starts_a_new_one(spark):
    assert compute_survival_curve(
        spark, {1: [0, 5, 40, 50], 2: [22, 36, 50], 3: [0, 15]}
    ) == [
        (0, 2, 0, 5, pytest.approx(3 / 5)),
        (5, 1, 0, 3, pytest.approx(2 / 5)),
        (10, 0, 1, 2, pytest.approx(2 / 5)),
        (28, 0, 1, 1, pytest.approx(2 / 5)),
    ]


def test_active_listings_are_right_censored(spark):
    sighting_days = {
        1: [0, 0],
        2: [0, 10],
        3: [76, 86],
        4: [65, 75, 85],
        5: [70, 80, 90, 100],
    }
    assert compute_survival_curve(spark, sighting_days) == [
        (0, 1, 0, 5, pytest.approx(0.8)),
        (10, 1, 1, 4, pytest.approx(0.6)),
        (20, 1, 0, 2, pytest.approx(0.3)),
        (30, 0, 1, 1, pytest.approx(0.3)),
    ]


def test_positions_are_validated_against_locality_centre(spark):
    centre = (18.5, 173.8)
    cases = [((1, *centre), ("confirmed", *centre))] * 5 + [
        ((1, 173.81, 18.51), ("swapped", 18.51, 173.81)),
        ((1, 19.5, 173.8), ("misplaced", *centre)),
        ((1, 0.0, 0.0), ("missing", *centre)),
        ((2, 10.0, 20.0), ("unchecked", 10.0, 20.0)),
        ((None, 10.0, None), ("missing", None, None)),
    ]
    rows = [(listing_id, *inputs) for listing_id, (inputs, _) in enumerate(cases)]
    repaired = repair_positions(
        spark.createDataFrame(
            rows, ["listing_id", "locality_id", "latitude", "longitude"]
        )
    )
    assert [row[2:] for row in sorted(collect_tuples(repaired))] == [
        expected for _, expected in cases
    ]
