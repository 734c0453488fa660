"""The stage transformations on hand-made rows. All broken JSON here is made up for the tests."""

from datetime import date

import pytest

from hearthlake.plans import derive
from hearthlake.plans.cleaning import clean_listings
from hearthlake.plans.flatten import flatten_pages
from hearthlake.plans.master import listing_master
from hearthlake.plans.quality import LISTING_RULES, evaluate_rules, relax_rules
from hearthlake.schema import PayloadField
from hearthlake.sources.landing import RAW_SCHEMA
from hearthlake.sources.tables import read_table
from tests import brute_force
from tests.support import (
    get_executed_plan,
    instant,
    collect_dicts,
    settings,
    get_shuffle_columns,
    collect_tuples,
)

PAGES = [
    '{"resultList":[{"id":7,"price":"77","loc":1.5,"pmtLat":12,"pmtLong":"NaN","imgCt":3000000000,"Price":1}]}',
    '{"resultList":[{"url":{"a": [1]},"allImgPath":["a",null,"a",1],"psmAmenDesc":"z","price":{"x":1},"oid":true}]}',
    '{"before":[{}],"resultList":[{"id":"1"},null,{"id":"1"},{}],"after":1}',
    '{"resultList":[{"id":"1","price":[1],"landmarkDetails":{"id":"2"}},{"id":"3","price":9223372036854775808}]}',
    '{"resultList":[{"id":"1"},{"id":"2"',
    '{"resultList":[{"id":"1"}],"after":',
    '{"resultList":[{"id":"1","allImgPath":["a",oops]},{"id":"2"}]}',
    '{"resultList":[{"id":"1","url":"bad \\q escape"},{"id":"2"}]}',
    '{"resultList":{"id":"1"}}',
    '[{"resultList":[{"id":"1"}]}]',
    '{"ResultList":[{"id":"1"}]}',
    '{"resultList":[]}',
    '{"resultList":null}',
    "<html>",
    " ",
]


def test_flatten_handles_malformed_and_edge_case_pages(spark):
    raw_rows = [
        (text, "name", "path", n, instant(), "city", "source", "type", instant())
        for n, text in enumerate(PAGES)
    ]
    rows = collect_dicts(flatten_pages(spark.createDataFrame(raw_rows, RAW_SCHEMA)))
    for index, content in enumerate(PAGES):
        actual = [
            dict(list(row.items())[8:])
            for row in rows
            if row["source_file_size"] == index
        ]
        assert actual == brute_force.flatten_page(content), content


def test_nested_field_type_mismatch_nulls_only_that_field(spark):
    fields = [
        PayloadField("tour.seconds", "seconds", "bigint"),
        PayloadField("tour.hd", "hd", "boolean"),
    ]
    cases = {
        '{"seconds":5,"hd":true,"more":[1]}': (5, True),
        '{"seconds":"5","hd":false}': (None, False),
        '{"seconds":{"seconds":5},"hd":"true"}': (None, None),
        '{"Seconds":5,"hd":1}': (None, None),
        '{"seconds":9223372036854775808,"hd":true}': (None, True),
        **dict.fromkeys(
            [
                '{"seconds":1.5}',
                '[{"seconds":5}]',
                '"{\\"seconds\\":5}"',
                '""',
                "5",
                "null",
            ],
            (None, None),
        ),
    }
    listings = ",".join(
        f'{{"tour":{tour},"id":"{index}"}}' for index, tour in enumerate(cases)
    )
    raw_rows = [
        (
            f'{{"resultList":[{listings}]}}',
            "name",
            "path",
            1,
            instant(),
            "city",
            "source",
            "type",
            instant(),
        )
    ]
    df = flatten_pages(
        spark.createDataFrame(raw_rows, RAW_SCHEMA), [PayloadField("id", "id"), *fields]
    )
    assert [row[8:] for row in collect_tuples(df)] == [
        (str(index), *expected) for index, expected in enumerate(cases.values())
    ]


def test_stage_output_schema_matches_next_stage_input(spark, data_dir):
    scraped_df, staged_df, history_df = (
        read_table(spark, data_dir, name)
        for name in ("scraped_listings", "staged_listings", "listing_history")
    )
    assert (
        flatten_pages(spark.createDataFrame([], RAW_SCHEMA)).dtypes == scraped_df.dtypes
    )
    assert clean_listings(scraped_df).dtypes == staged_df.dtypes
    master_df = listing_master(history_df, date(2024, 7, 1))
    assert (master_df.dtypes[:78], len(master_df.columns)) == (history_df.dtypes, 116)


def test_cleaning_skips_missing_columns(spark):
    schema = "price string, bedrooms string, modified_date_raw string, source_file_modification_time timestamp"
    df = spark.createDataFrame([("12", " 3.0\t", " today ", instant(5.5))], schema)
    assert collect_tuples(clean_listings(df)) == [
        (12, 3, "today", instant(5.5), instant(5))
    ]


VALID_LISTING = {
    "listing_id": 1,
    "price": 500_000,
    "covered_area_sqft": 100.0,
    "bedrooms": 10,
    "bathrooms": 1,
    "floor_no": 4,
    "total_floors": 4,
    "property_title": "x" * 15,
    "url": "9a",
    "latitude": -90.0,
    "longitude": 180.0,
    "image_count": 1,
}
VALIDATION_CASES = [
    ({}, []),
    (dict.fromkeys(["covered_area_sqft", "bathrooms", "total_floors", "latitude"]), []),
    ({"listing_id": None}, ["listing_id_exists", "listing_id_positive"]),
    (
        {"listing_id": 0, "price": 1_000_000_001},
        ["listing_id_positive", "price_reasonable"],
    ),
    (
        {"covered_area_sqft": 99.9, "bathrooms": 11},
        ["covered_area_valid", "bathrooms_valid"],
    ),
    ({"bedrooms": None, "floor_no": 5}, ["bedrooms_valid", "floor_within_building"]),
    (
        {"property_title": " " + "\U0001f3e0" * 14 + " ", "url": "HTTP://a"},
        ["title_length", "url_valid"],
    ),
    (
        {"latitude": None, "longitude": 999.0, "image_count": None},
        ["coordinates_valid_if_present", "has_images"],
    ),
]


def test_rules_handle_boundary_values_and_nulls(spark):
    df = spark.createDataFrame(
        [VALID_LISTING | overrides for overrides, _ in VALIDATION_CASES]
    )
    actual = collect_tuples(
        evaluate_rules(df).select(
            "failed_expectations", "failed_expectation_count", "is_valid"
        )
    )
    assert actual == [
        (failed_rules, len(failed_rules), not failed_rules)
        for _, failed_rules in VALIDATION_CASES
    ]


def test_relax_rules_rejects_unknown_rule():
    with pytest.raises(ValueError, match="has_photos"):
        relax_rules(LISTING_RULES, drop=["has_photos"])


def test_unverified_price_per_sqft_is_neither_outlier_nor_benchmark(spark):
    cases = {
        (1_000_000, 800.0, 5.0): (1250.0, False, 1250.0),
        (1_000_000, None, 1000.0): (1000.0, None, None),
        (1_000_000, None, 200_000.0): (200_000.0, True, None),
        (1_000_000, 0.0, 1000.0): (1000.0, False, 1000.0),
        (50_000_000, 10_001.0, None): (4999.5, True, None),
        (499_995, 1000.0, None): (500.0, False, 500.0),
        (None, 800.0, 1000.0): (None, True, None),
    }
    df = spark.createDataFrame(
        list(cases), "price long, covered_area_sqft double, sqft_price double"
    )
    rates = derive.price_rates()
    columns = (
        rates[name].alias(name)
        for name in ("price_per_sqft", "is_ppsf_outlier", "benchmark_price_per_sqft")
    )
    assert collect_tuples(df.select(*columns)) == list(cases.values())


def test_master_scans_twice_and_shuffles_full_rows_once(spark, data_dir):
    master_df = listing_master(
        read_table(spark, data_dir, "listing_history"), date(2024, 7, 1)
    )
    with settings(spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1):
        shuffles = get_shuffle_columns(master_df)
        assert get_executed_plan(master_df).count("FileScan") == 2
    assert sum("detail_desc" in columns for columns in shuffles) == 1


def test_locality_comparison_uses_record_retained_by_deduplication(spark, data_dir):
    observation_df = (
        read_table(spark, data_dir, "listing_history")
        .orderBy("listing_id", "source_file_path")
        .limit(1)
    )
    conflicting_df = observation_df.drop("price", "locality_name").selectExpr(
        "*", "stack(2, 7L, 'x', 9L, 'y') AS (price, locality_name)"
    )
    master_df = listing_master(conflicting_df.repartition(2), date(2024, 7, 1))
    assert collect_tuples(
        master_df.select("locality_name", "price", "locality_median_price")
    ) == [("y", 9, 9)]


def test_flattening_cleaning_and_validation_do_not_shuffle(spark):
    raw_df = spark.createDataFrame(
        [("{}", "name", "path", 2, instant(), "city", "source", "type", instant())],
        RAW_SCHEMA,
    )
    assert "Exchange" not in get_executed_plan(
        evaluate_rules(clean_listings(flatten_pages(raw_df)))
    )


def test_cleaning_allows_column_pruning(spark, data_dir):
    cities_df = clean_listings(read_table(spark, data_dir, "scraped_listings")).select(
        "city_name"
    )
    assert "ReadSchema: struct<city_name:string>" in get_executed_plan(cities_df)
