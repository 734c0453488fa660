"""Test the ML models for holdout accuracy, target leakage and handling of small or degenerate inputs."""

import math
from statistics import median, median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from hearthlake.models import queries, segments, valuation
from hearthlake.plans.current import market_listings
from hearthlake.sources.tables import read_table
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, query_duckdb, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def market(spark, data_dir):
    return market_listings(read_table(spark, data_dir, "listing_history"))


def median_relative_error(pairs):
    return median(abs(estimate - actual) / actual for estimate, actual in pairs)


def test_price_model_beats_city_median_baseline_on_holdout(spark, data_dir, market):
    city_by_listing = dict(collect_tuples(market.select("listing_id", "source_city")))
    rows = collect_tuples(queries.price_model_valuation(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(city_by_listing)
    assert all(
        is_holdout == (listing_id % 5 == 0) and 0 < estimate < math.inf
        for listing_id, is_holdout, _, estimate in rows
    )

    train_by_city = group_by_key(
        [row for row in rows if not row[1]], lambda row: city_by_listing[row[0]]
    )
    baseline = {
        city: median_low(row[2] for row in city_rows)
        for city, city_rows in train_by_city.items()
    }
    holdout_rows = [row for row in rows if row[1]]
    baseline_error = median_relative_error(
        (baseline[city_by_listing[row[0]]], row[2]) for row in holdout_rows
    )
    assert (
        median_relative_error((row[3], row[2]) for row in holdout_rows)
        <= 0.5 * baseline_error
    )


def test_area_imputation_beats_median_baseline_on_holdout(spark, data_dir, market):
    rows = collect_tuples(queries.impute_covered_area(spark, data_dir))
    splits = group_by_key(rows, lambda row: row[1])
    assert (len(rows), splits.keys()) == (
        market.count(),
        {"missing", "train", "holdout"},
    )
    assert all(0 < row[3] < math.inf for row in rows)

    baseline = median_low(row[2] for row in splits["train"])
    baseline_error = median_relative_error(
        (baseline, row[2]) for row in splits["holdout"]
    )
    assert (
        median_relative_error((row[3], row[2]) for row in splits["holdout"])
        <= 0.5 * baseline_error
    )


@pytest.mark.parametrize(
    ("fit", "target"),
    [
        (valuation.value_listings, "price"),
        (valuation.estimate_areas, "covered_area_sqft"),
    ],
)
def test_holdout_targets_do_not_leak_into_predictions(market, fit, target):
    leakage_columns = (
        "price_display",
        "sqft_price",
        "min_price",
        "max_price",
        "covered_area_raw",
        "rate",
    )
    perturbed_df = market.withColumn(
        target, col(target) * when(valuation.is_holdout(), 50).otherwise(1)
    )
    original_fit = fit(market)
    perturbed_fit = fit(perturbed_df.drop(*leakage_columns))
    assert original_fit.accepted and not perturbed_fit.accepted
    original, perturbed = (
        {row[0]: row[3] for row in collect_tuples(result.predictions)}
        for result in (original_fit, perturbed_fit)
    )
    assert original == pytest.approx(perturbed, rel=1e-9)


@pytest.mark.parametrize("listings", [1, 3])
def test_price_model_handles_small_input_with_null_features(spark, market, listings):
    null_columns = {name: lit(None).cast(dtype) for name, dtype in market.dtypes}
    df = spark.range(listings).withColumns(
        null_columns | {"listing_id": col("id"), "price": expr("1000000 * (id + 1)")}
    )
    estimates = [
        row[3] for row in collect_tuples(valuation.value_listings(df).predictions)
    ]
    assert len(estimates) == listings and all(
        0 < estimate < math.inf for estimate in estimates
    )


def test_market_segments_are_compact_and_ordered_by_rate(spark, data_dir):
    rows = collect_dicts(queries.locality_market_segments(spark, data_dir))
    labels = np.array([row.pop("segment") for row in rows])
    sql = """
        SELECT city_name, locality_name, avg(benchmark_price_per_sqft) AS avg_rate, avg(covered_area_sqft) AS avg_area,
            avg((possession_category = 'Ready to Move')::INT) AS ready_share
        FROM ({{plans/master_rows}}) WHERE benchmark_price_per_sqft IS NOT NULL AND locality_name <> 'Unknown Locality'
        GROUP BY ALL HAVING count(*) >= 5
    """
    assert_same_rows(rows, query_duckdb(data_dir, sql))

    points = np.array([[row[name] for name in segments.FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1 == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_assigns_one_segment_per_profile_when_few_are_distinct(spark, distinct):
    rows = [(10.0**power, 900.0, 0.1) for power in range(distinct)] * 4
    segments_df = segments.market_segments(
        spark.createDataFrame(rows, segments.FEATURES)
    )
    assert set(collect_tuples(segments_df.select("avg_rate", "segment"))) == {
        (10.0**power, power + 1) for power in range(distinct)
    }
