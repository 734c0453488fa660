"""Compare iterative and approximate reports with plain Python reference implementations on a full dataset."""

import math
from collections import Counter
from itertools import product

import pytest

from hearthlake.entities.queries import duplicate_property_clusters
from hearthlake.models.queries import amenity_bundles, smoothed_segment_rates
from hearthlake.reports.queries import (
    approx_distinct_reach,
    approx_rate_percentiles,
    trimmed_rate_benchmark,
)
from hearthlake.reports.sketches import rate_sketches, roll_up_rates
from hearthlake.spatial.grid import find_micro_markets
from hearthlake.spatial.queries import geo_micro_markets
from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import query_duckdb, collect_tuples


@pytest.fixture(scope="module")
def market(data_dir):
    return query_duckdb(
        data_dir,
        "SELECT *, {{plans/usable_position}} AS placed FROM ({{plans/market_listings}})",
    )


@pytest.fixture(scope="module")
def rated(market):
    return [row for row in market if row["rate"] is not None]


def assert_close_by_key(df, key_length, expected):
    actual = collect_tuples(df)
    assert Counter(row[:key_length] for row in actual) == Counter(expected.keys())
    for row in actual:
        assert row[key_length:] == pytest.approx(expected[row[:key_length]], rel=1e-9)


def test_trimmed_benchmarks(spark, data_dir, rated):
    expected = {}
    for key, rows in group_by_key(
        rated, lambda row: (row["city_name"], row["locality_name"])
    ).items():
        inliers, iterations = brute_force.sigma_clip(
            [round(row["rate"] * 100) for row in rows]
        )
        expected[key] = (
            len(rows),
            len(inliers),
            iterations,
            sum(inliers) / len(inliers) / 100,
            min(inliers) / 100,
            max(inliers) / 100,
        )
    assert_close_by_key(trimmed_rate_benchmark(spark, data_dir), 2, expected)


def test_smoothed_rates(spark, data_dir, rated):
    expected = {}
    for city, rows in group_by_key(rated, lambda row: row["city_name"]).items():
        log_rates = [
            (
                row["locality_name"],
                (row["property_type"], row["bedrooms"]),
                math.log(row["rate"]),
            )
            for row in rows
        ]
        fitted = brute_force.fit_additive_model(log_rates)
        for (locality, segment), group in group_by_key(
            log_rates, lambda row: row[:2]
        ).items():
            observed = math.exp(sum(row[2] for row in group) / len(group))
            expected[city, locality, *segment] = (
                len(group),
                observed,
                math.exp(fitted[locality, segment]),
            )
    assert_close_by_key(smoothed_segment_rates(spark, data_dir), 4, expected)


def test_property_clusters(spark, data_dir, market):
    photo_listings = [
        (photo, row["listing_id"])
        for row in market
        for photo in set(row["all_image_paths"] or ())
        if photo
    ]
    photo_groups = [
        group
        for group in group_by_key(photo_listings, lambda pair: pair[0]).values()
        if len(group) <= 20
    ]
    cluster_ids = brute_force.components(
        [(group[0][1], listing_id) for group in photo_groups for _, listing_id in group]
    )
    expected = []
    for cluster_id, rows in group_by_key(
        market, lambda row: cluster_ids.get(row["listing_id"], row["listing_id"])
    ).items():
        sellers, min_price = {row["owner_id"] for row in rows} - {None}, min(
            row["price"] for row in rows
        )
        expected += [
            (row["listing_id"], cluster_id, len(rows), len(sellers), min_price)
            for row in rows
        ]
    assert max(row[2] for row in expected) > 2
    assert sorted(
        collect_tuples(duplicate_property_clusters(spark, data_dir))
    ) == sorted(expected)


def test_micro_markets(spark, data_dir, market):
    geolocated = [row for row in market if row["placed"]]
    cells = group_by_key(
        geolocated,
        lambda row: (
            math.floor(row["latitude"] * 128),
            math.floor(row["longitude"] * 128),
        ),
    )
    dense_cells = {cell for cell, rows in cells.items() if len(rows) >= 3}
    edges = [
        (a, b)
        for a, b in product(dense_cells, dense_cells)
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    ]
    expected = {}
    for root_cell, members in group_by_key(
        dense_cells, brute_force.components(edges).get
    ).items():
        prices = [row["price"] for cell in members for row in cells[cell]]
        expected[root_cell] = (len(members), len(prices), sum(prices) / len(prices))
    assert_close_by_key(geo_micro_markets(spark, data_dir), 2, expected)


def test_micro_markets_connect_diagonally_but_not_across_antimeridian(spark):
    points = [(-5.5, -3.5), (-4.5, -4.5), (10.0, 180.0), (10.0, -180.0), (11.0, -180.0)]
    df = spark.createDataFrame(
        [(*point, 7) for point in points],
        "latitude double, longitude double, price long",
    )
    actual = sorted(
        collect_tuples(find_micro_markets(df, cells_per_degree=1, min_listings=1))
    )
    assert actual == [(-6, -4, 2, 2, 7.0), (10, -180, 2, 2, 7.0), (10, 180, 1, 1, 7.0)]


def test_amenity_bundles(spark, data_dir, market):
    baskets = [
        basket for row in market if (basket := set(row["amenities"] or ()) - {None, ""})
    ]
    items = sorted(set().union(*baskets))
    expected = []

    def extend_itemset(itemset, supporting_baskets):
        if len(itemset) >= 2:
            expected.append(
                (
                    itemset,
                    len(itemset),
                    len(supporting_baskets),
                    len(supporting_baskets) / len(baskets),
                )
            )
        for item in items:
            matching_baskets = [
                basket for basket in supporting_baskets if item in basket
            ]
            if (not itemset or item > itemset[-1]) and 5 * len(matching_baskets) >= len(
                baskets
            ):
                extend_itemset([*itemset, item], matching_baskets)

    extend_itemset([], baskets)
    assert expected
    assert sorted(collect_tuples(amenity_bundles(spark, data_dir))) == sorted(expected)


def test_distinct_reach_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT source_city, date_trunc('month', source_file_modification_time)::DATE AS seen_month,
            count(*), count(DISTINCT listing_id), count(DISTINCT owner_id)
        FROM listing_history GROUP BY ROLLUP (source_city, seen_month)
    """
    expected = {
        values[:2]: values[2:]
        for values in (tuple(row.values()) for row in query_duckdb(data_dir, sql))
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_distinct_reach(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def assert_percentiles_within_two_percent_of_rank(report, rates):
    groups = {}
    for level, depth in (("total", 0), ("city", 1), ("locality", 2)):
        groups |= group_by_key(
            rates,
            lambda row, level=level, depth=depth: (
                level,
                *row[:depth],
                *[None] * (2 - depth),
            ),
        )
    actual = {row[:3]: row[3:] for row in collect_tuples(report)}
    assert actual.keys() == groups.keys()
    for key, (count, *estimates) in actual.items():
        values = sorted(row[2] for row in groups[key])
        assert (count, estimates) == (len(values), sorted(estimates))
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.02) * count), 1)
            max_rank = min(math.ceil((quantile + 0.02) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_rolled_up_percentiles_for_market_listings(spark, data_dir, rated):
    rates = [(row["city_name"], row["locality_name"], row["rate"]) for row in rated]
    assert_percentiles_within_two_percent_of_rank(
        approx_rate_percentiles(spark, data_dir), rates
    )


def test_rolled_up_percentiles_for_groups_exceeding_sketch_capacity(spark):
    rates = spark.range(150_000).selectExpr(
        "string(id % 2) AS city_name",
        "string(id % 3 = 0) AS locality_name",
        "500 + sqrt(id) * (1 + id % 3) AS rate",
    )
    sketches = rate_sketches(rates)
    assert sketches.filter("length(rates) > 30000").isEmpty()
    assert_percentiles_within_two_percent_of_rank(
        roll_up_rates(sketches), collect_tuples(rates)
    )
