"""Test the generic operators against brute-force implementations on inputs with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, negative

from hearthlake.operators import measures
from hearthlake.operators.columns import Conversion, map_columns
from hearthlake.operators.components import connected_components
from hearthlake.operators.effects import with_additive_fit
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import latest_per_key
from hearthlake.operators.neighbours import nearest_neighbours
from hearthlake.operators.ranks import (
    BRACKET_ACCURACY,
    exact_percentiles,
    with_descending_rank,
)
from hearthlake.operators.sampling import stratified_sample
from hearthlake.operators.timelines import value_runs, with_earlier_max, with_later_min
from hearthlake.operators.trimming import trim_outliers
from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import (
    get_executed_plan,
    instant,
    collect_dicts,
    settings,
    collect_tuples,
)


@pytest.fixture
def rng():
    return random.Random(7)


def test_map_columns_keeps_order_and_skips_missing_columns(spark):
    df = spark.createDataFrame([("a", 1, None)], "x string, n int, y string")
    upper = Conversion(F.upper, ("y", "absent", "x"))
    assert collect_dicts(map_columns(df, [upper, Conversion(negative, ("n",))])) == [
        {"x": "A", "n": -1, "y": None}
    ]
    assert map_columns(df, [Conversion(F.upper, ("absent",))]) is df
    with pytest.raises(ValueError, match="two conversions"):
        map_columns(df, [upper, upper])


def test_latest_per_key_returns_full_row_and_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9, "a"), (1, 1, 1, None), (1, 1, None, "c")],
        "k int, x int, y int, v string",
    )
    latest_df = latest_per_key(df, ["k"], ["x", "y"])
    assert collect_tuples(latest_df) == [(1, 1, 1, None)]
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


def test_join_to_group_aggregates_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_skewJoin_skewedPartitionFactor=2,
        adaptive_advisoryPartitionSizeInBytes="32k",
    ):
        assert "skew=true" in get_executed_plan(
            join_on_keys(df, df.groupBy("k").count(), ["k"])
        )


def test_summary_keeps_null_groups_and_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(None, 1000.01), (None, 1000.02), (None, None), ("b", None)],
        "k string, v double",
    )
    aggregations = {
        "kinds": measures.distinct_count("v"),
        "mean": measures.mean_amount("v"),
        "median": measures.median("v"),
        "share": measures.share_where("v > 0"),
    }
    summary_df = measures.summarize(df, ["k"], aggregations)
    assert set(collect_tuples(summary_df)) == {
        (None, 2, 1000.02, 1000.01, 0.6667),
        ("b", 0, None, None, 0),
    }


def test_approximate_percentiles_stay_within_rank_error_bound(spark):
    sizes = [1, 2, 30, 4999, 5000, 14_999, 200_000]
    df = spark.createDataFrame([(n,) for n in sizes], "n int").selectExpr(
        "n", "explode(sequence(1, n)) AS v"
    )
    aggregations = {
        str(percent): measures.percentile("v", percent)
        for percent in measures.SKETCH_PERCENTS
    }
    for n, *percentiles in collect_tuples(
        measures.summarize(df.repartition(16), ["n"], aggregations)
    ):
        for percent, value in zip(measures.SKETCH_PERCENTS, percentiles):
            assert abs(value - math.ceil(percent * n / 100)) <= math.floor(
                n / 10_000 + 0.5
            )


@pytest.fixture
def keyed_values(rng):
    values = [("hot", 7.5)] * 900 + [
        ("hot", round(rng.gauss(7.5, 0.05), 3)) for _ in range(1500)
    ]
    values += [(None, round(rng.uniform(-1e6, 1e6), 1)) for _ in range(300)]
    return values + [
        ("one", 1.0),
        ("zeros", 0.0),
        ("zeros", -0.0),
        ("zeros", None),
        ("empty", None),
    ]


@pytest.mark.parametrize("accuracy", [3, 40, BRACKET_ACCURACY])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, keyed_values, accuracy
):
    percents = {f"p{percent}": percent for percent in (0, 10, 25, 50, 90, 100)}
    df = spark.createDataFrame(keyed_values, "k string, v double").repartition(13)
    percentiles_df = exact_percentiles(df, ["k"], "v", percents, "n", accuracy)
    expected = set()
    for key, rows in group_by_key(
        [row for row in keyed_values if row[1] is not None], lambda row: row[0]
    ).items():
        values = sorted(value for _, value in rows)
        ranks = (
            max(math.ceil(percent * len(values) / 100), 1)
            for percent in percents.values()
        )
        expected.add((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert set(collect_tuples(percentiles_df)) == expected


def test_descending_rank_assigns_equal_rank_to_ties(spark, keyed_values):
    ranked_df = with_descending_rank(
        spark.createDataFrame(keyed_values, "k string, v double"), ["k"], "v", "rank"
    )
    non_null_rows = [row for row in keyed_values if row[1] is not None]
    expected = [
        (
            k,
            v,
            None if v is None else 1 + sum(j == k and w > v for j, w in non_null_rows),
        )
        for k, v in keyed_values
    ]
    assert Counter(collect_tuples(ranked_df)) == Counter(expected)


@pytest.fixture
def events(rng):
    keys = ["hot"] * 400 + [None] * 20 + [f"k{rng.randrange(40)}" for _ in range(200)]
    return [
        (
            key,
            instant(minutes=2.5 * rng.randrange(-20, 120)),
            tie_break,
            rng.choice([1] * 6 + [2, 3]),
        )
        for tie_break, key in enumerate(keys)
    ]


def test_earlier_max_and_later_min_exclude_equal_timestamps(spark, events):
    df = spark.createDataFrame(events, "k string, t timestamp, n int, v int")
    df = with_later_min(
        with_earlier_max(df, ["k"], "t", col("n"), "back"),
        ["k"],
        "t",
        col("n"),
        "ahead",
    )
    events_by_key = group_by_key(events, lambda event: event[0])
    expected = [
        (
            *(key, event_time, tie_break, value),
            max(
                (n for _, t, n, _ in events_by_key[key] if t < event_time), default=None
            ),
            min(
                (n for _, t, n, _ in events_by_key[key] if t > event_time), default=None
            ),
        )
        for key, event_time, tie_break, value in events
    ]
    assert Counter(collect_tuples(df)) == Counter(expected)


def test_value_runs_continue_across_time_buckets(spark, events):
    expected = []
    for key, key_events in group_by_key(events, lambda event: event[0]).items():
        runs = [
            list(run) for _, run in groupby(sorted(key_events), lambda event: event[3])
        ]
        for index, run in enumerate(runs):
            previous_value = runs[index - 1][0][3] if index else None
            end_time = runs[index + 1][0][1] if index + 1 < len(runs) else None
            expected.append(
                (
                    key,
                    index + 1,
                    run[0][3],
                    previous_value,
                    len(run),
                    run[0][1],
                    end_time,
                )
            )
    runs_df = value_runs(
        spark.createDataFrame(events, "k string, t timestamp, n int, v int"),
        ["k"],
        "t",
        "n",
        "v",
    )
    assert Counter(collect_tuples(runs_df)) == Counter(expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, rng):
    rows = (
        [("big", n % 50) for n in range(200)]
        + [("copies", None)] * 500
        + [(None, 1), (None, 2)]
    )

    def draw_sample(seed):
        rng.shuffle(rows)
        return Counter(
            collect_tuples(
                stratified_sample(
                    spark.createDataFrame(rows, "s string, v int"), ["s"], 20, seed
                )
            )
        )

    sample = draw_sample(seed=1)
    sizes = {"big": 200, "copies": 500, None: 2}
    expected = [
        (s, rank, n, n / min(n, 20))
        for s, n in sizes.items()
        for rank in range(1, min(n, 20) + 1)
    ]
    assert Counter((s, *rest) for s, _, *rest in sample.elements()) == Counter(expected)
    assert max(Counter(v for s, v, *_ in sample if s == "big").values()) <= 4
    assert sample == draw_sample(seed=1) != draw_sample(seed=2)


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    strata_df = spark.range(3000).selectExpr(
        "id AS s", "explode(array(0, 0, 0, 0, 0, 0, 1, 1, 2, 3)) AS v"
    )
    sample_counts = dict(
        collect_tuples(
            stratified_sample(strata_df, ["s"], 3, seed=0).groupBy("v").count()
        )
    )
    for value, frequency in enumerate([6, 2, 1, 1]):
        assert sample_counts[value] / (3000 * frequency) == pytest.approx(0.3, abs=0.03)


@pytest.mark.parametrize("edges_per_chunk", [50, 1_000_000])
def test_connected_components_handles_long_chains_and_hubs(spark, rng, edges_per_chunk):
    edges = list(pairwise(rng.sample(range(-500, 500), 1000))) + list(
        pairwise(range(1000, 2000))
    )
    edges += [(2**62, leaf) for leaf in range(3000, 4000)] + [
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
        (7003, None),
    ]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)
    ]
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        actual = collect_tuples(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), edges_per_chunk
            )
        )
    expected = brute_force.components([edge for edge in edges if None not in edge])
    assert sorted(actual) == sorted(
        (node, min_node) for node, min_node in expected.items() if node != min_node
    )


@pytest.mark.parametrize("tail_values", [2, 900])
def test_trim_outliers_matches_exact_sigma_clipping(spark, rng, tail_values):
    groups = {
        "typos": [round(rng.gauss(900_000, 50_000)) for _ in range(400)]
        + [90_000, 9_000_000, 9_000_000],
        "cascade": [100] * 60 + [100 + 3**power for power in range(9)],
        "on the limit": [0] * 17 + [-3, 3],
        "constant": [5] * 20,
        "single": [1],
        None: [round(rng.lognormvariate(10, 0.5)) for _ in range(150)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("single", None),
        ("empty", None),
    ]
    actual = collect_tuples(
        trim_outliers(
            spark.createDataFrame(rows, "k string, v long"),
            ["k"],
            "v",
            tail_values=tail_values,
        )
    )
    expected = []
    for key, values in groups.items():
        inliers, iterations = brute_force.sigma_clip(values)
        expected.append(
            (
                key,
                len(values),
                iterations,
                len(inliers),
                sum(inliers) / len(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert Counter(actual) == Counter(expected)


def test_nearest_neighbours_handles_dense_clusters_poles_and_antimeridian(spark, rng):
    def generate_coords(latitude, longitude, lat_spread, lon_spread, count):
        for _ in range(count):
            y = latitude + rng.uniform(-lat_spread, lat_spread)
            x = longitude + rng.uniform(-lon_spread, lon_spread)
            yield max(-90.0, min(90.0, y)), (x + 180) % 360 - 180

    coords = [(18.5, 73.8)] * 150 + [
        (0.0, 180.0),
        (0.0, -180.0),
        (90.0, 0.0),
        (-90.0, 12.0),
        (45.0, 45.0),
    ]
    for spread in (1e-8, 3e-6, 1e-5, 1e-4, 1e-3, 0.05):
        coords += generate_coords(18.5, 73.8, spread, spread, 120)
    coords += [
        *generate_coords(0, 180, 0.02, 0.02, 100),
        *generate_coords(89.99, 0, 0.02, 180, 100),
        *generate_coords(-90, 0, 1e-4, 180, 60),
    ]
    coords += [
        *generate_coords(0, 180, 2e-6, 2e-6, 100),
        *generate_coords(90, 0, 4e-6, 180, 150),
        *generate_coords(-90, 0, 4e-6, 180, 150),
    ]
    points = [
        (rng.choice(["a", "a", None]), *coord, id_)
        for coord, id_ in zip(coords, rng.sample(range(10**6), len(coords)))
    ]
    points_df = spark.createDataFrame(
        points, "kind string, latitude double, longitude double, id long"
    )
    queries_df = points_df.union(
        points_df.withColumn("latitude", col("latitude") * 0.99999)
    )

    expected = {}
    for kind, *coord, _ in collect_tuples(queries_df):
        distances = sorted(
            (brute_force.haversine_metres(coord, point[1:3]), point[3])
            for point in points
            if point[0] == kind
        )
        if nearest := [
            {"distance_m": metres, "id": id_}
            for metres, id_ in distances[:4]
            if metres <= 2000
        ]:
            expected[kind, *coord] = nearest
    actual = collect_tuples(
        nearest_neighbours(queries_df, points_df, ["kind"], "id", 4, 2000)
    )
    assert {row[:3]: row[3] for row in actual} == expected


def test_nearest_neighbours_avoids_all_pairs_join_in_dense_cluster(spark):
    dense_df = spark.range(100_000).selectExpr(
        "id", "18.5 + id * 1e-13 AS latitude", "73.8D AS longitude"
    )
    neighbours_df = nearest_neighbours(dense_df, dense_df, [], "id", 3, 2000)
    assert collect_tuples(neighbours_df.groupBy("neighbours.id").count()) == [
        ([0, 1, 2], 100_000)
    ]


def test_additive_fit_matches_least_squares(spark, rng):
    rows_by_model = {
        "mixed": [
            (rng.randrange(15), rng.choice(["a", "b", "c", None]), rng.gauss(9, 1))
            for _ in range(200)
        ],
        "chain and island": [
            (n, f"k{n + offset}", rng.gauss(9, 1))
            for n in (0, 1, 2, 9)
            for offset in (0, 1, 1)
        ],
        "many kinds": [
            (rng.randrange(4), f"k{n % 600}", rng.gauss(9, 1)) for n in range(1500)
        ],
        None: [(1, "a", 5.0)],
    }
    df = spark.createDataFrame(
        [(m, *row) for m, rows in rows_by_model.items() for row in rows],
        "m string, p int, k string, v double",
    )
    cells_df = df.groupBy("m", "p", "k").agg(
        avg("v").alias("mean"), F.count("*").alias("n")
    )
    fitted_df = with_additive_fit(cells_df, ["m"], ["p"], ["k"], "mean", "n", "fit")
    expected = {
        (m, *cell): fit
        for m, rows in rows_by_model.items()
        for cell, fit in brute_force.fit_additive_model(rows).items()
    }
    assert {
        row[:3]: row[3]
        for row in collect_tuples(fitted_df.select("m", "p", "k", "fit"))
    } == pytest.approx(expected, abs=1e-8)
    with pytest.raises(ArithmeticError, match="did not converge"):
        with_additive_fit(
            cells_df, ["m"], ["p"], ["k"], "mean", "n", "fit", max_steps=1
        )
    assert with_additive_fit(
        cells_df.limit(0), ["m"], ["p"], ["k"], "mean", "n", "fit"
    ).isEmpty()
