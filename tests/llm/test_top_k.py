"""Tests for exact top-k search against a brute-force reference."""

import math

import pytest

from hearthlake.llm.top_k import quantize_vectors, top_k
from tests.llm import brute_force
from tests.support import collect_tuples


@pytest.fixture
def search(frame):
    def run_search(rows, k, **tile_options):
        vectors_df = quantize_vectors(
            frame(rows, "vec_id long, embedding array<double>"),
            "vec_id",
            "embedding",
            4,
        )
        return sorted(
            collect_tuples(
                top_k(vectors_df.filter("id % 5 = 0"), vectors_df, k, **tile_options)
            )
        )

    return run_search


@pytest.mark.parametrize("dimensions, density", [(4, 1.0), (300, 0.02)])
def test_tiled_search_matches_brute_force_with_many_ties(
    search, rng, dimensions, density
):
    rows = [
        (
            vec_id,
            [rng.uniform(-1, 1) * (rng.random() < density) for _ in range(dimensions)],
        )
        for vec_id in range(-20, 130)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(130, 200)]
    assert search(rows, 7, block_queries=16, shard_rows=64) == brute_force.top_k(
        rows, lambda vec_id: vec_id % 5 == 0, 7, 4
    )


def test_edge_case_vectors(search):
    invalid_rows = [
        (10, None),
        (15, [1.0, None]),
        (20, [math.nan]),
        (25, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.1]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [2.0**40, 1.0, 9.0]),
    ]
    assert search(invalid_rows + valid_rows, 20) == [
        (0, 1, 3, 2**44 - 4),
        (0, 2, 1, 32),
        (0, 3, 2, 0),
    ]


def test_returns_no_rows_without_candidates(search):
    assert search([], 3) == search([(0, [1.0])], 3) == []


def test_raises_on_score_overflow(search):
    with pytest.raises(Exception, match="too large"):
        search([(0, [1e10]), (1, [1e10])], 1)
