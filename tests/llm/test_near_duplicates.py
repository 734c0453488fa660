"""Tests for HyperMinHash sketches, and for near-duplicate clustering against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import near_duplicates, queries
from hearthlake.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    estimate_jaccard,
    expected_collisions,
)
from hearthlake.llm.near_duplicates import drop_near_duplicates, near_groups
from hearthlake.llm.near_links import Similarity
from hearthlake.llm.texts import Words
from tests.llm import brute_force
from tests.llm.support import (
    replace_random_words,
    check_and_get_retained_ids,
    generate_text,
)
from tests.support import collect_tuples


def numbered(start, stop):
    return " ".join(map(str, range(start, stop)))


def compute_registers(texts):
    return ShingleSets.of(Words.of(pa.array(texts)), 1).registers()


def expected_groups(texts, shingle_size, threshold):
    components = brute_force.near_duplicate_components(texts, shingle_size, threshold)
    return sorted(
        (
            doc_id,
            len(brute_force.shingles(texts[doc_id], shingle_size)),
            min_id,
            doc_id == min_id,
        )
        for doc_id, min_id in components.items()
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array(
        [3 << 56 | 0b001_1000000001_1 << 42, 3 << 56 | 1 << 55], np.uint64
    )
    (registers,) = ShingleSets(hashes, np.array([0, 2])).registers()
    assert (
        np.flatnonzero(registers).tolist() == [3]
        and registers[3] == 3 << 10 | 0b1000000001
    )


def test_estimates_approximate_true_jaccard_similarity():
    base_sketch, *other_sketches = compute_registers(
        [numbered(shift, 6000 + shift) for shift in (0, 0, 1000, 2000, 6000)]
    )
    estimates, _ = estimate_jaccard(
        base_sketch, 6000, np.array(other_sketches), np.full(4, 6000)
    )
    assert estimates == pytest.approx([1, 5 / 7, 1 / 2, 0], abs=0.08)


def test_expected_collisions_match_observed_rate_for_disjoint_sets():
    sketches = compute_registers(
        [numbered(1000 * n, 1000 * n + 1000) for n in range(200)]
    )
    collisions = [
        ((sketches[:n] == sketch) & (sketch > 0)).sum(axis=1)
        for n, sketch in enumerate(sketches)
    ]
    assert np.concatenate(collisions).mean() == pytest.approx(
        expected_collisions(1000, np.array([1000]))[0], rel=0.15
    )


def test_empty_buckets_in_short_texts_do_not_cause_band_key_collisions():
    keys = band_keys(compute_registers([f"a{n} b{n}" for n in range(100)]), 7)
    assert len(np.unique(keys)) == keys.size


def test_handles_edge_case_rows_and_threshold_boundary(frame):
    # Each case pairs an input row with its expected (n_shingles, component_id).
    cases = [
        ((1, numbered(0, 22)), (20, 1)),
        ((2, numbered(0, 19)), (17, 1)),
        ((3, numbered(0, 17)), (15, 1)),
        ((4, numbered(100, 135)), (33, 4)),
        ((5, numbered(100, 130)), (28, 5)),
        ((6, None), (0, 6)),
        ((7, " \t\x0b"), (0, 7)),
        ((9, "Two\nWords"), (1, -8)),
        ((-8, " two words "), (1, -8)),
        ((-8, " two words "), (1, -8)),
        ((10, "two\u00a0words"), (1, 10)),
        ((11, "É"), (1, 11)),
        ((12, "é"), (1, 12)),
        ((13, "é é é é"), (1, 13)),
        ((None, "é"), (1, None)),
        ((14, numbered(1000, 201_002)), (200_000, 14)),
        ((15, numbered(11_000, 201_002)), (190_000, 14)),
        ((16, numbered(1000, 101_002)), (100_000, 16)),
    ]
    documents = frame(row for row, _ in cases)
    similarity = Similarity(3, 0.85)
    expected = [
        (row[0], n_shingles, component_id, row[0] == component_id)
        for row, (n_shingles, component_id) in cases
    ]
    assert Counter(collect_tuples(near_groups(documents, similarity))) == Counter(
        expected
    )
    expected_ids = [None, -8, 1, 4, 5, 6, 7, 10, 11, 12, 13, 14, 16]
    assert (
        check_and_get_retained_ids(
            drop_near_duplicates(documents, similarity), documents
        )
        == expected_ids
    )


def test_group_spanning_many_chunks_matches_brute_force(frame, rng):
    base_text = generate_text(rng, 150)
    texts = [base_text] * 40 + [
        replace_random_words(rng, base_text, rng.randint(1, 8)) for _ in range(250)
    ]
    texts += [replace_random_words(rng, text, 2) for text in texts[-60:]] + [
        generate_text(rng, 50) for _ in range(50)
    ]
    rng.shuffle(texts)
    groups_df = near_groups(frame(enumerate(texts)), Similarity(5, 0.8), chunk_texts=12)
    assert sorted(collect_tuples(groups_df)) == expected_groups(
        dict(enumerate(texts)), 5, 0.8
    )


def test_unmatched_texts_are_compared_with_candidates_of_all_sizes(frame, rng):
    base_words = generate_text(rng, 100).split()
    excerpts = [
        " ".join(base_words[rng.randint(0, 12) : rng.randint(88, 100)])
        for _ in range(300)
    ]
    texts = [
        replace_random_words(rng, excerpt, rng.randint(0, 4)) for excerpt in excerpts
    ]
    groups_df = near_groups(frame(enumerate(texts)), Similarity(3, 0.85), chunk_texts=4)
    assert sorted(collect_tuples(groups_df)) == expected_groups(
        dict(enumerate(texts)), 3, 0.85
    )


def test_large_group_scales_linearly_with_bounded_tile_size(frame, rng, monkeypatch):
    # Half of the variants match the base text but not each other. The rest match nothing, despite sharing LSH bands.
    base_text = numbered(0, 150)
    tile_sizes = []
    original_compare = near_duplicates._compared
    texts = [
        replace_random_words(rng, base_text, num_edits) for num_edits in (3, 9) * 3000
    ] + [base_text]

    def record_sizes_and_compare(tiles, similarity):
        tile_sizes.extend(
            size for _, size in collect_tuples(tiles.groupBy("tile").count())
        )
        return original_compare(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_compared", record_sizes_and_compare)
    groups_df = near_groups(
        frame(enumerate(texts)), Similarity(3, 0.85), chunk_texts=50
    )
    assert dict(collect_tuples(groups_df.select("doc_id", "component_id"))) == {
        n: n if n % 2 else 0 for n in range(len(texts))
    }
    assert sum(tile_sizes) < 1.1 * len(texts) and max(tile_sizes) < 100


def test_empty_input_returns_no_rows(frame):
    assert drop_near_duplicates(frame([])).isEmpty()


def test_corpus_groups_match_brute_force(spark, data_dir, corpus_texts):
    assert sorted(
        collect_tuples(queries.near_dedup(spark, data_dir))
    ) == expected_groups(corpus_texts, 3, 0.85)
