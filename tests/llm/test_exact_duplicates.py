"""Tests for exact deduplication."""

from collections import Counter

import pytest

from hearthlake.llm import exact_duplicates, sieve
from hearthlake.llm.exact_duplicates import drop_exact_duplicates, exact_groups
from tests.llm.support import check_and_get_retained_ids
from tests.support import collect_tuples

LONG_TEXT = "x" * 1_000_000
# Each case pairs an input row with its expected (keep_id, group_size).
CASES = [
    ((1, "Same É"), (3, 3)),
    ((3, "sAME É"), (3, 3)),
    ((None, "same É"), (3, 3)),
    ((2, "same é"), (2, 1)),
    ((4, None), (5, 2)),
    ((5, ""), (5, 2)),
    ((6, LONG_TEXT + "a"), (8, 2)),
    ((7, LONG_TEXT + "b"), (7, 1)),
    ((8, LONG_TEXT.upper() + "a"), (8, 2)),
    ((9, "twice"), (9, 2)),
    ((9, "twice"), (9, 2)),
    ((10, "alone in its length"), (10, 1)),
]


@pytest.mark.parametrize("sieve_words", [sieve.SIEVE_WORDS, 1])
def test_groups_edge_case_rows_regardless_of_prefilter_size(
    frame, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    expected = [
        (row[0], keep_id, group_size, row[0] == keep_id)
        for row, (keep_id, group_size) in CASES
    ]
    assert Counter(
        collect_tuples(exact_groups(frame(row for row, _ in CASES)))
    ) == Counter(expected)


def test_retains_exactly_one_row_per_duplicate_group(frame):
    documents = frame(row for row, _ in CASES)
    assert check_and_get_retained_ids(drop_exact_duplicates(documents), documents) == [
        2,
        3,
        5,
        7,
        8,
        9,
        10,
    ]


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(frame):
    texts = ["abcd 1", "ABCD 2", "wxyz 3", "abcd longer"]
    digests_df = exact_duplicates._with_digests(
        frame(enumerate(texts)).select("doc_id", "text"), prefix_chars=4
    )
    assert sorted(
        collect_tuples(digests_df.filter("digest IS NOT NULL").select("doc_id"))
    ) == [(0,), (1,)]


def test_empty_input_returns_no_rows(frame):
    assert (
        exact_groups(frame([])).isEmpty() and drop_exact_duplicates(frame([])).isEmpty()
    )
