"""Tests for the run-length index, anchors and repeated passage removal against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm import anchors, queries
from hearthlake.llm.anchors import AnchorScheme
from hearthlake.llm.ragged import flat_bytes, concat_ranges, scramble
from hearthlake.llm.repeated_passages import remove_repeated_passages
from hearthlake.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm import brute_force
from tests.llm.support import replace_random_words, generate_text
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def to_flat_bytes(texts):
    return flat_bytes(pa.array(texts, pa.string()))


def expected_rows(texts, window):
    results = brute_force.repeated_passages(texts, window)
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((texts[doc_id] or "").encode()),
            "spans": spans,
            "kept": kept_bytes,
        }
        for doc_id, (spans, kept_bytes) in results.items()
    ]


@given(st.text("ab", max_size=40), st.integers(1, 30))
def test_suffix_array(unit, repeats):
    text = (unit * repeats).encode() + b"\0"
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    sources=st.lists(st.text("ab\0", max_size=60), min_size=1),
    patterns=st.lists(st.text("abc\0", min_size=1), min_size=1),
    limit=st.integers(1, 12),
)
def test_matching_statistics(sources, patterns, limit):
    actual = RunLengthIndex(*to_flat_bytes(sources)).matching_statistics(
        *to_flat_bytes(patterns), limit
    )
    suffixes = [
        pattern[i : i + limit] for pattern in patterns for i in range(len(pattern))
    ]
    expected = [
        max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in source for source in sources)
        )
        for suffix in suffixes
    ]
    assert actual.tolist() == expected


def test_duplicate_texts_add_few_index_runs(rng):
    text = generate_text(rng, 500)
    assert (
        RunLengthIndex(*to_flat_bytes([text] * 100)).run_count
        <= RunLengthIndex(*to_flat_bytes([text])).run_count + 4
    )


@pytest.mark.parametrize(
    "scheme",
    [AnchorScheme.sparse(50), AnchorScheme.sparse(13), AnchorScheme(50)],
    ids=str,
)
def test_each_window_has_one_position_independent_anchor(rng, scheme):
    text = generate_text(rng, 12_000)
    data, offsets = to_flat_bytes(
        [text, text[7:5000], "a" * 300, text[: scheme.window]]
    )
    runs = scheme.runs(data, offsets)
    starts = concat_ranges(runs.starts, runs.counts)
    assert np.array_equal(
        starts, concat_ranges(offsets[:-1], np.diff(offsets) - scheme.window + 1)
    )
    windows = [data[start : start + scheme.window].tobytes() for start in starts]
    assert len(set(zip(windows, np.repeat(runs.hashes, runs.counts)))) == len(
        set(windows)
    )
    assert len(runs.starts) / len(starts) == pytest.approx(scheme.density, rel=0.15)


def test_edge_case_rows(frame, rng):
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    texts = {
        -5: first + second,
        1: None,
        2: "",
        3: f"<{first[:49]}>{first[:50]}!",
        4: first[:50] + second[20:70],
        5: third + third,
        6: "é" * 30,
        7: "é" * 25 + "è",
        8: "a" * 200_000,
        9: "b" + "a" * 70_000,
    }
    expected = expected_rows(texts, 50)
    expected += [
        expected[3],
        {"doc_id": None, "n_bytes": len(first), "spans": [], "kept": first.encode()},
    ]
    result_df = remove_repeated_passages(
        frame([*texts.items(), (3, texts[3]), (None, first)])
    )
    assert_same_rows(collect_dicts(result_df), expected)


def test_removes_boilerplate_and_passages_shared_only_by_later_documents(frame, rng):
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, 3)} {boilerplate} {generate_text(rng, 3)}"
        for _ in range(700)
    ] + [base_text] * 300
    for _ in range(60):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rng.shuffle(texts)
    result_df = remove_repeated_passages(frame(enumerate(texts)), block_bytes=20_000)
    assert_same_rows(
        collect_dicts(result_df), expected_rows(dict(enumerate(texts)), 50)
    )


def test_handles_document_exceeding_index_size(frame, rng):
    text = rng.randbytes(1_200_000).hex()
    result_df = remove_repeated_passages(
        frame([(1, text), (2, f"<{text}>")]), block_bytes=8 << 20
    ).filter("doc_id = 2")
    assert collect_tuples(result_df) == [
        (2, len(text) + 2, [{"start": 1, "end": len(text) + 1}], b"<>")
    ]


def test_anchor_hash_collisions_do_not_affect_results(frame, rng, monkeypatch):
    monkeypatch.setattr(
        anchors, "scramble", lambda values: scramble(values) % np.uint64(4)
    )
    texts = dict(enumerate("".join(rng.choices("ab", k=150)) for _ in range(4)))
    assert_same_rows(
        collect_dicts(remove_repeated_passages(frame(texts.items()), window=11)),
        expected_rows(texts, 11),
    )


def test_handles_empty_input_and_text_shorter_than_window(frame):
    assert remove_repeated_passages(frame([])).isEmpty()
    assert collect_tuples(remove_repeated_passages(frame([(1, "short")]))) == [
        (1, 5, [], b"short")
    ]


def test_corpus_deduplication_matches_brute_force(spark, data_dir, corpus_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in (
            row.values() for row in expected_rows(corpus_texts, 50)
        )
    ]
    assert sorted(collect_tuples(queries.passage_dedup(spark, data_dir))) == expected
