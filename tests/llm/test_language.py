"""Language identification. The two small languages here are made up for the tests."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import queries
from hearthlake.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from hearthlake.llm.lattice import SEGMENT_BYTES, Lattice, PieceTrie
from hearthlake.llm.ragged import flat_bytes
from tests.llm.support import SYLLABLES, check_and_get_retained_ids, generate_text
from tests.support import collect_dicts, collect_tuples

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
LANGUAGES = {"ka": SYLLABLES, "zu": ("zü", "wy", "qu", "ех", "jj")}


def segmentations(word):
    if not word:
        return [[]]
    suffixes = {
        piece_id: word.removeprefix(piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    }
    return [
        [piece_id, *piece_ids]
        for piece_id, suffix in suffixes.items()
        for piece_ids in segmentations(suffix)
    ]


def test_lattice_sums_over_all_segmentations():
    words = [b"ababa", b"", b"bbbbba", b"a"]
    model_ids = np.array([0, 0, 1, 1])
    counts = np.array([2, 1, 3, 1])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    trie = PieceTrie(dict.fromkeys(PIECES))
    lattice = Lattice(trie, *flat_bytes(pa.array(words)))
    likelihoods = np.array(
        [
            sum(
                probabilities[piece_ids].prod(axis=0)
                for piece_ids in segmentations(word)
            )
            for word in words
        ]
    )
    assert lattice.log_likelihoods(trie.scaled(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )

    actual, expected = np.zeros((2, *probabilities.shape))
    for word, model_id, count, likelihood in zip(words, model_ids, counts, likelihoods):
        for piece_ids in segmentations(word):
            np.add.at(
                expected[:, model_id],
                piece_ids,
                count
                * probabilities[piece_ids, model_id].prod()
                / likelihood[model_id],
            )
    lattice.add_expected_uses(actual, trie.scaled(probabilities), model_ids, counts)
    assert actual == pytest.approx(expected)


def test_long_word_likelihoods_do_not_overflow_or_underflow():
    trie = PieceTrie({b"a": 0})
    word_length = 50 * SEGMENT_BYTES + 1
    actual = Lattice(trie, *flat_bytes(pa.array([b"a" * word_length]))).log_likelihoods(
        trie.scaled(np.array([[1.0, 1e-8]]))
    )
    assert actual[0] == pytest.approx([0, word_length * math.log(1e-8)], abs=1e-6)


def test_identifies_languages_of_edge_case_texts(frame, ranks, rng):
    training_rows = [
        (generate_text(rng, 50, syllables), language)
        for language, syllables in LANGUAGES.items()
        for _ in range(10)
    ]
    training_rows += [(None, "ka"), ("", "zu"), ("kalo", None)]
    model = fit_language_model(frame(training_rows, "text string, lang string"), ranks)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 € ?! 🏠", "und"),
        ("KALOMI!!", "ka"),
        ("«züwy»", "zu"),
        ("«züwy»", "zu"),
    ]
    cases += [
        ("wyqu" * 50_000, "zu"),
        (
            generate_text(rng, 1000, LANGUAGES["zu"])
            + " "
            + generate_text(rng, 200_000),
            "ka",
        ),
    ]
    documents = frame(enumerate(text for text, _ in cases))

    predictions = sorted(collect_tuples(identify_languages(documents, model)))
    assert [row[1] for row in predictions] == [language for _, language in cases]
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for _, language, score in predictions
    )
    assert check_and_get_retained_ids(
        drop_unidentified(documents, model), documents
    ) == [3, 4, 5, 6, 7]
    assert identify_languages(frame([]), model).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(
    frame, ranks
):
    for training_rows, expected in (
        ([("kalo", "b"), ("kalo", "a")], ("a", 0.5)),
        ([], ("und", 0.0)),
    ):
        model = fit_language_model(
            frame(training_rows, "text string, lang string"), ranks, iterations=1
        )
        assert collect_tuples(identify_languages(frame([(None, "kalo")]), model)) == [
            (None, *expected)
        ]
        assert drop_unidentified(frame([(1, "kalo")]), model).isEmpty()


def test_held_out_accuracy(spark, data_dir, corpus, ranks):
    rows = collect_dicts(queries.language_id(spark, data_dir))
    is_correct = [
        row["lang_pred"] == corpus[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(corpus) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.99
