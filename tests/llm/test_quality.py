"""The quality classifier. The junk texts here are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import quality, queries
from hearthlake.llm.indicators import Indicators, Ngrams
from hearthlake.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from hearthlake.llm.ragged import lengths_to_offsets
from hearthlake.llm.texts import Words
from tests.llm.support import generate_text, words
from tests.support import query_duckdb, collect_dicts, collect_tuples

LABELLED_TEXT_SCHEMA = "text string, label int"


def generate_uppercase_text(rng, num_words):
    return " ".join(f"{word.upper()}!!" for word in words(rng, num_words))


def test_ngrams_are_distinct_per_text_and_never_span_texts():
    features = Ngrams(word_sizes=(1, 2), shape_sizes=()).of(
        Words.of(pa.array(["a b a b", "", "c d"]))
    )
    assert np.diff(features.offsets).tolist() == [4, 0, 3]


def test_log_count_ratios_are_near_zero_unless_feature_is_discriminative():
    ratios = log_count_ratios(np.array([[0.0, 0.0], [100, 900], [0, 900], [100, 0]]))
    assert (
        ratios[:2] == pytest.approx([0, 0], abs=0.01)
        and ratios[2] > 5
        and ratios[3] < -5
    )


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(3)
    feature_mask = rng.random((60, 8)) < 0.5
    ratios = rng.normal(size=8)
    vectors = (
        feature_mask
        * ratios
        / np.maximum(np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True), 1e-9)
    )
    labels = np.sign(vectors[:, 0] - vectors[:, 1] + rng.normal(size=60) / 3)
    features = Indicators(
        np.nonzero(feature_mask)[1], lengths_to_offsets(feature_mask.sum(axis=1))
    )
    fitted_params = np.append(
        *dual_coordinate_descent(
            features, labels, ratios, cost=2.0, tolerance=1e-6, max_passes=5000
        )
    )

    def objective(params):
        return (
            params @ params / 2
            + 2.0
            * np.maximum(0, 1 - labels * (vectors @ params[:-1] + params[-1])).sum()
        )

    assert objective(fitted_params) < min(
        objective(fitted_params + rng.normal(size=9) / 100) for _ in range(500)
    )


def test_scores_edge_case_rows(frame, rng):
    training_rows = [(generate_text(rng, 40), 1) for _ in range(80)] + [
        (generate_uppercase_text(rng, 40), 0) for _ in range(40)
    ]
    model = fit_quality_model(
        frame(
            [
                *training_rows,
                training_rows[0],
                (None, 1),
                ("", 0),
                ("text", None),
                ("text", 5),
            ],
            LABELLED_TEXT_SCHEMA,
        )
    )
    texts = [
        generate_text(rng, 30),
        generate_text(rng, 200_000),
        generate_uppercase_text(rng, 30),
        generate_text(rng, 20) + " " + generate_uppercase_text(rng, 5000),
    ]
    texts += [None, ""]
    scores = [
        score
        for _, score in sorted(
            collect_tuples(score_quality(frame(enumerate(texts)), model))
        )
    ]
    assert (
        min(scores[:2]) > 0.6
        and max(scores[2:4]) < 0.3
        and 0 < scores[4] == scores[5] < 1
    )
    assert score_quality(frame([]), model).isEmpty()


def test_untrained_model_is_neutral_and_single_class_model_predicts_that_class(frame):
    documents = frame([(None, "some text")] * 2)
    assert (
        collect_tuples(
            score_quality(documents, fit_quality_model(frame([], LABELLED_TEXT_SCHEMA)))
        )
        == [(None, 0.5)] * 2
    )
    model = fit_quality_model(
        frame([(f"text {n}", 0) for n in range(20)], LABELLED_TEXT_SCHEMA)
    )
    assert all(
        score < 0.3 for _, score in collect_tuples(score_quality(documents, model))
    )


def test_bounded_sample_respects_row_and_size_limits(spark):
    examples = spark.range(100).selectExpr("xxhash64(id % 50) AS key", "10 AS size")
    row_counts = [
        quality._bounded_sample(examples, *limits).count()
        for limits in ((7, 1000), (100, 35), (100, 5))
    ]
    assert row_counts == [7, 3, 0]


def test_held_out_accuracy(spark, data_dir, corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in query_duckdb(data_dir, "FROM labels")
    }
    rows = collect_dicts(queries.quality_scores(spark, data_dir))
    assert len(rows) == len(corpus) and all(
        row["predicted"] == (row["score"] >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
