"""Mixing to target weights. The domains' texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from hearthlake.llm import queries
from hearthlake.llm.domains import fit_domain_classifier
from hearthlake.llm.labels import labelled_texts
from hearthlake.llm.mixing import MixTargets, fit_rate_model, mix, sampling_rates
from tests.llm.support import SYLLABLES, check_and_get_retained_ids, generate_text
from tests.support import collect_dicts, get_shuffle_columns, collect_tuples

DOMAINS = {"tales": SYLLABLES[:3], "figures": ("1", "2", "+")}
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def classifier(frame):
    rng = random.Random(1)
    training_rows = [
        (generate_text(rng, 30, syllables), domain)
        for domain, syllables in DOMAINS.items()
        for _ in range(60)
    ]
    edge_case_rows = [
        (None, "tales"),
        ("", "figures"),
        ("text", None),
        ("text", "not asked for"),
    ]
    return fit_domain_classifier(
        frame(training_rows + edge_case_rows, "text string, domain string"),
        [*DOMAINS, "never labelled"],
    )


def totals(rows, weight_col="rate"):
    """Return the expected token counts by domain and by source."""
    by_source = Counter()
    for row in rows:
        by_source[row["source"]] += row["n_tokens"] * row[weight_col]
    return (
        sum(
            np.array(row["posteriors"]) * row["n_tokens"] * row[weight_col]
            for row in rows
        ),
        by_source,
    )


def test_labelled_texts_respects_max_labels_without_shuffling_text(spark, frame):
    documents = frame((doc_id, f"text {doc_id}") for doc_id in range(100))
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(90)] * 2 + [(95, None), (None, 1)],
        ["doc_id", "label"],
    )
    assert sorted(collect_tuples(labelled_texts(documents, labels))) == [
        (n, f"text {n}", n % 2) for n in range(90)
    ]
    sample = labelled_texts(documents, labels, max_labels=40)
    assert 10 < sample.count() <= 40 and not any(
        "text#" in columns for columns in get_shuffle_columns(sample)
    )


def test_soft_memberships_meet_targets_with_rates_clipped_at_both_bounds(spark):
    rng = np.random.default_rng(5)
    rows = [
        ("ab"[n % 3 == 0], 1 + n % 9, rng.dirichlet([1, 0.5, 0.2]).tolist(), 0.0)
        for n in range(900)
    ]
    profiles = spark.createDataFrame(
        rows, ["source", "n_tokens", "posteriors", "draw"]
    ).coalesce(2)
    targets = MixTargets(
        {"x": 4, "y": 4, "z": 2}, {"a": 1, "b": 1}, size=0.5, max_rate=1.5
    )
    rate_rows = collect_dicts(
        fit_rate_model(profiles, ("x", "y", "z"), targets).apply(profiles)
    )

    by_domain, by_source = totals(rate_rows)
    assert by_domain == approx([900, 900, 450], rel=0.002) and by_source == approx(
        {"a": 1125, "b": 1125}, rel=0.002
    )
    assert (
        min(row["rate"] for row in rate_rows),
        max(row["rate"] for row in rate_rows),
    ) == (0, 1.5)


def test_uninformative_posteriors_preserve_target_size(spark):
    profiles = spark.createDataFrame(
        [("a", 10, [0.8, 0.2], 0.0)] * 4, ["source", "n_tokens", "posteriors", "draw"]
    )
    rates_df = fit_rate_model(
        profiles, ("x", "y"), MixTargets({"x": 1, "y": 1}, size=0.5)
    ).apply(profiles)
    assert [row["rate"] for row in collect_dicts(rates_df)] == approx(
        [0.5] * 4, rel=0.002
    )


def test_dominant_source_is_downsampled_and_small_sources_share_a_target(
    frame, classifier, rng
):
    sources = ["hot"] * 450 + ["small", "smaller", None, None, None] * 10
    rows = [
        (n, generate_text(rng, 20, DOMAINS["tales" if n % 4 else "figures"]), source)
        for n, source in enumerate(sources)
    ]
    documents = frame(rows, DOCUMENT_SCHEMA)
    targets = MixTargets(dict.fromkeys(classifier.domains, 1), {"hot": 3, None: 1})
    rate_rows = collect_dicts(sampling_rates(documents, classifier, targets))

    by_domain, by_source = totals(rate_rows)
    assert by_domain == approx([5000, 5000, 0], rel=0.002) and by_source[
        "hot"
    ] == approx(7500, rel=0.002)
    assert totals(rate_rows, "copies")[0] == approx(by_domain, rel=0.1)
    sampled_ids = sorted(
        row["doc_id"] for row in rate_rows for _ in range(row["copies"])
    )
    assert (
        check_and_get_retained_ids(
            mix(documents.repartition(3), classifier, targets), documents
        )
        == sampled_ids
    )


def test_many_equal_sized_sources_get_equal_rates(frame, classifier, rng):
    text = generate_text(rng, 30, DOMAINS["tales"])
    documents = frame(
        [(n, text, f"site {n}" if n else None) for n in range(300)], DOCUMENT_SCHEMA
    )
    rate_rows = collect_dicts(
        sampling_rates(documents, classifier, MixTargets({"tales": 1}))
    )
    assert [row["rate"] for row in rate_rows] == approx([1] * 300, rel=0.002)


def test_long_tail_sources_are_weighted_by_sqrt_of_token_count(spark):
    source_sizes = {f"site {n}" if n else None: 40 + 4 * n for n in range(1000)} | {
        "hot": 400_000,
        "empty": 0,
    }
    splits = [(3, [0.9, 0.1]), (1, [0.2, 0.8])]
    rows = [
        (source, size * quarters // 4, posteriors, 0.0)
        for source, size in source_sizes.items()
        for quarters, posteriors in splits
    ]
    profiles = spark.createDataFrame(
        rows, ["source", "n_tokens", "posteriors", "draw"]
    ).coalesce(2)
    rate_model = fit_rate_model(
        profiles, ("x", "y"), MixTargets({"x": 4, "y": 1}, size=0.25)
    )

    by_domain, by_source = totals(collect_dicts(rate_model.apply(profiles)))
    target_tokens = 0.25 * sum(source_sizes.values())
    total_weight = sum(size**0.5 for size in source_sizes.values())
    assert by_domain == approx([0.8 * target_tokens, 0.2 * target_tokens], rel=0.002)
    assert by_source == approx(
        {
            source: target_tokens * size**0.5 / total_weight
            for source, size in source_sizes.items()
        },
        rel=0.002,
    )


X, Y, FLAT = [1.0, 0.0], [0.0, 1.0], [0.8, 0.2]


@pytest.mark.parametrize(
    "rows, rates",
    [
        ([("a", 100, X), ("a", 100, Y), ("b", 100, X), ("b", 100, Y)], [1, 1, 1, 1]),
        ([("a", 600, X), ("a", 400, Y)], [2 / 3, 1]),
        (
            [("a", 450, X), ("a", 450, Y), ("b", 200, X), ("b", 200, Y)],
            [2 / 3, 2 / 3, 1, 1],
        ),
        (
            [("a", 900, X), ("b", 300, Y), ("b", 600, X), ("c", 900, Y)],
            [2 / 3, 1, 1 / 2, 2 / 3],
        ),
        ([("a", 500_000, X), ("a", 500_000, Y), ("stray", 4, X)], [1, 1, 1]),
        ([("a", 100, FLAT), ("b", 100, FLAT)], [1, 1]),
    ],
    ids=[
        "weights met",
        "scarce domain",
        "scarce source",
        "scarce together",
        "stray source",
        "flat posteriors",
    ],
)
def test_unspecified_size_retains_as_many_tokens_as_weights_allow(spark, rows, rates):
    profiles = spark.createDataFrame(
        rows, ["source", "n_tokens", "posteriors"]
    ).coalesce(1)
    rate_model = fit_rate_model(
        profiles, ("x", "y"), MixTargets({"x": 1, "y": 1}, size=None, max_rate=1)
    )
    actual_rates = {
        (row["source"], *row["posteriors"]): row["rate"]
        for row in collect_dicts(rate_model.rated(profiles))
    }
    assert [
        actual_rates[source, *posteriors] for source, _, posteriors in rows
    ] == approx(rates, rel=0.01)


def test_handles_edge_case_rows_and_logs_infeasible_targets(
    frame, classifier, rng, caplog
):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, generate_text(rng, 200_000, DOMAINS["tales"]), "a"),
    ]
    rows += [(3, "1+2 2+1", "a")] * 2
    rate_rows = collect_dicts(
        sampling_rates(
            frame(rows, DOCUMENT_SCHEMA),
            classifier,
            MixTargets(dict.fromkeys(DOMAINS, 1)),
        )
    )
    assert sorted(row["n_tokens"] for row in rate_rows) == [0, 0, 2, 2, 200_000]
    assert all(
        0 <= row["rate"] <= 4 and sum(row["posteriors"]) == approx(1)
        for row in rate_rows
    )
    assert [row["copies"] for row in rate_rows if row["doc_id"] == 3] == [4, 4]
    assert "misses its targets" in caplog.text


def test_handles_empty_input_and_empty_training_set(frame, classifier):
    assert mix(
        frame([], DOCUMENT_SCHEMA), classifier, MixTargets({"tales": 1})
    ).isEmpty()
    untrained_classifier = fit_domain_classifier(
        frame([], "text string, domain string"), ["x", "y"]
    )
    (row,) = collect_dicts(
        sampling_rates(
            frame([(1, "some text", "a")], DOCUMENT_SCHEMA),
            untrained_classifier,
            MixTargets({"x": 9, "y": 1}),
        )
    )
    assert row["posteriors"] == [0.5, 0.5] and row["rate"] == approx(1, abs=0.01)


def test_corpus_mix_matches_target_domain_weights(spark, data_root):
    rate_rows = collect_dicts(queries.source_mixing(spark, f"{data_root}/sf0.1"))
    domain_shares = totals(rate_rows)[0] / sum(row["n_tokens"] for row in rate_rows)
    assert domain_shares == approx(list(queries.DOMAIN_WEIGHTS.values()), rel=0.002)
