"""A naive Bayes classifier, trained on a labelled table, that predicts domain probabilities for each text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from hearthlake.llm.indicators import Ngrams, count_by_label
from hearthlake.llm.labels import MAX_LABELS, labelled_texts
from hearthlake.llm.probabilities import posteriors
from hearthlake.llm.texts import Words, map_texts
from hearthlake.storage.scratch import materialize_to_parquet

# Domains derived from quality and toxicity labels, with their typical proportions in a training mix.
DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.07, "toxic": 0.03}

_NGRAMS = Ngrams(word_sizes=(1,), shape_sizes=(3,))
# Chi-squared threshold per degree of freedom for feature selection. Without it, noise from thousands of
# rare words in a long text would outweigh the few discriminative features.
_SIGNIFICANCE = 10.0
# Cap on each feature's contribution to the baseline domain distribution. Without it, one heavily duplicated
# text would dominate the baseline, and every common word would count as evidence against that text's domain.
_MAX_VOTES = 20


@dataclass(frozen=True)
class DomainClassifier:
    """The domains, their log priors, and log likelihood ratios by feature and domain (4 MB per domain)."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    weights: np.ndarray

    def membership(self, column: str = "text") -> Column:
        """Return a struct of the word count `n_tokens` and domain `posteriors`. Null or empty text gets the priors."""
        return map_texts(
            self.classify, "n_tokens long, posteriors array<double>", column
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Compute the `membership` structs for a slice of texts within a task."""
        words = Words.of(texts)
        probs = posteriors(_NGRAMS.of(words).dot(self.weights) + self.log_priors)
        prob_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.domains), probs.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.offsets)), prob_lists], ["n_tokens", "posteriors"]
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a classifier on the `text` and `domain` columns of all rows whose domain is in `domains`.

    A domain with no training rows has probability zero. If no domain has any rows, the priors are uniform.
    """
    label = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    examples_df = materialize_to_parquet(
        labelled_df.select(label.alias("label"), "text").filter("label >= 0"),
        "domain_examples",
    )
    label_counts = dict(examples_df.groupBy("label").count().collect())
    domain_sizes = np.array(
        [
            label_counts.get(index, 0 if label_counts else 1)
            for index in range(len(domains))
        ]
    )
    counts = count_by_label(examples_df, len(domains), _NGRAMS)

    doc_frequencies = counts.sum(axis=1, keepdims=True)
    capped_totals = (counts / np.maximum(doc_frequencies / _MAX_VOTES, 1)).sum(
        axis=0
    ) + 1
    baseline_probs = capped_totals / capped_totals.sum()
    expected = (doc_frequencies + 1) * baseline_probs
    counts += baseline_probs
    chi_squared = ((counts - expected) ** 2 / (expected + 1)).sum(axis=1)
    is_significant = chi_squared > _SIGNIFICANCE * max(
        1, np.count_nonzero(domain_sizes) - 1
    )
    weights = np.zeros(counts.shape, np.float32)
    weights[is_significant] = np.log(counts[is_significant] / expected[is_significant])
    with np.errstate(divide="ignore"):
        return DomainClassifier(
            tuple(domains), np.log(domain_sizes / domain_sizes.sum()), weights
        )


def fit_label_domains(
    documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DomainClassifier:
    """Fit a classifier for the `DOMAIN_WEIGHTS` domains from `quality` and `toxic` labels keyed by `doc_id`.

    Labels that do not determine a domain are dropped, and the rest are downsampled to at most `max_labels`.
    """
    domain_expr = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' WHEN quality = 1 THEN 'clean' END"
    domains_df = labels.select("doc_id", expr(domain_expr).alias("domain"))
    return fit_domain_classifier(
        labelled_texts(documents, domains_df, max_labels), list(DOMAIN_WEIGHTS)
    )
