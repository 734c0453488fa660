"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality texts, and each feature vector
is L2-normalized. Counts are aggregated on the cluster over all training rows. The hinge loss is then minimized by
dual coordinate descent (Hsieh et al., 2008) on a sample of bounded size. A tenth of the labelled texts is held
out from both steps for probability calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from hearthlake.llm.expressions import hash_bucket
from hearthlake.llm.indicators import Indicators, Ngrams, count_by_label
from hearthlake.llm.probabilities import sigmoid
from hearthlake.llm.texts import Words, map_texts, sanitize_text
from hearthlake.storage.scratch import materialize_to_parquet

_NGRAMS = Ngrams(word_sizes=(1, 2), shape_sizes=(1, 3))
_FULL_PASS_EVERY = 4
_CALIBRATION_FOLDS = 10
# Prior for the calibration slope and offset: 50% probability at the decision boundary and 95% at the margin.
_PRIOR_CALIBRATION = (3.0, 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM: per-feature log-count ratios and weights, a bias, and a margin-to-log-odds slope and offset."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float] = _PRIOR_CALIBRATION

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null or empty texts are scored on the bias alone."""
        return map_texts(self._score, "double", column)

    def margins(self, texts: Indicators) -> np.ndarray:
        """Return each text's signed distance from the decision boundary, in units of the margin width."""
        return (
            texts.dot(self.ratios * self.weights) / _l2_norms(texts, self.ratios)
            + self.bias
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        slope, offset = self.calibration
        return pa.array(
            sigmoid(slope * self.margins(_NGRAMS.of(Words.of(texts))) + offset)
        )


def fit_quality_model(
    labelled: DataFrame,
    cost: float = 1.0,
    max_sample_rows: int = 20_000,
    max_sample_bytes: int = 64 << 20,
) -> QualityModel:
    """Fit a model on the `text` and `label` of rows labelled 0 or 1. If there are none, every score is 0.5.

    The SVM and its calibration are fitted on the driver, using a pseudo-random sample of at most `max_sample_rows`
    distinct examples and `max_sample_bytes` of text. `cost` is the SVM's C, which trades off loss against margin.
    """
    valid_rows = labelled.filter("label IN (0, 1)").select(
        col("label").cast("int"), sanitize_text().alias("text")
    )
    metadata_cols = {
        "key": xxhash64("text", "label"),
        "size": octet_length("text"),
        "calibrates": hash_bucket(_CALIBRATION_FOLDS, "text") == 0,
    }
    examples = materialize_to_parquet(
        valid_rows.withColumns(metadata_cols), "quality_examples"
    )
    ratios = log_count_ratios(
        count_by_label(examples.filter("NOT calibrates"), 2, _NGRAMS)
    )

    sample = _bounded_sample(examples, max_sample_rows, max_sample_bytes)
    weights, bias = dual_coordinate_descent(
        *_collect_training_data(sample.filter("NOT calibrates")), ratios, cost
    )
    texts, labels = _collect_training_data(sample.filter("calibrates"))
    margins = QualityModel(ratios, weights, bias).margins(texts)
    return QualityModel(ratios, weights, bias, _fit_calibration(margins, labels))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` between 0 and 1 for each input row."""
    return documents.select("doc_id", model.score().alias("score"))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency under label 1 to that under label 0.

    Smoothing splits two pseudocounts in proportion to the label totals, so unseen features favor neither label.
    """
    totals = counts.sum(axis=0) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[:, 1] / frequencies[:, 0]).astype(np.float32)


def dual_coordinate_descent(
    texts: Indicators,
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with hinge loss and return its weights and bias. Labels must be 1 or -1."""
    norms = _l2_norms(texts, ratios)
    offsets = texts.offsets
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    active = np.ones(len(labels), bool)
    for pass_idx in range(max_passes):
        active |= pass_idx % _FULL_PASS_EVERY == 0
        max_violation, is_full_pass = 0.0, active.all()
        for row in rng.permutation(np.flatnonzero(active)):
            features = texts.features[offsets[row] : offsets[row + 1]]
            vector = ratios.take(features) / norms[row]
            gradient = labels[row] * (weights.take(features) @ vector + bias) - 1
            step = (
                min(max(alphas[row] - gradient / (vector @ vector + 1), 0), cost)
                - alphas[row]
            )
            if step:
                alphas[row] += step
                weights[features] += step * labels[row] * vector
                bias += step * labels[row]
                max_violation = max(max_violation, abs(gradient))
            else:
                # Shrinking: skip rows held at a bound by a large gradient until the next full pass.
                active[row] = abs(gradient) < tolerance
        if max_violation < tolerance:
            if is_full_pass:
                break
            active[:] = True
    return weights.astype(np.float32), float(bias)


def _bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    eligible = examples.filter(col("size") <= max_bytes)
    candidates = (
        eligible.select("key", "size")
        .distinct()
        .orderBy("key")
        .limit(max_rows)
        .toArrow()
    )
    keys = candidates["key"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    return eligible.filter(
        col("key") <= int(keys[-1]) if len(keys) else lit(False)
    ).dropDuplicates(["key"])


def _collect_training_data(sample: DataFrame) -> tuple[Indicators, np.ndarray]:
    table = sample.select(
        "key", "label", map_texts(_feature_lists, "array<int>").alias("features")
    ).toArrow()
    table = table.sort_by("key")
    features = table["features"].combine_chunks()
    return (
        Indicators(features.values.to_numpy(), features.offsets.to_numpy()),
        2.0 * table["label"].to_numpy() - 1,
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    indicators = _NGRAMS.of(Words.of(texts))
    return pa.ListArray.from_arrays(indicators.offsets, indicators.features)


def _l2_norms(texts: Indicators, ratios: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(texts.dot(ratios * ratios)), 1e-9)


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins (Platt scaling), using a Hessian bound to avoid overshooting."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    step_size = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs = prior = np.array(_PRIOR_CALIBRATION)
    for _ in range(500):
        coefs = coefs + step_size @ (
            inputs.T @ ((labels > 0) - sigmoid(inputs @ coefs)) + prior - coefs
        )
    return float(coefs[0]), float(coefs[1])
