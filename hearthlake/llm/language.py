"""Language identification with one unigram model per language over a fixed, shared subword vocabulary.

A word's likelihood is the sum over all its segmentations, and a text's likelihood is the product over its words.
Training counts the words of all labelled texts in one pass, then runs expectation-maximisation over the much
smaller set of distinct words. Only the model, a piece-by-language matrix, is collected to the driver.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthlake.llm.lattice import Lattice, PieceTrie
from hearthlake.llm.probabilities import posteriors
from hearthlake.llm.ragged import (
    run_start_mask,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slices_by_weight,
)
from hearthlake.llm.texts import Words, map_texts, text_slices, sanitize_text
from hearthlake.operators.tallies import accumulate_array
from hearthlake.storage.scratch import materialize_to_parquet

UNDETERMINED = "und"

# Training rejects more languages than this because every task receives the model (8 bytes per piece and language).
MAX_LANGUAGES = 512

# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
_SMOOTHING = 0.01
# Maximum number of lattice cells (bytes times languages) that a task holds in memory at once.
_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages in alphabetical order, their log priors, and their lattice weights by piece."""

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    weights: np.ndarray

    def predict(self, column: str = "text") -> Column:
        """Return a struct of the most likely language `lang_pred` (first on ties) and its posterior probability `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_texts(self._predict, "lang_pred string, score double", column)

    def _predict(self, texts: pa.Array) -> pa.Array:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = _extract_alphabetic_words(texts)
            probs = posteriors(self._log_likelihoods(words) + self.log_priors)
            has_words = np.diff(words.offsets) > 0
            language_ids[has_words], scores[has_words] = (
                probs.argmax(axis=1)[has_words],
                probs.max(axis=1)[has_words],
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, words: Words) -> np.ndarray:
        word_log_probs = np.empty(
            (len(self.languages), len(words.vocabulary)), np.float32
        )
        byte_lengths = pc.binary_length(words.vocabulary).to_numpy()
        for word_slice in slices_by_weight(
            byte_lengths, _LATTICE_CELLS // len(self.languages)
        ):
            word_log_probs[:, word_slice] = (
                Lattice(self.trie, *flat_bytes(words.vocabulary[word_slice]))
                .log_likelihoods(self.weights)
                .T
            )
        return np.column_stack(
            [
                row_sums(log_probs[words.ids], words.offsets)
                for log_probs in word_log_probs
            ]
        )


def fit_language_model(
    labelled_df: DataFrame, ranks: Mapping[bytes, int], iterations: int = 3
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of all rows with a non-null `lang`. Rows are not deduplicated."""
    training_df = labelled_df.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    doc_counts = dict(
        training_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")
    languages = list(doc_counts)
    trie = PieceTrie(ranks)

    partial_counts_df = training_df.mapInArrow(
        partial(_count_words, languages), "language long, word binary, uses long"
    )
    word_counts_df = materialize_to_parquet(
        partial_counts_df.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
        "words",
    )
    weights = trie.scaled(np.full((len(trie), len(languages)), 1 / len(trie)))
    for _ in range(iterations):
        expected_counts = accumulate_array(
            word_counts_df,
            weights.shape,
            partial(_accumulate_expected_counts, trie, weights),
        )
        weights = trie.scaled(
            (1 - _SMOOTHING)
            * expected_counts
            / np.maximum(expected_counts.sum(axis=0), 1)
            + _SMOOTHING / len(trie)
        )
    return LanguageModel(
        languages,
        np.log([count / sum(doc_counts.values()) for count in doc_counts.values()]),
        trie,
        weights,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row. See `LanguageModel.predict`."""
    return documents.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep only rows whose predicted language has a probability above `min_score`."""
    return documents.filter(model.predict().score > min_score)


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract words with a letter, lower-cased, trimmed of punctuation and digits, and space-prefixed like pieces."""
    words = Words.of(texts)
    normalized_words = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    )
    alphabetic_words = pc.if_else(
        pc.match_substring_regex(normalized_words, r"\pL"), normalized_words, None
    )
    prefixed_words = pc.binary_replace_slice(
        alphabetic_words.cast(pa.binary()), 0, 0, b" "
    ).dictionary_encode()
    ids = prefixed_words.indices.fill_null(-1).to_numpy()[words.ids]
    return Words(
        prefixed_words.dictionary,
        ids[ids >= 0],
        lengths_to_offsets(ids >= 0)[words.offsets],
    )


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            .to_numpy()
            .astype(np.int64)
        )
        for row_slice in text_slices(batch["text"]):
            words = _extract_alphabetic_words(batch["text"][row_slice])
            keys = np.sort(
                language_ids[row_slice][offsets_to_row_indices(words.offsets)] << 32
                | words.ids
            )
            group_starts = np.flatnonzero(run_start_mask(keys))
            word_bytes = words.vocabulary.take(keys[group_starts] & 0xFFFFFFFF)
            counts = np.diff(group_starts, append=len(keys))
            yield pa.record_batch(
                {
                    "language": keys[group_starts] >> 32,
                    "word": word_bytes,
                    "uses": counts,
                }
            )


def _accumulate_expected_counts(
    trie: PieceTrie, weights: np.ndarray, uses: np.ndarray, words: pa.RecordBatch
) -> None:
    lattice = Lattice(trie, *flat_bytes(words["word"]))
    lattice.add_expected_uses(
        uses, weights, words["language"].to_numpy(), words["uses"].to_numpy()
    )
