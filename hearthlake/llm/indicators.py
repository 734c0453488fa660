"""Hashed n-gram indicator features for the linear text classifiers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlake.llm.ragged import (
    binary_array,
    run_start_mask,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from hearthlake.llm.texts import (
    Words,
    hash_strings,
    ngram_hashes,
    text_slices,
    sanitize_text,
)
from hearthlake.operators.tallies import accumulate_array

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

# Maps each byte to its word shape class: A for uppercase, 0 for digits, a for other letters. Symbols map to themselves.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPES[list(string.digits.encode())] = ord("0")
_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_REPEATED_WORD_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Indicators:
    """Distinct feature indices per text, stored in `features[offsets[i]:offsets[i + 1]]` for text i."""

    features: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each text."""
        return row_sums(weights.take(self.features, axis=0), self.offsets)


@dataclass(frozen=True)
class Ngrams:
    """A feature extractor for word n-grams and word shape n-grams of the given sizes.

    Shapes let a model generalise all-caps text, decorative punctuation and repetition from a few words to all others.
    """

    word_sizes: tuple[int, ...]
    shape_sizes: tuple[int, ...]

    def of(self, words: Words) -> Indicators:
        """Extract the distinct features of each text."""
        keys = []
        for token_hashes, sizes in (
            (words.hashes(), self.word_sizes),
            (_shape_hashes(words), self.shape_sizes),
        ):
            for size in sizes:
                hashes, offsets = ngram_hashes(token_hashes, words.offsets, size)
                ngram_keys = offsets_to_row_indices(offsets) << FEATURE_BITS | (
                    hashes >> (64 - FEATURE_BITS)
                ).view(np.int64)
                keys.append(ngram_keys[run_start_mask(ngram_keys)])
        keys = np.sort(np.concatenate(keys))
        keys = keys[run_start_mask(keys)]
        text_offsets = np.searchsorted(
            keys, np.arange(len(words.offsets)) << FEATURE_BITS
        )
        return Indicators((keys & (FEATURES - 1)).astype(np.int32), text_offsets)


def count_by_label(
    labelled_df: DataFrame, num_labels: int, ngrams: Ngrams
) -> np.ndarray:
    """Count the rows whose `text` contains each feature, indexed by feature and `label` in `[0, num_labels)`."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_slice in text_slices(batch["text"]):
            indicators = ngrams.of(Words.of(batch["text"][row_slice]))
            row_labels = np.repeat(
                batch["label"][row_slice].to_numpy(), np.diff(indicators.offsets)
            )
            np.add.at(
                counts.reshape(-1),
                indicators.features.astype(np.int64) * num_labels + row_labels,
                1.0,
            )

    return accumulate_array(
        labelled_df.select("label", sanitize_text().alias("text")),
        (FEATURES, num_labels),
        accumulate_counts,
    )


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's shape, e.g. `Aa,` for `Hello,` and `A!` for `WOW!!`. Consecutive repeats get a sentinel hash."""
    data, offsets = flat_bytes(words.vocabulary)
    char_classes = _SHAPES[data]
    is_run_start = run_start_mask(char_classes)
    is_run_start[offsets[:-1]] = True
    shapes = binary_array(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return np.where(
        run_start_mask(words.ids, offsets_to_row_indices(words.offsets)),
        hashes[words.ids],
        _REPEATED_WORD_HASH,
    )
