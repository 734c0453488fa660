"""Near-duplicate similarity criteria, and task-local detection over batches of a few hundred texts."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hearthlake.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    estimate_jaccard,
    registers_per_band,
)
from hearthlake.llm.ragged import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from hearthlake.llm.texts import Words, ngram_columns

# A pair is verified unless its Jaccard estimate is this many standard errors below the threshold.
_ESTIMATE_SLACK = 5.5


@dataclass(frozen=True)
class Similarity:
    """Treats texts as near duplicates if the Jaccard similarity of their shingle sets is at least `threshold`.

    Shingles are n-grams of `shingle_words` words, with ASCII letters lowercased. `miss_rate` is the false negative
    rate of LSH banding for a pair exactly at the threshold; it falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def sketch(
        self, texts: pa.Array
    ) -> tuple[Words, ShingleSets, np.ndarray, np.ndarray]:
        """Return the words, hashed shingle sets, HyperMinHash registers and LSH band keys of `texts`."""
        words = Words.of(pc.ascii_lower(texts))
        shingle_sets = ShingleSets.of(words, self.shingle_words)
        registers = shingle_sets.registers()
        return (
            words,
            shingle_sets,
            registers,
            band_keys(registers, registers_per_band(self.threshold, self.miss_rate)),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as a list of hashes."""
        shingle_sets = ShingleSets.of(
            Words.of(pc.ascii_lower(texts)), self.shingle_words
        )
        return pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
        )

    def local_components(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the smallest index in its connected component. Texts must be non-empty.

        A pair must share a band and pass the Jaccard estimate filter, and is then verified on the full shingle sets.
        Already connected pairs are skipped, so a cluster of near duplicates costs about one comparison per text.
        """
        words, shingle_sets, registers, keys = self.sketch(texts)
        sizes = shingle_sets.sizes()
        exact_sets = _ExactSets(words, self.shingle_words)
        shares_band = np.zeros((len(texts), len(texts)), bool)
        for band in np.ascontiguousarray(keys.T):
            shares_band |= band[:, None] == band
        shares_band = np.triu(shares_band, 1)

        components = np.arange(len(texts))
        threshold = Fraction(self.threshold).limit_denominator()
        for index in np.flatnonzero(shares_band.any(axis=1)):
            candidates = np.flatnonzero(
                shares_band[index] & (components != components[index])
            )
            if not len(candidates):
                continue
            estimates, n_buckets = estimate_jaccard(
                registers[index], sizes[index], registers[candidates], sizes[candidates]
            )
            std_error = np.sqrt(self.threshold * (1 - self.threshold) / n_buckets)
            candidates = candidates[
                estimates
                >= self.threshold - _ESTIMATE_SLACK * std_error - 1 / n_buckets
            ]
            intersection_sizes, union_sizes = exact_sets.overlaps(index, candidates)
            to_merge = components[
                np.append(
                    candidates[
                        intersection_sizes * threshold.denominator
                        >= union_sizes * threshold.numerator
                    ],
                    index,
                )
            ]
            components[np.isin(components, to_merge)] = to_merge.min()
        return components


class _ExactSets:
    """Shingle sets with ids assigned from the words themselves, so hash collisions cannot cause false positives."""

    def __init__(self, words: Words, shingle_words: int):
        columns, offsets = ngram_columns(words.ids + 1, words.offsets, shingle_words)
        shingle_ids = np.zeros(offsets[-1], np.int64)
        for column in columns:
            shingle_ids = pd.factorize(
                shingle_ids * (len(words.vocabulary) + 1) + column
            )[0]
        keys = np.sort(offsets_to_row_indices(offsets) << 32 | shingle_ids)
        keys = keys[run_start_mask(keys)]
        self._members = keys & 0xFFFFFFFF
        self._offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
        self._sizes = np.diff(self._offsets)
        self._marks = np.zeros(len(shingle_ids), bool)

    def overlaps(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at `index` with each candidate set."""
        members = self._members[self._offsets[index] : self._offsets[index + 1]]
        sizes = self._sizes[candidates]
        self._marks[members] = True
        intersection_sizes = row_sums(
            self._marks[self._members[concat_ranges(self._offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[members] = False
        return intersection_sizes, len(members) + sizes - intersection_sizes
