"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

The leading bits of a shingle's hash select a bucket. Each bucket's register encodes its minimum hash in 16 bits:
the leading zero count plus one, followed by the bits after the first set bit. An empty bucket holds 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hearthlake.llm.ragged import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    scramble,
)
from hearthlake.llm.texts import Words, ngram_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# For each bucket, a fixed pseudo-random probe order over all buckets, used to fill its register when empty.
_DENSIFICATION_ORDER = np.argsort(
    scramble(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, -1), axis=0
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles per text as sorted 64-bit hashes, stored in `hashes[offsets[i]:offsets[i + 1]]` for text i."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, shingle_size: int) -> "ShingleSets":
        """Build the shingle sets. A text shorter than `shingle_size` words has one shingle, or none if it has no words."""
        hashes, offsets = ngram_hashes(words.hashes(), words.offsets, shingle_size)
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
        distinct_mask = run_start_mask(hashes, offsets_to_row_indices(offsets))
        return cls(hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set. Equal sets have equal fingerprints."""
        return pa.array(
            map(xxhash.xxh3_128_digest, np.split(self.hashes, self.offsets[1:-1])),
            pa.binary(),
        )

    def registers(self) -> np.ndarray:
        """Return the sketch registers, indexed by text and bucket."""
        flat_indices = offsets_to_row_indices(self.offsets) << BUCKET_BITS | (
            self.hashes >> (64 - BUCKET_BITS)
        ).view(np.int64)
        is_bucket_min = run_start_mask(flat_indices)
        fractions, exponents = np.frexp(
            (self.hashes[is_bucket_min] << BUCKET_BITS >> 11 | 1) / 2**53
        )
        registers = np.zeros((len(self.offsets) - 1, BUCKETS), np.uint16)
        mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers.reshape(-1)[flat_indices[is_bucket_min]] = (
            1 - exponents
        ) << MANTISSA_BITS | mantissas
        return registers


def registers_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `similarity` is at most `miss_rate`."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return LSH keys indexed by text and band, each a hash of the band index and its `width` registers."""
    num_bands = BUCKETS // width
    band_registers = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) << 32
    for position in range(width):
        keys = scramble(keys + band_registers[:, :, position])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of `sketch` to each other sketch, and each estimate's bucket count."""
    used_buckets = np.count_nonzero(sketch | other_sketches, axis=1)
    matching_buckets = used_buckets - np.count_nonzero(sketch != other_sketches, axis=1)
    distinct_sizes, size_indices = np.unique(other_sizes, return_inverse=True)
    return (
        matching_buckets - expected_collisions(size, distinct_sizes)[size_indices]
    ) / used_buckets, used_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. The mantissa divides the range for each
    leading zero count into equal-width intervals, and two hashes collide if they fall into the same interval.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 41)
    tail_probs = np.exp(-np.outer(rate + other_rates, lower_bounds))
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * ((tail_probs - tail_probs**2) @ lower_bounds)
        / 2**MANTISSA_BITS
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty ones from other buckets (Shrivastava, 2017).

    Short texts leave most buckets empty, and would otherwise match on entire bands without sharing a shingle.
    """
    tagged = np.where(
        registers > 0, registers | np.arange(BUCKETS, dtype=np.uint32) << 16, 0
    )
    dense = tagged.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = tagged[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense
