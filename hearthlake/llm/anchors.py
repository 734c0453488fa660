"""Anchors: per-window hashes that depend only on the window's bytes, but are often shared by adjacent windows.

Identical windows have the same anchor at any position, so anchors can serve as partition keys. They are selected
as mod-minimizers (Groot Koerkamp and Pibiri, 2024), which are long enough to be selective and have low density.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthlake.llm.ragged import run_start_mask, scramble

# Number of windows per chunk, sized to fit in a CPU core's cache. Runs never span chunk boundaries.
CHUNK_SIZE = 1 << 16

_ORDER_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: each run's string index, start offset, window count and hash."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class AnchorScheme:
    """Selects an anchor substring at one of `places` offsets in a `window`. `places=1` selects the whole window."""

    window: int
    places: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.window < 8:
            raise ValueError("A window must have at least 8 bytes.")

    @classmethod
    def sparse(cls, window: int) -> "AnchorScheme":
        """Use anchors of about 2/3 of the window. A 50-byte window has 36-byte anchors, changing every ~12 windows."""
        return cls(window, (window - 5) // 3)

    @property
    def density(self) -> float:
        """The expected number of runs per window."""
        return 4 / (3 * self.places + 1)

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return the runs covering all windows of the byte strings. Each string must be at least one window long."""
        padded = np.pad(data, (0, 8))
        words = np.ndarray(len(data), "<u8", padded, strides=1)
        stops = offsets[1:] - self.window + 1
        boundary_mask = np.zeros(len(data), bool)
        boundary_mask[offsets[:-1]] = boundary_mask[stops] = True

        all_starts, all_hashes = [], []
        for chunk_start in range(0, stops[-1], CHUNK_SIZE):
            count = min(CHUNK_SIZE, stops[-1] - chunk_start)
            positions = self._positions(words[chunk_start:], count)
            is_boundary = boundary_mask[chunk_start : chunk_start + count]
            starts = np.flatnonzero(run_start_mask(positions) | is_boundary)
            hashes = self._hashes(words, chunk_start + positions[starts])
            is_run_start = run_start_mask(hashes) | is_boundary[starts]
            all_starts.append(chunk_start + starts[is_run_start])
            all_hashes.append(hashes[is_run_start])

        starts = np.concatenate(all_starts)
        hashes = np.concatenate(all_hashes)
        string_indices = np.searchsorted(offsets, starts, "right") - 1
        counts = np.diff(starts, append=stops[-1])
        in_bounds = starts < stops[string_indices]
        return AnchorRuns(
            string_indices[in_bounds],
            starts[in_bounds],
            counts[in_bounds],
            hashes[in_bounds],
        )

    def _positions(self, words: np.ndarray, count: int) -> np.ndarray:
        """Return each anchor's position: the window start plus the offset of its minimal t-mer modulo `places`."""
        starts = np.arange(count)
        if self.places == 1:
            return starts
        num_tmers = 3 * self.places
        unused_bits = 64 - 8 * (self.window - num_tmers + 1)
        order_hashes = (
            words[: count + num_tmers - 1] << unused_bits
        ) * _ORDER_HASH_MULTIPLIER
        min_keys = order_hashes & ~_POSITION_MASK | np.arange(
            len(order_hashes), dtype=np.uint64
        )
        span = 1
        while span < num_tmers:
            step = min(span, num_tmers - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return (
            starts
            + (np.arange(num_tmers) % self.places)[
                (min_keys & _POSITION_MASK).view(np.int64) - starts
            ]
        )

    def _hashes(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        anchor_length = self.window - self.places + 1
        hashes = np.repeat(
            scramble(np.array([self.seed + 1], np.uint64)), len(positions)
        )
        for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
            hashes = scramble(hashes + words[positions + offset])
        return hashes
