"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Matching statistics are streamed as in Boucher et al.,
"PHONI" (2021): a pattern is scanned from right to left, and when the BWT symbol differs from the next byte, the
search jumps to the nearest preceding or following run of that byte, whichever has the longer common prefix with
the current match.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hearthlake.llm.ragged import run_start_mask, lengths_to_offsets, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key, which limits an index to `MAX_SYMBOLS` symbols.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS

_END, _SEPARATOR, _FIRST_BYTE = range(3)
# Patterns are split into overlapping lanes with this stride, and all lanes are processed in lockstep.
_LANE = 384


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The text must end with a unique smallest symbol."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols.")
    alphabet = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    codes = np.pad(alphabet[symbols], (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= codes[offset : offset + size]

    suffixes, ranks = np.empty((2, size), np.int32)
    rows = positions = np.arange(size)
    while len(rows):
        packed = np.sort(keys << _POSITION_BITS | positions)
        positions = packed & (MAX_SYMBOLS - 1)
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        suffixes[rows], ranks[positions] = positions, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << _POSITION_BITS | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes


class RunLengthIndex:
    """An r-index over byte strings. Stores the text, one extra bit per byte, and a few integers per BWT run."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        separated = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets, _SEPARATOR)
        self._text = np.pad(separated, (0, 1), constant_values=_END)
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        is_run_start = run_start_mask(bwt)
        self._starts = np.flatnonzero(np.append(is_run_start, True))
        self._heads = bwt[is_run_start]
        self._first_samples, self._last_samples = (
            suffixes[is_run_start],
            suffixes[self._starts[1:] - 1],
        )

        # Runs sorted by symbol are contiguous in the first column of the BWT matrix, which gives the LF mapping.
        by_symbol = np.argsort(self._heads, kind="stable")
        self._run_keys = (
            self._heads[by_symbol].astype(np.int64) << _POSITION_BITS | by_symbol
        )
        self._shifts = np.empty(len(by_symbol), np.int32)
        self._shifts[by_symbol] = (
            lengths_to_offsets(np.diff(self._starts)[by_symbol])[:-1]
            - self._starts[by_symbol]
        )

        self._begin_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<i8")
        self._runs_before = (
            lengths_to_offsets(np.bitwise_count(self._begin_bits.view(np.uint64))) - 1
        )

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which grows with the amount of distinct text rather than with repetition."""
        return len(self._heads)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each pattern byte, capped at `limit`."""
        lane_counts = -(-np.diff(offsets) // _LANE)
        starts = (
            np.repeat(offsets[:-1], lane_counts) + concat_ranges(0, lane_counts) * _LANE
        )
        ends = np.minimum(
            starts + _LANE + limit - 1, np.repeat(offsets[1:], lane_counts)
        )
        longest_first = np.argsort(starts - ends, kind="stable")
        active_lane_counts = len(starts) - np.cumsum(np.bincount(ends - starts))[:-1]

        symbols = data.astype(np.uint16) + _FIRST_BYTE
        windows = sliding_window_view(np.pad(self._text, (0, limit)), limit)
        match_lengths = np.zeros(len(data), np.int32)
        positions = ends[longest_first]
        rows, lengths = np.zeros((2, len(positions)), np.int64)
        pointers = np.full(len(positions), self._first_samples[0])
        for num_lanes in active_lane_counts:
            positions = positions[:num_lanes] - 1
            rows = rows[:num_lanes]
            pointers = pointers[:num_lanes]
            lengths = lengths[:num_lanes]
            runs = self._run_of(rows)
            next_symbols = symbols[positions]
            mismatched = np.flatnonzero(self._heads[runs] != next_symbols)
            if len(mismatched):
                jump_result = self._jump(
                    runs[mismatched],
                    pointers[mismatched],
                    next_symbols[mismatched],
                    windows,
                )
                (
                    runs[mismatched],
                    rows[mismatched],
                    pointers[mismatched],
                    lcp_lengths,
                ) = jump_result
                lengths[mismatched] = np.minimum(lengths[mismatched], lcp_lengths)
            rows = rows + self._shifts[runs]
            pointers = pointers - 1
            lengths = np.minimum(lengths + 1, limit)
            match_lengths[positions] = np.maximum(match_lengths[positions], lengths)
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._runs_before[word_idx] + np.bitwise_count(
            (self._begin_bits[word_idx] << (~rows & 63)).view(np.uint64)
        )

    def _jump(
        self,
        runs: np.ndarray,
        pointers: np.ndarray,
        next_symbols: np.ndarray,
        windows: np.ndarray,
    ) -> tuple:
        """Return the run, row and sample to resume from, and the common prefix length (-1 for an unindexed byte)."""
        insertion_idx = np.searchsorted(
            self._run_keys, next_symbols.astype(np.int64) << _POSITION_BITS | runs
        )
        keys = self._run_keys[
            np.stack([insertion_idx - 1, insertion_idx % len(self._run_keys)])
        ]
        prev_runs, next_runs = keys & (MAX_SYMBOLS - 1)
        samples = np.stack(
            [self._last_samples[prev_runs], self._first_samples[next_runs]]
        )
        differs = windows[samples] != windows[pointers]
        differs[..., -1] = True
        lcp_lengths = np.where(
            keys >> _POSITION_BITS == next_symbols, differs.argmax(axis=2), -1
        )
        use_next = lcp_lengths[1] > lcp_lengths[0]
        rows = np.where(
            use_next, self._starts[next_runs], self._starts[prev_runs + 1] - 1
        )
        return (
            np.where(use_next, next_runs, prev_runs),
            rows,
            np.where(use_next, samples[1], samples[0]),
            lcp_lengths.max(axis=0),
        )
