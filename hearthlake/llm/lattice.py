"""Segmentation lattices of words over a subword vocabulary, marginalized with the forward algorithm."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from hearthlake.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

# Sums use linear rather than log space, with each piece's probability scaled by `_BYTE_SCALE` per byte.
# This stays within float range for `SEGMENT_BYTES` bytes if no probability is below 1e-8. Longer words are
# therefore split into segments, and no piece crosses a segment boundary.
SEGMENT_BYTES = 64
_BYTE_SCALE = 1e4

_BOUNDARY = 256


class PieceTrie:
    """A vocabulary trie with vectorized traversal. Node 0 is both the root and the sentinel for a missing node."""

    def __init__(self, ranks: Mapping[bytes, int]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in ranks:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 9 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(ranks))
        self.piece_lengths = np.fromiter(map(len, ranks), np.int32)

    def __len__(self) -> int:
        return len(self.piece_lengths)

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 if there is none."""
        return self._edges.get_indexer(nodes << 9 | symbols) + 1

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert a (piece, model) probability matrix to scaled lattice edge weights."""
        return (
            probabilities
            * _BYTE_SCALE ** np.minimum(self.piece_lengths, SEGMENT_BYTES)[:, None]
        )


class Lattice:
    """A segmentation lattice for a batch of words, with a state per byte boundary and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        self._word_bytes = np.diff(offsets)
        self._stretch_offsets = lengths_to_offsets(
            -(-self._word_bytes // SEGMENT_BYTES)
        )
        self._words = offsets_to_row_indices(self._stretch_offsets)
        segment_starts = (
            concat_ranges(0, np.diff(self._stretch_offsets)) * SEGMENT_BYTES
        )
        segment_lengths = np.minimum(
            self._word_bytes[self._words] - segment_starts, SEGMENT_BYTES
        )
        self._cells = lengths_to_offsets(segment_lengths + 1)
        self._firsts, self._lasts = self._cells[:-1], self._cells[1:] - 1
        symbols = np.full(self._cells[-1], _BOUNDARY, np.int16)
        symbols[concat_ranges(self._firsts, segment_lengths)] = data

        # Group edges by start offset within the segment and by length, so no two in a group share a source or target.
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        for start in range(segment_lengths.max(initial=0)):
            states = self._firsts[segment_lengths > start] + start
            nodes, length = np.zeros(len(states), np.int64), 0
            while len(states):
                nodes = trie.step(nodes, symbols[states + length])
                states = states[nodes > 0]
                nodes = nodes[nodes > 0]
                length = length + 1
                pieces = trie.piece_at[nodes]
                self._edges.append((states[pieces >= 0], length, pieces[pieces >= 0]))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalized over all segmentations."""
        forward = np.zeros((self._cells[-1], weights.shape[1]))
        forward[self._firsts] = 1
        for states, length, pieces in self._edges:
            incoming_mass = forward.take(states, axis=0) * weights.take(pieces, axis=0)
            forward[states + length] = (
                forward.take(states + length, axis=0) + incoming_mass
            )
        scaled_log_likelihoods = row_sums(
            np.log(forward[self._lasts]), self._stretch_offsets
        )
        return scaled_log_likelihoods - self._word_bytes[:, None] * np.log(_BYTE_SCALE)

    def add_expected_uses(
        self,
        piece_counts: np.ndarray,
        weights: np.ndarray,
        models: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Add expected counts per piece and model to `piece_counts` in place, given each word's model and count."""
        state_models = np.repeat(models[self._words], np.diff(self._cells))
        edges = [
            (states, n, pieces * weights.shape[1] + state_models[states])
            for states, n, pieces in self._edges
        ]
        forward, backward = np.zeros((2, self._cells[-1]))
        forward[self._firsts] = 1
        for states, length, flat_indices in edges:
            forward[states + length] += forward[states] * weights.take(flat_indices)
        backward[self._lasts] = word_counts[self._words] / forward[self._lasts]
        for states, length, flat_indices in reversed(edges):
            outgoing_mass = weights.take(flat_indices) * backward[states + length]
            backward[states] += outgoing_mass
            np.add.at(
                piece_counts.reshape(-1), flat_indices, forward[states] * outgoing_mass
            )
