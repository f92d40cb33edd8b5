"""Lattices of all segmentations of a batch of fragments into vocabulary pieces, and their path sums."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from hoptally.llm.batches import (
    sizes_to_offsets,
    byte_view,
    find_run_offsets,
    offsets_to_segment_ids,
)

# UTF-8 never uses this byte, so it can mark the end of a fragment.
_END_MARKER = 0xFF


class PieceTrie:
    """A trie of vocabulary pieces, with single-byte fallbacks so that any text can be segmented."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(
            {*map(str.encode, pieces), *(bytes([byte]) for byte in range(_END_MARKER))}
        )
        self.longest = max(map(len, self.pieces))

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for each node's child by byte (0 if none) and its piece id (-1 if none)."""
        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        piece_by_node = np.full(len(nodes), -1, np.int32)
        piece_by_node[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, piece_by_node


class Lattice:
    """A graph with a node per byte boundary in each fragment and an edge per matching piece.

    Nodes are numbered level by level, where a level is the byte offset within the fragment, so
    that each step of a forward or backward pass advances all fragments at once.
    """

    def __init__(self, trie: PieceTrie, fragments: pa.Array):
        children, piece_by_node = trie.tables
        data, offsets = byte_view(fragments)
        text = np.insert(data, offsets[1:], _END_MARKER)
        offsets = offsets + np.arange(len(offsets))
        fragment_ids = offsets_to_segment_ids(offsets)
        levels = np.arange(len(text)) - offsets[fragment_ids]
        starts = np.argsort(levels, kind="stable")
        node_ids = np.empty(len(text), np.int32)
        node_ids[starts] = np.arange(len(text))
        self._owners = fragment_ids[starts]
        self._finals = node_ids[offsets[1:] - 1]
        self._levels = sizes_to_offsets(np.bincount(levels))

        edges = []
        states = np.zeros(len(starts), children.dtype)
        for depth in count():
            states = children[states, text[starts + depth]]
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            pieces = piece_by_node[states]
            match_starts = starts[pieces >= 0]
            edges.append(
                (
                    node_ids[match_starts],
                    node_ids[match_starts + depth + 1],
                    pieces[pieces >= 0],
                )
            )
            if not len(starts):
                break
        self._tails, self._heads, self._pieces = map(np.concatenate, zip(*edges))

    def _sweep(
        self,
        weights: np.ndarray,
        labels: np.ndarray,
        backward: bool = False,
        known: Sequence = (),
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, or out of it if ``backward``.

        Edge weights are ``weights[labels]``. ``known`` holds precomputed sums for the first nodes.
        """
        sources, targets = (
            (self._heads, self._tails) if backward else (self._tails, self._heads)
        )
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets < len(known)) :
        ]
        sources = sources[order]
        targets = targets[order]
        labels = labels[order]
        edge_offsets = find_run_offsets(targets)
        nodes = targets[edge_offsets[:-1]]
        steps = list(pairwise(np.unique(np.searchsorted(nodes, self._levels)).tolist()))
        sums = np.zeros((len(self._owners), *weights.shape[1:]))
        for node, known_sum in enumerate(known):
            sums[node] = known_sum
        for first, last in reversed(steps) if backward else steps:
            edges = slice(edge_offsets[first], edge_offsets[last])
            path_scores = sums.take(sources[edges], axis=0) + weights.take(
                labels[edges], axis=0
            )
            sums[nodes[first:last]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[first:last] - edge_offsets[first]
            )
        return sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on a pieces × models array, returning fragments × models."""
        return self._sweep(np.ascontiguousarray(log_probabilities), self._pieces)[
            self._finals
        ]

    @classmethod
    def long_log_likelihood(
        cls,
        trie: PieceTrie,
        fragment: bytes,
        log_probabilities: np.ndarray,
        window_size: int,
    ) -> np.ndarray:
        """Compute ``log_likelihoods`` for one fragment of any length, one window at a time.

        Windows overlap enough to cover the longest piece, and reuse the sums of the shared nodes.
        """
        weights = np.ascontiguousarray(log_probabilities)
        sums = np.zeros((1, weights.shape[1]))
        for start in range(0, len(fragment), window_size):
            lattice = cls(
                trie, pa.array([fragment[start + 1 - len(sums) : start + window_size]])
            )
            sums = lattice._sweep(weights, lattice._pieces, known=sums)[-trie.longest :]
        return sums[-1]

    def expected_uses(
        self,
        log_probabilities: np.ndarray,
        model_indices: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm, where each fragment has its own model and frequency.

        Returns the expected counts as pieces × models, and each fragment's log-likelihood.
        """
        fragment_ids = self._owners[self._tails]
        labels = self._pieces * log_probabilities.shape[1] + model_indices[fragment_ids]
        weights = log_probabilities.ravel()
        forward = self._sweep(weights, labels)
        backward = self._sweep(weights, labels, True)
        log_z = forward[self._finals]
        edge_scores = forward[self._tails] + weights[labels] + backward[self._heads]
        expected = np.bincount(
            labels,
            np.exp(edge_scores - log_z[fragment_ids]) * frequencies[fragment_ids],
            len(weights),
        )
        return expected.reshape(log_probabilities.shape), log_z
