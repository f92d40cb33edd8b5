"""Re-Pair compression of one shard of token ids, with random access.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). The original replaces
one pair at a time; here each pass replaces all pairs in the highest frequency band.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from hoptally.llm.batches import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    find_run_offsets,
    concat_ranges,
    top_bits,
)
from hoptally.llm.tokens import ID_TYPE

# A rule takes three integers to store, so it needs at least four occurrences to save space.
MIN_PAIR_COUNT = 4
# The first pass's frequency threshold, as a fraction of the input length. Later passes lower it.
_INITIAL_PAIR_SHARE = 1 / 512
_FREQUENCY_BAND_RATIO = 1 / 8
# At the lowest threshold, passes continue while each shortens the sequence by this fraction.
_MIN_GAIN = 0.02
_SYMBOLS_PER_SEEK_POINT = 256


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it into token ids.

    A symbol below ``first_rule`` is a token id. Symbol ``first_rule + n`` expands to ``left[n]``
    followed by ``right[n]``, for ``lengths[n]`` ids in total. ``marks`` holds the seek points: the
    uncompressed offset of every 256th symbol of the sequence.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            first * _SYMBOLS_PER_SEEK_POINT : last * _SYMBOLS_PER_SEEK_POINT
        ]
        positions = sizes_to_offsets(sizes.take(symbols))[:-1] + (
            int(self.marks[first]) - start
        )
        ids = np.empty(stop - start, ID_TYPE)
        while len(symbols) and len(ids):
            in_range = (positions < len(ids)) & (positions + sizes.take(symbols) > 0)
            if not in_range.all():
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal is a placeholder until the first id of its expansion overwrites it.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols.take(nonterminals) - self.first_rule
            positions = positions.take(nonterminals)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + sizes.take(left)])
        return ids


def _find_frequent_pairs(
    sequence: np.ndarray, min_count: int, salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks (rarest first) of pairs seen at least ``min_count`` times.

    Pairs are counted in a hash table, which is much faster than sorting them. On a hash collision
    only one pair is kept; the others can be found in the next pass, which uses a different salt.
    """
    bits = len(sequence).bit_length()
    keys = (sequence[:-1].astype(np.int64) << 32 | sequence[1:]).view(np.uint64)
    slots = top_bits(keys * np.uint64(pow(int(HASH_MULTIPLIER), salt, 2**64)), bits)
    positions = np.flatnonzero((np.bincount(slots) >= min_count).take(slots))
    keys = keys.take(positions)
    slots = slots.take(positions)
    key_by_slot = np.empty(1 << bits, np.uint64)
    key_by_slot[slots] = keys
    retained = np.flatnonzero(key_by_slot.take(slots) == keys)
    counts = np.bincount(slots.take(retained), minlength=1 << bits)
    frequent = np.flatnonzero(counts >= min_count)
    rank_by_slot = np.zeros(1 << bits, np.int32)
    rank_by_slot[frequent[np.argsort(counts[frequent], kind="stable")]] = (
        np.arange(len(frequent)) + 1
    )
    ranks = rank_by_slot.take(slots.take(retained))
    return positions.take(retained[ranks > 0]), ranks[ranks > 0]


def _select_non_overlapping(
    positions: np.ndarray, ranks: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of occurrences to replace, preferring the more frequent pair on overlap."""
    rank_by_position = np.zeros(size + 1, ranks.dtype)
    rank_by_position[positions] = ranks
    prev_ranks = rank_by_position.take(positions - 1)
    selected = (ranks >= prev_ranks) & (ranks >= rank_by_position.take(positions + 1))
    # Pairs within a run of the same symbol overlap, so skip every other occurrence.
    repeat_indices = np.flatnonzero(prev_ranks == ranks)
    run_offsets = find_run_offsets(repeat_indices - np.arange(len(repeat_indices)))
    selected[
        repeat_indices[
            concat_ranges(np.zeros_like(run_offsets[1:]), np.diff(run_offsets)) % 2 == 0
        ]
    ] = False
    return selected


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs with new symbols, most frequent first, until the compression gain is too small."""
    sequence = ids.astype(np.int32)
    first_rule = int(sequence.max(initial=0)) + 1
    sizes = np.ones(first_rule, np.int64)
    left, right = np.zeros((2, 0), np.int32)
    min_count = _INITIAL_PAIR_SHARE * len(sequence)
    for pass_number in count(1):
        positions, ranks = _find_frequent_pairs(
            sequence, max(MIN_PAIR_COUNT, min_count), pass_number
        )
        selected = _select_non_overlapping(positions, ranks, len(sequence))
        saves_space = np.bincount(ranks, selected) >= MIN_PAIR_COUNT
        selected = np.flatnonzero(selected & saves_space.take(ranks))
        positions = positions.take(selected)
        rules = (np.cumsum(saves_space) - 1).take(ranks.take(selected))

        position_by_rule = np.zeros(saves_space.sum(), np.int64)
        position_by_rule[rules] = positions
        new_left = sequence[position_by_rule]
        new_right = sequence[position_by_rule + 1]
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        sequence[positions], sequence[positions + 1] = len(sizes) + rules, -1
        sizes = np.append(sizes, sizes[new_left] + sizes[new_right])
        sequence = sequence.take(np.flatnonzero(sequence >= 0))
        if min_count <= MIN_PAIR_COUNT and len(positions) <= _MIN_GAIN * len(sequence):
            break
        min_count *= _FREQUENCY_BAND_RATIO
    seek_points = sizes_to_offsets(sizes.take(sequence))[::_SYMBOLS_PER_SEEK_POINT]
    return Grammar(first_rule, left, right, sizes[first_rule:], sequence, seek_points)
