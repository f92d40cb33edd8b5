"""An inverted index with block-max WAND retrieval of all items that reach a fixed score threshold.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

from hoptally.llm.batches import (
    sizes_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    top_bits,
)


class BlockMaxIndex:
    """Posting lists of items and impact scores, with the maximum impact per list and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort((items, terms))
        self._items = items[order]
        self._impacts = impacts[order]
        self._block = block_size
        self._lists = find_run_offsets(terms[order])
        self._terms = terms[order][self._lists[:-1]]
        self.ceilings = np.maximum.reduceat(self._impacts, self._lists[:-1])

        self._first_blocks = sizes_to_offsets(-(-np.diff(self._lists) // block_size))
        list_ids = offsets_to_segment_ids(self._first_blocks)
        starts = self._lists[list_ids] + block_size * (
            np.arange(len(list_ids)) - self._first_blocks[list_ids]
        )
        self._block_ceilings = np.maximum.reduceat(self._impacts, starts)

        self._filter_bits = len(self._terms).bit_length() + 4
        self._filter = np.zeros(1 << self._filter_bits, bool)
        self._filter[top_bits(self._terms, self._filter_bits)] = True

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up 64-bit term hashes, returning each match's input position and posting list id."""
        candidates = np.flatnonzero(
            self._filter.take(top_bits(terms, self._filter_bits))
        )
        list_ids = np.searchsorted(self._terms, terms[candidates])
        is_match = self._terms.take(list_ids, mode="clip") == terms[candidates]
        return candidates[is_match], list_ids[is_match]

    def above(
        self, list_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, score) for every item whose score is at least ``threshold``.

        The score is the sum of the item's impacts across ``list_ids``, which must be distinct.
        """
        items = memoryview(self._items)
        offsets = memoryview(self._lists)
        max_impacts = memoryview(self.ceilings)
        cursors = sorted((items[offsets[i]], i, offsets[i]) for i in list_ids)
        while cursors:
            upper_bound = 0.0
            for pivot, list_id, _ in cursors:
                upper_bound += max_impacts[list_id]
                if upper_bound >= threshold:
                    break
            else:
                return
            split_idx = bisect_left(cursors, (pivot + 1,))
            up_to_pivot, next_cursors = cursors[:split_idx], cursors[split_idx:]
            upper_bound, min_block_end = self._blocks_at(up_to_pivot, pivot)
            if upper_bound < threshold:
                target = min(
                    min_block_end, next_cursors[0][0] if next_cursors else math.inf
                )
            elif up_to_pivot[0][0] < pivot:
                target = pivot
            else:
                score = sum(self._impacts.item(pos) for _, _, pos in up_to_pivot)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            for _, list_id, pos in up_to_pivot:
                pos = bisect_left(items, target, pos, offsets[list_id + 1])
                if pos < offsets[list_id + 1]:
                    next_cursors.append((items[pos], list_id, pos))
            cursors = sorted(next_cursors)

    def _blocks_at(
        self, cursors: list[tuple[int, int, int]], item: int
    ) -> tuple[float, float]:
        """Return the summed max impacts and earliest end of the blocks that may hold ``item``."""
        items = memoryview(self._items)
        total = 0.0
        end = math.inf
        for _, list_id, pos in cursors:
            start = self._lists.item(list_id)
            stop = self._lists.item(list_id + 1)
            pos = bisect_left(items, item, pos, stop)
            if pos < stop:
                block_idx = (pos - start) // self._block
                total += self._block_ceilings.item(
                    self._first_blocks.item(list_id) + block_idx
                )
                end = min(
                    end, items[min(start + (block_idx + 1) * self._block, stop) - 1] + 1
                )
        return total, end
