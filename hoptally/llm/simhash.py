"""Near-duplicate detection with 64-bit SimHash, using a byte-position index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair; pairs
that reach that threshold are verified by exact Hamming distance.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
partitioned into sections by *anchor*: the first two or three bytes that a pair shares. A
fingerprint is added to the section of every anchor it could have, and each section indexes the
positions after its anchor. This keeps posting lists short without missing any pair. Identical
fingerprints are indexed once. A section still skewed by near duplicates is split into blocks, and
each block pair (a *cell*) is a separate unit of work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from hoptally.llm.batches import (
    find_run_offsets,
    map_batches,
    map_texts,
    to_python_list,
    concat_ranges,
    slice_by_size,
)
from hoptally.llm.components import label_connected_components
from hoptally.llm.corpus import document_key
from hoptally.operators.groups import skew_safe_join, top_k_per_group
from hoptally.session import materialize_as_table

SEED = 42

_BYTES = 8
_ROWS_PER_SEARCH = 1 << 13
_PAIRS_PER_TALLY = 1 << 19


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` and ``split`` only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bits = np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half of the word shingles, duplicates included. A
    text shorter than ``shingle_words`` is a single shingle. Null text or text with no words gets 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in to_python_list(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(
        fingerprint_batch, coalesce(text.cast("binary"), lit(b"")), "bigint"
    )


def _merge(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, pointing every row at its tree's minimum row."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_run_ends(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each key, the end offset of its run of equal values in ``keys[order]``."""
    run_offsets = find_run_offsets(keys[order])
    ends = np.empty_like(order)
    ends[order] = np.repeat(run_offsets[1:], np.diff(run_offsets))
    return ends


@dataclass(frozen=True)
class ByteIndex:
    """Byte-position index. Its layout affects how work is partitioned, never the results."""

    max_distance: int
    anchor_bytes: int
    block_rows: int = 2048

    @classmethod
    def for_size(cls, num_fingerprints: int, max_distance: int) -> ByteIndex:
        """Choose two-byte anchors, or three once the average section would exceed half a block."""
        if not 0 <= max_distance < _BYTES:
            raise ValueError(f"max_distance must be from 0 to {_BYTES - 1}")
        target_anchor_bytes = (
            2 if num_fingerprints <= 256**2 * cls.block_rows // 2 else 3
        )
        return cls(max_distance, min(target_anchor_bytes, _BYTES - max_distance - 1))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough ``a, b`` edges to connect all near duplicates in distinct fingerprints."""
        return (
            self._cells(fingerprints)
            .repartition("section", "low", "high")
            .sortWithinPartitions("section", "low", "high")
            .transform(map_batches, self._search, "a bigint, b bigint")
            .distinct()
        )

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each fingerprint to its sections, once per block pair that includes its block.

        A section id encodes the anchor's bytes and, in its lowest byte, the anchor's positions.
        """
        sections = []
        for anchor in combinations(
            range(self.anchor_bytes + self.max_distance), self.anchor_bytes
        ):
            section = lit(sum(1 << pos for pos in anchor)).cast("bigint")
            for i, pos in enumerate(anchor, 1):
                section += shiftright("fingerprint", 8 * pos).bitwiseAND(0xFF) * (
                    1 << 8 * i
                )
            sections.append(section)
        entries = fingerprints.select(
            "fingerprint", explode(array(*sections)).alias("section")
        )
        block_counts = entries.groupBy("section").agg(
            ceil(count("*") / self.block_rows).alias("n")
        )
        skewed_sections = materialize_as_table(block_counts.filter("n > 1"))

        num_blocks = coalesce("n", lit(1)).cast("int")
        replicated = entries.join(skewed_sections, "section", "left").select(
            "fingerprint",
            "section",
            pmod(F.hash("fingerprint"), num_blocks).alias("block"),
            explode(sequence(lit(0), num_blocks - 1)).alias("other"),
        )
        block_pair = {
            "low": least("block", "other"),
            "high": greatest("block", "other"),
        }
        return replicated.withColumns(block_pair).select(
            "section", "low", "high", "fingerprint"
        )

    def _search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer a partition's rows, sorted by cell, and search complete cells in batches."""

        def assign_cell_ids(rows: np.ndarray) -> np.ndarray:
            return np.cumsum(np.diff(rows[:3], prepend=rows[:3, :1]).any(axis=0))

        rows = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
            if rows.shape[1] >= _ROWS_PER_SEARCH:
                cell_ids = assign_cell_ids(rows)
                cutoff = np.searchsorted(cell_ids, cell_ids[-1])
                yield self._forest(
                    cell_ids[:cutoff], rows[0, :cutoff], rows[3, :cutoff]
                )
                rows = rows[:, cutoff:]
        yield self._forest(assign_cell_ids(rows), rows[0], rows[3])

    def _forest(
        self, cell_ids: np.ndarray, sections: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        """Verify candidate pairs and reduce each cell's edges to one per non-root fingerprint."""
        order = np.lexsort((fingerprints, cell_ids))
        sections = sections[order]
        fingerprints = fingerprints[order]
        rows, positions = np.nonzero(
            (sections[:, None] & 0xFF) < (1 << np.arange(_BYTES))
        )
        posting_keys = (cell_ids[rows] * _BYTES + positions) << 8 | (
            fingerprints[rows] >> 8 * positions
        ) & 0xFF
        _, inverse, counts = np.unique(
            posting_keys, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        roots = np.arange(len(fingerprints))
        for first, second in self._candidates(
            rows[is_shared], posting_keys[is_shared], roots
        ):
            differing_bits = (fingerprints[first] ^ fingerprints[second]).view(
                np.uint64
            )
            is_match = np.bitwise_count(differing_bits) <= self.max_distance
            _merge(roots, first[is_match], second[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )

    def _candidates(
        self, rows: np.ndarray, posting_keys: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply the count filter: yield the row pairs that co-occur in enough posting lists.

        Rows are counted in batches, smallest union-find trees first. Pairs the caller has already
        merged in ``roots`` are skipped, which covers most pairs in a dense near-duplicate cluster.
        """
        num_rows = len(roots)
        while len(rows):
            scan_order = np.lexsort(
                (rows, (np.bincount(roots)[roots] * num_rows + roots)[rows])
            )
            rows = rows[scan_order]
            posting_keys = posting_keys[scan_order]
            key_order = np.argsort(posting_keys, kind="stable")
            tree_ends = _find_run_ends(posting_keys * num_rows + roots[rows], key_order)
            pair_counts = _find_run_ends(posting_keys, key_order) - tree_ends
            row_offsets = find_run_offsets(rows)
            batch_end = row_offsets[
                next(
                    slice_by_size(
                        np.add.reduceat(pair_counts, row_offsets[:-1]), _PAIRS_PER_TALLY
                    )
                ).stop
            ]

            first = np.repeat(rows[:batch_end], pair_counts[:batch_end])
            second = rows[key_order][
                concat_ranges(tree_ends[:batch_end], pair_counts[:batch_end])
            ]
            pairs, shared_bytes = np.unique(
                first * num_rows + second, return_counts=True
            )
            yield np.divmod(
                pairs[self.anchor_bytes + shared_bytes >= _BYTES - self.max_distance],
                num_rows,
            )
            rows = rows[batch_end:]
            posting_keys = posting_keys[batch_end:]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, leader`` per row, where ``leader`` is its group's minimum key."""
    fingerprint_column = fingerprint(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_as_table(
        docs.select(document_key().alias("key"), fingerprint_column)
    )
    min_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_fingerprints = materialize_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(min_key)
    )

    index = ByteIndex.for_size(distinct_fingerprints.count(), max_distance)
    labels = label_connected_components(index.links(distinct_fingerprints)).toDF(
        "fingerprint", "label"
    )
    labeled = materialize_as_table(distinct_fingerprints.join(labels, "fingerprint"))
    group_min_keys = skew_safe_join(
        labeled, labeled.groupBy("label").agg(F.min("first").alias("least")), ["label"]
    )
    leaders = distinct_fingerprints.join(
        group_min_keys.select("fingerprint", "least"), "fingerprint", "left"
    )
    leaders = leaders.select(
        "fingerprint", coalesce("least", "first")["key"].alias("leader")
    )
    return skew_safe_join(doc_fingerprints, leaders, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the row's connected component, including its own. Null and empty texts are matched
    like any others. Duplicate rows are preserved. A row with a null id can connect others but never
    supplies the component id, and gets null if its component has no non-null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one minimum-id row, unchanged, per ``find_near_duplicate_groups`` group."""
    leader_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = top_k_per_group(rows, ["key"], [lit(0)], 1)
    return deduplicated.join(leader_keys.distinct(), "key", "left_semi").select("row.*")
