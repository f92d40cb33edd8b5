"""Pack documents into training sequences of a fixed capacity.

Pieces above a third of the capacity fit at most two to a sequence, so they are paired by greedy
matching. The smaller ones are then placed by best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so both steps are planned on the histogram of lengths,
which has at most ``capacity`` rows. Spark then ranks the pieces of each length and assigns each to
its slot. The result matches a single pass over the whole corpus, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hoptally.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    split_batches,
)
from hoptally.llm.corpus import document_id, sanitize_text
from hoptally.llm.tokens import Encoder
from hoptally.operators.groups import (
    broadcast_if_small,
    group_row_number,
    add_window_measures,
)
from hoptally.session import materialize_as_table


def encode_and_chunk(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` as ``doc_id, piece, start, length, ids``.

    A document is split only if it exceeds the capacity; all its pieces but the first are full.
    ``ids`` are little-endian uint32 values. A null or empty text encodes to just the end token.
    Every row is a document, even with a null or duplicate id, and other columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            sizes = np.diff(offsets)
            piece_offsets = sizes_to_offsets(-(-sizes // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            start = np.maximum(piece * capacity - (-sizes % capacity)[doc_indices], 0)
            split_points = np.append(offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": np.diff(split_points),
                    "ids": to_binary_array(ids, split_points),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(document_id(), sanitize_text()).transform(
        map_batches, chunk_partition, schema
    )


class Slots(NamedTuple):
    """Slots for pieces of one length in a range of consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    each: int
    first_sequence: int
    sequences: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class _PackingLayout:
    """Bin-packing state: the sequences opened so far and the counts of unassigned pieces."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = Counter(histogram)
        self.slots: list[Slots] = []
        self.runs: list[_SequenceRange] = []
        self.opened = 0

    def _open(self, num_sequences: int) -> _SequenceRange:
        self.opened += num_sequences
        return _SequenceRange(self.capacity, self.opened - num_sequences, num_sequences)

    def _put(
        self, seq_range: _SequenceRange, length: int, per_sequence: int = 1
    ) -> _SequenceRange:
        rank = self.histogram[length] - self.waiting[length]
        offset = self.capacity - seq_range.gap
        self.slots.append(
            Slots(
                length, rank, per_sequence, seq_range.first, seq_range.sequences, offset
            )
        )
        self.waiting[length] -= per_sequence * seq_range.sequences
        return seq_range._replace(gap=seq_range.gap - per_sequence * length)

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest unassigned piece with the longest that fits, until none remain."""
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self.waiting[longest] == 1)
            num_fitting = bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            group = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            seq_range = self._open(
                min(self.waiting[n] // group.count(n) for n in group)
            )
            for length in group:
                seq_range = self._put(seq_range, length)
                if not self.waiting[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self.runs, seq_range)

    def best_fit(self, length: int) -> None:
        """Assign all pieces of a length to the smallest gaps that fit, opening sequences as needed."""
        while remaining := self.waiting[length]:
            best_idx = bisect_left(self.runs, (length,))
            if best_idx < len(self.runs):
                seq_range = self.runs.pop(best_idx)
            else:
                seq_range = self._open(-(-remaining // (self.capacity // length)))
            per_sequence = min(seq_range.gap // length, remaining)
            used = min(seq_range.sequences, remaining // per_sequence)
            insort(
                self.runs,
                self._put(seq_range._replace(sequences=used), length, per_sequence),
            )
            if used < seq_range.sequences:
                insort(
                    self.runs,
                    _SequenceRange(
                        seq_range.gap,
                        seq_range.first + used,
                        seq_range.sequences - used,
                    ),
                )


def allocate_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for all pieces, given a histogram of their lengths."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    layout = _PackingLayout(histogram, capacity)
    lengths = sorted(histogram)
    num_small = bisect_right(lengths, capacity // 3)
    layout.match(lengths[num_small:])
    for length in reversed(lengths[:num_small]):
        layout.best_fit(length)
    return layout.slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned slots
    in ``doc_id, piece`` order, and duplicate rows each get their own. Other columns are preserved;
    existing ``sequence_id`` and ``offset`` are overwritten. A piece whose length is null or not
    between 1 and ``capacity`` gets nulls. Empty input returns an empty DataFrame.
    """
    row = struct("*").alias("row")
    numbered = pieces.drop("sequence_id", "offset").select(
        row, monotonically_increasing_id()
    )
    materialized = materialize_as_table(numbered.toDF("row", "number"))
    # Assign slots on a narrow projection; other columns, such as the ids, are joined back last.
    pieces = materialized.select("number", "row.length", "row.doc_id", "row.piece")
    histogram = (
        pieces.filter(col("length").between(1, capacity)).groupBy("length").count()
    )
    slots = allocate_slots(dict(histogram.collect()), capacity)
    columns = np.array(slots, np.int64).reshape(-1, len(Slots._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )
    plan = broadcast_if_small(
        plan.withColumnRenamed("length", "slot_length"), len(slots)
    )

    ranked = add_window_measures(
        pieces, ["length"], ["doc_id", "piece", "number"], rank=group_row_number()
    )
    slot_idx = col("rank") - 1 - col("first_rank")
    join_condition = (col("length") == col("slot_length")) & (slot_idx >= 0)
    joined = ranked.join(
        plan, join_condition & (slot_idx < col("each") * col("sequences")), "left"
    )
    assignments = joined.select(
        "number",
        (col("first_sequence") + call_function("div", slot_idx, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_idx % col("each") * col("length")).alias("offset"),
    )
    return materialized.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences, returning ``sequence_id, ids, doc_ids, offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
