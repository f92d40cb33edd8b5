import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from hoptally.llm.packing import (
    assemble_sequences,
    encode_and_chunk,
    allocate_slots,
    pack,
)
from hoptally.llm.queries import packed_pieces
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    token_ids_to_bytes,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_records


def reference_bin_fills(lengths, capacity):
    """Run the same bin-packing algorithm one chunk at a time and return sorted fill levels."""
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop(0))
        if paired_length := next(
            (n for n in large_lengths if fills[-1] + n <= capacity), None
        ):
            large_lengths.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def split_into_chunks(ids, capacity):
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    return [
        (start, ids[start:stop]) for start, stop in zip(starts, [*starts[1:], len(ids)])
    ]


def get_contiguous_bin_fills(rows):
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == fills[row["sequence_id"]]
        fills[row["sequence_id"]] += row["length"]
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=400)
@given(st.data(), st.integers(1, 24))
def test_slot_allocation_matches_reference_packing(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    rows = [
        dict(
            length=slots.length,
            rank=slots.first_rank + index,
            sequence_id=slots.first_sequence + index // slots.each,
            offset=slots.first_offset + index % slots.each * slots.length,
        )
        for slots in allocate_slots(Counter(lengths), capacity)
        for index in range(slots.each * slots.sequences)
    ]
    ranks = [
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    ]
    assert sorted((row["length"], row["rank"]) for row in rows) == sorted(ranks)
    assert get_contiguous_bin_fills(rows) == reference_bin_fills(lengths, capacity)


def test_slot_allocation_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 // length + length for length in range(1, 1025)}
    assert len(allocate_slots(histogram, 1024)) < 10 * 1024


def test_sample_corpus_packing_matches_reference(
    spark, sample_data, sample_documents, plain_ids, as_if_large
):
    rows = collect_records(packed_pieces(spark, sample_data))
    assert to_multiset(list(row.values())[:5] for row in rows) == to_multiset(
        (
            doc["doc_id"],
            chunk_index,
            start,
            len(ids),
            zlib.crc32(token_ids_to_bytes(ids)),
        )
        for doc in sample_documents
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(plain_ids(doc["text"]), 1024)
        )
    )
    assert get_contiguous_bin_fills(rows) == reference_bin_fills(
        [row["length"] for row in rows], 1024
    )


def test_sequences_contain_every_chunk_of_edge_case_documents(
    spark, encoder, plain_ids
):
    chunks = encode_and_chunk(documents(spark, EDGE_CASE_DOCUMENTS), encoder, 128)
    actual = []
    for row in collect_records(assemble_sequences(pack(chunks, 128))):
        byte_offsets = [4 * offset for offset in row["offsets"]] + [len(row["ids"])]
        assert byte_offsets[-1] <= 4 * 128
        actual += [
            (doc, row["ids"][a:b])
            for doc, a, b in zip(row["doc_ids"], byte_offsets, byte_offsets[1:])
        ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, token_ids_to_bytes(ids))
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for _, ids in split_into_chunks(plain_ids(text), 128)
    )


def test_document_at_exact_capacity_is_not_split(spark, encoder):
    chunks = encode_and_chunk(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), encoder, 4
    )
    assert to_multiset(chunks.select("doc_id", "start", "length")) == to_multiset(
        [(1, 0, 4), (2, 0, 1), (2, 1, 4)]
    )


def test_chunks_with_invalid_lengths_are_left_unassigned(spark):
    rows = [(1, 0, 5), (2, 0, None), (3, 0, 0), (4, 0, 9)]
    chunks = with_conflicting_columns(
        create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    )
    assert to_multiset(
        pack(chunks, 8).select("doc_id", "sequence_id", "offset", "rank")
    ) == to_multiset(
        [
            (1, 0, 0, "x"),
            (2, None, None, "x"),
            (3, None, None, "x"),
            (4, None, None, "x"),
        ]
    )


def test_empty_input_returns_no_chunks(spark, encoder):
    assert pack(encode_and_chunk(documents(spark, []), encoder, 8), 8).collect() == []
