import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hoptally.llm.corpus import get_tokenizer_path
from hoptally.llm.grammar import MIN_PAIR_COUNT, compress
from hoptally.llm.queries import grammar_compressed_tokens, load_default_encoder
from hoptally.llm.token_store import TokenStore
from hoptally.llm.tokens import Encoder
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    token_ids_to_bytes,
    documents,
    generate_text,
)
from tests.support import to_multiset, collect_records

TEXT_FRAGMENTS = [*" \t\n\r.,'!<|>-1é数😀 \u0085   　 \x1c\x0b\x7f", "  "]
TEXT_FRAGMENTS += ["it", "'s", "'ll", "The", "42", "<|endoftext|>"]


@pytest.fixture(scope="module")
def warm_encoder():
    return load_default_encoder()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(warm_encoder, plain_ids, texts):
    ids, offsets = warm_encoder.encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World! It's me"
    ids, _ = Encoder(path, 9).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        9,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(1, 12), st.data())
def test_any_grammar_slice_decompresses_to_original_ids(motif, repeats, data):
    ids = np.array(motif * repeats, np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compress(ids).extract(start, stop).tolist() == ids[start:stop].tolist()


def test_random_access_across_seek_points_in_long_sequence():
    ids = np.random.default_rng(0).integers(0, 40, 50_000)
    grammar = compress(ids)
    assert len(grammar.marks) > 50
    for start in range(0, len(ids), 997):
        stop = min(start + 700, len(ids))
        assert (grammar.extract(start, stop) == ids[start:stop]).all()


@pytest.mark.parametrize("motif", [[5], [1, 2], list(range(200))])
def test_nested_rules_compress_repeated_patterns(motif):
    ids = np.array(motif * (40_000 // len(motif)))
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < len(ids) / 25
    assert grammar.lengths.max() > 100


def test_pair_below_min_count_creates_no_rule():
    assert not len(compress(np.array([1, 2, 3] * (MIN_PAIR_COUNT - 1))).left)


def test_sample_corpus_round_trips_in_order(
    spark, sample_data, sample_documents, plain_ids
):
    encoded = [plain_ids(doc["text"]) for doc in sample_documents]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for doc, ids, start in zip(
            sample_documents, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert to_multiset(grammar_compressed_tokens(spark, sample_data)) == to_multiset(
        expected
    )


def test_edge_case_documents_round_trip(spark, tmp_path, encoder, plain_ids):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, EDGE_CASE_DOCUMENTS), encoder, shard_bytes=300)
    sorted_docs = sorted(
        EDGE_CASE_DOCUMENTS, key=lambda doc: (doc[0] is not None, doc[0], doc[1])
    )
    actual = collect_records(store.documents().orderBy("start"))
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (doc_id, token_ids_to_bytes(plain_ids(text))) for doc_id, text in sorted_docs
    ]
    assert sorted(
        row["doc_id"] for row in collect_records(store.documents((-9, 4)))
    ) == [-9, 3, 4]
    with pytest.raises(AnalysisException):
        store.write(documents(spark, EDGE_CASE_DOCUMENTS), encoder)


def test_reads_by_doc_id_and_token_offset(
    spark, tmp_path, encoder, plain_ids, as_if_large
):
    rows = [(2 * n, generate_text(n, 50)) for n in range(200)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows[::-1]), encoder, shard_bytes=2000)

    files = sorted(Path(tmp_path, "shards").glob("*.parquet"))
    stored_ids = [
        n
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for n in ids
    ]
    assert len(files) > 1 and stored_ids == [doc_id for doc_id, _ in rows]
    assert to_multiset(
        store.documents((101, 140)).select("doc_id", "ids")
    ) == to_multiset(
        (doc_id, token_ids_to_bytes(plain_ids(text)))
        for doc_id, text in rows
        if 101 <= doc_id <= 140
    )
    token_stream = [token for _, text in rows for token in plain_ids(text)]
    chunks = collect_records(store.tokens(5003, 9001).orderBy("start"))
    assert b"".join(chunk["ids"] for chunk in chunks) == token_ids_to_bytes(
        token_stream[5003:9001]
    )


def test_empty_input_creates_empty_store(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), encoder)
    assert store.documents().collect() == []
