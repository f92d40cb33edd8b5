import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from hoptally.llm.queries import unigram_token_counts
from hoptally.llm.token_counts import ViterbiCounter, count_tokens
from hoptally.llm.vocabulary import Vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents
from tests.support import to_multiset


def build_reference_token_counter(vocabulary):
    """Return a token counter that uses the ``tokenizers`` Unigram model with this vocabulary."""
    byte_tokens = (
        [f"<0x{byte:02X}>" for byte in range(256)] if vocabulary.byte_fallback else []
    )
    pieces = [(token, 0.0) for token in ("<unk>", *byte_tokens)] + list(
        vocabulary.scores.items()
    )
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: len(tokenizer.encode(text))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.text("ab éc😀", max_size=14), min_size=1, max_size=4),
)
def test_ties_and_unknown_tokens_match_reference(scores, byte_fallback, texts):
    vocabulary = Vocabulary(
        {piece: float(score) for piece, score in scores.items()}, byte_fallback
    )
    counts = ViterbiCounter(vocabulary).count_all(pa.array(texts))
    assert counts.to_pylist() == list(
        map(build_reference_token_counter(vocabulary), texts)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert ViterbiCounter(Vocabulary(scores)).count("abcd") == 3


def test_sample_corpus_counts_match_reference(
    spark, sample_data, sample_documents, vocabulary
):
    reference_counter = build_reference_token_counter(vocabulary)
    expected = [
        (doc["doc_id"], reference_counter(" " + doc["text"]))
        for doc in sample_documents
    ]
    assert to_multiset(unigram_token_counts(spark, sample_data)) == to_multiset(
        expected
    )


def test_counts_tokens_in_edge_case_documents(spark, vocabulary):
    reference_counter = build_reference_token_counter(vocabulary)
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a▁ b")]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert to_multiset(counts_df.select("doc_id", "n_tokens", "score")) == to_multiset(
        (doc_id, reference_counter(" " + text.replace("▁", " ")) if text else 0, "x")
        for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
