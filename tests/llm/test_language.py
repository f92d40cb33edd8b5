import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptally.llm.language import LanguageModel, fit_language_model, identify_languages
from hoptally.llm.lattice import Lattice, PieceTrie
from hoptally.llm.queries import predicted_languages
from hoptally.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_records

PIECES = ["a", "ab", "aba", "bb", " a", "é", "aé"]
TRIE = PieceTrie(PIECES)
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T)
TEXTS = st.lists(st.text("ab é数", max_size=7), min_size=1, max_size=4)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "text string, lang string", rows))


@settings(deadline=None)
@given(TEXTS)
def test_likelihood_sums_over_all_segmentations(texts):
    model = LanguageModel(
        Vocabulary(dict.fromkeys(PIECES, 0.0)), TRIE, ["x", "y"], np.zeros(2), LOG_PROBS
    )
    expected = [
        np.log(
            sum(
                np.exp(LOG_PROBS[path].sum(axis=0))
                for path in enumerate_segmentations(text.encode())
            )
        )
        for text in texts
    ]
    assert np.allclose(model.log_likelihoods(pa.array(texts)), expected)


@settings(deadline=None)
@given(TEXTS)
def test_expected_counts_weight_segmentations_by_posterior(texts):
    model_ids = np.arange(len(texts)) % 2
    frequencies = np.arange(len(texts)) + 1
    expected = np.zeros_like(LOG_PROBS)
    for text, model_id, frequency in zip(texts, model_ids, frequencies):
        paths = list(enumerate_segmentations(text.encode()))
        weights = [math.exp(LOG_PROBS[path, model_id].sum()) for path in paths]
        for path, weight in zip(paths, weights):
            np.add.at(expected[:, model_id], path, frequency * weight / sum(weights))
    actual, _ = Lattice(TRIE, pa.array(texts)).expected_uses(
        LOG_PROBS, model_ids, frequencies
    )
    assert np.allclose(actual, expected)


def test_scores_every_byte_of_long_text_without_spaces():
    vocabulary = Vocabulary({"aé": 0.0, "éa": 0.0})
    model = LanguageModel(vocabulary, TRIE, ["x", "y"], np.zeros(2), LOG_PROBS)
    short_scores, long_scores = model.log_likelihoods(
        pa.array(["aé" * 500, "aé" * 500_000])
    )
    assert long_scores == pytest.approx(1000 * short_scores, rel=0.01)


@pytest.mark.parametrize("unit, repeats", [("ab", 1024), ("b", 4097), ("abaé", 2000)])
def test_likelihood_is_exact_for_long_runs_without_safe_split_points(unit, repeats):
    text = f"{unit * repeats}a ab"
    data = text.encode()
    forward_scores = [np.zeros(2)]
    for end in range(1, len(data) + 1):
        suffix_pieces = [
            (n, piece)
            for n, piece in enumerate(TRIE.pieces)
            if data.endswith(piece, 0, end)
        ]
        forward_scores.append(
            np.logaddexp.reduce(
                [
                    forward_scores[-len(piece)] + LOG_PROBS[n]
                    for n, piece in suffix_pieces
                ]
            )
        )
    vocabulary = Vocabulary(dict.fromkeys([*PIECES, "éa"], 0.0))
    model = LanguageModel(vocabulary, TRIE, ["x", "y"], np.zeros(2), LOG_PROBS)
    assert model.log_likelihoods(pa.array([text]))[0] == pytest.approx(
        forward_scores[-1], abs=1e-6
    )


def test_held_out_accuracy(spark, sample_data, sample_documents):
    rows = collect_records(predicted_languages(spark, sample_data).orderBy("doc_id"))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in sample_documents
    ]
    is_correct = [
        r["lang_pred"] == d["lang"]
        for r, d in zip(rows, sample_documents)
        if r["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_handles_edge_case_documents(spark, vocabulary):
    examples = [
        (generate_text(0, 300), "zz"),
        ("the quick brown fox", "en"),
        (None, "en"),
        ("fox", None),
    ]
    model = fit_language_model(create_labelled_df(spark, examples), vocabulary)
    assert model.languages == ["en", "zz"]
    assert np.allclose(np.exp(model.log_probabilities).sum(axis=0), 1)
    rows = collect_records(
        identify_languages(
            documents(spark, [*EDGE_CASE_DOCUMENTS, (0, "12 + 3")]), model
        )
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in rows:
        if row["doc_id"] in (0, 3, 4, 5):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["score"] >= 0.5 and (
                row["lang_pred"] == "zz" or row["doc_id"] in (-9, 12)
            )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_breaks_language_ties_alphabetically(spark, vocabulary):
    model = fit_language_model(
        create_labelled_df(spark, [("x", "b"), ("x", "a")]), vocabulary
    )
    assert model.predict(pa.array(["x"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_predicts_undetermined_without_training_data(spark, vocabulary):
    model = fit_language_model(create_labelled_df(spark, []), vocabulary)
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )


def test_rejects_training_data_exceeding_max_languages(spark, vocabulary):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_labelled_df(spark, [("x", n) for n in "abc"]),
            vocabulary,
            max_languages=2,
        )
