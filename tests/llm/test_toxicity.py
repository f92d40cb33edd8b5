import zlib

import numpy as np
import pyarrow as pa
import pytest

from hoptally.llm.corpus import read_table
from hoptally.llm.logistic import fit_logistic
from hoptally.llm.queries import toxicity_scores
from hoptally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_records

# A made-up word that stands in for toxic language.
TOXIC_WORD = "grumblefix"
TEXTS = [
    (n, generate_text(n, 30) + f" {TOXIC_WORD}" * (n % 4 == 0)) for n in range(100, 300)
]
LABELS = [(n, int(n % 4 == 0)) for n, _ in TEXTS]


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (7, None),
        (3, 0),
        (4, 0),
        (11, 0),
        (11, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, TEXTS + EDGE_CASE_DOCUMENTS),
        create_labels_df(spark, LABELS + edge_case_labels),
    )


def test_held_out_precision_and_recall(spark, large_data):
    scores_df = toxicity_scores(spark, large_data)
    rows = collect_records(
        scores_df.join(read_table(spark, large_data, "labels"), "doc_id", "left")
    )
    assert len(rows) == read_table(spark, large_data, "documents").count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    confusion_matrix = to_multiset(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.90 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_character_ngrams_are_robust_to_case_and_suffixes(model):
    text = generate_text(1, 20)
    scores = model.score(
        pa.array([text, f"{text} {TOXIC_WORD.upper()}ES!!"])
    ).to_pylist()
    assert scores[0] < 0.5 < scores[1]


def test_repeating_text_does_not_change_score(model):
    text = f"{generate_text(1, 40)} {TOXIC_WORD} "
    base_score, repeated_score = model.score(pa.array([text, text * 500])).to_pylist()
    assert repeated_score == pytest.approx(base_score)


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.score(pa.array([generate_text(1, 50_000) + f" {TOXIC_WORD}" * 2000]))[
            0
        ].as_py()
        > 0.5
    )


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (11, TOXIC_WORD), (None, TOXIC_WORD)]
    )
    scored_rows = collect_records(score_toxicity(docs_df, model))
    assert [row["predicted"] for row in scored_rows] == [0] * len(
        EDGE_CASE_DOCUMENTS
    ) + [1, 1]
    assert len({row["score"] for row in scored_rows if row["doc_id"] in (3, 4, 5)}) == 1
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "texts, marks, score",
    [
        ([], LABELS, 1 / 4),
        (TEXTS, [], 1 / 4),
        (TEXTS, [(101, 0)], 1 / 6),
        (TEXTS, LABELS[:9:4], 0.7),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, texts, marks, score):
    model = fit_toxicity_model(documents(spark, texts), create_labels_df(spark, marks))
    assert model.score(pa.array([TOXIC_WORD, ""])).to_pylist() == pytest.approx(
        [score, score]
    )


def test_warns_when_fit_does_not_converge(spark):
    with pytest.warns(UserWarning, match="not converged"):
        fit_toxicity_model(
            documents(spark, TEXTS), create_labels_df(spark, LABELS), max_iterations=1
        )


def test_model_learns_from_downsampled_data(spark):
    model = fit_toxicity_model(
        documents(spark, TEXTS),
        create_labels_df(spark, LABELS),
        max_examples=150,
        max_entries=800,
    )
    assert [
        round(score)
        for score in model.score(pa.array(["ba do", TOXIC_WORD])).to_pylist()
    ] == [
        0,
        1,
    ]


def test_logistic_regression_recovers_group_log_odds():
    labels = np.array([1, 1, 1, 0] + [1, 0, 0, 0, 0])
    sparse_features = np.arange(4), np.zeros(4, int), np.ones(4)
    (weight,), intercept = fit_logistic(sparse_features, labels, 1, 0.0, 50)
    assert (intercept, intercept + weight) == pytest.approx(
        (np.log(1 / 4), np.log(3)), abs=1e-5
    )
