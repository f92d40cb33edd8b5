"""Tests for decontamination. The benchmark items and leaks added here are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptally.llm.corpus import read_table
from hoptally.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from hoptally.llm.queries import benchmark_leaks
from hoptally.llm.wand import BlockMaxIndex
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

BENCHMARK_ITEMS = [
    (n, f"which of these is {generate_text(n, 20 + n % 7)}?", generate_text(-n - 50, 6))
    for n in range(100, 130)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (None, generate_text(90, 8), None),
    (1, None, None),
    (2, "ba do", ""),
    (3, "", generate_text(91, 15)),
]


def items(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, question string, answer string", rows)
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def count_trigrams(text):
    words = tokenize_words(text)
    return Counter(zip(words, words[1:], words[2:]))


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6), st.integers(1, 9), st.integers(1, 40), st.floats(0.05, 0.9)
)
def test_wand_matches_exhaustive_scoring(seed, block_size, threshold, density):
    rng = np.random.default_rng(seed)
    impacts = rng.geometric(0.3, (8, 60)) * (rng.random((8, 60)) < density)
    rows, columns = np.nonzero(impacts)
    index = BlockMaxIndex(
        rows.astype(np.uint64), columns, impacts[rows, columns] * 1.0, block_size
    )
    query = np.flatnonzero(rng.random(8) < 0.7)
    _, posting_lists = index.find(np.append(query, 99).astype(np.uint64))
    scores = impacts[query].sum(axis=0)
    expected = [
        (item, score) for item, score in enumerate(scores) if score >= threshold
    ]
    assert list(index.above(posting_lists.tolist(), threshold)) == expected


def test_skips_low_impact_blocks(monkeypatch):
    impacts = np.ones(3200)
    impacts[3000] = 9
    index = BlockMaxIndex(np.zeros(3200, np.uint64), np.arange(3200), impacts)
    calls = []
    blocks_at = index._blocks_at
    monkeypatch.setattr(
        index, "_blocks_at", lambda *args: calls.append(args) or blocks_at(*args)
    )
    assert list(index.above([0], 5)) == [(3000, 9)]
    assert len(calls) < 140


def test_score_is_bm25_normalized_by_item_self_score(spark):
    _, question, answer = BENCHMARK_ITEMS[3]
    term_counts = [
        count_trigrams(f"{question} {answer}")
        for _, question, answer in BENCHMARK_ITEMS
    ]
    length_norm = 1.2 * (
        0.25
        + 0.75
        * term_counts[3].total()
        / np.mean([counts.total() for counts in term_counts])
    )
    weights = {}
    for term, term_freq in term_counts[3].items():
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        weights[term] = idf * term_freq * 2.2 / (term_freq + length_norm)
    expected_score = sum(weights[term] for term in count_trigrams(question)) / sum(
        weights.values()
    )
    leaks = find_leaks(documents(spark, [(1, question)]), items(spark, BENCHMARK_ITEMS))
    assert to_multiset(leaks) == to_multiset([(1, 103, expected_score, 1.0, 0.0)])


@pytest.mark.parametrize("index_words", [10**6, 300])
def test_detects_leaks_at_any_offset_and_in_perturbed_text(spark, index_words):
    item_text = " ".join(BENCHMARK_ITEMS[0][1:])
    edited_words = tokenize_words(item_text)
    edited_words[9] = edited_words[18] = "other"
    contaminated = [
        (n, f"{generate_text(7, n)} {item_text} {generate_text(8, 70)}")
        for n in range(1000, 1140)
    ]
    contaminated += [
        (11, "!! ".join(item_text.upper().split())),
        (None, " ".join(edited_words)),
    ]
    contaminated += [(20, f"{generate_text(9, 50_000)}\n{item_text}")]
    edge_case_leaks = [(21, generate_text(90, 8)), (22, generate_text(91, 15))]
    clean = [
        *EDGE_CASE_DOCUMENTS,
        (30, " ".join(tokenize_words(item_text)[:9])),
        (31, " ".join(tokenize_words(item_text)[9:18])),
    ]
    clean += [
        (32, BENCHMARK_ITEMS[0][2]),
        (33, " ".join(sorted(tokenize_words(item_text)))),
    ]
    docs_df = documents(spark, contaminated + edge_case_leaks + clean)
    benchmark_df = items(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    leaks = find_leaks(docs_df, benchmark_df, index_words=index_words).select(
        "doc_id", "item_id"
    )
    assert to_multiset(leaks) == to_multiset(
        [(n, 100) for n, _ in contaminated] + [(21, None), (22, 3)]
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df, index_words=index_words)
    ) == to_multiset(documents(spark, clean))


def test_flags_thirteen_consecutive_words_but_not_twelve(spark):
    question = generate_text(70, 50).split()
    docs_df = documents(
        spark, [(size, " ".join(question[5 : 5 + size])) for size in (12, 13)]
    )
    leaks = find_leaks(docs_df, items(spark, [(1, " ".join(question), "yes")]))
    assert to_multiset(leaks.select("doc_id", "question_overlap")) == to_multiset(
        [(13, 13 / 50)]
    )


def test_detects_leaks_in_text_without_spaces(spark):
    question = "一列火车三小时行驶了二百四十公里，它的平均速度是多少？"
    answer = "每小时八十公里。"
    texts = [
        f"今天的练习是{question}{answer}",
        f"请问{question}",
        "一列火车停在站台上。",
    ]
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(7, question + answer)]
    )
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        split_questions_and_answers(benchmark_df),
    )
    assert to_multiset(leaks.drop("score")) == to_multiset(
        [(0, 7, 1.0, 1.0), (1, 7, 1.0, 0.0)]
    )


def test_sample_corpus_leaks_match_substring_search(
    spark, sample_data, sample_documents
):
    benchmark_rows = read_table(spark, sample_data, "benchmark").collect()
    passages = {
        item_id: f" {' '.join(tokenize_words(text))} "
        for item_id, text in benchmark_rows
    }
    texts = {
        doc["doc_id"]: f" {' '.join(tokenize_words(doc['text']))} "
        for doc in sample_documents
    }
    expected = [
        (d, i)
        for d, text in texts.items()
        for i, item in passages.items()
        if item in text
    ]
    assert expected
    assert to_multiset(
        benchmark_leaks(spark, sample_data).select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_extracts_last_sentence_as_answer(spark):
    rows = [(1, "Why? Think.\nBecause of 3.5. "), (2, "One sentence."), (3, None)]
    assert to_multiset(
        split_questions_and_answers(
            create_df(spark, "item_id bigint, text string", rows)
        )
    ) == to_multiset(
        [
            (1, "Why? Think.\n", "Because of 3.5. "),
            (2, "One sentence.", ""),
            (3, "", ""),
        ]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert (
        find_leaks(documents(spark, []), items(spark, BENCHMARK_ITEMS)).collect() == []
    )
    assert to_multiset(drop_contaminated(docs_df, items(spark, []))) == to_multiset(
        docs_df
    )
