"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptally.llm.corpus import read_table
from hoptally.llm.personal_data import (
    find_personal_data,
    fit_on_synthetic_examples,
    fit_span_model,
    mask_personal_data,
    find_pattern_spans,
)
from hoptally.llm.queries import personal_data_spans
from hoptally.llm.span_model import (
    SpanModel,
    _TokenTable,
    viterbi_decode,
    compute_marginals,
)
from hoptally.llm.surrogates import generate_synthetic_examples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import to_multiset, create_df, collect_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"
TEXT_FRAGMENTS = [
    *"a@.. -+(_é😀",
    "b.c",
    "1.2",
    ".255",
    "256",
    "007",
    "4242 4242 4242",
    "+1 555 010",
    "0000",
]


def reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def enumerate_segmentations(num_tokens, max_length, num_kinds, start=0):
    yield []
    for span_start in range(start, num_tokens):
        for stop in range(span_start + 1, min(span_start + max_length, num_tokens) + 1):
            for rest in enumerate_segmentations(
                num_tokens, max_length, num_kinds, stop
            ):
                yield from (
                    [(span_start, stop, kind), *rest] for kind in range(num_kinds)
                )


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return fit_on_synthetic_examples(read_table(spark, sample_data, "documents"))


@pytest.fixture(scope="module")
def erratic_model(model):
    rng = np.random.default_rng(0)
    weights = rng.normal(-0.4, 1, (len(model.weights), 2))
    return SpanModel(("a", "b"), model.known, weights, rng.normal(0, 1, (2, 2)))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert (
        find_pattern_spans(f"@ {'a' * 500_000} {'7' * 500_000} {'9' * 9000}.1.1.1")
        == []
    )


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1.5, (5, 3, 2))
    transitions = rng.normal(0, 1.5, (2, 2))
    paths = list(enumerate_segmentations(5, 3, 2))
    segment_counts = np.zeros((len(paths), 5, 3, 2))
    transition_counts = np.zeros((len(paths), 2, 2))
    for i, path in enumerate(paths):
        for start, stop, kind in path:
            segment_counts[i, start, stop - start - 1, kind] = 1
        for prev_span, next_span in pairwise(path):
            transition_counts[i, prev_span[2], next_span[2]] += (
                prev_span[1] == next_span[0]
            )
    weights = np.exp(
        (segment_counts * scores).sum(axis=(1, 2, 3))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )

    candidates = [
        (s, s + n + 1, k, x) for (s, n, k), x in np.ndenumerate(scores) if s + n < 5
    ]
    assert viterbi_decode(candidates, transitions) == paths[weights.argmax()]
    segment_marginals, transition_marginals = compute_marginals(
        scores[None], transitions
    )
    assert np.allclose(
        segment_marginals[0], np.average(segment_counts, axis=0, weights=weights)
    )
    assert np.allclose(
        transition_marginals, np.average(transition_counts, axis=0, weights=weights)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "Zé", "İ", "\n"]), max_size=9).map(
            "".join
        )
    )
)
def test_pruning_preserves_best_segmentation(erratic_model, texts):
    for text, actual in zip(texts, erratic_model.find(texts), strict=True):
        offsets = [token.span() for token in re.finditer(r"\w+|\S", text)]
        tokens = _TokenTable([text])
        hashes, valid_mask = tokens.features(tokens.firsts[0], tokens.stop)
        scores = erratic_model.scores(list(map(erratic_model.rows, hashes)), valid_mask)
        candidates = [
            (s, s + n + 1, k, x)
            for (n, s, k), x in np.ndenumerate(scores)
            if x > -np.inf
        ]
        assert actual == [
            (erratic_model.kinds[kind], offsets[start][0], offsets[stop - 1][1])
            for start, stop, kind in viterbi_decode(
                candidates, erratic_model.transitions
            )
        ]


def test_detects_custom_entity_type_in_long_text(spark):
    def make_example(seed):
        prefix = f"{generate_text(seed, 8)} alias "
        name = generate_text(-seed, 2).title()
        span = {"kind": "alias", "start": len(prefix), "end": len(prefix + name)}
        return f"{prefix}{name} {generate_text(seed + 500, 8)}", [span]

    model = fit_span_model(
        create_df(spark, EXAMPLES_SCHEMA, [make_example(n) for n in range(500)])
    )
    text = f"{generate_text(1, 30_000)} alias Zelda Quill {generate_text(2, 30_000)}"
    masked_text = mask_personal_data(documents(spark, [(1, text)]), model).first().text
    assert masked_text == text.replace("Zelda Quill", "[ALIAS]")


def test_held_out_exact_match_precision_and_recall(spark, model):
    held_out_df = generate_synthetic_examples(
        documents(spark, [(n, generate_text(n, 40)) for n in range(300)]), 1000, 10**6
    )
    num_expected = num_predicted = num_correct = 0
    for row in collect_records(
        find_personal_data(held_out_df.withColumnRenamed("spans", "truth"), model)
    ):
        expected, predicted = (
            to_multiset(list(s.values())[:3] for s in row[name])
            for name in ("truth", "spans")
        )
        if all(span["learned"] for span in row["spans"]):
            num_expected = num_expected + len(expected)
            num_predicted = num_predicted + len(predicted)
            num_correct = num_correct + len(expected & predicted)
    assert (
        num_correct >= 0.95 * num_expected > 400 and num_correct >= 0.95 * num_predicted
    )


def test_masks_only_personal_data(spark, model):
    key = "9f2c41d07be35a68c1d94e02f7ab3c5d"
    cases = {
        "😀 write to jo@mail.example.org or 10.0.0.1": "😀 write to [EMAIL] or [IP]",
        "pay +4242 4242 4242 today": "pay [PHONE] today",
        "we met Dr. Zelda Quill at the fair": "we met Dr. [NAME] at the fair",
        "it goes to 48 Quince Street tomorrow": "it goes to [ADDRESS] tomorrow",
        f'set token = "{key}" first': 'set token = "[SECRET]" first',
        "she was born on 1984-03-12 in town": "she was born on [BIRTHDAY] in town",
        "it was updated 1984-03-12 in town": None,
        f"see commit {key} there": None,
        "Licensed under the Apache License, Version 2.0.": None,
        f"{generate_text(1, 50_000)} call (555) 010-9999": f"{generate_text(1, 50_000)} call [TELEPHONE]",
    }
    masked_df = mask_personal_data(documents(spark, list(enumerate(cases))), model)
    assert [row["text"] for row in collect_records(masked_df)] == [
        masked or original for original, masked in cases.items()
    ]


def test_edge_case_documents_are_unchanged(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "page 7, " * 5000)])
    assert to_multiset(mask_personal_data(docs_df, model)) == to_multiset(docs_df)
    assert to_multiset(find_personal_data(docs_df, model).select("spans")) == {
        ((),): docs_df.count()
    }


def test_sample_corpus_spans_match_reference(spark, sample_data, sample_documents):
    rows = collect_records(personal_data_spans(spark, sample_data).orderBy("doc_id"))
    assert len(rows) == len(sample_documents)
    for row, doc in zip(rows, sample_documents):
        pattern_spans = reference_spans(doc["text"])
        expected_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in pattern_spans)
            for kind in REFERENCE_PATTERNS
        )
        secrets = re.finditer(r'(?<=token = ")[0-9a-f]{40}', doc["text"])
        expected_spans += [f"secret:{match.start()}:{match.end()}" for match in secrets]
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search(
            r"[0-9]{4}|@|token|AKIA|\.[0-9]+\.[0-9]", doc["text"]
        )


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    rows = [
        (None, None),
        ("a", [None]),
        ("", [{"kind": "name", "start": None, "end": 1}]),
    ]
    models = fit_on_synthetic_examples(documents(spark, [])), fit_span_model(
        create_df(spark, EXAMPLES_SCHEMA, rows)
    )
    for empty_model in models:
        masked_df = mask_personal_data(
            documents(spark, [(1, "Dr. Quill, 1.2.3.4")]), empty_model
        )
        assert masked_df.first().text == "Dr. Quill, [IP]"
        assert find_personal_data(documents(spark, []), empty_model).collect() == []
