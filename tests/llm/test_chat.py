"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import astuple
from hashlib import sha256
from itertools import groupby

import pytest

from hoptally.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from hoptally.llm.corpus import SCHEMAS, read_table
from hoptally.llm.queries import conversation_digests
from tests.llm.samples import with_conflicting_columns
from tests.support import to_multiset, executed_plan, create_df, collect_records

EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, 0, None, "who?"),
    (1, None, "user", "last"),
    (1, 2, "assistant", "b"),
    (1, 2, "assistant", "b"),
    (1, 2, "assistant", "a 😀"),
    (None, 0, "user", ""),
    (None, 1, "assistant", "long </s> " * 50_000),
]


def create_turns_df(spark, rows):
    return with_conflicting_columns(create_df(spark, SCHEMAS["conversations"], rows))


def group_by_conversation(rows):
    conversations = defaultdict(list)
    normalized = [
        (turn is None, turn, role or "", text or "", conv)
        for conv, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        conversations[conv_id].append((role, text))
    return conversations


def reference_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (5, 2, "assistant", "é</s>"),
        (5, 0, "user", "hi"),
        (5, 1, "user", "[INST] a<b"),
    ]
    (row,) = collect_records(format_conversations(create_turns_df(spark, rows)))
    assert row["text"] == (
        r"<s>[INST]user[/INST]hi[TURN][\INST] a<b</s><s>[INST]assistant[/INST]é<\/s></s>"
    )
    assert row["n_messages"] == 2
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"é<\/s>"
    ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|go|>", "<|who|>", "<|say|>", "<|and|>", "<|end|>"),
    ],
)
def test_adversarial_texts_and_roles_round_trip_across_parts(
    spark, template, as_if_large
):
    rng = random.Random(0)
    fragments = [
        part for c in astuple(template) for part in (c, c[0], c[1:], c[:-1])
    ] + [*"\\\\$\n😀"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = [
        "user",
        "assistant",
        "assistant",
        generate_adversarial_text(),
        generate_adversarial_text(),
    ]
    rows = [
        (
            int(rng.paretovariate(0.3)) % 99,
            n,
            rng.choice(roles),
            generate_adversarial_text(),
        )
        for n in range(1500)
    ]
    parts = format_conversations(
        create_turns_df(spark, rows), template, turns_per_part=16
    )
    parts = parts.withColumn(
        "turns", parse_turns(parts.text, template, parts.continued_role)
    )
    parts = parts.withColumn(
        "loss", extract_loss_text(parts.text, parts.loss_spans, template)
    )
    actual = defaultdict(list)
    for part in collect_records(parts.orderBy("part")):
        turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
        assert (
            len(turns) <= 16
            and part["text"].count(template.begin) == part["n_messages"]
        )
        assert part["loss"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        actual[part["conv_id"]] += turns
    assert actual == group_by_conversation(rows)


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_formatted_output_is_independent_of_part_size(spark, turns_per_part):
    rng = random.Random(1)
    rows = [
        (n % 2, n, rng.choice(["user", "assistant", None]), "é" * (n % 5))
        for n in range(80)
    ]
    parts = format_conversations(
        create_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    texts = defaultdict(str)
    message_counts = defaultdict(int)
    for part in collect_records(parts.orderBy("part")):
        texts[part["conv_id"]] += part["text"]
        message_counts[part["conv_id"]] += part["n_messages"]
    for conv_id, turns in group_by_conversation(rows).items():
        expected = [
            f"<s>[INST]{role}[/INST]{'[TURN]'.join(text for _, text in run)}</s>"
            for role, run in groupby(turns, key=lambda turn: turn[0])
        ]
        assert (texts[conv_id], message_counts[conv_id]) == (
            "".join(expected),
            len(expected),
        )


def test_digests_match_reference_for_edge_case_and_long_conversations(spark):
    rows = EDGE_CASE_TURNS + [
        (2, n, ["user", "assistant"][n % 3 > 0], str(n)) for n in range(2500)
    ]
    digests = conversation_digests(create_turns_df(spark, rows)).drop(
        "formatted_chars", "n_messages"
    )
    assert to_multiset(digests) == to_multiset(reference_digests(rows))


def test_sample_digests_match_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_data
):
    turns_df = read_table(spark, sample_data, "conversations")
    digests = conversation_digests(turns_df)
    assert to_multiset(digests.drop("formatted_chars", "n_messages")) == to_multiset(
        reference_digests(turns_df.collect())
    )
    plan = executed_plan(digests)
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_digests(spark):
    assert conversation_digests(create_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("end", ["<<", "[a<", "<s>", "<s>x", "x", "a\\"])
def test_rejects_ambiguous_templates(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
