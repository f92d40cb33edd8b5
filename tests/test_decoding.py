"""Test strict JSON parsing against Python's parser using synthetic, corrupted payloads."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptally.functions.json_text import (
    compact_json,
    explode_json_members,
    filter_json_objects,
)
from hoptally.operators.clicks import (
    decode_clicks,
    deduplicate_history,
    get_rejected_messages,
)
from hoptally.sources.datasets import read_dataset
from tests import brute_force
from tests.awkward_data import EDGE_CASE_LINES
from tests.support import to_multiset, click_json, create_df

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
MUTATION_CHARACTERS = "\"\\{}[],: \t\n\x00-+.0e'/é\ufeff"
JSON_FRAGMENTS = [
    *MUTATION_CHARACTERS,
    "\\u0022 ",
    '\\"',
    "null",
    '"t":1,',
    '{"end":""}',
]
WRAPPER_INJECTION_PAYLOADS = [
    click_json() + ',{"end":""}]}',
    click_json() + '],"items":[' + click_json(),
    click_json() + "," + click_json(),
    '{"a":[1',
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    mutated_payloads = []
    for _ in range(6000):
        text = click_json(ll=[1.5, None, {"deep": "x"}], flag=False)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[pos + rng.randrange(2) :]
            )
        mutated_payloads.append(text)
    return [None, *EDGE_CASE_LINES, *WRAPPER_INJECTION_PAYLOADS, *mutated_payloads]


def messages(spark, texts):
    return create_df(spark, "id int, value string", enumerate(texts))


def assert_decodes_like_python(spark, texts):
    expected = [
        (
            message_id,
            record["t"] * 1000,
            record["r"],
            record["u"],
            record["nk"],
            record["c"],
        )
        for message_id, record in enumerate(map(brute_force.click_record, texts))
        if record
    ]
    columns = ["id", "ts_ms", "source_url", "dest_url", "known_user", "country_code"]
    assert to_multiset(
        decode_clicks(messages(spark, texts)).select(columns)
    ) == to_multiset(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decoding_corrupted_clicks_matches_python(spark, configure, texts, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert_decodes_like_python(spark, texts)


def test_oversized_ignored_members_do_not_drop_clicks(spark):
    members = [
        '"x":' + "[" * 5000 + "]" * 5000,
        f'"x":{"9" * 200_000}',
        f'"x":"{"k" * 60_000}"',
    ]
    members += [f'"{name * 60_000}" : 1' for name in ("k", "é", '\\"', "\\u0041")]
    members += [
        f'"{"k" * 60_000}{invalid_suffix}":1' for invalid_suffix in ("\\x", "\t", '"')
    ]
    texts = [
        f"{{{member},{click_json(c=code)[1:]}"
        for member in members
        for code in ("US", '"')
    ]
    assert sum(map(bool, map(brute_force.click_record, texts))) == 14
    assert_decodes_like_python(spark, [*texts, '{"' + '\\"' * 200_000])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from('" \\')), min_size=40
    )
)
def test_decoding_preserves_arbitrary_strings(spark, codes):
    assert_decodes_like_python(spark, [click_json(c=code) for code in codes])


def test_json_object_filter_matches_python(spark, texts):
    actual = filter_json_objects(messages(spark, texts), "value")
    expected = [
        row for row in enumerate(texts) if brute_force.json_object(row[1]) is not None
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_exploded_json_members_match_python(spark, texts):
    objects = {
        i: obj
        for i, obj in enumerate(map(brute_force.json_object, texts))
        if obj is not None
    }
    members = explode_json_members(messages(spark, texts), "value")
    assert to_multiset(members.filter("is_last").select("id")) == to_multiset(
        (i,) for i in objects
    )
    assert to_multiset(
        members.select("id", "json_key", "json_type").dropna()
    ) == to_multiset(
        (i, key, JSON_TYPES.get(type(value), "number"))
        for i, obj in objects.items()
        for key, value in obj.items()
    )


def test_compact_json_preserves_values_and_spaces_inside_strings(spark):
    text = ' { "a b" : [ 1 , "x \\" y\\\\" ,\t{ } ] }\r'
    (compacted,) = messages(spark, [text]).select(compact_json("value")).first()
    assert compacted == '{"a b":[1,"x \\" y\\\\",{}]}'


def test_every_message_is_decoded_or_rejected_with_reason(spark, texts):
    df = messages(spark, texts)
    rejected = get_rejected_messages(df).filter("reason IS NOT NULL")
    assert to_multiset(rejected.select("id")) + to_multiset(
        decode_clicks(df).select("id")
    ) == to_multiset(df[["id"]])


def test_rejection_reports_first_invalid_field(spark):
    cases = {
        None: ("no_value", None),
        "[]": ("not_object", None),
        '{"T":1}': ("missing", "t"),
        click_json(t=1e3, r=None): ("wrong_type", "t"),
        click_json(t=10**40): ("out_of_range", "t"),
        click_json(u=1, c=None): ("wrong_type", "u"),
        click_json(nk=-(2**31) - 1): ("out_of_range", "nk"),
        click_json(c=None): ("missing", "c"),
    }
    rejected = get_rejected_messages(messages(spark, cases)).collect()
    assert {row.value: (row.reason, row.field) for row in rejected} == cases


def test_deduplicate_history_is_idempotent(spark, awkward_data):
    deduplicated = deduplicate_history(
        read_dataset(spark, awkward_data, "redirect_log")
    )
    assert to_multiset(deduplicate_history(deduplicated).drop("copies")) == to_multiset(
        deduplicated.drop("copies")
    )
