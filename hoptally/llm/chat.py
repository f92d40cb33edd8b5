"""Convert conversations to and from loss-masked training text, using only Spark expressions.

A *message* is a sequence of consecutive turns with the same role::

    <s>[INST]user[/INST]first turn[TURN]second turn</s><s>[INST]assistant[/INST]reply</s>

A control string inside a text or role is escaped with a backslash after its first character, even
if it already has backslashes there. This keeps it from being parsed as a marker and is reversible.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from hoptally.operators.groups import group_row_number, add_window_measures
from hoptally.session import materialize_as_table

_MESSAGES_TYPE = "array<struct<role:string,texts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control strings. Their first characters may not appear at any other position in them."""

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    next_turn: str = "[TURN]"
    end: str = "</s>"

    def __post_init__(self):
        controls = astuple(self)
        reserved = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or reserved & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} could be confused with text or another control"
                )

    def _pattern(self, target_pattern: str) -> str:
        """Build a regex matching after the first character of a possibly escaped control string."""
        return "|".join(
            rf"(?<={re.escape(control[0])}){target_pattern}(?=\\*+{re.escape(control[1:])})"
            for control in astuple(self)
        )

    def _replace(self, text: Column, target_pattern: str, replacement: str) -> Column:
        # Most texts lack the controls' first characters, and this check is much faster than regex.
        may_contain_control = lit(False)
        for first_char in sorted({control[0] for control in astuple(self)}):
            may_contain_control |= text.contains(first_char)
        replaced = regexp_replace(text, self._pattern(target_pattern), replacement)
        return when(may_contain_control, replaced).otherwise(text)

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return self._replace(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return self._replace(text, r"\\", "")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a message's first turn."""
        return concat(lit(self.begin + self.open_role), role, lit(self.close_role))


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages. ``turns`` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        extended_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(
            F.slice(messages, 1, size(messages) - 1), extended_message
        )
        is_same_role = last_message["role"] == turn["role"]
        return when(is_same_role, merged).otherwise(array_append(messages, new_message))

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as text, omitting the first header and the last end marker."""

    def render_message(message: Column, index: Column) -> Column:
        separator = when(
            index > 0, concat(lit(template.end), template.header(message["role"]))
        )
        return concat(
            separator.otherwise(""), array_join(message["texts"], template.next_turn)
        )

    return array_join(transform(messages, render_message), "")


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, trained_role: str, start_offset: Column
) -> Column:
    """Compute the spans of the trained role's turns in the rendered text, using only lengths."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def finish_message(state: Column) -> Column:
        return make_state(
            state["at"] + len(template.end) - len(template.next_turn), state["spans"]
        )

    def accumulate_message(acc: Column, message: Column) -> Column:
        is_trained_role = message["role"] == template.escape(lit(trained_role))

        def accumulate_turn(state: Column, text: Column) -> Column:
            end = state["at"] + length(text)
            span = struct(state["at"].alias("start"), end.alias("end"))
            spans = when(is_trained_role, array_append(state["spans"], span)).otherwise(
                state["spans"]
            )
            return make_state(end + len(template.next_turn), spans)

        initial_state = make_state(
            acc["at"] + length(template.header(message["role"])), acc["spans"]
        )
        return aggregate(
            message["texts"], initial_state, accumulate_turn, finish_message
        )

    return aggregate(
        messages,
        make_state(start_offset, array().cast(_SPANS_TYPE)),
        accumulate_message,
    )["spans"]


def _assign_parts(ranked_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``, copying boundary turns to pass their role to adjacent parts."""
    index = col("rank") - 1
    role = col("role")
    null_role = lit(None).cast("string")
    part = floor(index / turns_per_part).cast("int")
    position = index % turns_per_part

    def assign_to(
        target_part: Column, before: Column = null_role, after: Column = null_role
    ) -> Column:
        return struct(
            target_part.alias("part"),
            before.alias("role_before"),
            after.alias("role_after"),
        )

    assignments = array(
        assign_to(part),
        when(position == 0, assign_to(part - 1, after=role)),
        when(position == turns_per_part - 1, assign_to(part + 1, before=role)),
    )
    assigned_turns = ranked_turns.select("*", inline(assignments)).drop("rank")
    return assigned_turns.filter(col("part").between(0, col("parts") - 1))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` as training text with loss spans.

    Returns ``conv_id, part, parts, continued_role, n_messages, text, loss_spans``. The spans locate
    the trained role's turns in ``text`` as zero-based, end-exclusive code point offsets.

    To bound task memory, a conversation with more than ``turns_per_part`` turns is split across
    rows. Concatenating their texts in ``part`` order gives exactly the unsplit text.
    ``n_messages`` counts the messages that begin in a part, and ``continued_role`` is the role of
    the message continued from the previous part, or null.

    A null text or role becomes an empty string. Turns are ordered by ``turn``, nulls last, with
    ties broken by role and text. Duplicates are kept, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized_turns = turns.select(
        struct("conv_id").alias("key"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *[coalesce(col(name), lit("")).alias(name) for name in ("role", "text")],
    )
    sort_cols = ["unnumbered", "turn", "role", "text"]
    num_parts = ceil(count("*") / turns_per_part).cast("int").alias("parts")
    long_conversations = materialize_as_table(
        normalized_turns.groupBy("key").agg(num_parts).filter("parts > 1")
    )
    null_role = lit(None).cast("string")
    assigned_turns = normalized_turns.join(
        long_conversations, "key", "left_anti"
    ).withColumns(
        {
            "parts": lit(1),
            "part": lit(0),
            "role_before": null_role,
            "role_after": null_role,
        }
    )
    if not long_conversations.isEmpty():
        ranked_turns = add_window_measures(
            normalized_turns.join(long_conversations, "key"),
            ["key"],
            sort_cols,
            rank=group_row_number(),
        )
        assigned_turns = assigned_turns.unionByName(
            _assign_parts(ranked_turns, turns_per_part)
        )

    def escape_turn(turn: Column) -> Column:
        return struct(
            *[template.escape(turn[name]).alias(name) for name in ("role", "text")]
        )

    belongs_to_part = coalesce("role_before", "role_after").isNull()
    sorted_turns = sort_array(collect_list(when(belongs_to_part, struct(*sort_cols))))
    first_role, last_role = (
        try_element_at(sorted_turns, lit(n))["role"] for n in (1, -1)
    )
    merged = assigned_turns.groupBy("key", "part", "parts").agg(
        _merge_adjacent(transform(sorted_turns, escape_turn)).alias("messages"),
        when(F.max("role_before") == first_role, first_role).alias("continued_role"),
        F.max("role_after").eqNullSafe(last_role).alias("runs_on"),
    )

    # A message that spans multiple parts gets only one header and one end marker.
    messages = col("messages")
    is_continuation = col("continued_role").isNotNull()
    header = template.header(get(messages, 0)["role"])
    prefix = when(is_continuation, template.next_turn).otherwise(header)
    suffix = when(col("runs_on"), "").otherwise(template.end)
    start_offset = length(prefix) - length(header)
    return merged.select(
        "key.conv_id",
        "part",
        "parts",
        "continued_role",
        (size(messages) - is_continuation.cast("int")).alias("n_messages"),
        concat(prefix, _render_messages(messages, template), suffix).alias("text"),
        _compute_loss_spans(messages, template, trained_role, start_offset).alias(
            "loss_spans"
        ),
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse formatted text back into turns, as an array of ``role, text`` structs.

    To parse a single part of a conversation, pass its ``continued_role``.
    """
    if continued_role is not None:
        header = template.header(template.escape(continued_role))
        text_with_header = concat(
            header, substr(text, lit(len(template.next_turn) + 1))
        )
        text = when(continued_role.isNull(), text).otherwise(text_with_header)

    def parse_message(message: Column) -> Column:
        header = substring_index(message, template.close_role, 1)
        role = template.unescape(substring_index(header, template.open_role, -1))
        body = substring_index(message, template.close_role, -1)
        return transform(
            split(body, re.escape(template.next_turn)),
            lambda turn: struct(
                role.alias("role"), template.unescape(turn).alias("text")
            ),
        )

    messages = F.filter(
        split(text, re.escape(template.end)), lambda message: message != ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator between turns."""

    def extract_span(span: Column) -> Column:
        return text.substr(span["start"] + 1, span["end"] - span["start"])

    return array_join(transform(transform(spans, extract_span), template.unescape), "")
