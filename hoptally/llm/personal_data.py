"""Detect and mask personal data (PII).

Regexes with validators detect e-mail addresses, IP addresses, card numbers and international phone
numbers. A semi-Markov conditional random field (CRF) detects entities with no fixed pattern, such
as names, street addresses and secrets. It scores every segment of the full text that lies outside
the regex matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from hoptally.llm.batches import map_texts, to_python_list, slice_by_size
from hoptally.llm.corpus import bounded_sample, sanitize_text
from hoptally.llm.span_model import Span, SpanModel, train
from hoptally.llm.surrogates import generate_synthetic_examples


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (required character, regex, validator). The first two regexes also consume
# incomplete matches, which the validator rejects. Otherwise the regex engine would retry a long run
# from each of its characters, taking quadratic time.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)

_PREFILTER_PATTERN = "[0-9@]"
_DECODE_BATCH_CHARACTERS = 1 << 20
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,learned:boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start."""
    spans = [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)


def _iter_gaps(spans: list[Span], text_length: int) -> Iterator[tuple[int, int]]:
    """Yield the gap before each span and after the last. ``spans`` must be sorted by start."""
    covered_end = 0
    for span in spans:
        yield covered_end, span.start
        covered_end = max(covered_end, span.end)
    yield covered_end, text_length


def _detect_spans(
    texts: pa.Array, model: SpanModel
) -> dict[int, tuple[str, list[Span], list[Span]]]:
    """Map row index to ``(text, pattern_spans, model_spans)`` for each text with personal data."""
    may_match = to_python_list(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    results, gaps = [], []
    for text, is_candidate in zip(to_python_list(texts), may_match):
        pattern_spans, model_spans = (
            find_pattern_spans(text) if is_candidate else []
        ), []
        results.append((text, pattern_spans, model_spans))
        gaps += [
            (text[low:high], low, model_spans)
            for low, high in _iter_gaps(pattern_spans, len(text))
        ]
    gap_lengths = np.array([len(gap_text) for gap_text, _, _ in gaps], np.int64)
    for batch in slice_by_size(gap_lengths, _DECODE_BATCH_CHARACTERS):
        decoded = model.find([gap_text for gap_text, _, _ in gaps[batch]])
        for (_, offset, model_spans), spans in zip(gaps[batch], decoded):
            model_spans += [
                Span(kind, start + offset, end + offset) for kind, start, end in spans
            ]
    return {row: result for row, result in enumerate(results) if any(result[1:])}


def _build_span_array(texts: pa.Array, model: SpanModel) -> pa.Array:
    spans = [()] * len(texts)
    for row, (_, pattern_spans, model_spans) in _detect_spans(texts, model).items():
        flagged = [(*span, False) for span in pattern_spans] + [
            (*span, True) for span in model_spans
        ]
        spans[row] = sorted(flagged, key=lambda span: span[1])
    return pa.array(spans, _ARROW_SPANS_TYPE)


def _mask_texts(texts: pa.Array, model: SpanModel) -> pa.Array:
    """Return masked texts, with null for unchanged ones to avoid sending them back to the JVM."""
    masked = [None] * len(texts)
    for row, (text, pattern_spans, model_spans) in _detect_spans(texts, model).items():
        spans = sorted(pattern_spans + model_spans, key=lambda span: span.start)
        tags = [f"[{span.kind.upper()}]" for span in spans] + [""]
        segments = zip(_iter_gaps(spans, len(text)), tags)
        masked[row] = "".join(
            text[low:high] + tag for (low, high), tag in segments if low <= high
        )
    return pa.array(masked, pa.string())


def fit_span_model(
    examples: DataFrame, max_examples: int = 6000, epochs: int = 1
) -> SpanModel:
    """Fit the CRF on the ``max_examples`` rows of ``examples(text, spans)`` with the lowest hashes.

    Examples should be about a sentence each; ``spans`` is an array of ``kind, start, end``. Spans
    that contain a null or exceed the model's maximum span length are ignored. A model trained
    without any spans detects nothing.
    """
    texts = examples.select(sanitize_text(), "spans")
    sample = bounded_sample(texts, xxhash64("text", "spans"), max_examples)
    parsed = []
    for row in sample.toArrow().to_pylist():
        fields = [
            [span[name] for name in Span._fields] for span in row["spans"] or () if span
        ]
        parsed.append(
            (row["text"], [Span(*span) for span in fields if None not in span])
        )
    return train(parsed, epochs)


def fit_on_synthetic_examples(docs: DataFrame, num_examples: int = 6000) -> SpanModel:
    """Fit the CRF without annotations, on synthetic values inserted into text from ``docs``."""
    return fit_span_model(generate_synthetic_examples(docs, num_examples), num_examples)


def _map_texts_with_model(
    function, docs: DataFrame, model: SpanModel, return_type: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: function(texts, broadcast_model.value),
        sanitize_text(),
        return_type,
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: ``kind, start, end, learned`` for every detection in each row's full ``text``.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by kind in
    ``PATTERN_KINDS`` order. Spans from different patterns may overlap; ``learned`` spans never
    overlap any other. Null or empty text has no spans. Rows are processed independently, regardless
    of id. An existing ``spans`` column is replaced, and other columns are preserved.
    """
    return docs.withColumn(
        "spans", _map_texts_with_model(_build_span_array, docs, model, _SPANS_TYPE)
    )


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans ``find_personal_data`` detects in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. If an ``n_chars`` column exists, it
    is set to the new length. Rows without personal data, including null texts, are unchanged.
    """
    masked = _map_texts_with_model(_mask_texts, docs, model, "string")
    updates = {"text": masked, "n_chars": length(masked)}
    return docs.withColumns(
        {
            field.name: coalesce(updates[field.name].cast(field.dataType), field.name)
            for field in docs.schema
            if field.name in updates
        }
    )
