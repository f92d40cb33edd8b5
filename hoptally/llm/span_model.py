"""A semi-Markov conditional random field (CRF) for labelling entity spans in text.

Based on Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction"
(2004). A text is a sequence of segments. An entity is a segment of up to ``MAX_SPAN_TOKENS``
tokens, scored by span and context features; any other token is a single-token segment with score 0.
Adjacent entities add a transition score. Decoding predicts all boundaries and types jointly.

Features seen on a training entity get dedicated weights. All others share a hashed table whose
weights can only decrease, so hash collisions cannot turn ordinary text into an entity, even over
billions of segments.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoptally.llm.batches import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_offsets,
    byte_view,
    code_points,
    offsets_to_segment_ids,
    top_bits,
)

MAX_SPAN_TOKENS = 12

_FEATURE_BITS = 17
_NUM_BUCKETS = 1 << _FEATURE_BITS
_STARTS_PER_BLOCK = 12_000
# Row indices of the token table. Padding between texts is all zeros.
_WORD, _SHAPE, _FORM, _DIGITS, _SPACED, _START, _END, _TRAITS = range(8)
_CONTEXT_TOKENS = 3
_LENGTHS = np.arange(MAX_SPAN_TOKENS, dtype=np.uint64)[:, None]


class Span(NamedTuple):
    """A labelled text span ``[start, end)``, in zero-based code point offsets."""

    kind: str
    start: int
    end: int


def _hash(seed: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.uint64(seed << 56)
    for part in parts:
        hashes = hashes ^ part.astype(np.uint64, copy=False)
        hashes *= HASH_MULTIPLIER
    return hashes


def _map_code_points(
    points: np.ndarray, *functions: Callable[[str], int]
) -> Iterator[np.ndarray]:
    """Map each function over the code points, calling it once per distinct code point."""
    counts = np.bincount(points, minlength=1)
    distinct_points = np.append(0, np.flatnonzero(counts))
    for function in functions:
        results = np.array([function(chr(point)) for point in distinct_points])
        lookup = np.zeros(len(counts), results.dtype)
        lookup[distinct_points] = results
        yield lookup.take(points)


def _tokenize(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of token characters, and the start and end offsets of each token.

    A token is a run of letters, digits and underscores, or any other non-whitespace character.
    """
    is_space, is_word = _map_code_points(
        points, str.isspace, lambda c: c.isalnum() or c == "_"
    )
    joined = np.zeros(len(points) + 1, bool)
    joined[1:-1] = is_word[1:] & is_word[:-1]
    return (
        ~is_space,
        np.flatnonzero(~(is_space | joined[:-1])),
        np.flatnonzero(~(is_space | joined[1:])) + 1,
    )


def _extract_token_features(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's word hash, detailed shape hash, coarse form hash and digit count."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    *class_masks, is_alpha, lowercased = _map_code_points(
        points,
        str.isdigit,
        str.isupper,
        str.islower,
        str.isalpha,
        lambda c: ord(c.lower()[0]),
    )
    n_digits, n_upper, n_lower = (
        np.add.reduceat(mask, starts, dtype=np.int64) for mask in class_masks
    )
    is_title = (n_upper == 1) & class_masks[1][starts]
    case = np.select([n_lower == 0, n_upper == 0, is_title], [1, 2, 3])

    positions = np.arange(len(points)) - np.repeat(starts, sizes)
    char_hashes = _hash(0, positions, lowercased + 1)
    word = _hash(1, np.add.reduceat(char_hashes ^ char_hashes >> np.uint64(29), starts))
    # API keys tend to start with a provider-specific prefix.
    is_key_length = sizes >= 20
    prefix = (
        _hash(0, *(points.take(starts + n, mode="clip") for n in range(3)))
        * is_key_length
    )

    type_masks = [n_digits == sizes, n_digits > 0, is_alpha[starts]]
    size_bucket = np.minimum(sizes // 8, 2)
    shapes = [
        _hash(2, np.minimum(n_digits, 20)),
        _hash(3, case, size_bucket, prefix),
        _hash(4, case, np.minimum(sizes, 3), prefix),
    ]
    forms = [_hash(2), _hash(3, size_bucket), _hash(4, case, is_key_length)]
    hashes = (
        word,
        np.select(type_masks, shapes, word),
        np.select(type_masks, forms, word),
    )
    return *(top_bits(feature, 32) | 1 for feature in hashes), n_digits


def _accumulate_in_place(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute ``ufunc.accumulate`` in place, row by row. Much faster on a few long rows."""
    for row in range(1, len(values)):
        ufunc(values[row - 1], values[row], out=values[row])
    return values


class _TokenTable:
    """Token features for a batch of texts, padded so that no segment crosses a text boundary."""

    def __init__(self, texts: Sequence[str]):
        points = code_points(" ".join(texts))
        text_offsets = sizes_to_offsets([len(t) + 1 for t in texts])
        token_mask, starts, ends = _tokenize(points)
        tokens = to_binary_array(
            points[token_mask], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        data, byte_offsets = byte_view(tokens.dictionary)
        features = _extract_token_features(
            data.view(points.dtype), byte_offsets // points.itemsize
        )

        token_offsets = np.searchsorted(starts, text_offsets)
        text_ids = offsets_to_segment_ids(token_offsets)
        self.firsts = token_offsets[:-1] + _CONTEXT_TOKENS * np.arange(
            1, len(token_offsets)
        )
        self.stop = len(starts) + _CONTEXT_TOKENS * len(token_offsets)
        self.table = np.zeros((_TRAITS, self.stop + MAX_SPAN_TOKENS + 1), np.uint32)
        positions = np.arange(len(starts)) + _CONTEXT_TOKENS * (text_ids + 1)
        for row, feature in zip(self.table, features):
            row[positions] = feature.take(tokens.indices.to_numpy())
        self.table[_SPACED, positions] = starts > np.append(-1, ends[:-1])
        self.table[_START:, positions] = (
            np.array([starts, ends]) - text_offsets[text_ids]
        )

    def features(self, start: int, stop: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return feature hashes and a validity mask for segments starting in ``[start, stop)``.

        All arrays broadcast to shape (lengths, starts).
        """
        window = self.table[
            :_START, start - _CONTEXT_TOKENS : stop + MAX_SPAN_TOKENS + 1
        ].astype(np.uint64)
        word, shape, form, digits, space_before = window

        def at_start(feature: np.ndarray, shift: int = 0) -> np.ndarray:
            return feature[_CONTEXT_TOKENS + shift :][: stop - start]

        def at_end(feature: np.ndarray) -> np.ndarray:
            return sliding_window_view(feature[_CONTEXT_TOKENS:], stop - start)[
                :MAX_SPAN_TOKENS
            ]

        def hash_sequence(seed: int, feature: np.ndarray) -> np.ndarray:
            terms = (
                at_end(_hash(seed, feature, space_before)) * HASH_MULTIPLIER**_LENGTHS
            )
            terms[0] = _hash(seed, at_start(feature))
            return _accumulate_in_place(np.add, terms)

        form_hashes = hash_sequence(0, form)
        prev_word = at_start(word, -1)
        prev2_word = at_start(word, -2)
        digit_counts = at_start(digits)
        if digits.any():
            digit_counts = np.minimum(
                _accumulate_in_place(np.add, at_end(digits).copy()), 24
            )
        start_features = [
            _hash(1, at_start(form), prev_word),
            _hash(2, at_start(form), prev_word, prev2_word),
            _hash(3, at_start(form), prev_word, prev2_word, at_start(word, -3)),
            _hash(4, at_start(shape), at_start(shape, -1), at_start(space_before)),
        ]
        span_features = [
            _hash(5, at_start(form), digit_counts),
            _hash(6, _LENGTHS),
            hash_sequence(7, shape),
            form_hashes,
            form_hashes ^ _hash(8, prev_word),
            form_hashes ^ _hash(9, prev_word, prev2_word),
            form_hashes ^ at_end(_hash(10, word)),
        ]
        end_features = [
            _hash(11, shape[:-1], shape[1:], space_before[1:]),
            _hash(12, shape[:-2], shape[1:-1], shape[2:], space_before[2:]),
        ]
        hashes = [*start_features, *span_features, *map(at_end, end_features)]
        return hashes, _accumulate_in_place(np.logical_and, at_end(word != 0).copy())


@dataclass(frozen=True)
class SpanModel:
    """A CRF with weights of shape (features, kinds) and transitions of shape (kinds, kinds).

    The shared hash bucket rows come first, followed by one row per sorted ``known`` hash.
    """

    kinds: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map feature hashes to row indices in the weight matrix."""
        rows = top_bits(hashes, _FEATURE_BITS)
        maybe_known = self._holds_known.take(rows)
        known_indices = np.searchsorted(self.known, hashes[maybe_known])
        is_known = self.known.take(known_indices, mode="clip") == hashes[maybe_known]
        rows[maybe_known] = np.where(
            is_known, _NUM_BUCKETS + known_indices, rows[maybe_known]
        )
        return rows

    @cached_property
    def _holds_known(self) -> np.ndarray:
        return (
            np.bincount(top_bits(self.known, _FEATURE_BITS), minlength=_NUM_BUCKETS) > 0
        )

    def scores(self, rows: list[np.ndarray], valid_mask: np.ndarray) -> np.ndarray:
        """Score each segment for each entity kind. Invalid segments score ``-inf``."""
        scores = np.zeros((*valid_mask.shape, len(self.kinds)), self.weights.dtype)
        for template_rows in rows:
            scores += self.weights.take(template_rows, axis=0)
        scores[~valid_mask] = -np.inf
        return scores

    @cached_property
    def _floors(self) -> np.ndarray:
        """Pruning threshold per kind, below which a segment cannot be in an optimal segmentation.

        Dropping a segment removes its score and at most two transitions.
        """
        return -self.transitions.max(axis=0, initial=0) - self.transitions.max(
            axis=1, initial=0
        )

    @cached_property
    def _ceilings(self) -> np.ndarray:
        """Maximum weight per hash bucket, across all of its features and all kinds."""
        bucket_max, known_max = np.split(self.weights.max(axis=1), [_NUM_BUCKETS])
        np.maximum.at(bucket_max, top_bits(self.known, _FEATURE_BITS), known_max)
        return bucket_max

    def _candidates(self, tokens: _TokenTable) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``start, stop, kind, score`` for each segment above its pruning threshold.

        Segments are first pruned using an upper bound from their features' maximum weights across
        kinds. Only the few that remain are scored for each kind.
        """
        for block_start in range(_CONTEXT_TOKENS, tokens.stop, _STARTS_PER_BLOCK):
            hashes, valid_mask = tokens.features(
                block_start, min(block_start + _STARTS_PER_BLOCK, tokens.stop)
            )
            upper_bounds = sum(
                self._ceilings.take(top_bits(h, _FEATURE_BITS)) for h in hashes
            )
            candidates = np.flatnonzero(
                valid_mask & (upper_bounds > self._floors.min())
            )
            lengths, starts = candidates = np.divmod(candidates, valid_mask.shape[1])
            rows = [
                self.rows(np.broadcast_to(h, valid_mask.shape)[candidates])
                for h in hashes
            ]
            scores = self.scores(rows, valid_mask[candidates])
            selected, kinds = np.nonzero(scores > self._floors)
            starts = block_start + starts[selected]
            columns = (
                starts,
                starts + lengths[selected] + 1,
                kinds,
                scores[selected, kinds],
            )
            yield from zip(*(column.tolist() for column in columns))

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each full text."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not self.kinds:
            return spans_by_text
        tokens = _TokenTable(texts)
        candidates = list(self._candidates(tokens))
        for start, stop, kind in viterbi_decode(candidates, self.transitions):
            span = Span(
                self.kinds[kind],
                *tokens.table[[_START, _END], [start, stop - 1]].tolist(),
            )
            spans_by_text[np.searchsorted(tokens.firsts, start, "right") - 1].append(
                span
            )
        return spans_by_text


def viterbi_decode(
    candidates: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the best non-overlapping segments from ``start, stop, kind, score`` candidates."""
    candidates_by_start = defaultdict(list)
    for start, *rest in candidates:
        candidates_by_start[start].append(rest)
    # A path is a tuple of (score, last entity, previous path).
    paths_by_end: dict[int, dict[int, tuple]] = defaultdict(dict)
    best_path = (0.0, None, None)
    for pos in sorted({pos for candidate in candidates for pos in candidate[:2]}):
        adjacent_paths = paths_by_end.pop(pos, {})
        for stop, kind, score in candidates_by_start.get(pos, ()):
            predecessors = [
                (path[0] + transitions[prev_kind, kind], path)
                for prev_kind, path in adjacent_paths.items()
            ]
            total, path = max(
                [(best_path[0], best_path), *predecessors], key=lambda entry: entry[0]
            )
            if (
                kind not in paths_by_end[stop]
                or total + score > paths_by_end[stop][kind][0]
            ):
                paths_by_end[stop][kind] = total + score, (pos, stop, kind), path
        best_path = max([best_path, *adjacent_paths.values()], key=lambda path: path[0])
    segments = []
    while best_path[1]:
        _, segment, best_path = best_path
        segments.append(segment)
    return segments[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on scores of shape (texts, starts, lengths, kinds).

    Returns the marginal probability of each segment and the expected count of each transition.
    """
    n_texts, n_tokens, max_length, n_kinds = scores.shape
    # The last state represents a token outside any entity.
    log_factors = np.pad(transitions, (0, 1)).astype(float)
    factors = np.exp(log_factors)

    def log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        row_max = log_values.max(axis=1, keepdims=True)
        return row_max + np.log(np.exp(log_values - row_max) @ matrix)

    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, n_texts, n_tokens + max_length + 1, n_kinds + 1), -np.inf
    )
    alpha_end[:, 0, -1] = beta_end[:, n_tokens] = 0
    for pos in range(n_tokens):
        alpha_start[:, pos] = log_matmul(alpha_end[:, pos], factors)
        alpha_end[:, pos + 1, -1] = alpha_start[:, pos, -1]
        alpha_window = alpha_end[:, pos + 1 : pos + 1 + max_length, :-1]
        np.logaddexp(
            alpha_window,
            alpha_start[:, pos, None, :-1] + scores[:, pos],
            out=alpha_window,
        )
    log_z = np.logaddexp.reduce(alpha_end[:, n_tokens], axis=1)[:, None, None]

    marginals = np.zeros(scores.shape)
    transition_counts = np.zeros(log_factors.shape)
    for pos in reversed(range(n_tokens)):
        suffix_scores = (
            scores[:, pos] + beta_end[:, pos + 1 : pos + 1 + max_length, :-1]
        )
        beta_start[:, pos, :-1] = np.logaddexp.reduce(suffix_scores, axis=1)
        beta_start[:, pos, -1] = beta_end[:, pos + 1, -1]
        beta_end[:, pos] = log_matmul(beta_start[:, pos], factors.T)
        marginals[:, pos] = np.exp(
            alpha_start[:, pos, None, :-1] + suffix_scores - log_z
        )
        transition_counts += np.exp(
            alpha_end[:, pos, :, None] + log_factors + beta_start[:, pos, None] - log_z
        ).sum(0)
    return marginals, transition_counts[:-1, :-1]


def _align_entity_spans(
    tokens: _TokenTable, examples: Sequence[tuple[str, Sequence[Span]]]
) -> Iterator[tuple[int, int, int, str]]:
    """Yield each span's example index, start token, end token (exclusive) and kind.

    Spans covering no tokens or more than ``MAX_SPAN_TOKENS`` are skipped.
    """
    text_stops = np.append(tokens.firsts[1:], tokens.stop) - _CONTEXT_TOKENS
    for row, (text_start, text_stop, (_, spans)) in enumerate(
        zip(tokens.firsts, text_stops, examples)
    ):
        text_tokens = tokens.table[:, text_start:text_stop]
        for span in sorted(spans, key=lambda span: span.start):
            start = text_start + np.searchsorted(text_tokens[_END], span.start, "right")
            end = text_start + np.searchsorted(text_tokens[_START], span.end)
            if 0 < end - start <= MAX_SPAN_TOKENS:
                yield row, start, end, span.kind


def _extract_entity_features(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> np.ndarray:
    tokens = _TokenTable([text for text, _ in examples])
    hashes, valid_mask = tokens.features(_CONTEXT_TOKENS, tokens.stop)
    entity_mask = np.zeros_like(valid_mask)
    for _, start, stop, _ in _align_entity_spans(tokens, examples):
        entity_mask[stop - start - 1, start - _CONTEXT_TOKENS] = True
    return np.concatenate(
        [
            np.broadcast_to(template, valid_mask.shape)[entity_mask]
            for template in hashes
        ]
    )


def _compute_gradient(model: SpanModel, examples: Sequence[tuple[str, Sequence[Span]]]):
    """Compute the gradient of the log-likelihood.

    Returns the affected weight row indices, their gradient and the transition gradient.
    """
    tokens = _TokenTable([text for text, _ in examples])
    sizes = np.diff(tokens.firsts, append=tokens.stop) - _CONTEXT_TOKENS
    starts = tokens.firsts[:, None] + np.minimum(np.arange(sizes.max()), sizes[:, None])
    hashes, valid_mask = tokens.features(_CONTEXT_TOKENS, tokens.stop)
    *features, valid_mask = [
        np.broadcast_to(values, valid_mask.shape).T[starts - _CONTEXT_TOKENS]
        for values in (*map(model.rows, hashes), valid_mask)
    ]
    marginals, transition_counts = compute_marginals(
        model.scores(features, valid_mask), model.transitions
    )
    errors = -marginals
    transition_gradient = -transition_counts
    prev_entity = None
    for row, start, stop, kind_name in _align_entity_spans(tokens, examples):
        kind = model.kinds.index(kind_name)
        errors[row, start - tokens.firsts[row], stop - start - 1, kind] += 1
        if prev_entity and prev_entity[0] == start:
            transition_gradient[prev_entity[1], kind] += 1
        prev_entity = stop, kind

    error_mask = np.abs(errors).max(axis=-1, initial=0) > 1e-4
    active_rows = np.concatenate([template[error_mask] for template in features])
    active_rows, inverse = np.unique(active_rows, return_inverse=True)
    gradient = np.zeros((len(active_rows), len(model.kinds)))
    np.add.at(gradient, inverse, np.tile(errors[error_mask], (len(features), 1)))
    return active_rows, gradient, transition_gradient


def train(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int,
    learning_rate: float = 0.8,
    batch_size: int = 32,
) -> SpanModel:
    """Maximise the conditional likelihood of the examples' segmentations with AdaGrad."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    batches = [
        examples[start : start + batch_size]
        for start in range(0, len(examples), batch_size)
    ]
    known_hashes = np.unique(
        np.concatenate(
            [np.zeros(0, np.uint64), *map(_extract_entity_features, batches)]
        )
    )
    weights, grad_sq_sum = np.zeros(
        (2, _NUM_BUCKETS + len(known_hashes), len(kinds)), np.float32
    )
    transitions, transition_grad_sq_sum = np.zeros((2, len(kinds), len(kinds)))
    model = SpanModel(kinds, known_hashes, weights, transitions)
    for _ in range(epochs if kinds else 0):
        for batch in batches:
            active_rows, gradient, transition_gradient = _compute_gradient(model, batch)
            # Clip gradients so that large early errors do not stall later AdaGrad updates.
            gradient = np.clip(gradient, -2, 2)
            transition_gradient = np.clip(transition_gradient, -2, 2)
            grad_sq_sum[active_rows] += gradient**2
            weights[active_rows] += (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_rows] + 0.01)
            )
            transition_grad_sq_sum += transition_gradient**2
            transitions += (
                learning_rate
                * transition_gradient
                / np.sqrt(transition_grad_sq_sum + 0.01)
            )
    return model
