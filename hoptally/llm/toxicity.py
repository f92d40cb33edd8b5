"""A linear classifier over character n-grams that are scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). N-grams are extracted from case-folded,
space-padded words and hashed into a fixed number of buckets. Each word is weighted by the square
root of its length-normalized term frequency, so scores don't depend on text length or repetition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, pmod, xxhash64

from hoptally.llm.batches import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    sizes_to_offsets,
    code_points,
    split_casefolded_words,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    to_python_list,
    concat_ranges,
    split_batches,
    top_bits,
)
from hoptally.llm.corpus import bounded_sample, sanitize_text
from hoptally.llm.logistic import fit_logistic
from hoptally.session import materialize_as_table

NGRAM_SIZES = range(3, 9)
BUCKET_BITS = 20
THRESHOLD = 0.5

_NUM_BUCKETS = 1 << BUCKET_BITS
_PSEUDO_COUNTS = 10
# Word lengths in characters. Text length is measured in typical words, including both pad spaces.
_USUAL_WORD, _LONGEST_WORD = 8, 16


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word indices, hash buckets) for the words' character n-grams."""
    codepoints = code_points("".join([f" {word} " for word in to_python_list(words)]))
    lengths = pc.utf8_length(words).to_numpy()
    word_ids = offsets_to_segment_ids(sizes_to_offsets(lengths + 2))
    in_long_word = (lengths > _LONGEST_WORD)[word_ids]
    hashes = codepoints * HASH_MULTIPLIER
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + codepoints[size - 1 :]) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            regular_idx = np.flatnonzero(within_word & ~in_long_word[size - 1 :])
            yield word_ids[regular_idx], top_bits(hashes[regular_idx], BUCKET_BITS)
            # Deduplicate n-grams in very long words, so a run of one character can't dominate.
            long_idx = np.flatnonzero(within_word & in_long_word[size - 1 :])
            pairs = word_ids[long_idx] * _NUM_BUCKETS + top_bits(
                hashes[long_idx], BUCKET_BITS
            )
            yield np.divmod(np.unique(pairs), _NUM_BUCKETS)


def _build_bags_of_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words and a document-term matrix as (text ids, word ids, weights)."""
    words = split_casefolded_words(texts)
    vocab_size = max(len(words.distinct), 1)
    keys, term_counts = np.unique(
        offsets_to_segment_ids(words.bounds) * vocab_size + words.numbers,
        return_counts=True,
    )
    text_ids, word_ids = np.divmod(keys, vocab_size)
    text_lengths = words.totals(
        (pc.utf8_length(words.distinct).to_numpy() + 2) / _USUAL_WORD
    )
    return (
        words.distinct,
        text_ids,
        word_ids,
        np.sqrt(term_counts / text_lengths[text_ids]),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash buckets, their weights scaled by log-count ratios, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _weight_of(self) -> np.ndarray:
        return np.bincount(self.buckets, self.weights, _NUM_BUCKETS).astype(np.float32)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words, text_ids, word_ids, tf = _build_bags_of_words(texts)
        word_scores = sum(
            np.bincount(ngram_word_ids, self._weight_of.take(buckets), len(words))
            for ngram_word_ids, buckets in _hash_ngrams(words)
        )
        margins = self.intercept + np.bincount(
            text_ids, tf * word_scores[word_ids], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def _compute_log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, sorted by id, and their log-count ratios."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_BUCKETS))
        for batch in split_batches(batches):
            words, text_ids, word_ids, _ = _build_bags_of_words(batch["text"])
            labels = batch["label"].to_numpy()[text_ids]
            doc_freqs = [
                np.bincount(word_ids, labels == label, len(words)) for label in (0, 1)
            ]
            for ngram_word_ids, buckets in _hash_ngrams(words):
                for label in (0, 1):
                    np.add.at(counts[label], buckets, doc_freqs[label][ngram_word_ids])
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    # Collects at most one row per bucket to the driver.
    counts = (
        map_batches(examples, count_ngrams, "bucket bigint, clean double, toxic double")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, clean, toxic = (column.to_numpy() for column in counts.columns)
    # Split the pseudo-counts by each class's share of all n-grams, so rare buckets are neutral.
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    ratios = np.log(
        (toxic / prior + _PSEUDO_COUNTS) / (clean / (1 - prior) + _PSEUDO_COUNTS)
    )
    chi_squared = (toxic - prior * (toxic + clean)) ** 2 / (
        toxic + clean + _PSEUDO_COUNTS
    )
    eligible = np.flatnonzero(np.abs(ratios) >= 1)
    selected = np.sort(
        eligible[np.argsort(-chi_squared[eligible], kind="stable")[:max_features]]
    )
    return buckets[selected], ratios[selected]


def _build_scaled_features(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Build sparse vectors (``features``, ``values``) of bucket sums times log-count ratios."""
    dim = len(buckets)

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(dim)
        for batch in split_batches(batches, limit=SLICE_BYTES // 4):
            words, text_ids, word_ids, tf = _build_bags_of_words(batch["text"])
            ngram_word_ids, ngram_buckets = map(
                np.concatenate, zip(*_hash_ngrams(words))
            )
            features = bucket_to_feature.take(ngram_buckets)
            ngram_word_ids, features = np.divmod(
                np.sort((ngram_word_ids * dim + features)[features >= 0]), dim
            )
            bounds = np.searchsorted(ngram_word_ids, np.arange(len(words) + 1))
            nnz = np.diff(bounds)[word_ids]
            keys = (
                np.repeat(text_ids, nnz) * dim
                + features[concat_ranges(bounds[word_ids], nnz)]
            )
            keys, inverse = np.unique(keys, return_inverse=True)
            rows, columns = np.divmod(keys, dim)
            values = (
                np.bincount(inverse, np.repeat(tf, nnz), len(keys)) * ratios[columns]
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "label": batch["label"],
                    "features": pa.ListArray.from_arrays(offsets, columns),
                    "values": pa.ListArray.from_arrays(offsets, values),
                }
            )

    schema = "lot bigint, label int, features array<bigint>, values array<double>"
    return examples.withColumn("lot", xxhash64("text")).transform(
        map_batches, vectorize, schema
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for the labelled documents with the lowest ``doc_id`` hashes."""
    valid_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = bounded_sample(valid_labels, xxhash64("doc_id"), max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy(sanitize_text()).agg(F.max("label").alias("label"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return materialize_as_table(deduplicated).coalesce(parallelism)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_entries: int = 5_000_000,
    max_features: int = 2048,
    regularization: float = 0.1,
    max_iterations: int = 100,
) -> ToxicityModel:
    """Fit a model on the rows of ``docs(doc_id, text)`` labelled in ``labels(doc_id, toxic)``.

    Training uses a sample of at most ``max_examples`` labelled documents. That bound lets their
    labels be broadcast, so the corpus is never shuffled. Spark counts their n-grams and builds
    vectors of the ``max_features`` most discriminative ones. The weights are then fitted on the
    driver, on a subsample limited to about ``max_entries`` non-zero feature values in total.

    Null labels are ignored and any non-zero value means toxic. Identical texts are deduplicated and
    count as toxic if any of their labels is. Unless both classes are present, the model is
    intercept-only: every text gets the smoothed toxic rate, which is 1/4 if there are no examples.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    total, toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    buckets = np.zeros(0, np.int64)
    ratios = np.zeros(0)
    if 0 < toxic < total:
        buckets, ratios = _compute_log_count_ratios(examples, max_features)
    if not len(buckets):
        return ToxicityModel(
            buckets, ratios, math.log((toxic + 0.5) / (total - toxic + 1.5))
        )

    vectors = materialize_as_table(_build_scaled_features(examples, buckets, ratios))
    downsample_factor = math.ceil(
        vectors.agg(F.sum(F.size("features"))).first()[0] / max_entries
    )
    sample = (
        vectors.filter(pmod("lot", lit(downsample_factor)) == 0)
        .toArrow()
        .sort_by("lot")
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    rows = offsets_to_segment_ids(sizes_to_offsets(features.value_lengths().to_numpy()))
    entries = rows, features.flatten().to_numpy(), values.flatten().to_numpy()
    weights, intercept = fit_logistic(
        entries,
        sample["label"].to_numpy(),
        len(buckets),
        regularization,
        max_iterations,
    )
    return ToxicityModel(buckets, weights * ratios, intercept)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: broadcast_model.value.score(texts), sanitize_text(), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for each row's full ``text``, and ``predicted`` (1 if >= 0.5).

    A text that is null or has no words is scored by the intercept alone. Rows are scored
    independently, regardless of id. Existing ``score`` and ``predicted`` columns are overwritten,
    and all other columns are preserved.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_score(docs, model) < THRESHOLD)
