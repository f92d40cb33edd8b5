"""Detect training documents that are contaminated with benchmark items.

The items are indexed with BM25, using case-folded word trigrams as terms. Every passage of every
document is a query, and block-max WAND retrieves all items that score above a threshold. Scores
are normalised by the item's score against itself, so one threshold suits short and long items.
Each candidate item is then verified by how much its question and answer overlap the passage.

Passages are twice as long as the longest item and overlap by half, so that an item always lies
wholly within one. A Chinese or Japanese ideograph counts as a word. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hoptally.llm.batches import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    find_run_offsets,
    split_casefolded_words,
    map_batches,
    offsets_to_segment_ids,
    to_python_list,
    split_batches,
)
from hoptally.llm.corpus import KEY_TYPE, document_key, sanitize_text
from hoptally.llm.wand import BlockMaxIndex
from hoptally.operators.groups import skew_safe_join
from hoptally.session import materialize_as_table

TERM_WORDS = 3
# Standard BM25 parameters.
K1, B = 1.2, 0.75

_MIN_STRIDE = 64
_LEAK_SCHEMA = pa.schema(
    [
        ("item_id", pa.int64()),
        ("score", pa.float64()),
        ("question_overlap", pa.float64()),
        ("answer_overlap", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a passage leaks a benchmark item.

    The passage must reach ``min_score``. A word of the item *matches* if it is part of an n-gram of
    ``run_words`` words that also occurs in the passage. At least a ``min_overlap`` fraction of the
    question or of the answer must match, and so must ``min_words`` words in total, or every word
    of a shorter item. That many consecutive matches count as a leak regardless of ``min_overlap``.
    """

    min_score: float = 0.15
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 13


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split ``items(item_id, text)``: the answer is the last sentence, if there are several."""
    text = sanitize_text()
    question = regexp_extract(text, r"(?s)^(.*(?:[.?!\n]\s|[。？！]))\s*+\S", 1)
    question = when(question != "", question).otherwise(text)
    answer = substr(text, length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offsets into it."""
    words = split_casefolded_words(texts, ideographs_apart=True)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(words.distinct)), np.uint64
    )
    return hashes.take(words.numbers), words.bounds


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` words."""
    hashes = words * HASH_MULTIPLIER
    for shift in range(1, size):
        hashes = (hashes[:-1] + words[shift:]) * HASH_MULTIPLIER
    return hashes


def _extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = _hash_words(batch["text"])
        item_indices = offsets_to_segment_ids(offsets)
        terms = _hash_ngrams(words, TERM_WORDS)
        terms = terms[item_indices[: len(terms)] == item_indices[TERM_WORDS - 1 :]]
        term_offsets = sizes_to_offsets(
            np.maximum(np.diff(offsets) - (TERM_WORDS - 1), 0)
        )
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "question_words": np.diff(_hash_words(batch["question"])[1]),
                "words": pa.ListArray.from_arrays(offsets, words.view(np.int64)),
                "terms": pa.ListArray.from_arrays(term_offsets, terms.view(np.int64)),
            }
        )


def _compute_bm25_postings(items: DataFrame, min_words: int) -> DataFrame:
    """Return each distinct item with its ``words`` and its ``postings`` of term and BM25 weight."""
    texts = items.select(
        col("item_id").cast("bigint"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).distinct()
    texts = texts.select(
        "*",
        xxhash64("*").alias("item"),
        concat_ws(" ", "question", "answer").alias("text"),
    )
    schema = (
        "item bigint, item_id bigint, question_words bigint, "
        "words array<bigint>, terms array<bigint>"
    )
    items = map_batches(texts, _extract_terms, schema).filter(
        F.size("words") >= min_words
    )
    items = materialize_as_table(items)
    num_items, mean_size = items.agg(count("*"), avg(F.size("terms"))).first()

    postings = (
        items.select(
            "item", F.size("terms").alias("size"), explode("terms").alias("term")
        )
        .groupBy("item", "size", "term")
        .agg(count("*").alias("uses"))
    )
    idf = log1p((num_items - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")
    length_norm = K1 * (1 - B + B * col("size") / (mean_size or 1))
    weight = col("rarity") * col("uses") * (K1 + 1) / (col("uses") + length_norm)
    posting = struct("term", weight.alias("weight"))
    weighted = (
        skew_safe_join(postings, postings.groupBy("term").agg(idf), ["term"])
        .groupBy("item")
        .agg(sort_array(collect_list(posting)).alias("postings"))
    )
    return materialize_as_table(items.drop("terms").join(weighted, "item"))


class _LeakSearcher:
    """An index over one shard of the items, with their word hashes for verification."""

    def __init__(self, items: pa.Table, stride: int, rule: LeakRule):
        self._stride, self._rule = stride, rule
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        postings = items["postings"].combine_chunks()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._bounds = sizes_to_offsets(words.value_lengths().to_numpy())
        item_indices = offsets_to_segment_ids(
            sizes_to_offsets(postings.value_lengths().to_numpy())
        )
        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        impacts = weights / np.bincount(item_indices, weights)[item_indices]
        self._index = BlockMaxIndex(terms.view(np.uint64), item_indices, impacts)

    def _queries(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, slice, list]]:
        """Yield the document index, word slice and posting lists of each candidate passage.

        Passages that cannot reach the threshold are pruned by WAND's first pivot test, vectorised.
        """
        positions, list_ids = self._index.find(_hash_ngrams(words, TERM_WORDS))
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        # A passage is identified by its start offset. A term falls in at most two passages.
        last_starts = positions - (positions - offsets[doc_indices]) % self._stride
        starts = np.stack([last_starts - self._stride, last_starts])
        stops = np.minimum(starts + 2 * self._stride, offsets[doc_indices + 1])
        in_passage = (starts >= offsets[doc_indices]) & (
            positions + TERM_WORDS <= stops
        )
        num_lists = len(self._index.ceilings)
        starts, list_ids = np.divmod(
            np.unique((starts * num_lists + list_ids)[in_passage]), num_lists
        )
        run_offsets = find_run_offsets(starts)
        upper_bounds = np.add.reduceat(self._index.ceilings[list_ids], run_offsets[:-1])
        for run in np.flatnonzero(upper_bounds >= self._rule.min_score - 1e-9):
            start = starts[run_offsets[run]]
            doc_idx = np.searchsorted(offsets, start, "right") - 1
            passage = slice(start, min(start + 2 * self._stride, offsets[doc_idx + 1]))
            yield doc_idx, passage, list_ids[
                run_offsets[run] : run_offsets[run + 1]
            ].tolist()

    def _verified(
        self, item_idx: int, passage: np.ndarray
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps if the passage leaks the item, otherwise None."""
        rule = self._rule
        words = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        ngram_matches = np.isin(
            _hash_ngrams(words, rule.run_words), _hash_ngrams(passage, rule.run_words)
        )
        word_matches = np.convolve(ngram_matches, np.ones(rule.run_words)) > 0
        parts = np.split(word_matches, [self._question_words[item_idx]])
        overlaps = tuple(part.sum() / max(len(part), 1) for part in parts)
        min_matches = min(rule.min_words, len(words))
        meets_overlap = (
            word_matches.sum() >= min_matches and max(overlaps) >= rule.min_overlap
        )
        has_contiguous_match = (
            np.convolve(word_matches, np.ones(min_matches)).max() == min_matches
        )
        return overlaps if meets_overlap or has_contiguous_match else None

    def leaks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per document and leaked item, with the top-scoring passage's metrics."""
        words, offsets = _hash_words(docs["text"])
        best: dict[tuple[int, int | None], tuple[float, ...]] = {}
        for doc_idx, passage, list_ids in self._queries(words, offsets):
            for item_idx, score in self._index.above(list_ids, self._rule.min_score):
                if overlaps := self._verified(item_idx, words[passage]):
                    pair = doc_idx, self._item_ids[item_idx]
                    best[pair] = max(best.get(pair, ()), (min(score, 1.0), *overlaps))
        rows = [
            dict(zip(_LEAK_SCHEMA.names, (item_id, *metrics)))
            for (_, item_id), metrics in best.items()
        ]
        keys = docs["key"].take(np.array([doc_idx for doc_idx, _ in best], np.int64))
        return pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA).add_column(0, "key", keys)


def _find_leaks_by_key(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_words: int
) -> DataFrame:
    spark = docs.sparkSession
    items = _compute_bm25_postings(items, max(rule.run_words, TERM_WORDS))
    total_words, max_words = items.agg(
        F.sum(F.size("words")), F.max(F.size("words"))
    ).first()
    texts = docs.select(document_key().alias("key"), sanitize_text())
    schema = (
        f"key {KEY_TYPE}, item_id bigint, score double, "
        "question_overlap double, answer_overlap double"
    )

    def search_shard(shard: pa.Table) -> DataFrame:
        searcher = _LeakSearcher(
            shard.sort_by("item"), max(max_words, _MIN_STRIDE), rule
        )
        searcher_bc = spark.sparkContext.broadcast(searcher)
        return map_batches(
            texts,
            lambda batches: map(searcher_bc.value.leaks, split_batches(batches)),
            schema,
        )

    num_shards = math.ceil((total_words or 0) / index_words)
    shards = (
        items.filter(pmod("item", lit(num_shards)) == i).toArrow()
        for i in range(num_shards)
    )
    results = [search_shard(shard) for shard in shards if len(shard)]
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], schema)
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Find leaks of ``items(item_id, question, answer)`` into ``docs(doc_id, text)``.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``; a clean document has no
    row. An index of about ``index_words`` words is broadcast, and a larger benchmark is sharded
    across several such indexes, with the same result.

    Null texts are treated as empty, and an empty question or answer has overlap 0. An item shorter
    than one n-gram gives no evidence and never matches. Items are deduplicated, and items that
    share an id are reported as one. Each row of ``docs`` is checked independently, even with a null
    or duplicate id. Other columns are ignored. If either table is empty, so is the result.
    """
    return _find_leaks_by_key(docs, items, rule, index_words).select(
        "key.doc_id", *_LEAK_SCHEMA.names
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a leak, and return the rest unchanged."""
    contaminated_keys = (
        _find_leaks_by_key(docs, items, rule, index_words).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize_as_table(contaminated_keys), "key", "left_anti"
    ).select("row.*")
