"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over
the segments of ``n * ((mean - mean')^2 + (deviation - deviation')^2)``, and finer segments give a
tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding", 2012). Since ``2 x.y = |x|^2 + |y|^2 - |x - y|^2``, that lower bound on the distance is
an upper bound on the product: the sum of ``n * (mean * mean' + deviation * deviation')``.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each task compares
one block from each side. Neither side is broadcast, so both may be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hoptally.llm.batches import find_run_offsets
from hoptally.operators.groups import top_k_per_group
from hoptally.session import materialize_as_table, get_shuffle_partitions

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -_MAX_SCORE - 1
_BLOCK_COMPONENTS = 1 << 21
_TILE_ROWS = 512
_COMPONENTS_PER_GATHER = 1 << 18
# Tolerance, as a fraction of |x| |y|, that safely covers floating-point rounding in the bounds.
_SLACK = 1e-6


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it isn't finite."""
    return transform(
        embedding.cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(scale * x)),
    )


class _VectorBlock:
    """Vectors deduplicated and sorted by id, with their segment statistics from coarse to fine."""

    def __init__(self, rows: pa.Table, dim: int):
        list_array = rows["vector"].combine_chunks()
        vectors = np.zeros((len(list_array), dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(list_array).to_numpy()[:, None]
        )
        vectors[value_mask] = list_array.flatten().to_numpy()
        ids = rows["id"].to_numpy()
        order = np.lexsort((rows["digest"].to_numpy(), ids))
        order = order[find_run_offsets(ids[order])[:-1]]
        self.ids = ids[order]
        self.vectors = vectors[order]
        if np.square(self.vectors, dtype=float).sum(axis=1).max() > _MAX_SCORE / 2:
            # Inner products may overflow int64, so use Python's arbitrary-precision integers.
            self.vectors = self.vectors.astype(object)
        segment_sizes = sorted({max(dim // 4, 2), max(dim // 16, 2), 2}, reverse=True)
        self.levels = [self._statistics(size) for size in segment_sizes]

    def _statistics(self, size: int) -> np.ndarray:
        """Return segment means and deviations, scaled so row dot products give the upper bound."""
        segments = self.vectors.reshape(len(self.ids), -1, size).astype(float)
        statistics = math.sqrt(size) * np.hstack(
            [segments.mean(axis=2), segments.std(axis=2)]
        )
        slack = math.sqrt(_SLACK) * np.linalg.norm(statistics, axis=1, keepdims=True)
        return np.hstack([statistics, slack])


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    """Compute the dot product ``left[row] . right[column]`` for each given index pair."""
    if left.dtype == float and 16 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    products = np.empty(len(rows), np.result_type(left, right))
    batch_size = max(_COMPONENTS_PER_GATHER // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _search_query_tile(
    queries: _VectorBlock, query_tile: slice, candidates: _VectorBlock, k: int
) -> tuple[np.ndarray, ...]:
    """Return ``query_id, vec_id, score`` for the top ``k`` candidates of each query in a tile."""
    query_ids = queries.ids[query_tile]
    scores = np.full((len(query_ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    top_k_rows = np.repeat(np.arange(len(query_ids)), k)
    tile = slice(0, 2 * k)
    while tile.start < len(candidates.ids):
        # Candidates are scanned in id order, so a tie never displaces an existing result.
        thresholds = scores[:, -1]
        coarse_bounds = queries.levels[0][query_tile] @ candidates.levels[0][tile].T
        not_self = query_ids[:, None] != candidates.ids[tile]
        rows, columns = np.nonzero(
            not_self & (coarse_bounds >= thresholds[:, None] + 0.5)
        )
        for left, right in zip(queries.levels[1:], candidates.levels[1:]):
            keep_mask = (
                _products(left[query_tile], right[tile], rows, columns)
                >= thresholds[rows] + 0.5
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
        exact_scores = _products(
            queries.vectors[query_tile], candidates.vectors[tile], rows, columns
        )
        exact_scores = exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        above_threshold = exact_scores > thresholds[rows]

        all_rows = np.concatenate([top_k_rows, rows[above_threshold]])
        all_scores = np.concatenate([scores.ravel(), exact_scores[above_threshold]])
        all_ids = np.concatenate(
            [ids.ravel(), candidates.ids[tile][columns[above_threshold]]]
        )
        order = np.lexsort((~all_scores, all_rows))
        top_indices = order[find_run_offsets(all_rows[order])[:-1, None] + np.arange(k)]
        scores = all_scores[top_indices]
        ids = all_ids[top_indices]
        tile = slice(tile.stop, tile.stop + min(tile.stop, _TILE_ROWS))
    has_score = scores.ravel() != _NO_SCORE
    return (
        query_ids[top_k_rows[has_score]],
        ids.ravel()[has_score],
        scores.ravel()[has_score],
    )


def _prepare_vectors(rows: DataFrame, id_column: str) -> tuple[DataFrame, int, int]:
    """Materialize the rows without nulls; return them, their count and the maximum dimension."""
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    valid_rows = materialize_as_table(vectors.filter(is_valid))
    return (
        valid_rows,
        *valid_rows.agg(count("*"), zeroifnull(F.max(F.size("vector")))).first(),
    )


def top_k_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Find the top ``k`` ``candidates(vec_id, vector)`` for each of ``queries(query_id, vector)``.

    Returns ``query_id, rank, vec_id, score``. Vectors contain integers, and the score is their
    exact inner product, clamped to the 64-bit range. Ties go to the smaller ``vec_id``, and a query
    never matches its own id. Shorter or empty vectors are zero-padded. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the vector with the lowest hash.
    Other columns are ignored. If either side is empty, so is the result. ``block_rows`` overrides
    the block size, which never affects the result.
    """
    queries, query_count, query_dim = _prepare_vectors(queries, "query_id")
    candidates, candidate_count, candidate_dim = _prepare_vectors(candidates, "vec_id")
    dim = 32 * math.ceil(max(query_dim, candidate_dim, 1) / 32)
    block_rows = block_rows or max(_BLOCK_COMPONENTS // dim, 1)
    query_blocks = max(math.ceil(query_count / block_rows), 1)
    blocks_for_parallelism = min(
        get_shuffle_partitions(queries.sparkSession) // query_blocks,
        candidate_count // _TILE_ROWS,
    )
    candidate_blocks = max(
        math.ceil(candidate_count / block_rows), blocks_for_parallelism, 1
    )

    def group_by_block_pair(
        rows: DataFrame,
        own_column: str,
        own_blocks: int,
        other_column: str,
        other_blocks: int,
    ):
        return rows.select(
            "*",
            xxhash64("vector").alias("digest"),
            pmod(F.hash("id"), lit(own_blocks)).alias(own_column),
            explode(sequence(lit(0), lit(other_blocks - 1))).alias(other_column),
        ).groupBy("query_block", "block")

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(query_rows) and len(candidate_rows):
            query_block = _VectorBlock(query_rows, dim)
            candidate_block = _VectorBlock(candidate_rows, dim)
            for start in range(0, len(query_block.ids), _TILE_ROWS):
                results.append(
                    _search_query_tile(
                        query_block,
                        slice(start, start + _TILE_ROWS),
                        candidate_block,
                        k,
                    )
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    block_top_k = (
        group_by_block_pair(
            queries, "query_block", query_blocks, "block", candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "block", candidate_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    global_top_k = top_k_per_group(
        block_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")
