import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hoptally.llm import search
from hoptally.llm.queries import BEST_INNER_PRODUCTS_SQL, best_inner_products
from hoptally.llm.search import quantize_embedding, top_k_products
from tests.llm.samples import with_conflicting_columns
from tests.support import to_multiset, create_df


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        exact_scores = [
            (sum(x * y for x, y in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        sort_keys = [
            (-max(min(score, 2**63 - 1), 1 - 2**63), n) for score, n in exact_scores
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(sort_keys)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def run(spark, queries, candidates, k, **options):
    queries_df = with_conflicting_columns(
        create_df(spark, "query_id bigint, vector array<bigint>", queries)
    )
    candidates_df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, vector array<bigint>", candidates)
    )
    return to_multiset(top_k_products(queries_df, candidates_df, k, **options))


def create_vector_block(vectors):
    ids = np.arange(len(vectors))
    return search._VectorBlock(
        pa.table({"id": ids, "vector": list(vectors), "digest": ids}), 64
    )


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(0).integers(-99, 99, (50, 64))
    bounds = [level @ level.T for level in create_vector_block(vectors).levels]
    assert len(bounds) == 3
    for coarser, finer in zip(bounds, [*bounds[1:], vectors @ vectors.T]):
        assert (coarser >= finer - 1e-6).all()


def test_clustered_vectors_need_few_exact_products(monkeypatch):
    rng = np.random.default_rng(0)
    exact_counts = []
    original_products = search._products
    centroids = np.repeat(rng.integers(-99, 99, (40, 16)), 4, axis=1)
    vectors = create_vector_block(
        centroids[rng.integers(0, 40, 4000)] + rng.integers(-9, 9, (4000, 64))
    )

    def products_spy(left, right, rows, columns):
        exact_counts.append(len(rows) * (left.dtype == np.int64))
        return original_products(left, right, rows, columns)

    monkeypatch.setattr(search, "_products", products_spy)
    search._search_query_tile(vectors, slice(0, 100), vectors, 5)
    assert sum(exact_counts) < 0.05 * 100 * 4000


@pytest.mark.parametrize("spread, block_rows", [(2, None), (2, 40), (10**8, 90)])
def test_top_k_with_ties_matches_brute_force_across_block_sizes(
    spark, spread, block_rows
):
    vectors = np.random.default_rng(1).integers(-spread, spread, (300, 6)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 150, -20))
    assert run(spark, rows[::7], rows, 5, block_rows=block_rows) == to_multiset(
        brute_force_top_k(rows[::7], rows, 5)
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-4]),
        (3, []),
        (4, [0, 0, 5] + [1] * 70),
        (5, [3 * 10**9]),
    ]
    valid_rows += [(8, [2**62 + 1, -1]), (9, [2**63 - 1])]
    ignored_rows = [(None, [1]), (6, None), (7, [1, None]), valid_rows[0]]
    assert run(
        spark, valid_rows + ignored_rows, valid_rows + ignored_rows, 9
    ) == to_multiset(brute_force_top_k(valid_rows, valid_rows, 9))
    assert not run(spark, [], valid_rows, 3) and not run(spark, valid_rows, [], 3)
    assert not run(spark, valid_rows[:1], valid_rows[:1], 3)


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark,
        "x array<float>",
        [([-0.001, 0.999, None, math.nan, -math.inf],), (None,)],
    )
    actual = [row[0] for row in df.select(quantize_embedding(col("x"), 256)).collect()]
    assert actual == [[-1, 255, None, None, None], None]


def test_query_matches_reference_sql(spark, large_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_data}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(BEST_INNER_PRODUCTS_SQL).fetchall()
    assert expected and to_multiset(
        best_inner_products(spark, large_data)
    ) == to_multiset(expected)
