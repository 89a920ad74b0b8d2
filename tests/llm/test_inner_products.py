import math

import numpy as np
import pyarrow as pa

from kithmart.llm import inner_products
from kithmart.llm.inner_products import HIGHEST, LOWEST, quantize, top_inner_products
from kithmart.llm.queries import best_inner_products
from kithmart.llm.sql import BEST_INNER_PRODUCTS_SQL
from tests.llm.support import assert_matches_corpus_sql, make_documents_df
from tests.support import collect_sorted

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_top_k(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    result = []
    for query_id in sorted(query_ids & vectors.keys()):
        products = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], other))
            for vec_id, other in vectors.items()
        }
        scores = {
            vec_id: min(max(score, LOWEST), HIGHEST)
            for vec_id, score in products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return result


def search(spark, rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    vectors = quantize(make_documents_df(spark, rows, EMBEDDING_SCHEMA))
    return collect_sorted(
        top_inner_products(vectors.filter(vectors.vec_id.isin(query_ids)), vectors, k)
    )


def test_skewed_norms_and_ties_across_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK_COMPONENTS", 300)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(900, 12)) * 0.7 ** np.arange(12) * rng.lognormal(size=(900, 1))
    )
    vectors[::3], vectors[5::50] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    query_ids = set(range(0, 900, 5))
    assert search(spark, rows, query_ids, 10) == reference_top_k(rows, query_ids, 10)


def test_edge_case_vectors(spark):
    vectors = [
        [1, -0.0001],
        None,
        [],
        [None, 1],
        [math.nan, 1],
        [-math.inf],
        [-3],
        [1, 2, 3],
    ]
    vectors += [[4e6, 0.5], [5e6], [-5e6]]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [9, 9])]
    for k in (2, 10):
        assert search(spark, rows, set(range(11)), k) == reference_top_k(
            rows, set(range(11)), k
        )


def test_high_dimensional_vectors_are_fully_scored_without_enlarging_rotation_matrix(
    spark,
):
    rng = np.random.default_rng(3)
    rows = [
        (vec_id, rng.normal(size=8 if vec_id % 100 else 50_000 + vec_id).tolist())
        for vec_id in range(300)
    ]
    assert search(spark, rows, {0, 1, 200}, 10) == reference_top_k(
        rows, {0, 1, 200}, 10
    )


def test_returns_empty_result_without_candidates(spark):
    assert search(spark, [], {0}, 10) == search(spark, [(0, [1.0])], {0}, 10) == []


def test_bounds_prune_most_candidates(monkeypatch):
    vectors = (
        np.random.default_rng(2).normal(size=(20_000, 16)) * 1000 * 0.7 ** np.arange(16)
    ).astype(np.int64)
    table = pa.table(
        {
            "vec_id": range(20_000),
            "vector": list(vectors),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    pair_counts = []
    original_exact_scores = inner_products._exact_scores

    def spy_exact_scores(queries, query_indices, items, item_indices):
        pair_counts.append(len(query_indices))
        return original_exact_scores(queries, query_indices, items, item_indices)

    monkeypatch.setattr(inner_products, "_exact_scores", spy_exact_scores)
    assert (
        len(
            inner_products._search_slices(
                table.slice(0, 50), [table], np.eye(16)[:, :4], 10
            )
        )
        == 500
    )
    assert sum(pair_counts) < 0.02 * 50 * 20_000


def test_query_matches_reference_sql(spark, large_data):
    result = best_inner_products(spark, large_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_corpus_sql(result, BEST_INNER_PRODUCTS_SQL, large_data)
