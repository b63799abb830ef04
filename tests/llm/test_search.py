import math

import numpy as np
import pyarrow as pa
import pytest

from routebasket.llm.search import PivotIndex, PivotTable, choose_pivots, top_k
from tests.llm.support import make_df, sorted_rows


def vectors(spark, rows):
    extra_columns = dict.fromkeys(["score", "rank", "vector", "distances"], pa.string())
    return make_df(
        spark,
        [(*row, *extra_columns) for row in rows],
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        **extra_columns
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(1024 * x) * math.floor(1024 * y)
                    for x, y in zip(query, vector, strict=False)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "options", [{}, {"pivot_sample": 40}, {"pivots": 1, "pivot_sample": 3}]
)
def test_blocked_top_k_matches_brute_force_with_mixed_norms_and_ties(spark, options):
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (900, 4)) * rng.choice([0.001, 1, 30], (900, 1))
    rows = list(enumerate(points.tolist()))
    result_df = top_k(
        vectors(spark, rows[::3]), vectors(spark, rows), 10, block_rows=250, **options
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        brute_force(rows[::3], rows, 10)
    )


def test_pivot_bounds_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-1000, 1000, (40, 32)), 100, axis=0) + rng.integers(
        -20, 20, (4000, 32)
    )
    distances = np.linalg.norm(points[:, None] - choose_pivots(points, 32), axis=2)
    table = PivotTable(np.arange(4000), points, distances)
    for query_idx in range(0, 4000, 200):
        ids, _ = table.search(points[query_idx], distances[query_idx], 10, None)
        assert (
            ids.tolist()
            == np.argsort(-points @ points[query_idx], kind="stable")[:10].tolist()
        )
    assert table.scored < 0.1 * 20 * 4000


def test_search_probes_few_cells_and_is_exact_on_skewed_clusters(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    points = np.repeat(centroids, 50, axis=0) + rng.normal(scale=0.01, size=(1000, 16))
    rows = list(enumerate(points.tolist() + [points[0].tolist()] * 500))
    index = PivotIndex(vectors(spark, rows), sample=700, block_rows=70)
    queries_df = vectors(spark, rows[::25])
    assert index.visits(queries_df, 10).count() < 0.15 * len(rows[::25]) * len(
        index.cells
    )
    assert sorted_rows(index.search(queries_df).collect()) == sorted_rows(
        brute_force(rows[::25], rows, 10)
    )


def test_returns_self_matches_when_skip_own_id_is_false(spark):
    vectors_df = vectors(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    result = top_k(vectors_df, vectors_df, 1, skip_own_id=False).collect()
    assert sorted_rows(result) == [(1, 1, 1, 1024**2), (2, 1, 2, 1024**2)]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.3]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [2e6, 1e6]),
        (5, [0.01] * 5000),
    ]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [1.0, -math.inf]),
        (10, [1e30]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows)
    assert sorted_rows(top_k(vectors_df, vectors_df).collect()) == sorted_rows(
        brute_force(valid_rows, valid_rows, 10)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = vectors(spark, [(1, [1.0]), (2, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )
