import math

import numpy as np
import pytest

from shiftlake.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree
from shiftlake.llm.queries import nearest_embeddings
from shiftlake.llm.search import top_k
from shiftlake.plain_sql import plain_sql
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(points: np.ndarray, query_ids, k: int, metric: str) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        point = points[query_id]
        scores = (
            points @ point
            if metric == INNER_PRODUCT
            else -np.square(points - point).sum(axis=1)
        )
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_top_k_with_ties_matches_brute_force_across_shards_and_blocks(spark, metric):
    points = np.random.default_rng(9).integers(-4, 5, (2400, 4))
    points[::3] = points[0]
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    nearest_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        metric,
        rows_per_shard=700,
        queries_per_block=25,
    )
    assert_same_rows(nearest_df, brute_force_knn(points, range(0, 2400, 20), 5, metric))


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_kd_tree_prunes_leaves_and_score_bound_improves_pruning(metric):
    points = np.random.default_rng(10).normal(size=(16_384, 3))
    ids = np.arange(16_384)
    tree = KdTree(ids, points, metric, leaf_size=32)
    nearest_ids, scores = tree.search(ids[:50], points[:50], 5, np.full(50, -np.inf))
    assert nearest_ids.ravel().tolist() == [
        row[2] for row in brute_force_knn(points, range(50), 5, metric)
    ]
    baseline_visits = tree.leaf_visits
    assert baseline_visits < 0.05 * 50 * 512
    tree.search(ids[:50], points[:50], 5, scores[:, 0])
    assert tree.leaf_visits - baseline_visits < baseline_visits


def test_top_k_ignores_duplicate_and_invalid_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, 4]),
        (3, [1]),
        (None, [9, 9]),
        (4, None),
        (5, []),
    ]
    rows += [(6, [1, None]), (7, [math.nan, 1]), (8, [-math.inf, 1])]
    vectors_df = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, rows), "shard", "score"
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5), [(1, 1, 2, 11.0), (2, 1, 1, 11.0)]
    )
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_nearest_embeddings_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir),
        plain_sql("nearest_embeddings"),
        medium_dir,
    )
