"""Tests for NN-Descent graph refinement: recall against brute force and how the comparison count scales."""

import numpy as np
import pyarrow as pa

from shelfmate.kernels.vectors import to_vectors
from shelfmate.similarity import dense
from shelfmate.similarity.descent import descend
from shelfmate.sources.scratch import store
from tests.support import run_in_parallel


def make_unit_vectors(spark, count, dimension):
    """Return uniformly distributed unit vectors (no clusters for a search to exploit) as an array and a DataFrame."""
    points = np.random.default_rng(count).normal(size=(count, dimension))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, spark.createDataFrame(
        pa.table({"id": np.arange(count), "vector": to_vectors(points)})
    )


def compute_recall(neighbours_df, points, k):
    top_k = neighbours_df.where(f"rank <= {k}").toPandas()
    cosines = points @ points.T
    np.testing.assert_allclose(top_k.score, cosines[top_k.id, top_k.match_id])
    assert len(
        top_k.drop_duplicates(["id", "match_id"]).query("id != match_id")
    ) == k * len(points)
    return np.mean(
        top_k.score >= np.partition(cosines, -k - 1)[top_k.id, -k - 1] - 1e-9
    )


def test_refines_random_graph_with_near_linear_comparison_count(spark):
    def count_comparisons(count):
        points, vectors_df = make_unit_vectors(spark, count, 8)
        ids = np.repeat(np.arange(count), 10)
        neighbour_ids = (
            ids + np.random.default_rng(0).integers(1, count, len(ids))
        ) % count
        initial_graph = pa.table(
            {
                "id": ids,
                "match_id": neighbour_ids,
                "score": np.sum(points[ids] * points[neighbour_ids], axis=1),
            }
        )
        iterations = list(
            descend(store(vectors_df), spark.createDataFrame(initial_graph), 10)
        )
        assert compute_recall(iterations[-1].lists, points, 5) >= 0.95
        return sum(iteration.compared for iteration in iterations)

    small_cost, large_cost = run_in_parallel(count_comparisons, [1000, 4000])
    assert large_cost < 4**1.3 * small_cost and large_cost < 4000**2 / 4


def test_search_uses_nn_descent_when_cheaper_than_cell_search(spark, monkeypatch):
    comparison_counts = []

    def descend_spy(*args):
        for iteration in descend(*args):
            comparison_counts.append(iteration.compared)
            yield iteration

    points, vectors_df = make_unit_vectors(spark, 4000, 12)
    monkeypatch.setattr(dense, "descend", descend_spy)
    assert (
        compute_recall(
            dense.approximate_cosine_neighbours(vectors_df, 5, descent_cost=0.1),
            points,
            5,
        )
        >= 0.88
    )
    assert 0 < sum(comparison_counts) < 4000**2 / 8
