"""Tests for dense vector search over Voronoi cells: recall against brute force, pairs scored and vector replication."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmate.kernels.vectors import to_vectors
from shelfmate.operators.joins import JoinCost
from shelfmate.similarity import dense
from shelfmate.similarity.cells import VoronoiCells
from shelfmate.similarity.tiles import best_matches
from shelfmate.sources.scratch import store
from tests.support import run_in_parallel
from tests.test_descent import make_unit_vectors, compute_recall


@pytest.fixture
def work(monkeypatch):
    """Count the pairs scored and the vector copies shuffled by cell searches."""

    def best_matches_spy(queries, targets, *args, **kwargs):
        queries, targets = store(queries), store(targets)
        if "cell" in targets.frame.columns:
            metrics["pairs"] += JoinCost.between(queries, targets, "cell").matches
            metrics["copies"] += queries.rows + targets.rows
        return best_matches(queries, targets, *args, **kwargs)

    metrics = {"pairs": 0, "copies": 0}
    monkeypatch.setattr(dense, "best_matches", best_matches_spy)
    return metrics


def test_trained_centroids_find_clusters(spark, work):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3000, 64))
        + 0.8 * rng.normal(size=(50, 64))[rng.integers(50, size=3000)]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"id": np.arange(3000), "vector": to_vectors(points)})
    )
    assert (
        compute_recall(dense.approximate_cosine_neighbours(vectors_df), points, 10)
        >= 0.9
    )
    assert work["pairs"] < 3000**2 / 10


def test_unclustered_vectors_use_multiple_cells_without_duplicate_neighbours(
    spark, work
):
    # If each vector were indexed in only one cell, each query would probe about 50 of the 89 cells.
    points, vectors_df = make_unit_vectors(spark, 8000, 64)
    assert (
        compute_recall(dense.approximate_cosine_neighbours(vectors_df), points, 10)
        >= 0.9
    )
    assert work["copies"] < 25 * 8000


def test_training_matches_reference_kmeans_regardless_of_partitioning(spark):
    points, vectors_df = make_unit_vectors(spark, 300, 6)
    centroids = points[:5]
    for _ in range(3):
        assignments = (points @ centroids.T).argmax(axis=1)
        sums = np.array([points[assignments == cell].sum(axis=0) for cell in range(5)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    single_partition, multi_partition = run_in_parallel(
        lambda num_partitions: VoronoiCells(points[:5]).trained(
            store(vectors_df.repartition(num_partitions)), 0
        ),
        [1, 4],
    )
    np.testing.assert_allclose(single_partition.centres, centroids, atol=1e-7)
    assert np.array_equal(single_partition.centres, multi_partition.centres)


def test_centroid_is_unchanged_when_cell_is_empty_or_sums_to_zero(spark):
    unit_vectors = store(
        spark.createDataFrame(
            [(1, [1.0]), (2, [-1.0, 0.0])], "id bigint, vector array<double>"
        )
    )
    centroids = np.array([[0.0, 1.0], [0.0, 1.0]])
    assert np.array_equal(
        VoronoiCells(centroids).trained(unit_vectors, 0, rounds=1).centres, centroids
    )
