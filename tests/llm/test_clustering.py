import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from shelfmate.llm import queries
from shelfmate.llm.clustering import (
    MAX_COMPONENT_VALUE,
    KMeansSettings,
    cluster_vectors,
)
from shelfmate.llm.kernels.arrays import to_list_array, to_matrix
from shelfmate.llm.kernels.centroids import Centroids, Rotation, moments
from tests.comparing import connect_duckdb
from tests.llm.corpus import collect_sorted, sort_rows
from tests.support import run_in_parallel

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(rows, settings):
    """Run brute-force k-means with Python integers and return (id, cluster, distance) rows and the centroids."""

    def seeded_hash(vec_id):
        return (
            "null"
            if vec_id is None
            else hashlib.sha256(f"{settings.seed}:{vec_id}".encode()).hexdigest()
        )

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    limit = MAX_COMPONENT_VALUE
    points = [
        (
            vec_id,
            [math.floor(max(-limit, min(limit, settings.scale * x))) for x in vector],
        )
        for vec_id, vector in rows
        if len(vector or []) == settings.dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        point
        for _, point in sorted(
            (seeded_hash(vec_id), point) for vec_id, point in points
        )[: settings.clusters]
    ]
    for _ in range(settings.rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def assert_matches_reference(spark, rows, settings):
    result = cluster_vectors(spark.createDataFrame(rows, VECTORS_SCHEMA), settings)
    expected, centroids = reference_kmeans(rows, settings)
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in expected
    ]
    assert collect_sorted(result.assignments) == sort_rows(expected)
    distances = [
        [distance for _, label, distance in expected if label == cluster]
        for cluster in range(len(centroids))
    ]
    assert sorted(map(tuple, result.clusters.collect())) == [
        (
            cluster,
            centroids[cluster],
            len(member_distances),
            None if None in member_distances else sum(member_distances),
        )
        for cluster, member_distances in enumerate(distances)
    ]
    return result


def make_blobs(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 5)) @ rng.normal(size=(5, dimension))
    return centres[rng.integers(12, size=count)] + rng.normal(
        0, 0.2, (count, dimension)
    )


def test_clusters_match_reference_for_any_residual_share(spark):
    rows = list(enumerate(make_blobs(400, 32).tolist()))
    cases = [
        KMeansSettings(dimension=32, residual_share=share) for share in (0, 0.1, 0.9, 1)
    ]
    all_axes, typical, one_axis, no_axes = run_in_parallel(
        lambda settings: assert_matches_reference(spark, rows, settings).measured, cases
    )
    assert (
        all_axes < 410
        and all_axes < typical < one_axis < 400 * 16 / 4
        and one_axis < no_axes < 400 * 16 / 2
    )


def test_lower_bounds_never_exceed_distances_and_ties_go_to_first_centroid():
    rng = np.random.default_rng(1)
    for spread, offset, residual_share in [
        (2, 0, 0),
        (2, 10**8, 0),
        (3, 0, 0.4),
        (10**8, 0, 0),
        (10**8, 0, 0.5),
    ]:
        points = rng.integers(-spread, spread, (2000, 4)) + offset
        (moments_batch,) = moments(
            iter([pa.record_batch({"point": to_list_array(points)})]), 4
        )
        rotation = Rotation.from_moments(
            to_matrix(moments_batch["values"]), residual_share
        )
        centroids = Centroids(points[:40], rotation)
        sketches = rotation.sketch(points).astype(np.float32)
        distances = ((points[:, None] - centroids.points) ** 2).sum(axis=2)
        assert (centroids.lower_bounds(sketches) <= distances).all()
        cluster, distance, _ = centroids.nearest(points, sketches)
        assert (cluster == distances.argmin(axis=1)).all() and (
            distance == distances.min(axis=1)
        ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [0.5, -0.01]),
        (9, [0.0, -0.0]),
        (9, [0.0, 0.0]),
        (10, [1e308, -1e30]),
    ]
    cases = [
        (rows, KMeansSettings(2, dimension=2)),
        (rows, KMeansSettings(16, dimension=2)),
        (rows, KMeansSettings(1, rounds=0, dimension=2)),
        (
            [(vec_id, [-0.3, 0.7]) for vec_id in range(50)],
            KMeansSettings(3, dimension=2),
        ),
        (
            [(vec_id, [(-1) ** vec_id * 1e30]) for vec_id in range(20)],
            KMeansSettings(1, dimension=1),
        ),
        ([], KMeansSettings()),
    ]
    run_in_parallel(lambda case: assert_matches_reference(spark, *case), cases)


def test_large_components_are_not_truncated(spark):
    inliers = make_blobs(60, 64)
    outlier = np.eye(64)[:1] * 4e7
    datasets = [
        np.vstack([inliers, outlier]),
        inliers + 1e12,
        np.vstack([inliers, outlier * 1e6, outlier * -3e6]),
    ]
    cases = [
        (list(enumerate(dataset.tolist())), KMeansSettings(2, rounds=1))
        for dataset in datasets
    ]
    # The sum of these values overflows a signed 64-bit integer within a single task.
    cases.append(
        (
            [(vec_id, [2.0**47 - vec_id % 7]) for vec_id in range(6000)],
            KMeansSettings(1, dimension=1),
        )
    )
    inertias = run_in_parallel(
        lambda case: assert_matches_reference(spark, *case).inertia(), cases
    )
    assert [inertia is None for inertia in inertias] == [False, False, True, False]
    assert inertias[0] > 2**61 and inertias[1] > 0


def test_ignores_extra_columns_and_preserves_id_type(spark):
    rows = [("a", [0.0], 7, "x", 1), ("b", [1.0], 7, "x", 1)]
    df = spark.createDataFrame(
        rows, "point string, sketch array<float>, cluster int, id string, vector int"
    )
    result = cluster_vectors(
        df, KMeansSettings(1, dimension=1), "point", "sketch"
    ).assignments
    assert result.columns == ["point", "cluster", "distance"] and collect_sorted(
        result
    ) == [("a", 0, 1024), ("b", 0, 1024)]


def test_rejects_invalid_settings():
    for invalid_kwargs in ({"clusters": 0}, {"rounds": -1}, {"residual_share": 2}):
        with pytest.raises(ValueError):
            KMeansSettings(**invalid_kwargs)


def test_embedding_clusters_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    vectors = (
        connect_duckdb(data_dir)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    expected, centroids = reference_kmeans(vectors, KMeansSettings())
    inertias = [
        sum(distance for _, label, distance in expected if label == cluster)
        for cluster in range(16)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert collect_sorted(queries.embedding_clusters(spark, data_dir)) == sort_rows(
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for vec_id, label, distance in expected
    )
