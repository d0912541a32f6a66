"""K-means on vectors quantised to integers, so that results do not depend on summation order.

1. The principal axes are computed from the moments of all points, and each point is stored with its sketch: the
   leading rotated coordinates and the norm of the residual.
2. In each iteration the sketches prune most centroids, and distances to the rest are computed exactly in integers.

Points are never shuffled. Each task emits one partial sum per centroid, so skewed cluster sizes add no cost, and only
the moments and the centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.kernels.arrays import to_list_array, to_matrix
from shelfmate.llm.kernels.centroids import Centroids, Rotation, moments
from shelfmate.sources.scratch import store

# Integers up to this value are exactly representable as doubles, which the distance lower bounds rely on.
MAX_COMPONENT_VALUE = 2**53


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters: the number of ``clusters``, the number of iterations (``rounds``) and vector ``dimension``.

    Each component x is quantised to floor(``scale`` * x). The initial centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<id>``, in that order. ``residual_share`` is the fraction of variance that sketches may omit;
    it trades sketch size against the number of exact distance computations and does not affect results.
    """

    clusters: int = 16
    rounds: int = 3
    dimension: int = 64
    scale: int = 64
    seed: int = 1
    residual_share: float = 0.1

    def __post_init__(self) -> None:
        require_positive(
            clusters=self.clusters, dimension=self.dimension, scale=self.scale
        )
        if self.rounds < 0 or not 0 <= self.residual_share <= 1:
            raise ValueError(
                "rounds must be at least 0, and residual_share from 0 to 1"
            )


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_vectors`.

    Attributes:
        assignments: (id, cluster, distance) for every valid vector. The distance is squared, and null if it
            overflows 63 bits. The cluster is exact even then.
        clusters: (cluster, centroid, size, inertia) for every cluster, including empty ones. The inertia is null
            if any of the cluster's distances is null.
        measured: The number of exact distances computed in the final assignment, at most vectors times centroids.
    """

    assignments: DataFrame
    clusters: DataFrame
    measured: int

    def inertia(self) -> Decimal | None:
        """Return the sum of squared distances, or ``None`` if there are no vectors or any distance is null."""
        return self.clusters.agg(_sum_or_null("inertia")).first()[0]


def cluster_vectors(
    df: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Run the k-means iterations, then assign every vector to its nearest final centroid.

    Each iteration moves a centroid to the componentwise floor of its vectors' mean; an empty cluster keeps its
    centroid. Ties go to the centroid with the lowest index.

    A vector is dropped if it is null, has the wrong dimension, or has a null or non-finite component. Scaled
    components are clamped to 2**53 in magnitude. Duplicate rows each count and may seed several centroids; rows with
    a null id are chosen as seeds last. With fewer vectors than clusters there is one centroid per vector, so empty
    input produces none. Other columns are ignored.
    """
    quantized = _quantize_vectors(
        df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")),
        settings,
    )
    width = settings.dimension + 1
    moment_matrix = _sum_partition_matrices(
        quantized.select("point"),
        partial(moments, dimension=settings.dimension),
        (width, width),
        float,
    )
    rotation = Rotation.from_moments(
        moment_matrix.astype(float), settings.residual_share
    )
    sketch_udf = F.arrow_udf(
        lambda batch: to_list_array(
            rotation.sketch(to_matrix(batch)).astype(np.float32)
        ),
        "array<float>",
    )
    points = store(
        quantized.withColumn("sketch", sketch_udf("point")), as_parquet=True
    ).frame

    centroids = Centroids(_init_centroids(points, settings), rotation)
    for _ in range(settings.rounds):
        totals = _sum_partition_matrices(
            points.drop("id"), centroids.totals, (len(centroids.points), width), int
        )
        counts, sums = totals[:, :1], totals[:, 1:]
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), centroids.points
        ).astype(np.int64)
        if np.array_equal(new_centroids, centroids.points):
            break
        centroids = Centroids(new_centroids, rotation)

    schema = f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance bigint, measured bigint"
    assigned = store(
        points.mapInArrow(centroids.assign, schema),
        total_measured="coalesce(sum(measured), 0)",
    )
    return ClusteringResult(
        assigned.frame.select(F.col("id").alias(id_column), "cluster", "distance"),
        _describe_clusters(assigned.frame, centroids),
        assigned.facts["total_measured"],
    )


def _quantize_vectors(vectors: DataFrame, settings: KMeansSettings) -> DataFrame:
    limit = MAX_COMPONENT_VALUE
    component = (
        f"floor(greatest(least({settings.scale} * double(x), {limit}D), -{limit}D))"
    )
    valid_df = vectors.where(
        f"size(vector) = {settings.dimension} AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_df.selectExpr("id", f"transform(vector, x -> {component}) AS point")


def _init_centroids(points: DataFrame, settings: KMeansSettings) -> np.ndarray:
    hashed = points.selectExpr(
        f"sha2(concat('{settings.seed}:', string(id)), 256) AS draw", "point"
    )
    seed_rows = hashed.orderBy(F.asc_nulls_last("draw"), "point").take(
        settings.clusters
    )
    return np.array([row.point for row in seed_rows], np.int64).reshape(
        len(seed_rows), settings.dimension
    )


def _sum_partition_matrices(
    points: DataFrame, partition_func: Callable, shape: tuple[int, int], dtype: type
) -> np.ndarray:
    """Sum the matrices that ``partition_func`` emits per partition. Integers are added as decimals to avoid overflow."""
    sql_type = "decimal(38)" if dtype is int else "double"
    cells = points.mapInArrow(
        partition_func, f"line bigint, values array<{sql_type}>"
    ).select("line", F.posexplode("values"))
    total = np.zeros(shape, object)
    for row_index, column_index, value in (
        cells.groupBy("line", "pos").agg(F.sum("col")).collect()
    ):
        total[row_index, column_index] = dtype(value)
    return total


def _sum_or_null(column: str) -> Column:
    """Return the sum of a column, or null if any value is null."""
    return F.expr(
        f"if(count({column}) = count(*), sum(CAST({column} AS decimal(38))), NULL)"
    )


def _describe_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*"), _sum_or_null("distance")
    )
    sizes, inertias = ([0] * len(centroids.points) for _ in range(2))
    for cluster, size, inertia in cluster_stats.collect():
        sizes[cluster], inertias[cluster] = size, inertia
    columns = {
        "cluster": pa.array(range(len(sizes)), pa.int32()),
        "centroid": to_list_array(centroids.points),
        "size": pa.array(sizes, pa.int64()),
        "inertia": pa.array(inertias, pa.decimal128(38)),
    }
    return assignments.sparkSession.createDataFrame(pa.table(columns))
