"""Exact nearest-centroid search for integer points, using lower bounds to skip most distance computations.

A point's *sketch* consists of its leading principal components followed by the norm of the residual. The distance
between two sketches is a lower bound on the distance between their points, so a centroid can be pruned when its sketch
is further away than a centroid whose distance is already known.

Distances and sums use 64-bit integers, falling back to arbitrary precision only where they could overflow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfmate.llm.kernels.arrays import to_matrix

# Sketches are stored as float32. This tolerance, relative to their squared norms, is four times the rounding error.
_TOLERANCE = 1e-6

# Vector components compared per slice in the worst case, when no centroid can be pruned.
_SLICE_COMPONENTS = 1 << 22

_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class Rotation:
    """PCA rotation around ``mean``, with ``axes`` in descending order of variance. Sketches keep the ``leading`` axes."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def from_moments(cls, moments: np.ndarray, residual_share: float) -> Rotation:
        """Fit the rotation, keeping the fewest axes that leave at most ``residual_share`` of the variance unexplained."""
        mean = moments[0, 1:] / max(moments[0, 0], 1)
        variances, axes = np.linalg.eigh(
            moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)
        )
        residual_variance = np.cumsum(np.maximum(variances, 0))
        num_components = np.count_nonzero(
            residual_variance > residual_share * residual_variance[-1]
        )
        return cls(mean, axes[:, ::-1].copy(), num_components)

    def sketch(self, points: np.ndarray) -> np.ndarray:
        rotated = (points - self.mean) @ self.axes
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, one per row of ``points``, and the rotation used to sketch them."""

    points: np.ndarray
    rotation: Rotation

    def lower_bounds(self, sketches: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance for each (sketch, centroid) pair.

        The bound is the squared projected distance plus the squared difference of the residual norms.
        """
        point_sketches = sketches.astype(float)
        centroid_sketches = self.rotation.sketch(self.points)
        squared_norms = np.sum(point_sketches**2, axis=1, keepdims=True) + np.sum(
            centroid_sketches**2, axis=1
        )
        return (
            squared_norms * (1 - _TOLERANCE) - 2 * point_sketches @ centroid_sketches.T
        )

    def nearest(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, the exact squared distance and the number of distances computed.

        Ties go to the lowest centroid index.
        """
        bounds = self.lower_bounds(sketches)
        point_indices = np.arange(len(points))
        initial_clusters = bounds.argmin(axis=1)
        upper_bounds = self._distances(points, initial_clusters)
        is_candidate = bounds <= upper_bounds.astype(float)[:, None]
        is_candidate[point_indices, initial_clusters] = False
        rows, candidates = np.nonzero(is_candidate)
        candidate_distances = self._distances(points[rows], candidates)
        distances = np.full(
            bounds.shape,
            upper_bounds[:, None] + 1,
            np.result_type(upper_bounds, candidate_distances),
        )
        distances[point_indices, initial_clusters], distances[rows, candidates] = (
            upper_bounds,
            candidate_distances,
        )
        return (
            distances.argmin(axis=1),
            distances.min(axis=1),
            is_candidate.sum(axis=1) + 1,
        )

    def _distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        differences = points - self.points[clusters]
        distances = np.einsum("ij,ij->i", differences, differences)
        may_overflow = np.abs(differences).max(axis=1) > math.isqrt(
            (_INT64_MAX - 1) // points.shape[1]
        )
        if may_overflow.any():
            distances = distances.astype(object)
            distances[may_overflow] = np.sum(
                differences[may_overflow].astype(object) ** 2, axis=1
            )
        return distances

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (id, point, sketch) rows to (id, cluster, distance, measured). Distances that overflow int64 are null."""
        for batch in self._slices(batches):
            cluster, distance, num_computed = self.nearest(
                to_matrix(batch["point"]), to_matrix(batch["sketch"])
            )
            distance = pa.array(
                np.minimum(distance, _INT64_MAX).astype(np.int64),
                mask=distance > _INT64_MAX,
            )
            columns = {
                "cluster": cluster.astype(np.int32),
                "distance": distance,
                "measured": num_computed,
            }
            yield pa.record_batch({"id": batch["id"], **columns})

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a task's points into one row per centroid: the count followed by the coordinate sums, as decimals."""
        totals = np.zeros((len(self.points), 1 + self.points.shape[1]), object)
        for batch in self._slices(batches):
            points = to_matrix(batch["point"])
            dtype = (
                np.int64
                if int(np.abs(points).max()) * len(points) <= _INT64_MAX
                else object
            )
            sums = np.zeros(totals.shape, dtype)
            np.add.at(
                sums,
                self.nearest(points, to_matrix(batch["sketch"]))[0],
                _prepend_ones_column(points).astype(dtype),
            )
            totals += sums.astype(object)
        yield _to_indexed_batch(totals, pa.decimal128(38))

    def _slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_rows = max(1, _SLICE_COMPONENTS // max(self.points.size, 1))
        return (
            batch.slice(start, slice_rows)
            for batch in batches
            for start in range(0, len(batch), slice_rows)
        )


def moments(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    """Compute a task's count, sums and cross products as the Gram matrix of its points with a leading column of ones."""
    gram_matrix = np.zeros((dimension + 1, dimension + 1))
    for batch in filter(len, batches):
        points = _prepend_ones_column(to_matrix(batch["point"])).astype(float)
        gram_matrix += points.T @ points
    yield _to_indexed_batch(gram_matrix, pa.float64())


def _prepend_ones_column(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points), np.int64), points])


def _to_indexed_batch(matrix: np.ndarray, value_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "line": np.arange(len(matrix)),
            "values": pa.array(matrix.tolist(), pa.list_(value_type)),
        }
    )
