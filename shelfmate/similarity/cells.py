"""Partition dense vectors (id, vector) into Voronoi cells around centroids, and plan which cells a search probes.

Two vectors are compared when one probes a cell that the other is assigned to (one of its ``homes``). Doubling the
assignments roughly halves the probes needed for a given recall, with about the same number of pairs. On unclustered data,
a vector is therefore shuffled about 2 sqrt(p) times instead of the p times needed with a single assignment.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.kernels.vectors import (
    to_matrix,
    cells_within,
    apply_in_chunks,
    nearest_centres,
)
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store

# Centroids are sent to every task, so their total size is capped. Cells can be any size because they are split into tiles.
MAX_CENTRE_BYTES = 128 << 20

_ASSIGNMENT_COUNTS = (1, 2, 4, 8, 16, 32)

# Replicating a vector to one more cell and ranking the results is assumed to cost as much as scoring this many pairs.
_PAIRS_PER_COPY = 300

# Fixed-point scale for summing vector components, so that centroids do not depend on summation order.
_STEPS = 1 << 30


class ProbePlan(NamedTuple):
    """Each vector is assigned to ``homes`` cells, probes ``probes`` cells and is compared with about ``pairs`` vectors."""

    homes: int
    probes: int
    pairs: float

    @property
    def cost(self) -> float:
        return self.pairs + _PAIRS_PER_COPY * (self.homes + self.probes)


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition with one cell per centroid (row of ``centres``)."""

    centres: np.ndarray

    @classmethod
    def drawn_from(
        cls, vectors: MaterializedFrame, count: int, width: int, seed: int
    ) -> VoronoiCells:
        sampled = (
            sample(vectors, min(count, MAX_CENTRE_BYTES // (8 * width)), seed)
            .select("vector")
            .toArrow()
        )
        return cls(to_matrix(sampled["vector"].combine_chunks(), width))

    def trained(
        self,
        unit_vectors: MaterializedFrame,
        seed: int,
        rounds: int = 3,
        samples_per_centroid: int = 64,
    ) -> VoronoiCells:
        """Refine the centroids with spherical k-means, on a sample of about ``samples_per_centroid`` unit vectors each.

        A centroid is unchanged if its cell is empty or its vectors sum to zero.
        """
        sample_modulus = max(
            unit_vectors.rows // (samples_per_centroid * len(self.centres)), 1
        )
        sampled = (
            store(
                unit_vectors.frame.where(
                    f"pmod(xxhash64({seed}, id), {sample_modulus}) = 0"
                )
            )
            if sample_modulus > 1
            else unit_vectors
        )
        cells = self
        for _ in range(rounds):
            totals = (
                sampled.frame.select(cells.nearest(1)[0].alias("cell"), "vector")
                .select("cell", F.posexplode("vector"))
                .groupBy("cell", "pos")
                .agg(F.expr(f"double(sum(bigint(col * {_STEPS}))) AS total"))
                .groupBy("cell")
                .agg(
                    F.expr(
                        "sort_array(collect_list(struct(pos, total))).total AS vector"
                    )
                )
                .where("exists(vector, x -> x != 0)")
                .toArrow()
            )
            centroids = cells.centres.copy()
            sums = to_matrix(totals["vector"].combine_chunks(), self.centres.shape[1])
            centroids[totals["cell"].to_numpy()] = sums / np.linalg.norm(
                sums, axis=1, keepdims=True
            )
            cells = VoronoiCells(centroids)
        return cells

    def nearest(self, count: int) -> Column:
        """Return the ``count`` cells nearest to ``vector``, nearest first."""
        centroids = self.centres
        find_nearest = partial(nearest_centres, count=count)
        return F.arrow_udf(
            lambda vectors: apply_in_chunks(find_nearest, centroids, vectors),
            "array<bigint>",
        )("vector")

    def within(self, radius: Column) -> Column:
        """Return the cells that may contain a point within ``radius`` of ``vector``."""
        centroids = self.centres
        find_cells = F.arrow_udf(
            lambda vectors, radii: apply_in_chunks(
                cells_within, centroids, vectors, radii
            ),
            "array<bigint>",
        )
        return find_cells("vector", radius)

    def place(self, vectors: MaterializedFrame, count: int = 1) -> DataFrame:
        """Assign each vector to its ``count`` nearest cells, returning one row per vector and ``cell``."""
        return vectors.frame.withColumn("cell", F.explode(self.nearest(count)))

    def plans(
        self,
        queries: MaterializedFrame,
        targets: MaterializedFrame,
        ground_truth: MaterializedFrame,
        recall: float,
    ) -> list[ProbePlan]:
        """Return one plan per assignment count, with the probes needed to reach ``recall`` on the ground truth (id, match_id).

        The queries are a sample of all vectors, so the target recall is raised by three standard errors.
        """
        num_cells = len(self.centres)
        assignment_counts = [
            assignments
            for assignments in _ASSIGNMENT_COUNTS
            if assignments <= num_cells
        ]
        target_recall = min(
            recall + 3 * math.sqrt(recall * (1 - recall) / max(ground_truth.rows, 1)), 1
        )
        probe_orders = ground_truth.frame.join(
            queries.frame.select("id", self.nearest(num_cells).alias("route")), "id"
        )
        matches = lookup(
            targets.project("id AS match_id", "vector"),
            probe_orders,
            "match_id",
            even_keys=True,
        )
        hit_positions = matches.withColumn(
            "homes", self.nearest(assignment_counts[-1])
        ).selectExpr("transform(homes, home -> array_position(route, home)) AS stops")
        first_hit_exprs = (
            f"array_min(slice(stops, 1, {assignments}))"
            for assignments in assignment_counts
        )
        quantiles = hit_positions.selectExpr(
            *(
                f"percentile_disc({target_recall}D) WITHIN GROUP (ORDER BY {expr})"
                for expr in first_hit_exprs
            )
        )
        probe_counts = (int(position or 1) for position in quantiles.first())
        return [
            ProbePlan(
                assignments, probes, assignments * probes * targets.rows / num_cells
            )
            for assignments, probes in zip(assignment_counts, probe_counts)
        ]


def sample(vectors: MaterializedFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` vectors deterministically, using a seeded hash of their ids."""
    return vectors.frame.orderBy(F.expr(f"xxhash64({seed}, id)"), "id").limit(size)
