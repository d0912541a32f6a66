"""Spherical k-means on a sparse matrix (Dhillon and Modha, 2001).

Centroids are stored in a table with one row per matrix column, so neither dimension has to fit in one process.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.operators.joins import lookup
from shelfmate.operators.matrices import UNIT_LENGTH, rescale_rows
from shelfmate.sources.scratch import MaterializedFrame, Table, store

# The first passes exclude each row from its own centroid when scoring it. Otherwise a very sparse row's
# contribution to that centroid would keep it in its initial, randomly assigned cluster.
_LEAVE_ONE_OUT_PASSES = 2
_LEAVE_ONE_OUT_COSINE = "(dots[cluster] - 1) / sqrt(greatest(pow(lengths[cluster], 2) - 2 * dots[cluster] + 1, 1e-12))"

_BEST_CLUSTER = """
    if(array_max(appeal) > appeal[cluster] + 1e-9, int(array_position(appeal, array_max(appeal))) - 1, cluster)"""


class Clustering(NamedTuple):
    """Assignments (row_id, cluster, similarity) and centroids (cluster, col_id, weight), each cluster's mean row."""

    assignments: DataFrame
    centres: DataFrame


def cluster_rows(
    cells: Table,
    k: int = 20,
    tolerance: float = 0.03,
    max_passes: int = 100,
    seed: int = 0,
) -> Clustering:
    """Cluster rows by cosine similarity until at most a ``tolerance`` fraction are closer to another centroid."""
    require_positive(k=k, max_passes=max_passes)
    normalized_cells = store(rescale_rows(cells, [UNIT_LENGTH]).frame)
    assigned_cells = normalized_cells.frame.withColumn(
        "cluster", F.expr(f"int(pmod(xxhash64({seed}, row_id), {k}))")
    )
    for iteration in range(max_passes):
        leave_one_out = iteration < _LEAVE_ONE_OUT_PASSES
        cluster_sums = _sum_clusters(assigned_cells, k)
        assignments = store(
            _score_against_centroids(assigned_cells, cluster_sums, leave_one_out),
            as_parquet=True,
            unsettled="count_if(best != cluster)",
        )
        if (
            not leave_one_out
            and assignments.facts["unsettled"] <= tolerance * assignments.rows
        ):
            break
        assigned_cells = lookup(
            normalized_cells, assignments.project("row_id", "best AS cluster"), "row_id"
        )
    else:
        raise RuntimeError(
            f"{assignments.facts['unsettled']} rows were still unsettled after {max_passes} passes"
        )

    totals = cluster_sums.frame.selectExpr(
        "col_id", "posexplode(totals) AS (cluster, total)"
    ).where("total != 0")
    centroids = lookup(totals, assignments.frame.groupBy("cluster").count(), "cluster")
    return Clustering(
        assignments.frame.drop("best"),
        centroids.selectExpr("cluster", "col_id", "total / count AS weight"),
    )


def _per_cluster_array_sql(template: str, k: int) -> str:
    """Build a SQL array with one entry per cluster, replacing ``{c}`` in the template with the cluster index."""
    return f"array({', '.join(template.format(c=cluster) for cluster in range(k))})"


def _sum_clusters(assigned_cells: DataFrame, k: int) -> MaterializedFrame:
    """Sum each cluster's rows into (col_id, totals) and record each sum's L2 norm in ``facts`` as ``length_<c>``."""
    totals = F.expr(
        _per_cluster_array_sql("sum(if(cluster = {c}, weight, 0D))", k)
    ).alias("totals")
    norm_exprs = {
        f"length_{c}": f"coalesce(sqrt(sum(pow(totals[{c}], 2))), 0D)" for c in range(k)
    }
    return store(assigned_cells.groupBy("col_id").agg(totals), **norm_exprs)


def _score_against_centroids(
    assigned_cells: DataFrame, cluster_sums: MaterializedFrame, leave_one_out: bool
) -> DataFrame:
    """Return (row_id, cluster, similarity, best): each row's cosine with its own centroid, and its best cluster."""
    norms = [
        cluster_sums.facts[f"length_{cluster}"]
        for cluster in range(len(cluster_sums.facts))
    ]
    scores_sql = (
        f"transform(cosines, (x, c) -> if(c = cluster, {_LEAVE_ONE_OUT_COSINE}, x))"
        if leave_one_out
        else "cosines"
    )
    return (
        lookup(assigned_cells, cluster_sums, "col_id")
        .groupBy("row_id", "cluster")
        .agg(
            F.expr(
                _per_cluster_array_sql("sum(weight * totals[{c}])", len(norms))
            ).alias("dots")
        )
        .selectExpr(
            "*", f"array({', '.join(f'{norm!r}D' for norm in norms)}) AS lengths"
        )
        .selectExpr(
            "*",
            "zip_with(dots, lengths, (dot, length) -> if(length > 1e-12, dot / length, 0D)) AS cosines",
        )
        .selectExpr("*", f"{scores_sql} AS appeal")
        .selectExpr(
            "row_id",
            "cluster",
            "least(cosines[cluster], 1D) AS similarity",
            f"{_BEST_CLUSTER} AS best",
        )
    )
