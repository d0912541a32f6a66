"""Nearest-neighbour search over dense vectors (id, vector). Every search returns rows (id, match_id, score, rank)."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import DECIMALS, quantize_score
from shelfmate.kernels.vectors import dot_product, euclidean_similarity
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.similarity.cells import VoronoiCells, sample
from shelfmate.similarity.descent import descend, estimate_comparisons
from shelfmate.similarity.tiles import best_matches, get_block_size
from shelfmate.sources.scratch import MaterializedFrame, Table, as_dataframe, store

logger = logging.getLogger(__name__)

_LENGTH = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
# The lowest score that could still tie with ``score`` once both are rounded.
_TYING_SCORE = "(score - 2e-9)"

# Number of cells each vector probes to build the initial graph for NN-Descent.
_FIRST_CELLS = 2

# Targets are bucketed into bands whose norms decrease by this factor; the last band holds the remainder.
_BAND_RATIO = 1.25
_LAST_BAND = 15


def clean_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Return (id, vector) in double precision, replacing null and non-finite elements with 0 and dropping zero vectors."""
    finite_expr = f"transform({vector}, x -> if(abs(x) < double('inf'), double(x), 0D))"
    return table.selectExpr(f"{key} AS id", f"{finite_expr} AS vector").where(
        "exists(vector, x -> x != 0)"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalise the ``vector`` column, leaving zero vectors unchanged."""
    scale_expr = "total -> transform(vector, x -> if(total > 0, x / sqrt(total), x))"
    return vectors.withColumn(
        "vector",
        F.expr(f"aggregate(vector, 0D, (total, x) -> total + x * x, {scale_expr})"),
    )


def euclidean_neighbours(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each vector, scored as 1 / (1 + distance).

    Vectors are assigned to Voronoi cells around sampled centroids. Each query searches its own cell first, then
    only the cells that could, by the triangle inequality, contain a vector closer than its current k-th neighbour.
    """
    queries = store(vectors, width="max(size(vector))")
    targets = store(_limit_duplicate_vectors(queries.frame, k))
    cell_count = math.ceil(targets.rows / get_block_size(targets.spark))

    def search(query_vectors: Table, target_vectors: MaterializedFrame) -> DataFrame:
        return best_matches(
            query_vectors, target_vectors, euclidean_similarity, k, skip_self=True
        ).where(quantize_score("score") > 0)

    if cell_count <= 1:
        return search(queries, targets)
    cells = VoronoiCells.drawn_from(targets, cell_count, queries.facts["width"], seed=0)
    assigned_queries = store(cells.place(queries))
    assigned_targets = store(cells.place(targets))
    own_cell_matches = store(search(assigned_queries, assigned_targets)).frame
    search_radius = F.expr(
        f"if({_TYING_SCORE} > 0, 1 / {_TYING_SCORE} - 1, double('inf'))"
    )
    other_cell_queries = _with_kth_score(
        assigned_queries.frame, own_cell_matches, k
    ).select(
        "id",
        "vector",
        F.explode(F.array_remove(cells.within(search_radius), F.col("cell"))).alias(
            "cell"
        ),
    )
    return _rank_matches(
        own_cell_matches.unionByName(search(other_cell_queries, assigned_targets)),
        k,
        DECIMALS,
    )


def approximate_cosine_neighbours(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.9,
    seed: int = 0,
    descent_cost: float = 32,
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours at roughly the target ``recall``, with exact cosine scores.

    Vectors are assigned to the nearest of about sqrt(n) trained centroids, and each query probes its nearest
    cells. An exact search for a sample of 5 sqrt(n) queries calibrates the probe count, which is low for clustered
    data. If it is high, vectors are either replicated to several cells, or the results from the two nearest cells
    are refined by :func:`descend` until the sample reaches the target recall. When choosing between the two, one
    NN-Descent comparison counts as ``descent_cost`` in-cell comparisons because it moves more data. Queries with
    fewer than ``k`` matches fall back to a brute-force search.
    """
    unit_vectors = store(normalize_vectors(vectors), width="max(size(vector))")
    targets = store(_limit_duplicate_vectors(unit_vectors.frame, k))

    def search(
        query_vectors: Table, target_vectors: Table, num_replicas: int = 1
    ) -> DataFrame:
        return best_matches(
            query_vectors,
            target_vectors,
            dot_product,
            k,
            skip_self=True,
            homes=num_replicas,
        )

    if not targets.rows:
        return _rank_matches(search(unit_vectors, targets), k)
    cells = VoronoiCells.drawn_from(
        targets, math.isqrt(targets.rows), unit_vectors.facts["width"], seed
    ).trained(targets, seed + 2)
    sample_queries = store(
        sample(unit_vectors, 5 * math.isqrt(unit_vectors.rows), seed + 1)
    )
    ground_truth = store(search(sample_queries, targets))
    plans = cells.plans(sample_queries, targets, ground_truth, recall)
    cheapest_plan = min(plans, key=lambda plan: plan.cost)
    logger.info(
        "the cheapest search of %d cells is %s", len(cells.centres), cheapest_plan
    )

    def search_cells(num_probes: int, num_replicas: int = 1) -> DataFrame:
        return store(
            search(
                cells.place(unit_vectors, num_probes),
                cells.place(targets, num_replicas),
                num_replicas,
            )
        ).frame

    matches = None
    budget = cheapest_plan.cost / descent_cost
    if plans[0].probes > _FIRST_CELLS and estimate_comparisons(2 * k) < budget:
        refinements = _refine_neighbour_lists(
            unit_vectors, search_cells(_FIRST_CELLS), k, budget
        )
        matches = next(
            (
                neighbours
                for neighbours in refinements
                if _compute_recall(neighbours, ground_truth.frame) >= recall
            ),
            None,
        )
    if matches is None:
        matches = search_cells(cheapest_plan.probes, cheapest_plan.homes)
    incomplete_queries = store(
        unit_vectors.frame.join(matches.where(f"rank = {k}"), "id", "anti")
    )
    if incomplete_queries.rows:
        matches = matches.join(
            incomplete_queries.frame.select("id"), "id", "anti"
        ).unionByName(search(incomplete_queries, targets))
    return _rank_matches(matches, k)


def _refine_neighbour_lists(
    unit_vectors: MaterializedFrame, neighbours: DataFrame, k: int, budget: float
) -> Iterator[DataFrame]:
    """Yield the top ``k`` neighbours after each NN-Descent round.

    On convergence, double the graph width and continue while the estimated comparisons per vector are below ``budget``.
    """
    width = 2 * k
    while estimate_comparisons(width) < budget:
        for descent_round in descend(unit_vectors, neighbours, width):
            neighbours = descent_round.lists
            yield neighbours.where(f"rank <= {k}")
        width *= 2


def _compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall against ``ground_truth``, counting ties with a query's lowest true score as hits."""
    min_scores = ground_truth.groupBy("id").agg(
        F.min(F.expr(_TYING_SCORE)).alias("bar")
    )
    return (
        lookup(neighbours, min_scores, "id", even_keys=True)
        .where("score >= bar")
        .count()
        / ground_truth.count()
    )


def top_dot_products(
    queries: Table, targets: Table, k: int, excluded: Table | None = None
) -> DataFrame:
    """Return each query's exact top ``k`` targets by dot product, omitting the ``excluded`` ones.

    The targets with the largest norms are scored first. A dot product is at most the product of the two norms, so each
    query's k-th score gives a lower bound on the norm of any remaining match (Teflioudi, Gemulla and Mykytiuk, 2015).
    """
    queries = store(queries)
    targets = store(as_dataframe(targets).withColumn("length", F.expr(_LENGTH)))
    block_size = get_block_size(targets.spark)

    def search(query_vectors: Table, target_vectors: Table) -> DataFrame:
        return best_matches(
            query_vectors, target_vectors, dot_product, k, excluded=excluded
        )

    if targets.rows <= block_size:
        return _rank_matches(search(queries, targets), k)
    top_norm_targets = store(
        targets.frame.orderBy(F.desc("length"), "id").limit(block_size),
        shortest="min(length)",
    )
    initial_matches = store(search(queries, top_norm_targets)).frame

    def build_band_expr(norm_expr: str) -> str:
        log_ratio = f"log({_BAND_RATIO}D, try_divide({top_norm_targets.facts['shortest']!r}D, {norm_expr}))"
        return f"least(floor({log_ratio}), {_LAST_BAND})"

    # Cell b holds the remaining targets of all bands up to b, so each query only needs to search one cell.
    max_band_expr = build_band_expr(f"try_divide({_TYING_SCORE}, {_LENGTH})")
    pending_queries = _with_kth_score(queries.frame, initial_matches, k).selectExpr(
        "id", "vector", f"{max_band_expr} AS cell"
    )
    remaining_targets = lookup(
        targets, top_norm_targets.project("id"), "id", "anti", even_keys=True
    ).selectExpr(
        "id",
        "vector",
        f"explode(sequence({build_band_expr('length')}, {_LAST_BAND})) AS cell",
    )
    return _rank_matches(
        initial_matches.unionByName(
            search(pending_queries.where("cell >= 0"), remaining_targets)
        ),
        k,
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, since further duplicates can never rank in a top k."""
    hashed = vectors.withColumn("digest", F.xxhash64("vector"))
    return top_k(hashed, ["digest", "vector"], ["id"], k + 1).drop("digest", "rank")


def _with_kth_score(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    return queries.join(
        matches.where(f"rank = {k}").select("id", "score"), "id", "left"
    )


def _rank_matches(matches: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    return top_k(
        matches.drop("rank"),
        "id",
        score_desc_order("score", "match_id", decimals=decimals),
        k,
    )
