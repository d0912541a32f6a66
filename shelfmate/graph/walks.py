"""Random walks on weighted graphs. Out-degree is small, but in-degree is unbounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import DECIMALS
from shelfmate.kernels.formulas import bind_column_count, total
from shelfmate.kernels.products import PairFilter
from shelfmate.limits import get_min_block_cells, require_positive
from shelfmate.operators.joins import JoinCost, Reduce, join_and_reduce
from shelfmate.operators.products import plan_blocks
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.sources.scratch import MaterializedFrame, store

_STEPS_PER_CHECKPOINT = 8
# Under-relaxation damps the oscillation between a hub and the items that link only to it.
_RELAXATION = 0.9


def compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source node and return (source, target, chance)."""
    return edges.selectExpr(
        "source", "target", "weight / sum(weight) OVER (PARTITION BY source) AS chance"
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return (node, pagerank), with a relative error of at most ``tolerance`` for every node.

    Teleportation is uniform over all nodes, including from dangling nodes, so PageRank is proportional to the
    solution of visits = 1 + damping * inflow. If no node's residual in that equation exceeds r, the relative
    error of every node's visits is at most r, which gives the convergence criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    # Add a self-loop to every node, flagged by ``stays``, to carry its previous value through the aggregation.
    transitions = compute_transition_probabilities(edges).selectExpr(
        "source AS node", "target", f"chance * {damping}D AS chance", "0D AS stays"
    )
    links = store(transitions.union(nodes.selectExpr("node", "node", "0D", "1D"))).frame
    visits = links.groupBy("node").agg(F.expr("1 / (1 - sum(chance)) AS visits"))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            visits = _propagate_visits(links, visits)
        checkpoint = store(
            visits,
            worst="coalesce(max(abs(miss)), 0D)",
            total="coalesce(sum(visits), 1D)",
        )
        visits = checkpoint.frame
        if checkpoint.facts["worst"] <= tolerance / (2 + tolerance):
            return visits.selectExpr(
                "node", f"visits / {checkpoint.facts['total']!r}D AS pagerank"
            )


def _propagate_visits(links: DataFrame, visits: DataFrame) -> DataFrame:
    return (
        links.join(visits.hint("merge"), "node")
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("sum(visits * stays) AS before"),
            F.expr("1 + sum(visits * (chance - stays)) AS miss"),
        )
        .selectExpr("node", f"before + {_RELAXATION}D * miss AS visits", "miss")
    )


def find_random_walk_neighbours(
    edges: DataFrame, steps: int = 3, decay: float = 0.5, k: int = 20
) -> DataFrame:
    """Return each node's top ``k`` other nodes by random-walk score, as (source, target, score, direct).

    ``score`` sums decay^t times the exact probability of being at the target after t steps, for t up to
    ``steps``. ``direct`` is true if the target is reachable in one step.
    """
    require_positive(steps=steps, k=k)
    transitions = store(
        compute_transition_probabilities(edges).selectExpr(
            "source AS position", "target", f"chance * {decay}D AS chance"
        ),
        unbounded="count_if(chance IS NULL OR abs(chance) >= double('inf'))",
    )
    seeds = transitions.frame.selectExpr(
        "position AS source", "position", "1D AS score", "true AS is_start"
    ).distinct()

    def aggregate_scores(walks: DataFrame) -> DataFrame:
        return walks.groupBy("source", "target").agg(
            F.expr("sum(score * chance) AS score"), F.expr("any(is_start) AS direct")
        )

    def select_top_k(walks: DataFrame) -> DataFrame:
        return top_k(
            aggregate_scores(walks).where("source != target"),
            "source",
            score_desc_order("score", "target"),
            k,
        ).drop("rank")

    # Horner's rule: start a new walk before every step, so the final step covers walks of all lengths.
    walkers = seeds
    for _ in range(steps - 1):
        advanced = _advance_walkers(store(walkers), transitions, aggregate_scores)
        walkers = seeds.union(advanced.selectExpr("source", "target", "score", "false"))
    return _advance_walkers(store(walkers), transitions, select_top_k, k)


def _advance_walkers(
    walkers: MaterializedFrame,
    transitions: MaterializedFrame,
    reduce: Reduce,
    k: int | None = None,
) -> DataFrame:
    """Advance all walkers by one step. If this runs as a block matrix product, its tasks replace ``reduce``."""
    common_exprs = "position AS col_id", "0D AS norm"
    left = walkers.frame.selectExpr(
        "source AS row_id",
        *common_exprs,
        "score AS weight",
        "bigint(is_start) AS copies",
    )
    right = transitions.frame.selectExpr(
        "target AS row_id", *common_exprs, "chance AS weight"
    )
    # Keep one extra candidate, because a walk that returns to its source can take a top-k slot.
    block_plan, candidate_limit = None, k and k + 1
    if (
        max(walkers.rows, transitions.rows) >= get_min_block_cells(transitions.spark)
        and not transitions.facts["unbounded"]
    ):
        block_plan = plan_blocks(
            left,
            right,
            JoinCost.between(left, right, "col_id").matches,
            candidate_limit,
        )
    if not block_plan:
        return join_and_reduce(walkers, transitions, "position", "source", reduce)
    pair_filter = PairFilter(
        bind_column_count(0, total), candidate_limit, DECIMALS, keeps_zero=True
    )
    if k and block_plan.can_rank:
        products = block_plan.rank(left, right, pair_filter, include_self=False).where(
            f"rank <= {k}"
        )
    else:
        products = block_plan.multiply(left, right, pair_filter)
        if k:
            products = top_k(
                products.where("row_id_a != row_id_b"),
                "row_id_a",
                score_desc_order("dot", "row_id_b"),
                k,
            )
    return products.selectExpr(
        "row_id_a AS source",
        "row_id_b AS target",
        "dot AS score",
        "shared > 0 AS direct",
    )
