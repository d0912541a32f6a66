"""NN-Descent: refine a k-NN graph by comparing each vector's neighbours with each other (Dong et al., 2011).

A vector's neighbourhood consists of its neighbours and its reverse neighbours, both capped at the same width. Each
round scores the pairs within a neighbourhood that include at least one new member. The cost of a round is therefore
linear in the number of vectors, and few rounds are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.kernels.vectors import introduce_members
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.sources.scratch import MaterializedFrame, store

# The graph has converged when a round replaces at most this fraction of its edges.
_CONVERGENCE_THRESHOLD = 0.01

# A complete run scores about as many pairs as this many rounds in which every edge is new.
_FULL_ROUNDS = 4


class DescentRound(NamedTuple):
    """Result of one round: the neighbour ``lists`` (id, match_id, score, rank) and the number of pairs ``compared``."""

    lists: DataFrame
    compared: int


def estimate_comparisons(width: int) -> int:
    """Estimate the comparisons per vector for a complete NN-Descent run that keeps ``width`` neighbours each."""
    return _FULL_ROUNDS * 2 * width**2


def descend(
    unit_vectors: MaterializedFrame, neighbours: DataFrame, width: int
) -> Iterator[DescentRound]:
    """Refine the ``neighbours`` (id, match_id, score) of ``unit_vectors`` (id, vector) until convergence.

    Keeps ``width`` neighbours per vector and yields the result of each round.
    """
    graph = _keep_top_neighbours(
        neighbours.selectExpr("id", "match_id", "score", "true AS is_new"), width
    )
    while graph.facts["new"] > _CONVERGENCE_THRESHOLD * graph.rows:
        reverse_neighbours = top_k(
            graph.frame.drop("rank"),
            "match_id",
            [F.desc("is_new"), *score_desc_order("score", "id")],
            width,
        )
        members = graph.frame.selectExpr("id AS hub", "match_id AS id", "is_new")
        members = store(
            members.union(reverse_neighbours.select("match_id", "id", "is_new"))
        )
        pair_count_expr = (
            "count_if(is_new) * (2 * count(*) - count_if(is_new) - 1) DIV 2 AS pairs"
        )
        neighbourhoods = store(
            members.frame.groupBy("hub")
            .agg(F.expr(pair_count_expr))
            .where("pairs > 0"),
            total="sum(pairs)",
        )

        min_scores = graph.frame.where(f"rank = {width}").selectExpr(
            "id", "score AS bar"
        )
        vectors_with_min_score = unit_vectors.frame.join(
            min_scores, "id", "left"
        ).fillna({"bar": float("-inf")})
        candidate_edges = (
            lookup(
                lookup(members, neighbourhoods, "hub", "semi", even_keys=True),
                vectors_with_min_score,
                "id",
            )
            .repartition(
                limits.estimate_task_count(
                    unit_vectors.spark, neighbourhoods.facts["total"] or 0
                ),
                "hub",
            )
            .groupBy("hub")
            .agg(
                F.collect_list(F.struct("id", "is_new", "bar", "vector")).alias(
                    "members"
                )
            )
            .mapInArrow(introduce_members, "id bigint, match_id bigint, score double")
        )
        existing_edges = graph.frame.selectExpr(
            "id", "match_id", "score", "false AS is_new"
        )
        graph = _keep_top_neighbours(
            existing_edges.union(candidate_edges.withColumn("is_new", F.lit(True))),
            width,
        )
        yield DescentRound(
            graph.frame.drop("is_new"), neighbourhoods.facts["total"] or 0
        )


def _keep_top_neighbours(edges: DataFrame, width: int) -> MaterializedFrame:
    deduplicated = edges.groupBy("id", "match_id").agg(
        F.max("score").alias("score"), F.every("is_new").alias("is_new")
    )
    return store(
        top_k(deduplicated, "id", score_desc_order("score", "match_id"), width),
        as_parquet=True,
        new="count_if(is_new)",
    )
