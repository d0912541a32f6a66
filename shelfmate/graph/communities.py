"""Louvain-style community detection with parallel local moves of nodes and communities (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.graph.structure import connected_components, relabel, join_node_labels
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store

_NUM_SWEEPS = 3


class _Graph(NamedTuple):
    """Weighted edges and nodes (node, strength, label), with each node in a singleton community."""

    edges: MaterializedFrame
    nodes: MaterializedFrame

    @classmethod
    def of(cls, edges: DataFrame) -> _Graph:
        stored_edges = store(
            edges,
            as_parquet=True,
            total="sum(weight)",
            inner="sum(if(source = target, weight, 0))",
        )
        nodes = stored_edges.frame.groupBy(F.expr("source AS node")).agg(
            F.expr("sum(weight) AS strength")
        )
        return cls(
            stored_edges,
            store(
                nodes.withColumn("label", F.expr("node")),
                squares="sum(pow(strength, 2))",
            ),
        )

    @property
    def total(self) -> int:
        return self.edges.facts["total"]

    @property
    def modularity(self) -> float:
        return (
            self.edges.facts["inner"] / self.total
            - self.nodes.facts["squares"] / self.total**2
        )

    def contracted(self, labels: MaterializedFrame) -> _Graph:
        """Contract each community into a single node, with its internal weight as a self-loop."""
        endpoints = F.expr("source_label AS source"), F.expr("target_label AS target")
        return _Graph.of(
            join_node_labels(self.edges, labels)
            .groupBy(*endpoints)
            .agg(F.expr("sum(weight) AS weight"))
        )

    def improved(self, labels: MaterializedFrame, salt: str) -> MaterializedFrame:
        for sweep in range(_NUM_SWEEPS):
            labels = store(
                self._move_nodes(labels, f"{salt}, {sweep}"),
                as_parquet=sweep == _NUM_SWEEPS - 1,
            )
        return labels

    def _move_nodes(self, labels: MaterializedFrame, salt: str) -> DataFrame:
        """Move all nodes in parallel, each to the neighbouring community with the highest modularity gain.

        Nodes only move from a higher label hash to a lower one, which prevents two communities from swapping labels.
        """
        neighbour_labels = labels.project("node AS target", "label AS choice")
        candidate_weights = (
            lookup(self.edges.where("source != target"), neighbour_labels, "target")
            .selectExpr("source AS node", "choice", "weight")
            .union(labels.frame.selectExpr("node", "label", "0L"))
            .groupBy("node", "choice")
            .agg(F.expr("sum(weight) AS pull"))
        )
        volumes = labels.frame.groupBy(F.expr("label AS choice")).agg(
            F.expr("sum(strength) AS volume")
        )
        gain_expr = f"pull - strength / {self.total} * (volume - if(choice = label, strength, 0))"
        best_label_expr = f"max(struct({gain_expr}, choice = label, choice)).choice"
        return (
            lookup(lookup(candidate_weights, labels, "node"), volumes, "choice")
            .where(f"xxhash64({salt}, choice) <= xxhash64({salt}, label)")
            .groupBy("node")
            .agg(
                F.expr("max(strength) AS strength"),
                F.expr(f"{best_label_expr} AS label"),
            )
        )


def detect_communities(
    edges: DataFrame, seed: int = 0, min_gain: float = 0.08
) -> DataFrame:
    """Return (node, community, strength) for a symmetric edge list with integer weights.

    Each iteration moves individual nodes and then merges whole communities, until the relative modularity gain
    is at most ``min_gain``. Communities are then split into their connected components, which cannot lower the
    modularity, and labelled with their smallest node.
    """
    graph = community_graph = _Graph.of(edges)
    labels = graph.nodes
    if not labels.rows:
        return labels.frame.selectExpr("node", "label AS community", "strength")
    for iteration in count():
        previous_modularity = community_graph.modularity
        moved_labels = graph.improved(labels, f"{seed}, {iteration}, 0")
        if (
            candidate := graph.contracted(moved_labels)
        ).modularity > community_graph.modularity:
            labels, community_graph = moved_labels, candidate
        merged_labels = community_graph.improved(
            community_graph.nodes, f"{seed}, {iteration}, 1"
        )
        if (
            candidate := community_graph.contracted(merged_labels)
        ).modularity > community_graph.modularity:
            labels = store(relabel(labels, merged_labels))
            community_graph = candidate
        if community_graph.modularity - previous_modularity <= max(
            min_gain * community_graph.modularity, 0
        ):
            break

    internal_edges = graph.edges.frame
    # If modularity is not positive, fall back to the graph's connected components, whose modularity is never negative.
    if community_graph.modularity > 0:
        internal_edges = join_node_labels(internal_edges, labels).where(
            "source_label = target_label"
        )
    components = connected_components(graph.nodes.frame.select("node"), internal_edges)
    return components.join(graph.nodes.frame, "node").selectExpr(
        "node", "component AS community", "strength"
    )
