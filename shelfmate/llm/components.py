"""Connected components of duplicate graphs, where most components are stars centred on their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, Table, store


def label_components(links: DataFrame) -> MaterializedFrame:
    """Return (node, label) for the undirected edges ``links`` (node, other). The label is the smallest reachable node.

    In each iteration a node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and all other edges to the parents of their endpoints (after Liu and Tarjan, 2019). The edge count
    never grows, paths halve in length, and stars converge immediately. Each step is an aggregation or a join, so no
    task collects all the neighbours of a high-degree node.
    """
    edges = store(_canonicalize_edges(links))
    while True:
        num_tasks = limits.estimate_task_count(edges.spark, 2 * edges.rows)
        endpoints = edges.frame.selectExpr(
            "stack(2, node, other, other, NULL) AS (node, other)"
        )
        parents = endpoints.groupBy("node").agg(
            F.expr("coalesce(min(other), node) AS label"),
            F.expr("count(other) > 0 AND count(*) > 1 AS is_inner"),
        )
        parents = store(parents.coalesce(num_tasks), inner_nodes="count_if(is_inner)")
        if not parents.facts["inner_nodes"]:
            return parents.project("node", "label")
        new_edges = lookup(
            edges, parents.project("node AS other", "label AS others_parent"), "other"
        )
        new_edges = lookup(
            new_edges, parents.project("node", "label AS parent"), "node"
        )
        new_edges = new_edges.selectExpr(
            "if(other = parent, node, parent) AS node", "others_parent AS other"
        )
        edges = store(
            _canonicalize_edges(new_edges).coalesce(num_tasks), as_parquet=True
        )


def add_component_stats(nodes: Table, labels: MaterializedFrame) -> DataFrame:
    """Add each component's minimum ``first`` and total ``copies`` to its nodes (node, first, copies).

    The new columns are ``class_first`` and ``class_size``. An unlabelled node is a singleton component.
    """
    members = store(lookup(nodes, labels, "node", "left", even_keys=True))
    labelled = members.where("label IS NOT NULL")
    component_stats = labelled.frame.groupBy("label").agg(
        F.min("first").alias("class_first"), F.sum("copies").alias("class_size")
    )
    singletons = members.frame.where("label IS NULL").selectExpr(
        "*", "first AS class_first", "copies AS class_size"
    )
    return (
        lookup(labelled, component_stats, "label").unionByName(singletons).drop("label")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return ordered.distinct()
