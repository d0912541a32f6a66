"""Connected components, k-cores and distances. Steps are aggregations or lookups, so hubs need no skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, Table, as_dataframe, store


def join_node_labels(edges: Table, labels: MaterializedFrame) -> DataFrame:
    """Add source_label and target_label to the edges by joining a (node, label) table."""
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            labels.project(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return as_dataframe(edges)


def relabel(labels: Table, mapping: MaterializedFrame) -> DataFrame:
    """Remap labels through the (node, label) table ``mapping``, leaving unmatched labels unchanged."""
    joined = lookup(
        labels, mapping.project("node AS label", "label AS new_label"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for a symmetric edge list, labelling each component with its smallest node.

    Uses randomized contraction: each iteration rehashes the nodes and merges each into its lowest-hash neighbour.
    This shrinks any graph, including long chains, by a constant factor (Boegeholz, Brand and Todor, 2020).
    """
    remaining_edges = store(edges.select("source", "target").where("source != target"))
    mappings = []
    while remaining_edges.rows:
        candidates = remaining_edges.frame.selectExpr(
            "source AS node", "explode(array(source, target)) AS label"
        )
        min_hash_label = F.expr(
            f"min(struct(xxhash64({len(mappings)}, label), label)).label AS label"
        )
        parents = store(candidates.groupBy("node").agg(min_hash_label))
        mappings.append(store(relabel(relabel(parents, parents), parents)))
        contracted_edges = join_node_labels(remaining_edges, mappings[-1]).selectExpr(
            "source_label AS source", "target_label AS target"
        )
        remaining_edges = store(
            contracted_edges.where("source != target").distinct(), as_parquet=True
        )

    labels = nodes.selectExpr("node", "node AS label")
    for mapping in mappings:
        labels = relabel(labels, mapping)
    members = store(labels)
    components = members.frame.groupBy("label").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return lookup(members, components, "label").drop("label")


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, degree, core) for a symmetric edge list.

    Starting from its degree, each node repeatedly takes the h-index of its neighbours: the largest k such that k
    neighbours have a value of at least k. Values never increase and converge to the core numbers (Lu et al., 2016).
    """
    stored_edges = store(edges.selectExpr("source AS node", "target"))
    degrees = stored_edges.frame.groupBy("node").agg(F.expr("count(*) AS core"))
    initial_cores = cores = store(degrees, total="sum(core)")
    previous_total = None
    while cores.facts["total"] != previous_total:
        previous_total = cores.facts["total"]
        # Each node's histogram has one row per distinct value, so it has fewer than sqrt(2 * edges) rows.
        histogram = (
            lookup(stored_edges, cores.project("node AS target", "core"), "target")
            .groupBy("node", "core")
            .count()
        )
        core_candidates = histogram.selectExpr(
            "node",
            "least(core, sum(count) OVER (PARTITION BY node ORDER BY core DESC)) AS core",
        )
        cores = store(
            core_candidates.groupBy("node").agg(F.expr("max(core) AS core")),
            total="sum(core)",
        )
    return (
        nodes.selectExpr("node", "0L AS degree", "0L AS core")
        .union(initial_cores.frame.selectExpr("node", "core", "0L"))
        .union(cores.frame.selectExpr("node", "0L", "core"))
        .groupBy("node")
        .agg(F.expr("max(degree) AS degree"), F.expr("int(max(core)) AS core"))
    )


def find_nearest_goals(
    nodes: DataFrame, edges: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return (node, hops, nearest): the directed distance to the nearest goal, and that goal (the smallest on ties).

    Both are null if no goal is reachable. Runs a multi-source breadth-first search backwards from the goals.
    """
    nodes = store(nodes).frame
    stored_edges = store(edges.select("source", "target"))
    initial_frontier = nodes.join(goals, "node", "semi").selectExpr(
        "node", "0 AS hops", "node AS nearest"
    )
    visited = store(initial_frontier, furthest="max(hops)")
    distance = 0
    while visited.facts["furthest"] == distance:
        frontier = visited.where(f"hops = {distance}").project(
            "node AS target", "hops", "nearest"
        )
        paths = visited.frame.union(
            lookup(stored_edges, frontier, "target").selectExpr(
                "source", "hops + 1", "nearest"
            )
        )
        shortest_paths = (
            paths.groupBy("node")
            .agg(F.expr("min(struct(hops, nearest)) AS route"))
            .select("node", "route.*")
        )
        visited = store(shortest_paths, furthest="max(hops)")
        distance = distance + 1
    return nodes.join(visited.frame, "node", "left")
