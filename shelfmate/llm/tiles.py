"""Pairwise comparison within groups of any size, without loading a large group into one task or materializing all pairs.

Members are rows of (group, node, load). A group whose load exceeds ``capacity`` is split into blocks, and each pair of
blocks forms a tile. Members that share a ``label`` are already known to be connected, so tiles within the group's
highest-load label are skipped. This keeps the cost linear for a group of near-duplicates, regardless of its size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.graph.structure import relabel
from shelfmate.llm.components import label_components
from shelfmate.llm.kernels.tiles import (
    ON_BOTH,
    ON_COLUMNS,
    ON_ROWS,
    Comparison,
    spanning_links,
)
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, Table, store


def find_group_components(
    members: MaterializedFrame,
    payloads: MaterializedFrame,
    compare: Comparison,
    capacity: int,
) -> MaterializedFrame:
    """Return the connected components (node, label) that an all-pairs comparison within each group would produce.

    ``payloads`` (node, payload) provides the input to ``compare``. Nodes without an edge are omitted.

    Small groups are compared in a single tile. In a large group, each member is first compared within two random
    buckets, which is enough to connect most near-duplicates. A tiled second pass compares the remaining pairs.
    """
    group_loads = members.frame.groupBy("group").agg(F.sum("load").alias("total"))
    large_groups = store(
        group_loads.where(f"total > {capacity}").selectExpr(
            "group", f"4 * total DIV {capacity} AS handfuls"
        )
    )
    bucket_exprs = (
        f"xxhash64(group, pmod(xxhash64(group, node, {seed}), coalesce(handfuls, 1)))"
        for seed in (1, 2)
    )
    initial_tiles = lookup(members, large_groups, "group", "left").selectExpr(
        "node",
        "node AS label",
        f"explode(array_distinct(array({', '.join(bucket_exprs)}))) AS tile",
        f"{ON_BOTH} AS side",
    )

    def find_tile_components(tiles: DataFrame) -> MaterializedFrame:
        partitioned = repartition_by_tile(
            lookup(tiles, payloads, "node", even_keys=True), "label"
        )
        return label_components(
            partitioned.mapInArrow(
                partial(spanning_links, compare=compare), "node bigint, other bigint"
            )
        )

    labels = find_tile_components(initial_tiles)
    if not large_groups.rows:
        return labels
    large_group_members = lookup(
        lookup(members, large_groups, "group", "semi"),
        labels,
        "node",
        "left",
        even_keys=True,
    )
    merges = find_tile_components(
        assign_tiles(
            store(large_group_members.withColumn("label", F.coalesce("label", "node"))),
            capacity,
        )
    )
    return (
        store(relabel(labels, merges).unionByName(merges.frame).distinct())
        if merges.rows
        else labels
    )


def assign_tiles(members: Table, capacity: int) -> DataFrame:
    """Return one row per member and tile, adding ``tile`` and ``side``. Each pair in a group is compared at most once."""
    members = store(members)
    label_loads = members.frame.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    dominant_label = F.expr(
        "max(struct(if(label IS NULL, 0, load) AS load, label)) AS main"
    )
    large_groups = (
        label_loads.groupBy("group")
        .agg(F.sum("load").alias("total"), dominant_label)
        .where(f"total > {capacity}")
    )
    block_counts = large_groups.selectExpr(
        "group",
        "main.label AS main_label",
        f"ceil(main.load / {capacity}) AS main_blocks",
        f"ceil((total - main.load) / {capacity}) AS open_blocks",
    )
    block_sql = "if(label = main_label, open_blocks + pmod(draw, main_blocks), pmod(draw, open_blocks))"
    partner_blocks_sql = (
        "sequence(0L, open_blocks + if(label = main_label, 0, main_blocks) - 1)"
    )
    return (
        lookup(members, block_counts, "group", "left")
        .fillna({"open_blocks": 1, "main_blocks": 0})
        .where("open_blocks > 0")
        .withColumn("draw", F.xxhash64("group", "node"))
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({partner_blocks_sql}) AS partner"
        )
        .selectExpr(
            *members.frame.columns,
            "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
            f"CASE sign(partner - block) WHEN 0 THEN {ON_BOTH} WHEN 1 THEN {ON_ROWS} ELSE {ON_COLUMNS} END AS side",
        )
    )


def repartition_by_tile(members: DataFrame, sort_column: str) -> DataFrame:
    """Repartition and sort by tile. Data size understates compute cost, so a fixed partition count prevents coalescing."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", sort_column
    )
