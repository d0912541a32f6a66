"""Item graphs built from basket rows (basket_id, item)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmate.mining.pairs import (
    item_frequencies,
    pair_supports,
    top_partners,
    with_item_stats,
)
from shelfmate.similarity.search import symmetrize_pairs
from shelfmate.sources.scratch import MaterializedFrame


def build_item_nodes(items: MaterializedFrame) -> DataFrame:
    return items.frame.selectExpr("item AS node").distinct()


def build_top_k_edges(items: MaterializedFrame, k: int, min_support: int) -> DataFrame:
    """Build directed edges from each item to its top ``k`` co-occurring items, weighted by support."""
    return top_partners(items, k, min_support).selectExpr(
        "l_item AS source", "r_item AS target", "support AS weight"
    )


def build_support_edges(items: MaterializedFrame, min_support: int) -> DataFrame:
    """Build symmetric edges between items that co-occur in at least ``min_support`` baskets, weighted by support."""
    return symmetrize_pairs(
        pair_supports(items, min_support).toDF("source", "target", "weight"),
        "source",
        "target",
    )


def build_loyalty_edges(
    items: MaterializedFrame, min_support: int, min_loyalty: float
) -> DataFrame:
    """Return the edges from :func:`build_support_edges` whose loyalty (Jaccard index) is at least ``min_loyalty``."""
    pairs = with_item_stats(
        build_support_edges(items, min_support).toDF("l_item", "r_item", "weight"),
        item_frequencies(items),
    )
    filtered_pairs = pairs.where(
        f"weight / (l_freq + r_freq - weight) >= {min_loyalty}"
    )
    return filtered_pairs.selectExpr("l_item AS source", "r_item AS target", "weight")
