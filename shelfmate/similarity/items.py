"""Item-item and user-user similarity for collaborative filtering, built on row similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmate.operators.preferences import to_matrix_cells
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.search import (
    find_nearest_neighbours,
    neighbour_lists_to_pairs,
)
from shelfmate.sources.scratch import Table


def item_neighbours(cells: Table, comparison: Comparison, k: int = 100) -> DataFrame:
    """Return each item's ``k`` most similar items as (item_id, neighbour_id, rank, similarity, shared_users)."""
    neighbours = find_nearest_neighbours(to_matrix_cells(cells), comparison, k)
    return neighbours.selectExpr(
        "row_id AS item_id",
        "neighbour_id",
        "rank",
        "similarity",
        "shared AS shared_users",
    )


def user_neighbours(cells: Table, comparison: Comparison, k: int = 100) -> DataFrame:
    """Return each user's ``k`` most similar users as (user_id, neighbour_id, rank, similarity, shared_items)."""
    neighbours = find_nearest_neighbours(
        to_matrix_cells(cells, rows="user_id"), comparison, k
    )
    return neighbours.selectExpr(
        "row_id AS user_id",
        "neighbour_id",
        "rank",
        "similarity",
        "shared AS shared_items",
    )


def item_pairs(neighbours: DataFrame) -> DataFrame:
    """The pairs (item_a < item_b, similarity, shared_users) that either item has among its neighbours."""
    pairs = neighbour_lists_to_pairs(
        neighbours.withColumnsRenamed({"item_id": "row_id", "shared_users": "shared"})
    )
    return pairs.withColumnsRenamed(
        {"row_a": "item_a", "row_b": "item_b", "shared": "shared_users"}
    )
