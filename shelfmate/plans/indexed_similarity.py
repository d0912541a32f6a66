"""Compute item similarities for systems that key items by a 31-bit index, and export them with the original IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.ids import id_to_index
from shelfmate.operators.joins import with_side_suffix, lookup
from shelfmate.operators.preferences import item_index
from shelfmate.plans.preference_matrix import read_item_index
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.search import (
    find_nearest_neighbours,
    neighbour_lists_to_pairs,
)
from shelfmate.sources.scratch import Table, as_dataframe, wrap_table_scan, materialize
from shelfmate.sources.sinks import write_item_pairs
from shelfmate.sources.tables import write_table


def write_indexed_model(
    holdings: Table, folder: str, comparison: Comparison, list_size: int = 100
) -> None:
    """Write ``item_index`` and an index-keyed ``similarity_matrix``. Items whose indexes collide are treated as one."""
    # Both outputs deduplicate their input. Spark does this in one shuffle unless the holdings are materialized first.
    holdings = as_dataframe(holdings)
    write_table(item_index(holdings), f"{folder}/item_index")
    cells = (
        holdings.select(id_to_index("item_id"), "user_id")
        .toDF("row_id", "col_id")
        .distinct()
    )
    write_table(
        find_nearest_neighbours(cells, comparison, list_size).drop("dot", "shared"),
        f"{folder}/similarity_matrix",
    )


def export_indexed_model(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Export a saved model as text, mapping each index to its smallest item ID. Return the pairs with their indexes."""
    pairs = neighbour_lists_to_pairs(spark.read.parquet(f"{folder}/similarity_matrix"))
    id_mapping = wrap_table_scan(
        read_item_index(spark, folder).selectExpr("item_index AS row", "kept_id")
    )
    for side in "ab":
        pairs = lookup(
            pairs, with_side_suffix(id_mapping, side), f"row_{side}", even_keys=True
        )
    item_structs = ", ".join(
        f"struct(kept_id_{side} AS kept_id, row_{side} AS item_index)" for side in "ab"
    )
    ordered_pairs = pairs.selectExpr(
        f"sort_array(array({item_structs})) AS items", "similarity"
    )
    exported = materialize(
        ordered_pairs.selectExpr(
            "items[0].kept_id AS item_a",
            "items[1].kept_id AS item_b",
            "items[0].item_index AS index_a",
            "items[1].item_index AS index_b",
            "similarity",
        )
    )
    write_item_pairs(exported, output)
    return exported
