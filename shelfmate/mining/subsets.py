"""The final step of itemset mining: expand each item's top closed itemsets into its top itemsets.

For the subsets of an itemset that contain a given item, the order by size and then by members depends only on
*which positions* are omitted. The first ``k`` combinations are therefore precomputed once per itemset size and
applied in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.ranking import Order, top_k
from shelfmate.sources.scratch import store


def itemset_order() -> Order:
    """Return the itemset sort order: descending support, descending size, then ascending members."""
    return [F.desc("support"), F.size("itemset").desc(), "itemset"]


def top_subsets(closed: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` itemsets (item, rank, itemset, support), given its top ``k`` closed itemsets.

    Any top itemset is among the first ``k`` subsets of its closure, which has the same support and ranks no lower.
    """
    materialized = store(closed, sizes=f"collect_set(least(size(itemset) - 1, {k}))")
    by_item = materialized.frame.repartition(
        limits.estimate_task_count(materialized.spark, k * materialized.rows), "item"
    )
    # An itemset with at least k subsets fills the top k by itself, so those with lower support can be pruned.
    min_support = F.expr(
        f"max(if(size(itemset) > {(k - 1).bit_length()}, support, 0)) OVER (PARTITION BY item)"
    )
    candidates = by_item.withColumn("floor", min_support).where("support >= floor")

    sizes = set(materialized.facts["sizes"])
    omissions_json = json.dumps(
        [
            list(islice(iter_omitted_positions(size), k)) if size in sizes else []
            for size in range(k + 1)
        ]
    )
    omissions_by_size = F.from_json(F.lit(omissions_json), "array<array<array<int>>>")
    expanded = candidates.withColumn("others", F.array_remove("itemset", F.col("item")))
    expanded = expanded.withColumn(
        "left_out", F.explode(omissions_by_size[F.least(F.size("others"), F.lit(k))])
    )
    subset_col = F.expr(
        "array_except(itemset, transform(left_out, place -> element_at(others, -place))) AS itemset"
    )
    subsets = expanded.groupBy("item", subset_col).agg(
        F.max("support").alias("support")
    )
    return top_k(subsets, "item", itemset_order(), k).select(
        "item", "rank", "itemset", "support"
    )


def iter_omitted_positions(size: int) -> Iterator[tuple[int, ...]]:
    """Yield the positions (1-based, from the end) that each subset of a sorted list omits, in subset rank order."""
    return chain.from_iterable(
        _iter_position_combinations(size, count) for count in range(size + 1)
    )


def _iter_position_combinations(size: int, count: int) -> Iterator[tuple[int, ...]]:
    """Yield combinations of ``count`` positions in colexicographic order (by ascending largest position).

    Positions count from the end, and omitting later members leaves a lexicographically smaller subset.
    """
    if not count:
        return iter([()])
    return (
        (*prefix, max_position)
        for max_position in range(count, size + 1)
        for prefix in _iter_position_combinations(max_position - 1, count - 1)
    )
