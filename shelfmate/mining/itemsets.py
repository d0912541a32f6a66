"""Frequent, closed and top-k itemset mining and association rules over (basket_id, item) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.mining.growth import grow_itemsets
from shelfmate.mining.pairs import item_frequencies, top_partners
from shelfmate.mining.subsets import top_subsets, itemset_order
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import top_k
from shelfmate.sources.scratch import MaterializedFrame, Table, store

# Subsets of the implied items are bitmasks. The high bits are distributed across tasks, which enumerate the low bits.
_LOW_BITS = 16


def frequent_itemsets(items: Table, min_support: int = 3) -> DataFrame:
    """Return (itemset, support) for every itemset in at least ``min_support`` baskets, with items sorted ascending."""
    items = _store_basket_items(items)
    branches = grow_itemsets(
        items, _build_support_thresholds(items, min_support), closed=False
    )
    subset_sql = f"filter(implied, (member, bit) -> bit_get(shiftleft(high, {_LOW_BITS}) + low, bit) = 1)"

    def explode_bitmasks(num_bits_sql: str) -> Column:
        return F.expr(f"explode(sequence(0L, bigint(pow(2, {num_bits_sql})) - 1))")

    return (
        branches.withColumn(
            "high", explode_bitmasks(f"greatest(size(implied) - {_LOW_BITS}, 0)")
        )
        .repartition(
            limits.estimate_task_count(items.spark, items.rows), "core", "high"
        )
        .withColumn("low", explode_bitmasks(f"least(size(implied), {_LOW_BITS})"))
        .selectExpr(f"sort_array(concat(core, {subset_sql})) AS itemset", "support")
    )


def closed_itemsets(items: Table, min_support: int = 3) -> DataFrame:
    """Return frequent itemsets with no superset of equal support. ``is_maximal`` marks those with no frequent superset."""
    items = _store_basket_items(items)
    return _mine_closed_itemsets(items, _build_support_thresholds(items, min_support))


def top_itemsets(
    items: Table, k: int = 50, min_support: int = 3, *, closed_only: bool = False
) -> DataFrame:
    """Return (item, rank, itemset, support) for the top ``k`` itemsets containing each item, by support, size and members.

    An item's top ``k`` pairs already provide ``k`` results, so the support of the k-th pair becomes that item's
    minimum support (Liu, Hsu and Ma, 1999). This keeps the search space small for popular items.
    """
    limits.require_positive(k=k)
    items = _store_basket_items(items)
    pairs = top_partners(items, 2 * k if closed_only else k, min_support)
    if closed_only:
        # Pairs with equal support may all belong to the same closed itemset, so count them once.
        pairs = top_k(
            pairs.select("l_item", "support").distinct(),
            "l_item",
            [F.desc("support")],
            k,
        )
    thresholds = (
        _build_support_thresholds(items, min_support)
        .join(
            pairs.where(f"rank = {k}").selectExpr("l_item AS item", "support"),
            "item",
            "left",
        )
        .selectExpr("item", "freq", "greatest(floor, support) AS floor")
    )
    itemsets_by_item = _mine_closed_itemsets(items, thresholds).selectExpr(
        "explode(itemset) AS item", "itemset", "support"
    )
    top_closed = top_k(itemsets_by_item, "item", itemset_order(), k).select(
        "item", "rank", "itemset", "support"
    )
    return top_closed if closed_only else top_subsets(top_closed, k)


def association_rules(
    items: Table, min_support: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Return association rules (antecedent, consequent, support, confidence, lift) with a single-item consequent."""
    items = _store_basket_items(items)
    num_baskets = items.frame.select("basket_id").distinct().count()
    itemsets = store(frequent_itemsets(items, min_support))
    rules = (
        itemsets.frame.where("size(itemset) > 1")
        .selectExpr("itemset", "support", "explode(itemset) AS consequent")
        .selectExpr(
            "array_remove(itemset, consequent) AS antecedent", "consequent", "support"
        )
    )
    antecedents = itemsets.project(
        "itemset AS antecedent", "support AS antecedent_support"
    )
    consequents = itemsets.where("size(itemset) = 1").project(
        "itemset[0] AS consequent", "support AS consequent_support"
    )
    confident_rules = (
        lookup(rules, antecedents, "antecedent")
        .withColumn("confidence", F.expr("support / antecedent_support"))
        .where(f"confidence >= {min_confidence}")
    )
    return lookup(confident_rules, consequents, "consequent").selectExpr(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        f"confidence * {num_baskets} / consequent_support AS lift",
    )


def _store_basket_items(items: Table) -> MaterializedFrame:
    return store(items).project("basket_id", "item")


def _build_support_thresholds(items: MaterializedFrame, min_support: int) -> DataFrame:
    limits.require_positive(min_support=min_support)
    return (
        item_frequencies(items)
        .where(f"freq >= {min_support}")
        .selectExpr("*", f"{min_support}L AS floor")
    )


def _mine_closed_itemsets(items: MaterializedFrame, thresholds: DataFrame) -> DataFrame:
    branches = grow_itemsets(items, thresholds, closed=True)
    return branches.selectExpr(
        "sort_array(concat(core, implied)) AS itemset",
        "support",
        "NOT extendable AS is_maximal",
    )
