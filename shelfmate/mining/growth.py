"""Distributed pattern growth, the search algorithm shared by all itemset miners.

A *branch* of the search tree is a prefix itemset (``core``) with its projected database: one row per basket containing
the prefix, holding its candidate extensions (``later``) and, when mining closed itemsets, its skipped items (``earlier``).
Spark splits branches with aggregations and joins until each fits in a task. Tasks search these on flat arrays and
return any branches they cannot finish within their work budget, which are redistributed in the next iteration.

Items present in every basket of a branch are perfect extensions (``implied``) and are not branched on. A long basket
that occurs many times therefore costs one step rather than one per subset.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmate import limits
from shelfmate.kernels.branches import search_branches
from shelfmate.mining.pairs import pair_supports
from shelfmate.operators.joins import join_and_reduce, lookup
from shelfmate.similarity.search import symmetrize_pairs
from shelfmate.sources.scratch import MaterializedFrame, store

_BRANCH_KEYS = ["core", "implied", "floor"]

# Number of entries a task can scan in the time it takes to join and aggregate one row.
_ENTRIES_PER_TASK_ROW = 16


def grow_itemsets(
    items: MaterializedFrame, thresholds: DataFrame, closed: bool
) -> DataFrame:
    """Return all branches (core, implied, support, extendable) that meet the minimum support of their first item.

    ``thresholds`` lists the frequent items as (item, freq, floor). If ``closed``, the core and implied items form a
    closed itemset, each returned once. Otherwise, the core plus any subset of the implied items is a frequent itemset.
    """
    rows_per_task = limits.get_rows_per_task(items.spark)
    entry_count_sql = "1 + size(earlier) + size(later)"
    pending = _build_initial_branches(
        items, store(thresholds, lowest="min(floor)"), closed
    )
    results = []
    while True:
        branches = store(pending, entries=f"coalesce(sum({entry_count_sql}), 0)")
        branch_sizes = branches.frame.groupBy("core").agg(
            F.expr(f"sum({entry_count_sql}) AS entries")
        )
        large_prefixes = store(
            branch_sizes.where(f"entries > {rows_per_task}").select("core")
        )
        num_partitions = limits.estimate_task_count(
            items.spark, branches.facts["entries"]
        )
        small_branches = (
            lookup(branches, large_prefixes, "core", "anti")
            if large_prefixes.rows
            else branches.frame
        )
        search_output = store(
            _search(small_branches, closed, num_partitions),
            left="count_if(support IS NULL)",
        )
        results.append(
            search_output.frame.where("support IS NOT NULL").select(
                "core", "implied", "support", "extendable"
            )
        )
        pending = search_output.frame.where("support IS NULL").select(
            *small_branches.columns
        )
        if large_prefixes.rows:
            branch_results, pruned_baskets = _split_large_branches(
                store(
                    lookup(branches, large_prefixes, "core", "semi"), as_parquet=True
                ).frame
            )
            results.append(branch_results)
            pending = pending.unionByName(
                _project_child_branches(pruned_baskets, "floor", closed)
            )
        elif not search_output.facts["left"]:
            return reduce(DataFrame.unionByName, results)


def _build_initial_branches(
    items: MaterializedFrame, thresholds: MaterializedFrame, closed: bool
) -> DataFrame:
    """Build one branch per frequent item. Rare items sort first, so popular items have few candidate extensions."""
    entries = lookup(items, thresholds, "item").selectExpr(
        "basket_id", "struct(floor, freq, item) AS entry"
    )
    max_basket_size = limits.get_max_group_rows(items.spark)
    oversized_baskets = store(
        items.frame.groupBy("basket_id")
        .count()
        .where(f"count > {max_basket_size}")
        .select("basket_id")
    )
    root_baskets = (
        (
            lookup(entries, oversized_baskets, "basket_id", "anti")
            if oversized_baskets.rows
            else entries
        )
        .repartition(limits.estimate_task_count(items.spark, items.rows), "basket_id")
        .groupBy("basket_id")
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
        .groupBy(F.expr("entries.item AS later"), F.expr("entries.floor AS floors"))
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "*",
            *(
                f"slice(later, 1, 0) AS {name}"
                for name in ("core", "implied", "earlier")
            ),
        )
    )
    branches = _project_child_branches(root_baskets, "floors[position]", closed)
    if not oversized_baskets.rows:
        return branches
    frequent_pairs = symmetrize_pairs(
        pair_supports(items, thresholds.facts["lowest"]), "item_a", "item_b"
    )
    return branches.unionByName(
        _build_oversized_basket_branches(
            lookup(entries, oversized_baskets, "basket_id", "semi"),
            frequent_pairs,
            closed,
        )
    )


def _build_oversized_basket_branches(
    entries: DataFrame, frequent_pairs: DataFrame, closed: bool
) -> DataFrame:
    """Project oversized baskets without collecting them in full. Each item's branch gets only its frequent partners."""
    stored_entries = store(entries)
    partners = stored_entries.project(
        "basket_id", "entry.item AS item_b", "entry AS partner"
    )

    def collect_partners(candidates: DataFrame) -> DataFrame:
        basket_pairs = lookup(
            candidates, partners, ["basket_id", "item_b"], even_keys=True
        )
        return basket_pairs.groupBy("basket_id", "entry").agg(
            F.expr(
                f"collect_list(if({closed} AND partner < entry, item_b, NULL)) AS earlier"
            ),
            F.expr(
                "sort_array(collect_list(if(partner > entry, partner, NULL))).item AS later"
            ),
        )

    # Add self-pairs so the basket still counts towards items that have no other frequent partner in it.
    item_pairs = frequent_pairs.drop("support").union(
        stored_entries.frame.selectExpr("entry.item", "entry.item AS itself").distinct()
    )
    probes = stored_entries.project("basket_id", "entry", "entry.item AS item_a")
    return join_and_reduce(
        probes, item_pairs, "item_a", ["basket_id", "entry"], collect_partners
    ).selectExpr(
        "array(entry.item) AS core",
        "slice(later, 1, 0) AS implied",
        "entry.floor",
        "earlier",
        "later",
        "1L AS copies",
    )


def _project_child_branches(
    baskets: DataFrame, min_support_sql: str, closed: bool
) -> DataFrame:
    """Project each basket into one child branch per item in ``later``."""
    return baskets.selectExpr(
        "*", "posexplode(later) AS (position, chosen)"
    ).selectExpr(
        "concat(core, array(chosen)) AS core",
        "implied",
        f"{min_support_sql} AS floor",
        (
            "concat(earlier, slice(later, 1, position)) AS earlier"
            if closed
            else "earlier"
        ),
        "slice(later, position + 2, size(later)) AS later",
        "copies",
    )


def _split_large_branches(branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one search step on branches too large for a task. Return their results and their baskets pruned to frequent items."""
    branch_supports = store(
        branches.groupBy(*_BRANCH_KEYS).agg(F.expr("sum(copies) AS support"))
    )
    # Assign ids directly on the scan of a written table, so they are deterministic across task retries.
    entries = branches.selectExpr(
        "*", "monotonically_increasing_id() AS basket"
    ).selectExpr(
        "core",
        "basket",
        "copies",
        "size(earlier) AS passed",
        "posexplode(concat(earlier, later)) AS (position, item)",
    )
    item_supports = entries.groupBy("core", "item").agg(
        F.expr("sum(copies) AS holders"), F.expr("any(position < passed) AS is_earlier")
    )
    frequent_items = store(
        lookup(item_supports, branch_supports, "core").where("holders >= floor")
    )
    branch_stats = frequent_items.frame.groupBy("core").agg(
        F.expr("any(is_earlier AND holders = support) AS found_before"),
        F.expr(
            "sort_array(collect_list(if(holders = support, item, NULL))) AS also_implied"
        ),
        F.expr("any(holders < support) AS extendable"),
    )
    branch_results = store(
        branch_supports.frame.join(branch_stats, "core", "left")
        .where("found_before IS NOT TRUE")
        .selectExpr(
            "core",
            "coalesce(concat(implied, also_implied), implied) AS implied",
            "floor",
            "support",
            "coalesce(extendable, false) AS extendable",
        )
    )
    non_implied_items = frequent_items.where("holders < support").project(
        "core", "item"
    )
    pruned_baskets = (
        lookup(entries, non_implied_items, ["core", "item"], "semi")
        .groupBy("core", "basket", "copies")
        .agg(
            F.expr(
                "sort_array(collect_list(if(position < passed, item, NULL))) AS earlier"
            ),
            F.expr(
                "sort_array(collect_list(if(position >= passed, struct(position, item), NULL))).item AS later"
            ),
        )
        .groupBy("core", "earlier", "later")
        .agg(F.expr("sum(copies) AS copies"))
    )
    return branch_results.frame.drop("floor"), lookup(
        pruned_baskets, branch_results.project(*_BRANCH_KEYS), "core"
    )


def _search(branches: DataFrame, closed: bool, num_partitions: int) -> DataFrame:
    baskets = F.expr("collect_list(struct(earlier, later, copies)) AS baskets")
    schema = branches.selectExpr(
        "*", "0L AS support", "true AS extendable"
    ).schema.toNullable()
    budget = _ENTRIES_PER_TASK_ROW * limits.get_rows_per_task(branches.sparkSession)
    search = partial(
        search_branches, closed=closed, budget=budget, schema=to_arrow_schema(schema)
    )
    return (
        branches.repartition(num_partitions, "core")
        .groupBy(*_BRANCH_KEYS)
        .agg(baskets)
        .mapInArrow(search, schema)
    )
