"""Item frequencies and pair supports computed from basket rows (basket_id, item[, units]).

The support of a pair is the dot product of two rows of the item-by-basket matrix, so pair mining is implemented
as a similarity search and reuses its skew handling for very large baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import utc_day
from shelfmate.limits import get_max_group_rows, require_positive
from shelfmate.mining.giants import (
    OversizedGroupSets,
    find_oversized_groups,
    giant_sets,
)
from shelfmate.operators.diagnostics import sweep_parameter
from shelfmate.operators.joins import (
    JoinCost,
    Reduce,
    with_side_suffix,
    join_and_reduce,
    lookup,
    reduce_pairs,
)
from shelfmate.operators.ranking import global_rank
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import (
    COOCCURRENCE,
    DOT_PRODUCT,
    MIN_WEIGHT_FORMULAS,
    TANIMOTO,
)
from shelfmate.similarity.search import (
    find_nearest_neighbours_from_index,
    find_nearest_neighbours,
    find_similar_pairs_from_index,
)
from shelfmate.sources.scratch import Table, as_dataframe, store

CONFIDENCE = "support / l_freq"
LOYALTY = "try_divide(support, l_freq + r_freq - support)"

_WEIGHTED_LOYALTY = replace(
    TANIMOTO,
    name="weighted_loyalty",
    term=F.least,
    norm=F.sum,
    arrays=MIN_WEIGHT_FORMULAS,
)


def item_frequencies(items: Table) -> DataFrame:
    """Return (item, freq): each item's total units, or its basket count if there is no ``units`` column."""
    items_df = as_dataframe(items)
    return items_df.groupBy("item").agg(
        F.expr("sum(units)" if "units" in items_df.columns else "count(*)").alias(
            "freq"
        )
    )


def frequent_items(frequencies: DataFrame, min_support: int = 3) -> DataFrame:
    """Return items with ``freq >= min_support``, ranked by descending frequency, then by ascending item."""
    return global_rank(
        frequencies.where(f"freq >= {min_support}"), [F.desc("freq"), "item"]
    )


def _build_support_index(items: Table, min_support: int) -> MatrixIndex:
    require_positive(min_support=min_support)
    items = store(items)
    cell_exprs = ["item AS row_id", "basket_id AS col_id"]
    threshold = min_support if min_support > 1 else None
    measure = COOCCURRENCE
    if "units" in items.frame.columns:
        measure = DOT_PRODUCT
        cell_exprs = [*cell_exprs, "double(units) AS weight"]
    return MatrixIndex(
        items.project(*cell_exprs),
        Comparison(measure, threshold, decimals=None),
        short_columns=True,
    )


def pair_supports(items: Table, min_support: int = 1) -> DataFrame:
    """(item_a < item_b, support): the baskets holding both, each counted by the product of the units."""
    pairs = find_similar_pairs_from_index(_build_support_index(items, min_support))
    return pairs.selectExpr(
        "row_a AS item_a", "row_b AS item_b", "bigint(dot) AS support"
    )


def top_partners(items: Table, k: int = 50, min_support: int = 1) -> DataFrame:
    """Return (l_item, r_item, rank, support): each item's top ``k`` partners by support, then by ascending item."""
    neighbours = find_nearest_neighbours_from_index(
        _build_support_index(items, min_support), k
    )
    return neighbours.selectExpr(
        "row_id AS l_item", "neighbour_id AS r_item", "rank", "bigint(dot) AS support"
    )


def reduce_frequent_pairs(
    items: Table, basket_cols: Sequence[str], min_support: int, reduce: Reduce
) -> DataFrame:
    """Reduce, per item_a, one row for each basket and pair (item_a < item_b) in it, with the ``basket`` columns.

    Pairs below ``min_support`` in the whole table may be left out. A giant basket is therefore cut into one
    piece per frequent pair that it holds, instead of being paired up.
    """
    items = store(items)
    join_cost = JoinCost.within(items, basket_cols)
    oversized_baskets = join_cost.sizes.where(
        f"left_rows > {get_max_group_rows(items.spark)}"
    ).project("basket_id")
    oversized_rows = (
        store(lookup(items, oversized_baskets, "basket_id", "semi"))
        if join_cost.crowded and min_support > 1
        else None
    )
    if oversized_rows is None or not oversized_rows.rows:
        return reduce_pairs(items, basket_cols, "item", reduce, join_cost)

    def split_baskets(candidates: DataFrame) -> DataFrame:
        basket_items = oversized_rows.project("basket_id", "item AS item_b")
        matched_pairs = lookup(
            candidates, basket_items, ["basket_id", "item_b"], "semi", even_keys=True
        )
        return matched_pairs.selectExpr(
            *basket_cols,
            "array(item_a, item_b) AS piece",
            "explode(array(item_a, item_b)) AS item",
        )

    frequent_pairs = pair_supports(items, min_support)
    sub_baskets = join_and_reduce(
        with_side_suffix(oversized_rows, "a", basket_cols),
        frequent_pairs,
        "item_a",
        ["basket_id", "item_a"],
        split_baskets,
    )
    regular_rows = lookup(items, oversized_baskets, "basket_id", "anti").withColumn(
        "piece", F.array()
    )
    return reduce_pairs(
        sub_baskets.unionByName(regular_rows), [*basket_cols, "piece"], "item", reduce
    )


def with_item_stats(
    pairs: Table, facts: Table, sides: str = "rl", *, are_lists: bool = False
) -> DataFrame:
    """Join per-item columns onto pairs, prefixed with ``l_`` or ``r_``. Pairs with an unmatched item are dropped.

    Set ``are_lists`` when there are few pairs per l_item to skip skew detection on that side.
    """
    facts = store(facts)
    for side in sides:
        prefixed = facts.project(
            *(f"{name} AS {side}_{name}" for name in facts.frame.columns)
        )
        pairs = lookup(
            pairs, prefixed, f"{side}_item", even_keys=are_lists and side == "l"
        )
    return as_dataframe(pairs)


def top_partners_with_confidence(
    items: Table, k: int = 50, min_support: int = 2
) -> DataFrame:
    """Return :func:`top_partners` with ``confidence``, the fraction of l_item's baskets that contain r_item."""
    items = store(items)
    partners = with_item_stats(
        top_partners(items, k, min_support),
        item_frequencies(items),
        "l",
        are_lists=True,
    )
    return partners.selectExpr("l_item", "r_item", f"{CONFIDENCE} AS confidence")


def sweep_min_support(
    items: Table, thresholds: Sequence[int], k: int = 50
) -> DataFrame:
    """Count frequent items, ordered pairs, items with partners and top-``k`` pairs at each support threshold."""
    items = store(items)
    item_partner_counts = partner_counts(items, thresholds)
    return sweep_parameter(
        item_partner_counts.unionByName(
            item_frequencies(items), allowMissingColumns=True
        ),
        "min_support",
        thresholds,
        lambda threshold: {
            "frequent_items": f"freq >= {threshold}",
            "n_pairs": f"partners_{threshold}",
            "items_with_list": f"partners_{threshold} > 0",
            "kept_pairs": f"if(partners_{threshold} > {k}, {k}, partners_{threshold})",
        },
    )


def partner_counts(items: Table, thresholds: Sequence[int]) -> DataFrame:
    """For each item with a partner, count the partners meeting each support threshold as ``partners_<threshold>``.

    Oversized baskets are not self-joined. Items with identical units in those baskets form an equivalence class,
    and partners from those baskets alone are counted per class. The counts are then corrected for each pair that
    occurs in a regular basket.
    """
    items = store(items)
    items = items.project(
        "basket_id",
        "item",
        "units" if "units" in items.frame.columns else "1L AS units",
    )
    oversized_baskets = find_oversized_groups(items, "basket_id")
    group_sets = OversizedGroupSets(
        giant_sets(lookup(items, oversized_baskets, "basket_id"))
    )

    def sum_per_threshold(template: str) -> list[Column]:
        return [
            F.expr(f"sum({template.format(level=threshold)}) AS partners_{threshold}")
            for threshold in thresholds
        ]

    def compute_corrections(matches: DataFrame) -> DataFrame:
        pairs = matches.where("item_a != item_b").groupBy("item_a", "item_b")
        supports = group_sets.with_support(
            pairs.agg(F.expr("sum(units_a * units_b) AS usual"))
        )
        return supports.groupBy("item_a").agg(
            *sum_per_threshold(
                "int(usual + in_giants >= {level}) - int(in_giants >= {level})"
            )
        )

    regular_rows = (
        store(lookup(items, oversized_baskets, "basket_id", "anti"))
        if oversized_baskets.rows
        else items
    )
    counts = join_and_reduce(
        *(with_side_suffix(regular_rows, side, "basket_id") for side in "ab"),
        "basket_id",
        "item_a",
        compute_corrections,
    )
    if not oversized_baskets.rows:
        return counts
    by_class = group_sets.class_pairs().groupBy(F.col("item_a").alias("leader"))
    class_counts = by_class.agg(
        *sum_per_threshold(
            "if(in_giants >= {level}, members_b - int(item_a = item_b), 0)"
        )
    )
    oversized_counts = lookup(
        group_sets.classes.project("item AS item_a", "leader"), class_counts, "leader"
    ).drop("leader")
    return (
        oversized_counts.unionByName(counts)
        .groupBy("item_a")
        .agg(*sum_per_threshold("partners_{level}"))
    )


def top_time_decayed_partners(
    items: DataFrame, today: date, half_life_days: float, k: int
) -> DataFrame:
    """Return each item's top ``k`` partners by loyalty, halving basket weights every ``half_life_days`` since dt."""
    weight_sql = f"pow(0.5D, datediff(DATE '{today}', dt) / {float(half_life_days)}D)"
    cells = items.selectExpr(
        "item AS row_id", "basket_id AS col_id", f"{weight_sql} AS weight"
    )
    neighbours = find_nearest_neighbours(
        cells, Comparison(_WEIGHTED_LOYALTY, threshold=0.0), k
    )
    return neighbours.selectExpr(
        "row_id AS l_item",
        "neighbour_id AS r_item",
        "rank",
        "dot AS support",
        "similarity AS loyalty",
    )


def find_trending_pairs(
    items: DataFrame, min_support: int = 2, min_growth: int = 2
) -> DataFrame:
    """Return pairs whose share of a UTC month's baskets is at least ``min_growth`` times the previous month's.

    The previous support uses add-one smoothing, so a first sale alone does not make a pair trending.
    """
    month = F.trunc(utc_day("event_time"), "month").alias("month_start")
    items = store(
        items.where("event_time IS NOT NULL").select("basket_id", month, "item")
    )
    basket_counts = store(
        items.frame.groupBy("month_start").agg(
            F.expr("count(DISTINCT basket_id) AS baskets")
        )
    )

    def compute_monthly_supports(pairs: DataFrame) -> DataFrame:
        window_sql = "OVER (PARTITION BY item_a, item_b ORDER BY month_start)"
        previous_support_sql = f"if(lag(month_start) {window_sql} = add_months(month_start, -1), lag(support) {window_sql}, 0)"
        monthly = pairs.groupBy("item_a", "item_b", "month_start").agg(
            F.expr("count(*) AS support")
        )
        return monthly.withColumn(
            "previous_support", F.expr(previous_support_sql)
        ).where(f"support >= {min_support}")

    previous_counts = basket_counts.frame.selectExpr(
        "add_months(month_start, 1) AS month_start", "baskets AS previous_baskets"
    )
    supports = reduce_frequent_pairs(
        items, ["basket_id", "month_start"], min_support, compute_monthly_supports
    )
    return (
        lookup(
            supports,
            basket_counts.frame.join(previous_counts, "month_start"),
            "month_start",
        )
        .where(
            "CAST(support AS decimal(19)) * previous_baskets"
            f" >= CAST({min_growth} * (previous_support + 1) AS decimal(19)) * baskets"
        )
        .selectExpr(
            "month_start",
            "item_a",
            "item_b",
            "support",
            "previous_support",
            "(support / baskets) / ((previous_support + 1) / previous_baskets) AS growth",
        )
    )
