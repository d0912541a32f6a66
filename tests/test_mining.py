"""Test itemset, pair and sequence mining against brute force and worked examples."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from shelfmate.mining.itemsets import closed_itemsets, frequent_itemsets, top_itemsets
from shelfmate.mining.pairs import reduce_frequent_pairs
from shelfmate.mining.sequences import frequent_sequences
from shelfmate.mining.subsets import top_subsets
from shelfmate.operators.baskets import count_units, explode_items
from shelfmate.sources.text import parse_transactions
from tests.support import make_basket_rows, run_in_parallel, get_physical_plan, rows

LINES = ["a b", "a b c", "a c", "b d", "d e", "d e", "a e", "a a b"]


def count_units_from_lines(spark, lines):
    return count_units(
        explode_items(
            parse_transactions(
                spark.createDataFrame(list(enumerate(lines)), ["line_id", "line"])
            )
        )
    )


def test_itemsets_match_brute_force_when_branches_and_baskets_are_split(
    splitting_spark,
):
    rng = random.Random(2)
    baskets = [{"hit", *rng.sample("abcdefg", rng.randint(0, 4))} for _ in range(70)]
    baskets += [set("abxyz")] * 4 + [
        set("abcdefgpqrxyz"),
        set("pq"),
        set("pqr"),
        set("r"),
        set("s"),
    ]
    supports = Counter(
        subset
        for basket in baskets
        for size in range(1, 9)
        for subset in combinations(sorted(basket), size)
    )
    frequent = {
        itemset: support for itemset, support in supports.items() if support >= 3
    }
    superset_supports = {
        itemset: [n for other, n in frequent.items() if set(other) > set(itemset)]
        for itemset in frequent
    }
    ranked = sorted(
        frequent, key=lambda itemset: (-frequent[itemset], -len(itemset), itemset)
    )

    items_df = make_basket_rows(splitting_spark, baskets)
    frequent_rows, closed_rows, top_rows = run_in_parallel(
        lambda miner: rows(miner(items_df)),
        [frequent_itemsets, closed_itemsets, lambda df: top_itemsets(df, 6)],
    )
    assert frequent_rows == sorted(
        (list(itemset), n) for itemset, n in frequent.items()
    )
    assert closed_rows == sorted(
        (list(s), n, not superset_supports[s])
        for s, n in frequent.items()
        if n not in superset_supports[s]
    )
    assert top_rows == sorted(
        (item, rank, list(itemset), frequent[itemset])
        for item in set().union(*frequent)
        for rank, itemset in enumerate(
            [itemset for itemset in ranked if item in itemset][:6], start=1
        )
    )


def test_repeated_large_basket_is_not_expanded_into_subsets(spark):
    basket = [f"part{i:02d}" for i in range(80)]
    items_df = make_basket_rows(spark, [basket] * 3)
    closed_df, top_df = run_in_parallel(
        lambda miner: miner(items_df), [closed_itemsets, lambda df: top_itemsets(df, 3)]
    )
    assert rows(closed_df) == [(basket, 3, True)]
    assert rows(top_df.where("item = 'part00'"), "rank", "itemset") == [
        (1, basket),
        (2, basket[:-1]),
        (3, basket[:-2] + basket[-1:]),
    ]


def test_top_subsets_match_brute_force_without_python_udfs(spark, capsys):
    rng = random.Random(4)
    closed_rows = [
        (item, sorted({item, *rng.sample("abcdefghijkl", size)}), rng.randint(3, 5))
        for item in "aflz"
        for size in rng.sample(range(10), 4)
    ]
    closed_df = spark.createDataFrame(
        closed_rows, "item string, itemset array<string>, support bigint"
    )
    supports_by_item = {}
    for item, itemset, support in sorted(closed_rows, key=lambda row: row[2]):
        subsets = (
            subset
            for size in range(len(itemset))
            for subset in combinations(itemset, size + 1)
        )
        supports_by_item.setdefault(item, {}).update(
            {subset: support for subset in subsets if item in subset}
        )
    for k in (1, 8, 50, 20_000):
        assert rows(top_subsets(closed_df, k)) == [
            (item, rank, list(subset), supports[subset])
            for item, supports in sorted(supports_by_item.items())
            for rank, subset in enumerate(
                sorted(supports, key=lambda s: (-supports[s], -len(s), s))[:k], start=1
            )
        ]
    assert top_subsets(closed_df.limit(0), 50).isEmpty()
    plan = get_physical_plan(top_subsets(closed_df, 50), capsys)
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_top_closed_itemsets_deduplicate_pairs_with_the_same_closure(spark):
    items_df = make_basket_rows(spark, ["abc"] * 2 + ["xyz"] * 2 + ["abcxyz"] * 3)
    top_df = top_itemsets(items_df, 2, closed_only=True).where("item = 'a'")
    assert rows(top_df, "rank", "itemset") == [(1, list("abc")), (2, list("abcxyz"))]


def test_oversized_basket_counts_toward_support_without_pair_expansion(pruning_spark):
    rng = random.Random(6)
    catalogue = [f"item{i:03d}" for i in range(120)]
    baskets = [
        catalogue[:100],
        *(sorted(rng.sample(catalogue[80:], 3)) for _ in range(90)),
    ]
    supports = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    items_df = make_basket_rows(pruning_spark, baskets)
    result = rows(
        reduce_frequent_pairs(
            items_df,
            ["basket_id"],
            2,
            lambda pairs_df: pairs_df.groupBy("item_a", "item_b").count(),
        )
    )
    assert [row for row in result if row[2] >= 2] == sorted(
        (*pair, n) for pair, n in supports.items() if n >= 2
    )
    assert len(result) < len(supports) / 10


def test_sequences_match_brute_force_with_skewed_users(splitting_spark):
    rng = random.Random(8)
    histories = [
        [
            (rng.randint(1, 6), rng.choice("abcdefghijklmn" if user < 4 else "abcdefg"))
            for _ in range(size)
        ]
        for user, size in enumerate([40] * 4 + [5] * 25)
    ]
    supports = Counter(
        sequence
        for history in histories
        for sequence in {
            tuple(item for _, item in events)
            for size in (2, 3)
            for events in combinations(sorted(history), size)
            if len({day for day, _ in events}) == size
        }
    )
    purchases = [
        (user, item, datetime(2024, 1, day))
        for user, history in enumerate(histories)
        for day, item in history
    ]
    purchases += [(None, "a", datetime(2024, 1, 1)), (5, "a", None)]
    result_df = frequent_sequences(
        splitting_spark.createDataFrame(purchases, ["user_id", "item", "event_time"]), 3
    )
    assert rows(result_df) == sorted(
        (list(sequence), n) for sequence, n in supports.items() if n >= 3
    )
