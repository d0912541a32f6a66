"""Tests that counts stay exact with 50 or more oversized groups, without generating or storing their pairs."""

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import combinations, permutations

import pytest

from shelfmate.mining import follow_ups, giants, pairs, sequences
from shelfmate.mining.giants import OversizedGroupSets, giant_sets
from shelfmate.models import embeddings
from shelfmate.plans.incremental_similarity import IncrementalSimilarity
from shelfmate.recommend.lists import bought_after_viewing
from shelfmate.sources.ledger import VersionedTableStore
from shelfmate.streaming.baskets import PairRules
from tests.support import rows
from tests.test_streaming import make_timestamp, basket, deliver

LARGE_SET_SIZE = 90


def make_bulk_orders(count, catalogue_size, seed=0):
    """Generate oversized groups with little overlap, followed by small groups that each share items with one."""
    rng = random.Random(seed)
    oversized_groups = [
        rng.sample(range(catalogue_size), LARGE_SET_SIZE) for _ in range(count)
    ]
    return oversized_groups + [
        [
            *rng.sample(rng.choice(oversized_groups), 2),
            rng.randrange(catalogue_size + 9),
        ]
        for _ in range(200)
    ]


@pytest.mark.parametrize(
    "session_name, least",
    [("pruning_spark", 1), ("pruning_spark", 3), ("large_data_spark", 2)],
)
def test_multiword_bitsets_return_exactly_the_pairs_meeting_min_support(
    session_name, least, request
):
    session = request.getfixturevalue(session_name)
    rng = random.Random(least)
    item_groups = {
        item: {0, 1, *rng.sample(range(150), rng.choice([1, 3, 12]))} - {item % 4}
        for item in range(150)
    }
    item_groups |= {150: set(range(150)), 151: item_groups[0], 152: {63, 127}}
    members_df = session.createDataFrame(
        [(group_id, item) for item in item_groups for group_id in item_groups[item]],
        ["giant", "item"],
    )
    group_sets = OversizedGroupSets(giant_sets(members_df))
    shared_groups = {
        (a, b): item_groups[a] & item_groups[b]
        for a in item_groups
        for b in item_groups
    }
    expected = sorted(
        pair for pair, group_ids in shared_groups.items() if len(group_ids) >= least
    )
    assert rows(group_sets.pairs(least)) == expected
    item_filter_df = session.createDataFrame([(151,), (7,), (999,)], ["item"])
    assert rows(group_sets.pairs(least, item_filter_df)) == [
        pair for pair in expected if pair[0] in (7, 151)
    ]

    query_pairs = [(150, 152), (152, 150), (3, 4), (3, 999)]
    pairs_df = session.createDataFrame(query_pairs, ["item_a", "item_b"])
    assert rows(group_sets.with_support(pairs_df)) == sorted(
        (*pair, len(shared_groups.get(pair, ()))) for pair in query_pairs
    )
    assert rows(group_sets.holders(pairs_df)) == sorted(
        (*pair, group_id)
        for pair in query_pairs
        for group_id in shared_groups.get(pair, ())
    )


def test_streaming_rules_are_exact_with_seventy_oversized_baskets(
    pruning_spark, tmp_path, matches_of
):
    job = PairRules(pruning_spark, str(tmp_path))
    groups = make_bulk_orders(70, 4000)
    join_sizes = matches_of(giants)
    baskets = [
        basket(basket_id, [f"{item:04}" for item in items], None, 1)
        for basket_id, items in enumerate(groups)
    ]
    for batch in (baskets[::2], baskets[1::2] + baskets[:4]):
        deliver(job, baskets=batch)
    supports = Counter(
        pair for record in baskets for pair in combinations(sorted(set(record[2])), 2)
    )
    actual = rows(job.result().where("l_item < r_item"), "l_item", "r_item", "support")
    assert actual == sorted(
        (*pair, support) for pair, support in supports.items() if support >= 2
    )
    assert job.tables.read("supports").count() <= 3 * 200
    assert sum(join_sizes) < 70 * LARGE_SET_SIZE**2 / 10


def test_support_sweep_is_exact_with_fifty_oversized_baskets_and_quantities(
    pruning_spark, matches_of
):
    baskets = [Counter(items + items[:2]) for items in make_bulk_orders(50, 40_000)]
    supports = Counter()
    for quantities in baskets:
        supports.update(
            {
                (a, b): quantities[a] * quantities[b]
                for a, b in permutations(quantities, 2)
            }
        )
    records = [
        (basket_id, *entry)
        for basket_id, quantities in enumerate(baskets)
        for entry in quantities.items()
    ]
    join_sizes = matches_of(pairs, giants)
    result_df = pairs.partner_counts(
        pruning_spark.createDataFrame(records, ["basket_id", "item", "units"]),
        (1, 2, 3),
    )
    expected_counts = [
        Counter(a for (a, _), support in supports.items() if support >= min_support)
        for min_support in (1, 2, 3)
    ]
    assert rows(result_df) == sorted(
        (item, *(counts[item] for counts in expected_counts))
        for item in expected_counts[0]
    )
    assert sum(join_sizes) < len(supports) / 20


def test_sequences_are_exact_with_fifty_bulk_buyers(pruning_spark, matches_of):
    histories = make_bulk_orders(50, 3000)
    join_sizes = matches_of(sequences, giants)
    histories[:3] = [[9000, *items, 9000] for items in histories[:3]]
    pair_counts = Counter(
        pair for items in histories for pair in set(combinations(items, 2))
    )
    frequent_pairs = {pair for pair, num_users in pair_counts.items() if num_users >= 2}
    triple_counts = Counter()
    for items in histories:
        prefix_positions = (
            (i, j)
            for i, j in combinations(range(len(items)), 2)
            if (items[i], items[j]) in frequent_pairs
        )
        triple_counts.update(
            {
                (items[i], items[j], last)
                for i, j in prefix_positions
                for last in items[j + 1 :]
            }
        )
    purchases = [
        (user, item, make_timestamp(1, position))
        for user, items in enumerate(histories)
        for position, item in enumerate(items)
    ]
    result_df = sequences.frequent_sequences(
        pruning_spark.createDataFrame(purchases, ["user_id", "item", "event_time"]), 2
    )
    assert rows(result_df) == sorted(
        (list(sequence), num_users)
        for sequence, num_users in (pair_counts + triple_counts).items()
        if num_users >= 2
    )
    assert max(join_sizes) < 50 * LARGE_SET_SIZE**2 / 10


def test_purchases_after_views_are_exact_without_expanding_heavy_user_pairs(
    pruning_spark, monkeypatch
):
    rng = random.Random(5)
    row_counts = []
    original_total = follow_ups._total

    def make_events(user, count):
        # Users 0 to 2 are heavy users whose item ranges overlap at the boundaries.
        items = (
            range(280 * user, 280 * user + 300)
            if user < 3
            else rng.sample(range(900), count)
        )
        return [
            (user, item, make_timestamp(1, 10 * rng.randrange(18)))
            for item in [*items, *items[:2]]
        ]

    views, purchases = (
        [event for user in range(80) for event in make_events(user, count)]
        for count in (8, 3)
    )
    view_purchase_pairs = {
        (user, viewed_item, str(bought_item))
        for user, viewed_item, view_time in views
        for buyer, bought_item, purchase_time in purchases
        if user == buyer
        and timedelta(0) <= purchase_time - view_time <= timedelta(hours=1)
    }
    candidates_by_item = {}
    for (viewed_item, bought_item), num_users in Counter(
        pair[1:] for pair in view_purchase_pairs
    ).items():
        candidates_by_item.setdefault(viewed_item, []).append((-num_users, bought_item))

    monkeypatch.setattr(
        follow_ups,
        "_total",
        lambda counts_df: row_counts.append(counts_df.count())
        or original_total(counts_df),
    )
    views_df = pruning_spark.createDataFrame(
        views, ["user_id", "item_id", "event_time"]
    )
    purchases_df = pruning_spark.createDataFrame(
        purchases, "user_id bigint, item string, event_time timestamp"
    )
    result_df = bought_after_viewing(views_df, purchases_df, timedelta(hours=1), 3)
    assert rows(result_df, "viewed_item", "rank", "bought_item", "n_users") == [
        (item, rank, candidate, -neg_num_users)
        for item, candidates in sorted(candidates_by_item.items())
        for rank, (neg_num_users, candidate) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    assert max(row_counts) < len(view_purchase_pairs) / 2


def test_incremental_similarities_are_exact_as_fifty_histories_become_oversized(
    pruning_spark, tmp_path
):
    model = IncrementalSimilarity(pruning_spark, str(tmp_path))
    groups = make_bulk_orders(50, 4000)
    for batch_slice in (slice(2), slice(1, 80), slice(75, None)):
        interactions = [
            (user, item)
            for user, items in enumerate(groups)
            for item in items[batch_slice]
        ]
        model.update(
            pruning_spark.createDataFrame(interactions, ["user_id", "item_id"])
        )
    item_counts = Counter(item for items in groups for item in set(items))
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, overlap, overlap / (item_counts[a] + item_counts[b] - overlap))
        for (a, b), overlap in pair_counts.items()
        if overlap >= 2
    ]
    assert rows(model.similarities()) == sorted(expected)
    assert (
        VersionedTableStore(pruning_spark, str(tmp_path)).read("overlaps").count()
        < len(pair_counts) / 10
    )


def test_embeddings_use_one_matrix_cell_per_item_of_oversized_basket(
    spark, monkeypatch
):
    cell_counts = []
    original_factorize = embeddings.factorize

    def factorize_spy(cells_df, *args):
        cell_counts.append(cells_df.count())
        return original_factorize(cells_df, *args)

    monkeypatch.setattr(embeddings, "factorize", factorize_spy)
    items_df = spark.range(20_000).selectExpr(
        "explode(array(-1, id DIV 4)) AS basket_id", "string(id) AS item"
    )
    result_df = embeddings.basket_embeddings(
        items_df, 2, replace(embeddings.THEMES, rank=3, iterations=1)
    )
    assert rows(result_df.groupBy("n_baskets").count()) == [
        (2, 20_000)
    ] and cell_counts == [40_000]
