"""Test incremental table maintenance with late, duplicate and interrupted batches."""

import random
from datetime import date, datetime
from itertools import combinations

import pytest

from shelfmate.plans import maintenance
from shelfmate.plans.incremental_similarity import IncrementalSimilarity
from shelfmate.sources.files import Folder
from shelfmate.sources.ledger import VersionedTableStore
from shelfmate.sources.tables import SCHEMAS
from tests.support import rows

DAY = date(2024, 1, 1)


def log(spark, *events):
    records = [
        (user, item, pref, hour and datetime(2024, 1, 1, hour), DAY)
        for user, item, pref, hour in events
    ]
    return spark.createDataFrame(records, SCHEMAS["preferences"])


def simulate_crash_before_publish(operation):
    """Run an operation and interrupt it after it writes its data but before it commits."""

    def raise_interrupt(*args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_json", raise_interrupt)
        operation()


def test_late_events_do_not_restore_deleted_ratings(spark, tmp_path):
    table = maintenance.CurrentRatings(spark, str(tmp_path))
    table.merge(log(spark, (1, 10, 0.0, 9), (1, 11, 2.0, 9), (1, 12, 5.0, None)))
    late_df = log(spark, (1, 10, 4.0, 8), (1, 11, 3.0, 9), (1, 13, None, 1))
    simulate_crash_before_publish(lambda: table.merge(late_df))
    assert rows(table.live(), "item_id", "pref") == [(11, 2.0)]
    table.merge(late_df)
    table.merge(late_df)
    assert rows(table.live(), "item_id", "pref") == [(11, 3.0), (13, 1.0)]
    assert rows(table.ignored(), "item_id") == [(12,)]


def test_matrix_merge_handles_out_of_order_and_duplicate_updates(spark, tmp_path):
    def make_update(sequence_number, *cells):
        return spark.createDataFrame(
            [(sequence_number, 1, list(cells), DAY)], SCHEMAS["matrix_updates"]
        )

    matrix = maintenance.StoredMatrix(spark, str(tmp_path))
    matrix.start(
        spark.createDataFrame([(1, 9, [(1, 1.0), (2, 2.0)])], SCHEMAS["matrix_rows"])
    )
    for batch_df in (
        make_update(7, (1, -7.0), (2, 0.0)),
        make_update(3, (1, 3.0), (4, 3.0)),
        make_update(3, (1, 3.0), (4, 3.0)),
    ):
        matrix.merge(batch_df)
    assert rows(matrix.cells()) == [(1, 1, -7.0, 7), (1, 2, 2.0, None), (1, 4, 3.0, 3)]


def test_window_advance_is_idempotent_and_needs_only_new_and_expired_days(
    spark, tmp_path
):
    items_by_day = {1: ["a", "b", "c"], 3: ["a", "b"], 4: ["a", "b", "d"]}
    records = [
        (day, None, items, None, date(2024, 1, day))
        for day, items in items_by_day.items()
    ]
    baskets_df = spark.createDataFrame(records, SCHEMAS["baskets"])
    window = maintenance.SlidingPairSupports(spark, str(tmp_path))
    window.start(baskets_df, date(2024, 1, 3), days=3)
    new_and_expired_df = baskets_df.where("basket_id != 3")
    simulate_crash_before_publish(
        lambda: window.advance_to(new_and_expired_df, date(2024, 1, 5))
    )
    for _ in range(2):
        maintenance.SlidingPairSupports(spark, str(tmp_path)).advance_to(
            new_and_expired_df, date(2024, 1, 5)
        )
    assert rows(window.supports()) == [("a", "b", 2), ("a", "d", 1), ("b", "d", 1)]
    assert window.last_day == date(2024, 1, 5)


def test_similarity_updates_when_only_one_item_gains_a_user(spark, tmp_path):
    model = IncrementalSimilarity(spark, str(tmp_path))
    model.update(
        log(spark, *((user, item, None, 1) for user in (1, 2) for item in (10, 11, 12)))
    )
    batch_df = log(spark, (3, 10, None, 1), (1, 11, None, 1))
    model.update(batch_df)
    model.update(batch_df)
    assert rows(model.similarities()) == [
        (10, 11, 2, 2 / 3),
        (10, 12, 2, 2 / 3),
        (11, 12, 2, 1.0),
    ]


def test_user_becoming_a_hot_key_is_counted_once_without_pair_expansion(
    splitting_spark, tmp_path
):
    model = IncrementalSimilarity(splitting_spark, str(tmp_path))
    rng = random.Random(3)
    users_by_item = {item: set() for item in range(60)}
    for crawled_items in (range(6), range(4, 50), range(45, 60)):
        interactions = [(0, item) for item in crawled_items] + [
            (rng.randint(1, 15), rng.randrange(60)) for _ in range(25)
        ]
        model.update(
            log(
                splitting_spark,
                *(
                    (user, item, None, 1)
                    for user, item in [*interactions, (1, 2), (1, 3)]
                )
            )
        )
        for user, item in [*interactions, (1, 2), (1, 3)]:
            users_by_item[item].add(user)
    overlaps = {
        (a, b): len(users_by_item[a] & users_by_item[b])
        for a, b in combinations(users_by_item, 2)
    }
    expected = [
        (a, b, n, n / len(users_by_item[a] | users_by_item[b]))
        for (a, b), n in overlaps.items()
        if n >= 2
    ]
    assert rows(model.similarities()) == expected
    assert (
        VersionedTableStore(splitting_spark, str(tmp_path))
        .read("overlaps")
        .where("item_a < item_b")
        .count()
        < len(overlaps) / 4
    )


def test_merging_diff_reproduces_new_lists(spark, tmp_path):
    schema = "l_item string, r_item string, rank int, support bigint"
    old_df = spark.createDataFrame(
        [("a", "b", 1, 5), ("a", "c", 2, 2), ("b", "a", 1, 5)], schema
    )
    new_df = spark.createDataFrame(
        [("a", "d", 1, 6), ("a", "b", 2, 5), ("b", "a", 1, 5)], schema
    )
    changes_df = maintenance.diff_lists(old_df, new_df)
    assert rows(changes_df, "r_item", "change") == [
        ("b", "update"),
        ("c", "delete"),
        ("d", "insert"),
    ]
    serving_lists = maintenance.ServingLists(spark, str(tmp_path))
    serving_lists.start(old_df, DAY)
    for _ in range(2):
        serving_lists.merge(changes_df, date(2024, 1, 8))
        assert rows(serving_lists.lists()) == rows(new_df)
