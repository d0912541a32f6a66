"""Tests comparing skew-safe joins, ranking and sampling with their naive equivalents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmate.operators.joins import join_and_reduce, lookup, reduce_pairs
from shelfmate.operators.matrices import pack_vector_segments
from shelfmate.operators.preferences import sample_cells
from shelfmate.operators.ranking import (
    score_desc_order,
    global_rank,
    top_k,
    top_k_with_cutoff,
)
from shelfmate.sources.scratch import store
from tests.support import run_in_parallel, get_physical_plan, rows


def make_skewed_df(spark, num_rows, value_col):
    """Build a DataFrame in which a third of the rows have key 0 and some keys are null."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, nullif(1 + id % 41, 7)) AS key", f"id AS {value_col}"
    )


def test_tiled_lookup_matches_plain_join(shuffling_spark):
    facts_df = make_skewed_df(shuffling_spark, 900, "fact")
    lookup_df = shuffling_spark.range(60).selectExpr("id % 30 AS key", "id AS value")

    def check(how):
        assert Counter(lookup(facts_df, lookup_df, "key", how).collect()) == Counter(
            facts_df.join(lookup_df, "key", how).collect()
        )

    run_in_parallel(check, ["inner", "left", "semi", "anti"])


def test_hot_key_is_distributed_across_tasks(shuffling_spark):
    lookup_df = shuffling_spark.range(41).toDF("key")
    joined_df = lookup(
        make_skewed_df(shuffling_spark, 3000, "fact"), lookup_df, "key"
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = Counter(row.task for row in joined_df.collect() if row.key == 0)
    assert rows_per_task.total() == 1000 and max(rows_per_task.values()) < 300


def test_table_is_broadcastable_only_if_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    assert store(session.range(20)).broadcastable
    assert not store(
        session.range(20).selectExpr("array(repeat('x', 1000)) AS texts")
    ).broadcastable
    assert not store(session.range(2000)).broadcastable


def test_join_and_reduce_strategies_match_plain_join(spark, shuffling_spark):
    def aggregate(matches_df):
        return matches_df.groupBy("owner").agg(F.count("*"), F.sum("value"))

    def check(session):
        left = make_skewed_df(session, 150, "number").selectExpr(
            "key", "if(number < 60, -1, number) AS owner"
        )
        right = make_skewed_df(session, 60, "value")
        assert rows(join_and_reduce(left, right, "key", "owner", aggregate)) == rows(
            aggregate(left.join(right, "key"))
        )

    run_in_parallel(check, [spark, shuffling_spark])


@pytest.mark.parametrize("session_name", ["spark", "shuffling_spark"])
def test_pairs_are_partially_aggregated_before_shuffle(session_name, request, capsys):
    basket_items_df = (
        request.getfixturevalue(session_name)
        .range(120)
        .selectExpr("id % 20 AS basket", "id AS item")
    )
    counts_df = reduce_pairs(
        basket_items_df,
        "basket",
        "item",
        lambda df: df.groupBy("item_a", "item_b").count(),
    )
    plan = get_physical_plan(counts_df, capsys)
    assert "Exchange" not in plan[: plan.index("partial_count")]
    assert counts_df.count() == 20 * 15


def test_top_k_breaks_ties_and_reports_cutoff(spark):
    entries = [
        ("a", 3, 0.1 + 0.2),
        ("a", 1, 0.3),
        ("a", 2, 0.3),
        ("a", 4, 0.9),
        ("b", 1, -1.0),
    ]
    scores_df = spark.createDataFrame(entries, "key string, id int, score double")
    top_k_df = top_k_with_cutoff(
        scores_df, "key", score_desc_order("score", "id"), 2, "score"
    )
    assert rows(top_k_df, "key", "rank", "id", "cutoff") == [
        ("a", 1, 4, 0.3),
        ("a", 2, 1, 0.3),
        ("b", 1, 1, -1.0),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        top_k(scores_df, "key", ["id"], 0)


def test_top_k_limits_before_shuffle_or_in_two_stages(spark, capsys):
    numbers_df = make_skewed_df(spark, 9000, "number")
    assert "Partial" in get_physical_plan(
        top_k(numbers_df, "key", ["number"], 5), capsys
    )
    large_k_df = top_k(numbers_df, "key", ["number"], 1200).where("key = 0")
    assert rows(large_k_df, "rank", "number") == [(i + 1, 3 * i) for i in range(1200)]


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    ranked_df = global_rank(
        session.range(500).selectExpr("id", "id % 3 AS freq"), [F.desc("freq"), "id"]
    )
    assert rows(ranked_df, "rank", "id") == list(
        enumerate(sorted(range(500), key=lambda n: (-(n % 3), n)), start=1)
    )


def test_sampling_is_uniform_reproducible_and_independent_of_order(spark):
    cells_df = spark.range(20_000).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS item_id"
    )
    cases = [
        (cells_df, 1),
        (cells_df.orderBy(F.desc("item_id")).repartition(5), 1),
        (cells_df, 2),
    ]
    baseline, shuffled, reseeded = run_in_parallel(
        lambda case: rows(sample_cells(case[0], "user_id", 5, case[1]).frame), cases
    )
    assert baseline == shuffled != reseeded
    assert set(Counter(user for user, _ in baseline).values()) == {5}
    assert all(
        195 <= count <= 305 for count in Counter(item for _, item in baseline).values()
    )


def test_long_vectors_are_stored_in_segments(spark):
    entries_df = make_skewed_df(spark, 900, "position").dropna()
    segments = pack_vector_segments(
        entries_df, "key", {"position": "positions"}, size=50
    ).collect()
    assert max(len(row.positions) for row in segments) < 100
    assert sorted(
        (row.key, position) for row in segments for position in row.positions
    ) == rows(entries_df)
