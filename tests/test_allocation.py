"""Tests for mailing allocation under quotas, compared with a single-pass greedy reference."""

import logging
import random
from collections import Counter

import pytest
from shelfmate.recommend.allocation import allocate
from tests.support import rows

CANDIDATES_SCHEMA = "user_id bigint, item_id bigint, score double"


def reference_allocation(sorted_candidates, per_user, per_item):
    user_counts = Counter()
    item_counts = Counter()
    assignments = []
    for user, item, score in sorted_candidates:
        if user_counts[user] < per_user and item_counts[item] < per_item:
            user_counts[user] += 1
            item_counts[item] += 1
            assignments.append((user, item, user_counts[user], pytest.approx(score)))
    return sorted(assignments)


def assert_matches_reference(session, candidates, *quotas):
    sorted_candidates = sorted(
        candidates, key=lambda candidate: (-round(candidate[2], 9), *candidate[:2])
    )
    assert rows(
        allocate(session.createDataFrame(candidates, CANDIDATES_SCHEMA), *quotas)
    ) == reference_allocation(sorted_candidates, *quotas)


@pytest.mark.parametrize("session_name", ["splitting_spark", "large_data_spark"])
def test_oversubscribed_items_and_ties_match_greedy_reference(session_name, request):
    rng = random.Random(0)
    scores = [0.1 + 0.2, 0.3, 0.0, -1.0, *range(1, 9)]
    user_item_pairs = {
        (user, int(60 ** rng.random())) for user in range(-100, 100) for _ in range(12)
    }
    candidates = [
        (user, item, float(rng.choice(scores)))
        for user, item in sorted(user_item_pairs)
    ]
    assert_matches_reference(request.getfixturevalue(session_name), candidates, 2, 5)


def test_long_dependency_chain_converges_in_few_iterations(spark, caplog):
    with caplog.at_level(logging.INFO, "shelfmate.recommend.allocation"):
        assert_matches_reference(
            spark, [(i // 2, (i + 1) // 2, -float(i)) for i in range(2000)], 1, 1
        )
    assert len(caplog.records) == 2


def test_accepts_empty_input_and_rejects_zero_quota(spark):
    assert_matches_reference(spark, [], 3, 20)
    with pytest.raises(ValueError, match="per_item"):
        allocate(spark.createDataFrame([], CANDIDATES_SCHEMA), per_item=0)


def test_cli_allocates_capped_item_to_highest_scoring_user(spark, job, tmp_path):
    spark.createDataFrame(
        [(1, 10), (2, 10), (2, 11)], ["user_id", "item_id"]
    ).write.parquet(f"{tmp_path}/log")
    neighbours = [(10, 12, 0.5), (11, 12, 0.25), (10, 11, 0.125)]
    spark.createDataFrame(
        neighbours, ["item_id", "neighbour_id", "similarity"]
    ).write.parquet(f"{tmp_path}/lists")
    path_args = f"--log {tmp_path}/log --neighbours {tmp_path}/lists --output {tmp_path}/mailing"
    assert job(f"mailing {path_args} --per-item 1") == {"offers": 2}
    assert rows(spark.read.parquet(f"{tmp_path}/mailing")) == [
        (1, 11, 1, 0.125),
        (2, 12, 1, 0.75),
    ]
