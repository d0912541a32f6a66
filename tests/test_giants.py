"""Hot keys and oversized groups: results must be exact and take far less work than a pairwise expansion."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate.kernels.branches import search_branches
from shelfmate.mining import pairs, sequences
from shelfmate.mining.itemsets import closed_itemsets
from shelfmate.operators import sessions
from shelfmate.operators.joins import join_and_reduce
from shelfmate.plans.incremental_similarity import IncrementalSimilarity
from shelfmate.plans.phases import PhaseRange
from shelfmate.plans.row_similarity import run_row_similarity
from shelfmate.similarity import approximate, shortlists, trie
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.search import find_nearest_neighbours
from shelfmate.sources.ledger import VersionedTableStore
from shelfmate.sources.tables import SCHEMAS
from shelfmate.streaming.baskets import PairRules
from shelfmate.streaming.browsing import CovisitedPairs
from tests.support import make_basket_rows, run_in_parallel, rows
from tests.test_similarity import (
    make_cells_df,
    assert_neighbours_match_reference,
    make_skewed_matrix,
    reference_scores,
)
from tests.test_streaming import make_timestamp, basket, deliver, view


@pytest.mark.parametrize("session_name", ["pruning_spark", "large_data_spark"])
def test_skewed_reduce_key_is_distributed_across_tasks(session_name, request):
    session = request.getfixturevalue(session_name)
    left = session.range(3000).selectExpr(
        "id % 1000 AS key", "if(id % 3 = 0, -1, id) AS owner"
    )
    right = session.range(30_000).selectExpr("id % 1000 AS key", "id AS value")
    joined_df = join_and_reduce(
        left,
        right,
        "key",
        "owner",
        lambda df: df.withColumn("task", F.spark_partition_id()),
    )
    rows_per_task = [count for _, count in rows(joined_df.groupBy("task").count())]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 8000


def test_overlapping_crawlers_avoid_pairwise_expansion(
    pruning_spark, large_data_spark, matches_of
):
    def check(case):
        session, num_crawlers, measure, values = case
        rng, matrix = random.Random(num_crawlers), {}
        for row in range(330):
            columns = [
                *(n for n in range(num_crawlers) if rng.random() < 0.85),
                *rng.sample(range(9, 400), row % 3),
            ]
            matrix[row] = {column: rng.choice(values) for column in columns or [0]}
        assert_neighbours_match_reference(
            find_nearest_neighbours(
                make_cells_df(session, matrix), Comparison(measure), 3
            ),
            matrix,
            Comparison(measure),
            3,
        )

    match_counts = matches_of(shortlists, trie)
    cases = [
        (2, "euclidean", [-1.0, 1.0, 2.0]),
        (3, "cosine", [1.0]),
        (3, "loglikelihood", [1.0]),
    ]
    run_in_parallel(
        check,
        [
            (large_data_spark, 2, "tanimoto", [1.0]),
            *((pruning_spark, *case) for case in cases),
        ],
    )
    assert len(match_counts) == 24 and max(match_counts) < 330**2 / 3


def test_row_similarity_stores_all_pairs_with_or_without_pruning(
    spark, large_data_spark, tmp_path
):
    matrix = make_skewed_matrix()
    comparison = Comparison("cosine")
    vectors = [(row, 200, list(vector.items())) for row, vector in matrix.items()]
    spark.createDataFrame(vectors, SCHEMAS["matrix_rows"]).write.parquet(
        f"{tmp_path}/matrix"
    )
    for name, session in {"plain": spark, "pruned": large_data_spark}.items():
        paths = f"{tmp_path}/matrix", f"{tmp_path}/unused", f"{tmp_path}/{name}"
        run_row_similarity(session, *paths, comparison, 2, PhaseRange(last="pairwise"))
        stored_pairs = rows(
            spark.read.parquet(f"{tmp_path}/{name}/pairwise"), "row_a", "row_b"
        )
        assert stored_pairs == sorted(
            (a, b) for a, b in reference_scores(matrix, comparison) if a < b
        )


def test_larger_crawler_in_later_batch_avoids_pairwise_expansion(
    splitting_spark, tmp_path
):
    model = IncrementalSimilarity(splitting_spark, str(tmp_path))
    for items_by_user in (
        {1: range(20), 7: [0, 1]},
        {2: range(17, 200), 8: [150, 151]},
        {9: [17]},
    ):
        cells = [
            (user, item) for user, items in items_by_user.items() for item in items
        ]
        model.update(
            splitting_spark.createDataFrame(cells, "user_id bigint, item_id bigint")
        )
    expected = [(0, 1, 1), (17, 18, 2 / 3), (17, 19, 2 / 3), (18, 19, 1), (150, 151, 1)]
    assert (
        rows(model.similarities().where("shared_users = 2").drop("shared_users"))
        == expected
    )
    overlaps_df = (
        VersionedTableStore(splitting_spark, str(tmp_path))
        .read("overlaps")
        .where("item_a < item_b")
    )
    assert rows(overlaps_df) == [
        (0, 1, 1),
        (17, 18, 0),
        (17, 19, 0),
        (18, 19, 0),
        (150, 151, 1),
    ]


def test_streaming_rules_do_not_store_pairs_from_oversized_baskets(
    splitting_spark, tmp_path
):
    job = PairRules(splitting_spark, str(tmp_path))
    catalogue = [f"{number:03}" for number in range(200)]
    deliver(
        job,
        baskets=[
            basket(1, catalogue[:101], None, 1),
            basket(2, ["150", "151"], None, 1),
        ],
    )
    deliver(
        job,
        baskets=[
            basket(3, catalogue[99:], None, 2),
            basket(4, ["000", "001", "199"], None, 2),
        ],
    )
    actual = rows(job.result().where("l_item < r_item"), "l_item", "r_item", "support")
    assert actual == [("000", "001", 2), ("099", "100", 2), ("150", "151", 2)]
    assert job.tables.read("supports").count() == 4


def test_cooccurring_items_in_oversized_baskets_are_counted_by_equivalence_class(
    pruning_spark, matches_of
):
    rng = random.Random(1)
    match_counts = matches_of(pairs)
    baskets = [
        Counter([*range(start, start + 200), *rng.sample(range(300), 20)])
        for start in (0, 50, 100)
    ]
    baskets += [Counter(rng.choices(range(320), k=3)) for _ in range(150)]
    supports = Counter()
    for units in baskets:
        supports.update(
            {(a, b): units[a] * units[b] for a, b in permutations(units, 2)}
        )
    entries = [
        (basket_id, *entry)
        for basket_id, units in enumerate(baskets)
        for entry in units.items()
    ]
    sweep_df = pairs.sweep_min_support(
        pruning_spark.createDataFrame(entries, ["basket_id", "item", "units"]),
        (1, 3, 5),
    )
    list_sizes = {
        threshold: Counter(
            a for (a, _), support in supports.items() if support >= threshold
        )
        for threshold in (1, 3, 5)
    }
    assert rows(sweep_df.drop("frequent_items")) == [
        (
            threshold,
            sizes.total(),
            len(sizes),
            sum(min(size, 50) for size in sizes.values()),
        )
        for threshold, sizes in list_sizes.items()
    ]
    assert sum(match_counts) < len(supports) / 20


def test_sequences_avoid_pairwise_expansion_when_heavy_user_count_exceeds_min_support(
    pruning_spark, matches_of
):
    # Six heavy users share four items. Each of their other items has two more buyers, so all meet the minimum support.
    rng = random.Random(3)
    match_counts = matches_of(sequences)
    histories = [
        [*rng.sample(range(4), 4), *range(100 * user, 100 * user + 80), 0]
        for user in range(1, 7)
    ]
    histories += [
        list(range(start, start + 4)) for start in range(100, 700, 4) for _ in range(2)
    ] + [[0, 1, 2]]
    support = Counter(
        sequence
        for items in histories
        for size in (2, 3)
        for sequence in set(combinations(items, size))
    )
    purchases = [
        (user, item, make_timestamp(1, step))
        for user, items in enumerate(histories)
        for step, item in enumerate(items)
    ]
    sequences_df = sequences.frequent_sequences(
        pruning_spark.createDataFrame(purchases, ["user_id", "item", "event_time"]), 3
    )
    assert rows(sequences_df) == sorted(
        (list(sequence), count) for sequence, count in support.items() if count >= 3
    )
    assert max(match_counts) < 80**2


def test_duplicate_rows_are_hashed_and_verified_once(spark, matches_of):
    match_counts = matches_of(approximate)
    matrix = {row: dict.fromkeys(range(4 + row % 2), 1.0) for row in range(80)}
    expected = [(a, b, 0.8 if (a + b) % 2 else 1.0) for a, b in combinations(matrix, 2)]
    assert rows(approximate.minhash_pairs(make_cells_df(spark, matrix))) == expected
    assert match_counts == [4]


def test_covisits_join_only_time_buckets_affected_by_batch(spark, tmp_path, matches_of):
    job = CovisitedPairs(spark, str(tmp_path))
    match_counts = matches_of(sessions)
    deliver(
        job,
        preferences=[
            *(view(1, item, make_timestamp(1), 1) for item in range(40)),
            view(1, 50, make_timestamp(2), 2),
        ],
    )
    deliver(
        job, preferences=[view(1, 51, make_timestamp(2) - timedelta(minutes=10), 2)]
    )
    assert job.result().count() == 40 * 39 // 2 + 1
    assert match_counts[0] > 1600 and match_counts[1] < 5


def test_dense_branch_is_split_for_redistribution_across_tasks(splitting_spark):
    # Every basket lacks one item, so every subset is closed.
    catalogue = list("abcdefghijk")
    baskets = [
        [item for item in catalogue if item != missing_item]
        for missing_item in catalogue
    ]
    subsets = (
        list(subset)
        for size in range(1, 11)
        for subset in combinations(catalogue, size)
    )
    actual = rows(closed_itemsets(make_basket_rows(splitting_spark, baskets), 1))
    assert actual == sorted(
        (subset, 11 - len(subset), len(subset) == 10) for subset in subsets
    )

    items_type = pa.list_(pa.string())
    int_type = pa.int64()
    branch_fields = {"core": items_type, "implied": items_type, "floor": int_type}
    entry_fields = {"earlier": items_type, "later": items_type, "copies": int_type}
    entries = [{"earlier": [], "later": items, "copies": 1} for items in baskets]
    input_batch = pa.record_batch(
        [[[]], [[]], [1], [entries]],
        pa.schema({**branch_fields, "baskets": pa.list_(pa.struct(entry_fields))}),
    )
    schema = pa.schema(
        {**branch_fields, **entry_fields, "support": int_type, "extendable": pa.bool_()}
    )
    output_rows = pa.Table.from_batches(
        search_branches(iter([input_batch]), True, 1000, schema)
    ).to_pylist()
    assert (
        len({tuple(row["core"]) for row in output_rows if row["support"] is None}) == 55
    )
    assert sum(row["support"] is not None for row in output_rows) == 12
