"""Large-table code paths: operators must match a naive computation while shuffling little data."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import combinations, combinations_with_replacement

import pytest

from shelfmate import limits
from shelfmate.graph import walks
from shelfmate.mining import sequences
from shelfmate.operators import joins, products
from shelfmate.plans import indexed_similarity
from shelfmate.plans.incremental_similarity import IncrementalSimilarity
from shelfmate.queries.matrices import WEIGHTED_JACCARD
from shelfmate.similarity import blocks, index, search, shortlists, trie
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import TANIMOTO
from shelfmate.similarity.search import find_nearest_neighbours, find_similar_pairs
from shelfmate.sources import scratch
from shelfmate.sources.ledger import VersionedTableStore
from tests.support import make_basket_rows, run_in_parallel, get_physical_plan, rows
from tests.test_blocks import make_uniform_matrix
from tests.test_crawlers import (
    dense_to_cells_df,
    make_crawler_matrix,
    reference_neighbour_lists,
)
from tests.test_similarity import (
    make_cells_df,
    assert_neighbours_match_reference,
    make_skewed_matrix,
    reference_scores,
)


@pytest.fixture
def session(spark):
    """Return a session that uses packed block multiplication even for small matrices."""
    session = spark.newSession()
    session.conf.set(limits.BLOCK_CELLS_KEY, 0)
    return session


def has_shuffle_after_cross_join(df, capsys):
    return "Exchange" in get_physical_plan(df, capsys).partition("CartesianProduct")[0]


def test_neighbours_are_ranked_without_shuffle_after_cross_join(session, capsys):
    matrix = make_uniform_matrix()
    matrix |= {-i: matrix[0] for i in range(1, 7)}

    def check(comparison):
        neighbours_df = find_nearest_neighbours(
            make_cells_df(session, matrix), comparison, 3
        )
        assert_neighbours_match_reference(neighbours_df, matrix, comparison, 3)
        return neighbours_df

    results = run_in_parallel(
        check, [Comparison("cosine"), Comparison("tanimoto", 0.3, include_self=True)]
    )
    assert not any(
        has_shuffle_after_cross_join(neighbours_df, capsys) for neighbours_df in results
    )


def test_crawlers_exceeding_dense_pair_limit_are_counted_with_bitsets(
    session, matches_of, monkeypatch
):
    monkeypatch.setattr(blocks, "_DENSE_PAIRS_PER_CELL", 0)
    session.conf.set(limits.PRUNING_PAIRS_KEY, 0)
    match_counts = matches_of(index, shortlists, trie)

    def check(case):
        measure, matrix = case
        neighbours_df = find_nearest_neighbours(
            dense_to_cells_df(session, matrix), Comparison(measure), 5
        )
        actual = rows(neighbours_df, "row_id", "rank", "neighbour_id", "shared")
        assert [
            (row, neighbour) for row, _, neighbour, _ in actual
        ] == reference_neighbour_lists(matrix, measure, 5)
        assert all(
            shared == matrix[row] @ matrix[neighbour]
            for row, _, neighbour, shared in actual
        )

    run_in_parallel(
        check,
        [
            ("loglikelihood", make_crawler_matrix(1500, 12, 0.8)),
            ("city_block", make_crawler_matrix(700, 70, 0.3)),
        ],
    )
    assert not match_counts


@pytest.mark.parametrize(
    "need, is_joined",
    [(lambda n: n / 2, False), (lambda n: n * 0 + 5, False), (lambda n: 9 - n, True)],
)
def test_pruned_cooccurrences_are_counted_without_self_join_where_possible(
    spark, matches_of, need, is_joined
):
    rng = random.Random(1)
    match_counts = matches_of(index, joins)
    matrix = {
        row: dict.fromkeys(rng.sample(range(15), rng.randint(1, 12)), 1.0)
        for row in range(50)
    }
    expected = {"cooccurrences": 0, "pruned": 0}
    for a, b in combinations_with_replacement(matrix.values(), 2):
        expected[
            (
                "pruned"
                if len(a) < need(len(b)) or len(b) < need(len(a))
                else "cooccurrences"
            )
        ] += len(a.keys() & b)
    measure = replace(TANIMOTO, least_columns=lambda row, threshold: need(row.nnz))
    assert (
        MatrixIndex.build(
            make_cells_df(spark, matrix), Comparison(measure, 0.5)
        ).counters()
        == expected
    )
    assert bool(match_counts) == is_joined


def make_baskets_and_rules(session):
    """Return baskets, rules (l_item, r_item, confidence) with many ties, and a DataFrame for each."""
    rng = random.Random(4)
    items = [*"abcdefghijklé", "ab"]
    baskets = [set(rng.sample(items, rng.randint(1, 5))) for _ in range(60)] + [
        set(items),
        {"unknown"},
    ]
    rules = [
        (l_item, r_item, rng.randint(0, 4) / 4)
        for l_item in items
        for r_item in rng.sample(items, 4)
    ]
    rules_df = session.createDataFrame(rules, ["l_item", "r_item", "confidence"])
    return baskets, rules, (make_basket_rows(session, baskets), rules_df)


@pytest.mark.parametrize("giants", [0, 3])
def test_sequences_of_regular_users_are_counted_without_joining_events(
    session, matches_of, giants
):
    session.conf.set(limits.TASK_ROWS_KEY, 900)
    rng = random.Random(8)
    match_counts = matches_of(sequences)
    histories = [
        [(rng.randint(1, 7), rng.randrange(12)) for _ in range(12)] for _ in range(30)
    ]
    for heavy_user in range(giants):
        shared_events = list(enumerate([0, 20, 1, 21, 2, 20], start=1))
        histories.append(
            [
                *shared_events,
                *((1, 100 * (heavy_user + 1) + item) for item in range(30)),
            ]
        )
    support = Counter()
    for history in histories:
        subsequences = (
            seq
            for size in (2, 3)
            for seq in combinations(sorted(history), size)
            if len(dict(seq)) == size
        )
        support.update({tuple(item for _, item in seq) for seq in subsequences})
    events = [
        (user, item, datetime(2024, 1, day))
        for user, history in enumerate(histories)
        for day, item in history
    ]
    sequences_df = sequences.frequent_sequences(
        session.createDataFrame(events, ["user_id", "item", "event_time"]), 3
    )
    assert rows(sequences_df) == sorted(
        (list(sequence), count) for sequence, count in support.items() if count >= 3
    )
    assert sum(match_counts) < support.total() / 3


def test_pair_search_packs_matrix_once(session, capsys):
    matrix = make_uniform_matrix()
    comparison = Comparison("cosine", 0.6)
    pairs_df = find_similar_pairs(make_cells_df(session, matrix), comparison)
    scores = reference_scores(matrix, comparison)
    assert "Exchange" not in get_physical_plan(pairs_df, capsys)
    expected = [
        (a, b, pytest.approx(score))
        for (a, b), score in sorted(scores.items())
        if a < b
    ]
    assert expected and rows(pairs_df, "row_a", "row_b", "similarity") == expected


@pytest.mark.parametrize("task_rows, k", [(200, 3), (5000, 12)])
def test_top_k_from_pairs_prunes_before_ranking_without_losing_neighbours(
    session, monkeypatch, task_rows, k
):
    session.conf.set(limits.TASK_ROWS_KEY, task_rows)
    rng = random.Random(k)
    ranked_counts = []
    original_rank = search._rank
    scores = {
        pair: rng.randint(1, 200) / 200
        for pair in [*combinations_with_replacement(range(250), 2), (0, 999)]
    }
    candidates = {}
    for (a, b), score in scores.items():
        for row, neighbour in {(a, b), (b, a)}:
            candidates.setdefault(row, []).append((-score, neighbour))
    monkeypatch.setattr(
        search,
        "_rank",
        lambda df, *args: ranked_counts.append(df.count()) or original_rank(df, *args),
    )
    pairs_df = session.createDataFrame(
        [(*pair, scores[pair]) for pair in scores], ["row_a", "row_b", "similarity"]
    )
    assert rows(
        search.top_k_from_pairs(pairs_df, Comparison("cosine"), k),
        "row_id",
        "rank",
        "neighbour_id",
    ) == [
        (row, rank, neighbour)
        for row in sorted(candidates)
        for rank, (_, neighbour) in enumerate(sorted(candidates[row])[:k], start=1)
    ]
    assert sum(ranked_counts) < 2 * len(scores) / 3


def test_custom_measure_search_avoids_cooccurrence_join(block_spark, matches_of):
    comparison = Comparison(WEIGHTED_JACCARD)
    match_counts = matches_of(index, shortlists, trie)

    def check(matrix):
        assert_neighbours_match_reference(
            find_nearest_neighbours(make_cells_df(block_spark, matrix), comparison, 3),
            matrix,
            comparison,
            3,
        )

    binary_matrix = {
        row: dict.fromkeys(vector, 1.0) for row, vector in make_uniform_matrix().items()
    }
    duplicate_cols_matrix = {
        row: cells | {-1 - col: cells[col] for col in cells}
        for row, cells in make_skewed_matrix().items()
    }
    run_in_parallel(check, [binary_matrix, duplicate_cols_matrix])
    assert not match_counts


@pytest.mark.parametrize("band_blocks", [1, 32])
def test_random_walk_scores_are_summed_without_joining_adjacency_lists(
    session, matches_of, monkeypatch, band_blocks
):
    monkeypatch.setattr(products, "BAND_BLOCKS", band_blocks)
    session.conf.set(limits.TASK_ROWS_KEY, 50)
    rng = random.Random(2)
    match_counts = matches_of(walks)
    expected = []
    adjacency = {
        node: dict(zip(rng.sample(range(23), 3), (1, 1, 2))) for node in range(20)
    }
    for source in adjacency:
        scores, frontier = Counter(), [(source, 1.0)]
        for _ in range(3):
            frontier = [
                (target, mass * weight / 8)
                for current, mass in frontier
                for target, weight in adjacency.get(current, {}).items()
            ]
            for node, mass in frontier:
                scores[node] += mass
        top_nodes = sorted(
            scores.keys() - {source}, key=lambda node: (-scores[node], node)
        )[:5]
        expected += [
            (source, node, scores[node], node in adjacency[source])
            for node in top_nodes
        ]
    edges = [
        (source, *edge) for source in adjacency for edge in adjacency[source].items()
    ]
    neighbours_df = walks.find_random_walk_neighbours(
        session.createDataFrame(edges, ["source", "target", "weight"]), k=5
    )
    assert rows(neighbours_df) == sorted(expected) and not match_counts


def test_initial_load_is_stored_as_lists_and_updated_incrementally(session, tmp_path):
    session.conf.set(limits.TASK_ROWS_KEY, 400)
    model = IncrementalSimilarity(session, str(tmp_path))
    rng = random.Random(5)
    # Users -1 and -2 are heavy users in the first batch; user 0 becomes one in the second.
    first_batch = [
        (user, item) for user in range(40) for item in rng.sample(range(90), 6)
    ]
    first_batch += [(-1, item) for item in range(25)] + [
        (-2, item) for item in range(20, 45)
    ]
    second_batch = [(rng.randrange(35, 45), rng.randrange(90)) for _ in range(20)]
    second_batch += [(0, item) for item in range(43, 66)] + [
        (-1, item) for item in range(80, 85)
    ]
    for batch in (first_batch, second_batch):
        model.update(session.createDataFrame(batch, ["user_id", "item_id"]))
    users_by_item = [
        {user for user, item_id in first_batch + second_batch if item_id == item}
        for item in range(90)
    ]
    overlaps = {
        (a, b): len(users_by_item[a] & users_by_item[b])
        for a, b in combinations(range(90), 2)
    }
    expected = [
        (a, b, count, count / len(users_by_item[a] | users_by_item[b]))
        for (a, b), count in overlaps.items()
        if count >= 2
    ]
    assert rows(model.similarities()) == expected
    assert (
        VersionedTableStore(session, str(tmp_path)).read("overlaps").count()
        < 40 * 6 * 5 / 3
    )


def make_user_items_df(session, matrix):
    return make_cells_df(session, matrix).selectExpr(
        "col_id AS user_id", "row_id AS item_id"
    )


@pytest.mark.parametrize("measure", ["city_block", "loglikelihood"])
def test_skewed_matrix_neighbours_are_ranked_without_shuffle_after_cross_join(
    session, capsys, measure
):
    matrix = make_skewed_matrix()
    comparison = Comparison(measure)
    neighbours_df = find_nearest_neighbours(
        make_cells_df(session, matrix), comparison, 7
    )
    assert not has_shuffle_after_cross_join(neighbours_df, capsys)
    assert_neighbours_match_reference(neighbours_df, matrix, comparison, 7)


def test_indexed_model_is_written_without_shuffle_after_cross_join(
    session, tmp_path, capsys, monkeypatch
):
    matrix = make_uniform_matrix()
    comparison = Comparison("tanimoto")
    written_dfs = []
    monkeypatch.setattr(
        indexed_similarity, "write_table", lambda df, path: written_dfs.append(df)
    )
    indexed_similarity.write_indexed_model(
        make_user_items_df(session, matrix), str(tmp_path), comparison, 3
    )
    assert not has_shuffle_after_cross_join(written_dfs[-1], capsys)
    assert_neighbours_match_reference(written_dfs[-1], matrix, comparison, 3)


def test_long_neighbour_lists_are_not_shuffled_regardless_of_block_count(
    session, capsys, monkeypatch
):
    monkeypatch.setattr(products, "BAND_BLOCKS", 1)
    session.conf.set(limits.TASK_ROWS_KEY, 100)
    matrix = make_uniform_matrix()
    comparison = Comparison("loglikelihood")
    neighbours_df = find_nearest_neighbours(
        make_cells_df(session, matrix), comparison, 10
    )
    assert not has_shuffle_after_cross_join(neighbours_df, capsys)
    assert_neighbours_match_reference(neighbours_df, matrix, comparison, 10)


def test_neighbour_search_repacks_matrix_only_if_rows_are_skewed(session, capsys):
    comparison = Comparison("city_block")
    skewed_matrix = {
        row: dict.fromkeys(range(row, 60) if row < 4 else [row], 1.0)
        for row in range(60)
    }
    for matrix, should_repack in (
        (make_uniform_matrix(), False),
        (skewed_matrix, True),
    ):
        neighbours_df = find_nearest_neighbours(
            make_cells_df(session, matrix), comparison, 3
        )
        assert ("Exchange" in get_physical_plan(neighbours_df, capsys)) == should_repack
        assert_neighbours_match_reference(neighbours_df, matrix, comparison, 3)


@pytest.mark.parametrize("twins", [1, 2])
def test_users_are_fully_fingerprinted_only_if_many_are_likely_duplicates(
    session, monkeypatch, twins
):
    session.conf.set(limits.PRUNING_PAIRS_KEY, 0)
    rng = random.Random(3)
    merge_calls = []
    original_merge = index.merge_equal_columns
    monkeypatch.setattr(
        index,
        "merge_equal_columns",
        lambda cells: merge_calls.append(cells) or original_merge(cells),
    )
    items_by_user = [set(rng.sample(range(40), 25)) for _ in range(12)] * twins
    matrix = {
        item: {user: 1.0 for user, items in enumerate(items_by_user) if item in items}
        for item in range(40)
    }
    comparison = Comparison("tanimoto", 0.0)
    matrix_index = MatrixIndex.build(make_cells_df(session, matrix), comparison)
    assert len(merge_calls) == twins - 1 and matrix_index.load.matches == 12 * 25**2
    assert_neighbours_match_reference(
        search.find_nearest_neighbours_from_index(matrix_index, 3),
        matrix,
        comparison,
        3,
    )


def test_row_norms_are_not_joined_to_cells_when_too_large_to_broadcast(
    session, monkeypatch
):
    session.conf.set(limits.BROADCAST_BYTES_KEY, -1)
    matrix = make_uniform_matrix()
    comparison = Comparison("loglikelihood")
    stored_columns = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: stored_columns.append(df.columns) or original_materialize(df),
    )
    assert_neighbours_match_reference(
        find_nearest_neighbours(make_cells_df(session, matrix), comparison, 3),
        matrix,
        comparison,
        3,
    )
    assert stored_columns and not any("norm" in columns for columns in stored_columns)


def test_cell_with_null_col_id_counts_towards_row_size(session):
    cells_df = session.createDataFrame(
        [(1, 7), (1, None), (2, 7), (None, 7)], ["row_id", "col_id"]
    )
    neighbours_df = find_nearest_neighbours(cells_df, Comparison("tanimoto"))
    assert rows(neighbours_df, "row_id", "neighbour_id", "similarity") == [
        (1, 2, 0.5),
        (2, 1, 0.5),
    ]


def test_export_does_not_materialize_user_items_or_partially_mapped_pairs(
    session, tmp_path, monkeypatch
):
    session.conf.set(limits.BROADCAST_BYTES_KEY, -1)
    # IDs -1, 2**32, 1 and -6 map to indexes 0, 1, 1 and 5 respectively.
    events = [(7, -1), (7, 2**32), (7, 1), (8, 1), (8, -6), (8, -6)]
    stored_columns = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: stored_columns.extend(df.columns) or original_materialize(df),
    )
    user_items_df = session.createDataFrame(events, ["user_id", "item_id"])
    indexed_similarity.write_indexed_model(
        user_items_df, f"{tmp_path}/model", Comparison("tanimoto")
    )
    pairs_df = indexed_similarity.export_indexed_model(
        session, f"{tmp_path}/model", f"{tmp_path}/pairs"
    )
    assert rows(pairs_df) == [(-6, 1, 5, 1, 0.5), (-1, 1, 0, 1, 0.5)]
    assert stored_columns and not {"item_id", "row_a"} & set(stored_columns)
