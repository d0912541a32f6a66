"""Tests that block matrix products match the reference formulas without materializing every match in a join."""

import random

import pytest

from shelfmate import limits
from shelfmate.operators import products
from shelfmate.recommend.evaluation import top_neighbours_by_measure
from shelfmate.similarity import blocks, index, prefix_filter, shortlists, trie
from shelfmate.similarity.approximate import pruned_cosine_pairs
from shelfmate.similarity.distribution import tanimoto_quantiles
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import MEASURES
from shelfmate.similarity.search import (
    find_nearest_neighbours_from_index,
    find_nearest_neighbours,
    find_similar_pairs,
)
from tests.support import run_in_parallel, rows
from tests.test_crawlers import (
    dense_to_cells_df,
    make_crawler_matrix,
    reference_neighbour_lists,
)
from tests.test_similarity import (
    THRESHOLDS,
    make_cells_df,
    assert_neighbours_match_reference,
    make_skewed_matrix,
    reference_scores,
)


@pytest.fixture
def joined(matches_of):
    """Record the fan-out joins performed by similarity searches."""
    return matches_of(index, prefix_filter, shortlists, trie)


def test_skipping_hot_columns_preserves_neighbours_and_pairs(
    block_spark, joined, monkeypatch
):
    monkeypatch.setattr(blocks, "_DENSE_PAIRS_PER_CELL", 0)
    matrix = make_skewed_matrix(copies=8)

    def check_measure(name):
        cells_df = make_cells_df(block_spark, matrix)
        comparison = Comparison(name, THRESHOLDS[name])
        assert_neighbours_match_reference(
            find_nearest_neighbours(cells_df, comparison, 3), matrix, comparison, 3
        )
        actual = rows(
            find_similar_pairs(cells_df, comparison),
            "row_a",
            "row_b",
            "similarity",
            "shared",
        )
        expected = sorted(reference_scores(matrix, comparison).items())
        assert [pair[:3] for pair in actual] == [
            (a, b, pytest.approx(score)) for (a, b), score in expected if a < b
        ]
        assert name == "pearson" or all(
            overlap == len(matrix[a].keys() & matrix[b]) for a, b, _, overlap in actual
        )

    run_in_parallel(check_measure, ["tanimoto", "cooccurrence", "cosine", "pearson"])
    assert not joined


def test_tasks_emit_only_top_k_per_row_and_band(block_spark, joined, monkeypatch):
    monkeypatch.setattr(products, "BAND_BLOCKS", 2)
    rng = random.Random(2)
    comparison = Comparison("cosine")
    matrix = {
        row: {col: float(rng.randint(1, 5)) for col in rng.sample(range(150), 5)}
        for row in range(200)
    }
    matrix_index = MatrixIndex.build(make_cells_df(block_spark, matrix), comparison)
    assert (
        blocks.compute_pruned_overlaps(matrix_index, 3).count()
        <= 2 * (3 + 1) * len(matrix)
        < matrix_index.load.matches / 4
    )
    assert_neighbours_match_reference(
        find_nearest_neighbours_from_index(matrix_index, 3), matrix, comparison, 3
    )
    assert not joined


def test_crawler_columns_use_dense_product_and_break_ties_by_lowest_id(spark, joined):
    session = spark.newSession()
    matrix = make_crawler_matrix(3300, 12, 0.8)
    session.conf.set(limits.BLOCK_CELLS_KEY, 0)

    def check_measure(measure):
        neighbours_df = find_nearest_neighbours(
            dense_to_cells_df(session, matrix), Comparison(measure), 10
        )
        actual = rows(neighbours_df, "row_id", "rank", "neighbour_id", "shared")
        assert [
            (row, neighbour) for row, _, neighbour, _ in actual
        ] == reference_neighbour_lists(matrix, measure, 10)
        assert all(
            overlap == matrix[row] @ matrix[neighbour]
            for row, _, neighbour, overlap in actual
        )

    run_in_parallel(check_measure, ["loglikelihood", "city_block"])
    assert not joined


def make_uniform_matrix():
    rng = random.Random(6)
    return {
        row: {col: float(rng.randint(1, 5)) for col in rng.sample(range(30), 4)}
        for row in range(60)
    }


def test_top_neighbours_for_multiple_measures_avoid_pair_join(spark, joined):
    session = spark.newSession()
    matrix = make_uniform_matrix()
    session.conf.set(limits.BLOCK_CELLS_KEY, 0)
    measures = {name: MEASURES[name] for name in ("cooccurrence", "binary_cosine")}
    neighbours_df = top_neighbours_by_measure(
        make_cells_df(session, matrix), measures, 3
    )
    for name in measures:
        assert_neighbours_match_reference(
            neighbours_df.where(f"measure = '{name}'").drop("measure"),
            matrix,
            Comparison(name),
            3,
        )
    assert not joined


def test_quantiles_count_all_pairs_without_pair_join(spark, joined):
    session = spark.newSession()
    matrix = make_uniform_matrix()
    session.conf.set(limits.BLOCK_CELLS_KEY, 0)
    scores = sorted(
        score
        for (a, b), score in reference_scores(matrix, Comparison("tanimoto")).items()
        if a < b
    )
    expected = [
        (50, scores[(len(scores) - 1) // 2], len(scores)),
        (100, scores[-1], len(scores)),
    ]
    assert (
        rows(tanimoto_quantiles(make_cells_df(session, matrix), [50, 100])) == expected
        and not joined
    )


def test_pruned_cosines_of_large_matrix_are_exact_without_pair_join(
    block_spark, joined
):
    matrix = make_uniform_matrix()
    scores = sorted(reference_scores(matrix, Comparison("cosine", 0.5)).items())
    expected = [(a, b, pytest.approx(score)) for (a, b), score in scores if a < b]
    assert (
        expected
        and rows(pruned_cosine_pairs(make_cells_df(block_spark, matrix), 0.5))
        == expected
        and not joined
    )
