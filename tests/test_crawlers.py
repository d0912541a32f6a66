"""Tests that neighbour search with many hot columns is exact at a fraction of the cost of the full join."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.similarity import shortlists, trie
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import DOT_PRODUCT, Measure
from shelfmate.similarity.search import (
    find_nearest_neighbours_from_index,
    find_nearest_neighbours,
)
from tests.support import run_in_parallel, rows
from tests.test_similarity import (
    ALL_MEASURES,
    make_cells_df,
    assert_neighbours_match_reference,
)


def make_crawler_matrix(num_rows, num_crawlers, coverage, values=(1.0,)):
    """Build a dense array whose first ``num_crawlers`` columns each cover about a ``coverage`` fraction of the rows.

    Each row also has entries in up to two sparse columns.
    """
    rng = np.random.default_rng(num_crawlers)
    mask = np.zeros((num_rows, num_crawlers + num_rows // 4), bool)
    mask[:, :num_crawlers] = rng.random((num_rows, num_crawlers)) < coverage
    for probability in (0.7, 0.3):
        mask[
            np.arange(num_rows), rng.integers(num_crawlers, mask.shape[1], num_rows)
        ] |= (rng.random(num_rows) < probability)
    matrix = np.zeros(mask.shape, np.float32)
    matrix[mask] = rng.choice(values, mask.sum())
    return matrix


def dense_to_cells_df(spark, matrix):
    row_ids, col_ids = np.nonzero(matrix)
    weights = matrix[row_ids, col_ids].astype(float)
    return spark.createDataFrame(
        pa.table({"row_id": row_ids, "col_id": col_ids, "weight": weights})
    )


def reference_neighbour_lists(matrix, measure, k):
    """Return the brute-force top-k neighbours as (row_id, neighbour_id) pairs, ordered by row and rank."""
    binary = (matrix != 0).astype(np.float32)
    dot = (binary @ binary.T).astype(float)
    b = binary.sum(axis=1, dtype=float)
    a = b[:, None]
    n = np.count_nonzero(matrix.any(axis=0))
    contingency = [
        (dot, a * b),
        (a - dot, a * (n - b)),
        (b - dot, (n - a) * b),
        (n - a - b + dot, (n - a) * (n - b)),
    ]
    with np.errstate(all="ignore"):
        g_statistic = 2 * sum(
            np.where(count > 0, count * np.log(count * n / margins), 0)
            for count, margins in contingency
        )
    scores_by_measure = {
        "loglikelihood": 1 - 1 / (1 + g_statistic),
        "city_block": 1 / (1 + a + b - 2 * dot),
    }
    scores = np.where(dot != 0, np.round(scores_by_measure[measure], 9), 0)
    np.fill_diagonal(scores, 0)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        (row, neighbour)
        for row, neighbours in enumerate(top_k)
        for neighbour in neighbours
        if scores[row, neighbour] > 0
    ]


@pytest.mark.parametrize(
    "crawlers, measure", [(9, "loglikelihood"), (12, "city_block")]
)
def test_search_with_many_crawlers_costs_under_a_tenth_of_full_join(
    spark, matches_of, crawlers, measure
):
    session = spark.newSession()
    session.conf.set(limits.PRUNING_PAIRS_KEY, 0)
    matrix = make_crawler_matrix(3000, crawlers, 0.6)
    join_sizes = matches_of(shortlists, trie)
    index = MatrixIndex.build(dense_to_cells_df(session, matrix), Comparison(measure))
    actual = rows(
        find_nearest_neighbours_from_index(index, 10), "row_id", "rank", "neighbour_id"
    )
    assert [
        (row, neighbour) for row, _, neighbour in actual
    ] == reference_neighbour_lists(matrix, measure, 10)
    assert sum(join_sizes) < index.load.matches / 10


def test_trie_is_exact_with_negative_weights_duplicate_columns_and_multiword_bitsets(
    pruning_spark, large_data_spark
):
    def check_case(case):
        session, name, num_crawlers, coverage, options = case
        dense = make_crawler_matrix(
            260, num_crawlers, coverage, [-1.0, 0.3, 1.0, 1.0, 2.0]
        )
        # Two crawler columns duplicate a third, and one row has entries in most of the sparse columns.
        dense[:, 1] = dense[:, 2] = dense[:, 0]
        dense[7, num_crawlers + 10 :] = 1
        matrix = {
            row: {
                int(col): float(dense[row, col]) for col in np.flatnonzero(dense[row])
            }
            for row in range(260)
        }
        matrix = {
            row: vector
            for row, vector in matrix.items()
            if len(set(vector.values())) > 1
        }
        comparison = Comparison(ALL_MEASURES[name], **options)
        index = MatrixIndex.build(make_cells_df(session, matrix), comparison)
        assert shortlists.TopKCandidateSearch(index, 3).uses_trie
        assert_neighbours_match_reference(
            find_nearest_neighbours_from_index(index, 3), matrix, comparison, 3
        )

    cases = [
        (pruning_spark, name, 7, 0.7, {})
        for name in ("binary_cosine", "euclidean", "weighted_jaccard")
    ]
    cases += [
        (pruning_spark, "pearson", trie.WORD_GIANTS + 5, 0.5, {"include_self": True})
    ]
    cases += [(pruning_spark, "dot_product", 7, 0.7, {"threshold": 9})]
    run_in_parallel(
        check_case,
        [(large_data_spark, "tanimoto", 2 * trie.WORD_GIANTS + 5, 0.4, {}), *cases],
    )


def test_non_monotonic_measure_is_scored_once_per_equivalence_class(
    spark, pruning_spark, matches_of
):
    # This synthetic measure oscillates, so its score cannot be bounded over a range of candidates.
    non_monotonic = Measure(
        "wavy",
        DOT_PRODUCT.term,
        lambda dot, a, b, columns: F.sin(dot * (a + b)),
        norm=F.count,
    )
    matrix = make_crawler_matrix(900, 1, 1.0, [1.0, 2.0, 5.0])
    join_sizes = matches_of(shortlists)
    for measure in (non_monotonic, replace(DOT_PRODUCT, trend=None)):
        baseline_df, pruned_df = (
            find_nearest_neighbours(
                dense_to_cells_df(session, matrix), Comparison(measure), 3
            )
            for session in (spark, pruning_spark)
        )
        assert rows(pruned_df) == rows(baseline_df)
    assert len(join_sizes) == 4 and sum(join_sizes) < 2 * 900**2 / 8
