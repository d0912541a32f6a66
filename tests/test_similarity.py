"""Test the similarity measures and each search strategy against brute force."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate.functions.scores import g_statistic
from shelfmate.kernels.vectors import cells_within
from shelfmate.operators.matrices import Rescaling, explode_dense_vectors
from shelfmate.queries.matrices import WEIGHTED_JACCARD
from shelfmate.similarity import dense
from shelfmate.similarity.distribution import tanimoto_quantiles
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import MEASURES, Measure
from shelfmate.similarity.prefix_filter import PrefixFilter
from shelfmate.similarity.search import (
    find_nearest_neighbours_from_index,
    find_nearest_neighbours,
    find_similar_pairs_from_index,
    find_similar_pairs,
)
from shelfmate.similarity.shortlists import TopKCandidateSearch
from tests.support import run_in_parallel, get_physical_plan, rows

CELLS_SCHEMA = "row_id bigint, col_id bigint, weight double"

ALL_MEASURES = {**MEASURES, WEIGHTED_JACCARD.name: WEIGHTED_JACCARD}

THRESHOLDS = {
    "cooccurrence": 3,
    "loglikelihood": 0.92,
    "tanimoto": 0.5,
    "city_block": 0.5,
    "cosine": 0.8,
    "pearson": 0.75,
    "euclidean": 0.4,
    "binary_cosine": 0.75,
    "dot_product": 20,
    "weighted_jaccard": 0.6,
}


def make_cells_df(spark, matrix):
    return spark.createDataFrame(
        [(row, *cell) for row, vector in matrix.items() for cell in vector.items()],
        CELLS_SCHEMA,
    )


def reference_similarity(measure_name, a, b, num_columns):
    """Compute similarity with the textbook formula, or return ``None`` if the rows are not a candidate pair."""
    if measure_name == "pearson":
        a, b = (
            {col: x - sum(map(abs, row.values())) / len(row) for col, x in row.items()}
            for row in (a, b)
        )
    shared_cols = [col for col in a if a[col] and b.get(col)]
    overlap = len(shared_cols)
    dot = sum(a[col] * b[col] for col in shared_cols)
    if not overlap or (not dot and measure_name in ("euclidean", "dot_product")):
        return None
    weighted_overlap = sum(min(abs(a[col]), abs(b[col])) for col in shared_cols)
    observed = np.array(
        [[overlap, len(a) - overlap], [len(b) - overlap, num_columns - len(a | b)]]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / num_columns
    return {
        "cooccurrence": overlap,
        "dot_product": dot,
        "loglikelihood": 1
        - 1
        / (
            1
            + 2
            * sum(
                k * math.log(k / e) for k, e in zip(observed.flat, expected.flat) if k
            )
        ),
        "tanimoto": overlap / len(a | b),
        "city_block": 1 / (1 + len(a | b) - overlap),
        "binary_cosine": overlap / math.sqrt(len(a) * len(b)),
        "euclidean": 1
        / (1 + math.hypot(*(a.get(col, 0) - b.get(col, 0) for col in a | b))),
        "weighted_jaccard": weighted_overlap
        / (sum(map(abs, [*a.values(), *b.values()])) - weighted_overlap),
    }.get(measure_name, dot / math.hypot(*a.values()) / math.hypot(*b.values()))


def reference_scores(matrix, comparison):
    num_columns = len({col for vector in matrix.values() for col in vector})
    min_score = comparison.threshold or 1e-9
    pairs = (
        (a, b) for a in matrix for b in matrix if a != b or comparison.include_self
    )
    scores = {
        (a, b): reference_similarity(
            comparison.measure.name, matrix[a], matrix[b], num_columns
        )
        for a, b in pairs
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score is not None and round(score, 9) >= min_score
    }


def assert_neighbours_match_reference(result_df, matrix, comparison, k):
    scores = reference_scores(matrix, comparison)
    expected = {}
    for a in matrix:
        top_k = sorted(
            (-round(scores[a, b], 9), b) for b in matrix if (a, b) in scores
        )[:k]
        expected |= {
            (a, b, rank): scores[a, b] for rank, (_, b) in enumerate(top_k, start=1)
        }
    assert expected
    assert {
        tuple(row[:3]): row.similarity for row in result_df.collect()
    } == pytest.approx(expected), comparison


def make_skewed_matrix(copies=0):
    """Build a sparse matrix with two hot columns, some negative weights and optional duplicate rows and columns.

    Column 0 appears in nearly every row, and column 1 in about a fifth of them.
    """
    rng = random.Random(5)
    weights = [-1.0, 0.5, 1.0, 2.0, 3.0, 4.0, 4.0, 5.0]
    matrix = {}
    for row in rng.sample(range(-200, 200), 150):
        columns = rng.sample(range(10, 90), rng.choice([0, 1, 1, 2, 3, 5]))
        columns += [
            hot_col
            for hot_col, probability in ((0, 0.95), (1, 0.2))
            if rng.random() < probability
        ]
        matrix[row] = {col: rng.choice(weights) for col in columns or [0]}
    for vector in matrix.values():
        vector |= {100 + copy: vector[1] for copy in range(copies) if 1 in vector}
    originals = [vector for vector in matrix.values() if len(vector) == 3][:2]
    return matrix | {
        1000 * sign + copy: vector
        for sign, vector in zip((-1, 1), originals)
        for copy in range(copies)
    }


def test_measures_match_worked_example(spark):
    ratings = {
        10: {1: 5.0, 2: 4.0, 4: 1.0},
        11: {1: 3.0, 2: 1.0, 3: 2.0},
        12: {1: 2.0, 3: 4.0, 5: 3.0},
    }
    cells_df = make_cells_df(spark, ratings | {13: {3: 5.0, 4: 3.0}})
    expected = {
        "cooccurrence": [2, 1, 1, 2, 1, 1],
        "loglikelihood": [0.121607, 0.744313, 0.121607, 0.121607, 0.121607, 0.121607],
        "tanimoto": [0.5, 0.2, 0.25, 0.5, 0.25, 0.25],
        "city_block": [0.333333, 0.2, 0.25, 0.333333, 0.25, 0.25],
        "cosine": [0.783547, 0.286534, 0.079388, 0.694808, 0.458349, 0.636930],
        "pearson": [0.240192, 0.560449, 0.5],
        "euclidean": [0.190744, 0.122829, 0.106762, 0.205213, 0.158945, 0.172538],
    }
    results = run_in_parallel(
        lambda name: rows(find_similar_pairs(cells_df, Comparison(name))), expected
    )
    for name, pairs in zip(expected, results):
        assert [pair[2] for pair in pairs] == pytest.approx(
            expected[name], abs=1e-6
        ), name


def test_top_k_search_prunes_most_pairs_and_preserves_neighbours(pruning_spark):
    matrix = make_skewed_matrix()

    def check_measure(name):
        comparison = Comparison(ALL_MEASURES[name], include_self=name == "cosine")
        index = MatrixIndex.build(make_cells_df(pruning_spark, matrix), comparison)
        assert (
            TopKCandidateSearch.applies(index)
            and TopKCandidateSearch(index, 3).work < index.load.matches / 2
        )
        assert_neighbours_match_reference(
            find_nearest_neighbours_from_index(index, 3), matrix, comparison, 3
        )

    run_in_parallel(check_measure, ALL_MEASURES)


def test_threshold_pruning_preserves_all_qualifying_pairs(pruning_spark):
    def check_measure(name):
        matrix = make_skewed_matrix(
            copies=12 if name in ("cooccurrence", "cosine", "tanimoto") else 0
        )
        comparison = Comparison(
            ALL_MEASURES[name], THRESHOLDS[name], include_self=name == "cosine"
        )
        index = MatrixIndex.build(make_cells_df(pruning_spark, matrix), comparison)
        assert PrefixFilter.applies(index) == (name != "dot_product")
        expected = {
            (a, b): score
            for (a, b), score in reference_scores(matrix, comparison).items()
            if a <= b
        }
        result = rows(
            find_similar_pairs_from_index(index),
            "row_a",
            "row_b",
            "similarity",
            "shared",
        )
        assert expected and [(a, b) for a, b, _, _ in result] == sorted(expected), name
        assert {(a, b): score for a, b, score, _ in result} == pytest.approx(
            expected
        ), name
        assert name == "pearson" or all(
            overlap == len(matrix[a].keys() & matrix[b]) for a, b, _, overlap in result
        )

    run_in_parallel(check_measure, ALL_MEASURES)


def test_prefix_filter_prunes_hot_column_candidates(pruning_spark):
    index = MatrixIndex.build(
        make_cells_df(pruning_spark, make_skewed_matrix()),
        Comparison("cooccurrence", 2),
    )
    assert PrefixFilter(index).work < index.load.matches / 5


def test_identical_rows_and_columns_are_deduplicated_before_pairing(pruning_spark):
    matrix = make_skewed_matrix(copies=12)

    def check_comparison(comparison):
        index = MatrixIndex.build(make_cells_df(pruning_spark, matrix), comparison)
        assert "copies" in index.cells.frame.columns
        assert_neighbours_match_reference(
            find_nearest_neighbours_from_index(index, 4), matrix, comparison, 4
        )

    run_in_parallel(
        check_comparison,
        [
            Comparison("loglikelihood"),
            Comparison("cosine", include_self=True),
            Comparison("tanimoto", 0.4),
        ],
    )


def test_tanimoto_quantiles_match_brute_force_with_hot_column(pruning_spark):
    matrix = make_skewed_matrix()
    percentiles = range(1, 100, 7)
    scores = [
        score
        for (a, b), score in reference_scores(matrix, Comparison("tanimoto")).items()
        if a < b
    ]
    expected = [
        (pct, np.percentile(scores, pct, method="inverted_cdf"), len(scores))
        for pct in percentiles
    ]
    assert (
        rows(tanimoto_quantiles(make_cells_df(pruning_spark, matrix), percentiles))
        == expected
    )


def test_search_matches_reference_with_broadcast_disabled(shuffling_spark):
    matrix = dict(list(make_skewed_matrix().items())[:40])
    comparison = Comparison("pearson")
    assert_neighbours_match_reference(
        find_nearest_neighbours(make_cells_df(shuffling_spark, matrix), comparison, 3),
        matrix,
        comparison,
        3,
    )


def test_search_supports_custom_measure(spark, capsys):
    dice = Measure(
        "dice",
        term=F.least,
        similarity=lambda dot, norm_a, norm_b, num_columns: 2 * dot / (norm_a + norm_b),
        normalize=[Rescaling(lambda weight, max_weight: weight / max_weight, F.max)],
        norm=F.sum,
    )
    cells_df = make_cells_df(
        spark, {1: {1: 4.0, 2: 2.0}, 2: {1: 1.0, 2: 1.0}, 3: {2: 7.0}}
    )
    pairs_df = find_similar_pairs(cells_df, Comparison(dice, 0.5))
    assert "Python" not in get_physical_plan(pairs_df, capsys)
    assert rows(pairs_df, "row_a", "row_b", "similarity") == [
        (1, 2, 3 / 3.5),
        (2, 3, 2 / 3),
    ]
    bounded_dice = replace(
        dice, pair_bound=lambda left, right, threshold: left.nnz == right.nnz
    )
    assert rows(
        find_similar_pairs(cells_df, Comparison(bounded_dice, 0.5)), "row_a", "row_b"
    ) == [(1, 2)]


def test_cosine_is_scale_invariant(spark):
    cells_df = make_cells_df(
        spark,
        {
            row: {1: 3 * scale, 2: -4 * scale}
            for row, scale in enumerate([1e-200, 1.0, 1e200])
        },
    )
    assert [
        pair.similarity
        for pair in find_similar_pairs(cells_df, Comparison("cosine", 0.8)).collect()
    ] == pytest.approx([1] * 3)


def test_euclidean_is_numerically_stable_for_large_values(spark):
    cells_df = make_cells_df(
        spark,
        {
            1: {1: 1e9, 2: 1.0},
            2: {1: 1e9, 2: 5.0},
            3: {1: 1e9, 2: 1.0, 3: 3.0},
            4: {2: 1.0},
        },
    )
    result = rows(
        find_similar_pairs(cells_df, Comparison("euclidean", 0.1)),
        "row_a",
        "row_b",
        "similarity",
    )
    assert result == [(1, 2, 1 / 5), (1, 3, 1 / 4), (2, 3, 1 / 6)]


def test_threshold_can_apply_to_unrounded_scores(spark):
    # The similarity of these two rows is 0.98999999978, which meets the threshold only after rounding.
    cells_df = make_cells_df(
        spark, {row: dict.fromkeys(range(3), 1.0) for row in (1, 2)}
    )
    comparison = Comparison("loglikelihood", 0.99, num_columns=16_169_091)
    assert find_similar_pairs(cells_df, comparison).count() == 1
    assert (
        find_similar_pairs(
            cells_df, replace(comparison, threshold_decimals=None)
        ).count()
        == 0
    )


def test_g_statistic_stays_accurate_for_billions_of_users(spark):
    statistic = g_statistic(*(F.lit(count) for count in (6e7, 3e8, 8e8, 4e9)))
    assert spark.range(1).select(statistic).first()[0] == 0


def test_comparison_rejects_invalid_settings():
    with pytest.raises(ValueError, match="unknown measure"):
        Comparison("manhattan")
    with pytest.raises(ValueError, match="num_columns"):
        Comparison("loglikelihood", num_columns=0)


def test_tiled_dense_search_matches_sparse_search(spark, splitting_spark):
    vectors = (
        np.random.default_rng(3).integers(-2, 3, size=(200, 4)).astype(float).tolist()
    )
    records = list(
        enumerate([*vectors, *[vectors[0]] * 9, None, [1.0], [float("nan"), None, 2.0]])
    )
    sparse_df = explode_dense_vectors(
        spark.createDataFrame(records, "id bigint, v array<double>"), "id", "v"
    )
    dense_df = dense.clean_vectors(
        splitting_spark.createDataFrame(records, "id bigint, v array<double>"),
        "id",
        "v",
    )
    expected = rows(
        find_nearest_neighbours(sparse_df, Comparison("euclidean"), 5),
        "row_id",
        "neighbour_id",
        "rank",
        "similarity",
    )
    assert (
        rows(dense.euclidean_neighbours(dense_df, 5), "id", "match_id", "rank", "score")
        == expected
    )


def test_cells_outside_search_radius_are_pruned():
    centroids = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 40.0]])
    result = cells_within(
        pa.array([[4.0, 1.0]] * 3), pa.array([0.9, 1.0, math.inf]), centroids
    )
    assert result.to_pylist() == [[0], [0, 1], [0, 1, 2]]


def test_norm_pruning_preserves_top_dot_products(splitting_spark):
    rng = np.random.default_rng(4)
    queries = np.vstack([rng.normal(size=(40, 6)), np.zeros((1, 6))])
    targets = rng.normal(size=(300, 6)) * rng.lognormal(sigma=0.3, size=(300, 1))
    is_excluded = rng.random((len(queries), len(targets))) < 0.3
    is_excluded[0, 3:] = True
    scores = np.where(is_excluded, -np.inf, queries @ targets.T)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :8]
    expected = [
        (q, rank + 1, t)
        for q, row in enumerate(top_k)
        for rank, t in enumerate(row)
        if not is_excluded[q, t]
    ]
    input_dfs = [
        splitting_spark.createDataFrame(
            list(enumerate(vectors.tolist())), ["id", "vector"]
        )
        for vectors in (queries, targets)
    ]
    excluded_df = splitting_spark.createDataFrame(
        np.argwhere(is_excluded).tolist(), ["id", "match_id"]
    )
    assert (
        rows(
            dense.top_dot_products(*input_dfs, 8, excluded_df), "id", "rank", "match_id"
        )
        == expected
    )
