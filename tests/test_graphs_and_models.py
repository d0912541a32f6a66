"""Tests for iterative algorithms and sketches on inputs with known results."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfmate.graph.communities import detect_communities
from shelfmate.graph.structure import connected_components, find_nearest_goals
from shelfmate.kernels.counters import frequent_keys
from shelfmate.models.decomposition import singular_vectors
from shelfmate.operators.sketches import estimate_audience_overlaps
from shelfmate.similarity.search import symmetrize_pairs
from tests.support import run_in_parallel, rows


def make_undirected_edges(spark, edges):
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "source bigint, target bigint, weight bigint"
    )
    return symmetrize_pairs(edges_df, "source", "target")


def test_long_sorted_path_graph_is_one_connected_component(spark):
    edges = [(node, node + 1) for node in range(299)] + [(300, 301)]
    components_df = connected_components(
        spark.range(303).toDF("node"), make_undirected_edges(spark, edges)
    )
    assert rows(components_df) == [
        *((node, 0, 300) for node in range(300)),
        (300, 300, 2),
        (301, 300, 2),
        (302, 302, 1),
    ]


def test_nearest_goal_respects_edge_direction_and_breaks_ties_by_smallest_id(spark):
    edges_df = spark.createDataFrame(
        [(0, 1), (1, 5), (1, 4), (4, 2), (2, 3), (3, 2)], ["source", "target"]
    )
    goals_df = spark.createDataFrame([(4,), (5,), (99,)], ["node"])
    nearest_df = find_nearest_goals(spark.range(6).toDF("node"), edges_df, goals_df)
    assert rows(nearest_df) == [
        (0, 2, 4),
        (1, 1, 4),
        (2, None, None),
        (3, None, None),
        (4, 0, 4),
        (5, 0, 5),
    ]


def test_detects_one_community_per_clique(spark):
    clique = list(combinations(range(6), 2))
    bridged = [*clique, *((a + 6, b + 6) for a, b in clique), (5, 6)]
    clique_rows, bridged_rows = run_in_parallel(
        lambda edges: rows(detect_communities(make_undirected_edges(spark, edges))),
        [clique, bridged],
    )
    assert [community for _, community, _ in clique_rows] == [0] * 6
    assert [community for _, community, _ in bridged_rows] == [0] * 6 + [6] * 6


def test_svd_recovers_low_rank_components_of_very_different_magnitudes(spark):
    cells = [(row, col, 1000.0) for row in range(4) for col in range(9)] + [
        (7, 20, 0.5)
    ]
    loadings = singular_vectors(
        spark.createDataFrame(cells, ["row_id", "col_id", "weight"])
    ).collect()
    assert {row.component: row.singular_value for row in loadings} == pytest.approx(
        {1: 6000, 2: 0.5}
    )
    assert sorted(abs(row.loading) for row in loadings) == pytest.approx(
        [0] * 5 + [0.5] * 4 + [1], abs=1e-9
    )


def test_frequent_keys_summary_has_bounded_size_and_error():
    keys = np.random.default_rng(1).zipf(1.3, 60_000)
    batches = pa.table(
        {"key": keys, "count": np.ones(len(keys), dtype=np.int64)}
    ).to_batches(1000)
    summary = dict(
        zip(
            *pa.Table.from_batches(frequent_keys(iter(batches), 50))
            .to_pydict()
            .values()
        )
    )
    assert len(summary) <= 50
    assert all(
        0 <= count - summary.get(key, 0) <= len(keys) / 51
        for key, count in zip(*np.unique_counts(keys))
    )


def test_estimates_overlap_of_audiences_far_larger_than_sketch_size(spark):
    events_df = spark.range(120_000).selectExpr(
        "id % 2 AS item_id", "id DIV 2 + 30000 * (id % 2) AS user_id"
    )
    [(_, _, intersection_size, union_size)] = rows(
        estimate_audience_overlaps(events_df, precision_bits=12)
    )
    assert (intersection_size, union_size) == pytest.approx((30_000, 90_000), abs=4500)
