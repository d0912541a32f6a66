"""Test queries with no unique result against brute force or held-out data. The input includes edge-case rows."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from shelfmate.queries import definitions as sql
from shelfmate.queries import estimates, graphs, models, preferences
from tests.comparing import connect_duckdb
from tests.odd_rows import write_tables
from tests.support import run_queries, get_standard_queries

QUERIES_WITHOUT_SQL = [
    query for query, statement in get_standard_queries().items() if not statement
]
BEFORE_CUTOFF_FILTER = "dt < DATE '2024-07-01'"
PAIR_KEYS = ["item_a", "item_b"]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    return write_tables(
        f"{data_root}/sf0.01", tmp_path_factory.mktemp("tables"), usual=True, odd=True
    )


@pytest.fixture(scope="module")
def answer(spark, data_dir):
    get_result = run_queries(spark, data_dir, QUERIES_WITHOUT_SQL)
    return lambda query: get_result(query).to_pandas()


@pytest.fixture(scope="module")
def truth(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda statement: connection.sql(statement).df()


def reference_item_pairs(run_sql, source_cte, source_table, similarity_expr):
    return run_sql(
        f"WITH {source_cte}, {sql.item_cells_sql(source_table)}, {sql.scored_pairs_sql(similarity_expr, 'a.row_id < b.row_id')}"
        " SELECT row_id AS item_a, neighbour_id AS item_b, similarity AS exact FROM scored"
    )


def area_under_curve(positives, negatives):
    ranks = pd.Series(np.concatenate([positives, negatives])).rank()
    return (ranks[: len(positives)].mean() - (len(positives) + 1) / 2) / len(negatives)


def to_dense_matrix(cells, index_col, pivot_col, value_col):
    return cells.pivot(index=index_col, columns=pivot_col, values=value_col).fillna(0.0)


def test_queries_return_no_nulls_on_edge_case_only_input(spark, data_root, tmp_path):
    get_result = run_queries(
        spark,
        write_tables(f"{data_root}/sf0.001", tmp_path, usual=False, odd=True),
        QUERIES_WITHOUT_SQL,
    )
    for query in QUERIES_WITHOUT_SQL:
        assert not get_result(query).to_pandas().isna().any(axis=None), query.__name__


def test_user_samples_are_subsets_of_expected_size(answer, truth):
    items_by_user = (
        truth(f"WITH {sql.INTERACTIONS} FROM holdings")
        .groupby("user_id")
        .item_id.agg(set)
    )
    sampled = answer(preferences.sample_user_preferences)
    assert (
        sorted(sampled.user_id) == list(items_by_user.index)
        and sampled.neglected.sum() > 0
    )
    for row in sampled.itertuples():
        assert list(row.item_ids) == sorted(
            set(row.item_ids) & items_by_user[row.user_id]
        )
        assert (
            len(row.item_ids) == row.used == min(1000, len(items_by_user[row.user_id]))
        )
        assert row.used + row.neglected == len(items_by_user[row.user_id])


def test_item_samples_preserve_ratings(answer, truth):
    ratings = (
        truth(f"WITH {sql.RATINGS} FROM ratings").set_index(["item_id", "user_id"]).pref
    )
    sampled = (
        answer(preferences.sample_item_preferences).set_index("item_id").sort_index()
    )
    rating_counts = ratings.groupby("item_id").size()
    assert (
        list(sampled.used)
        == list(rating_counts.clip(upper=100))
        == [len(set(users)) for users in sampled.user_ids]
    )
    assert list(sampled.used + sampled.neglected) == list(rating_counts)
    exploded = sampled.explode(["user_ids", "prefs"])
    assert list(ratings[list(zip(exploded.index, exploded.user_ids))]) == list(
        exploded.prefs
    )


def test_pagerank_is_within_one_percent(answer, truth):
    scores = answer(graphs.item_pagerank).set_index("item").pagerank
    assert set(scores.index) == set(
        truth(f"WITH {sql.BASKET_ITEMS} SELECT item FROM items").item
    )
    edges = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.top_partners_sql(50, 2)} FROM partners"
    )
    weights = to_dense_matrix(edges, "l_item", "r_item", "support").reindex(
        index=scores.index, columns=scores.index
    )
    weights = weights.fillna(0.0).to_numpy(copy=True)
    weights[weights.sum(axis=1) == 0] = 1.0
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions.T,
        np.full(len(transitions), 0.15 / len(transitions)),
    )
    np.testing.assert_allclose(scores, expected, rtol=0.01)
    assert scores.sum() == pytest.approx(1)


def test_core_numbers_match_reference_k_core_decomposition(answer, truth):
    edges = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.supports()} FROM supports WHERE support >= 3"
    )
    adjacency = edges.groupby("l_item").r_item.agg(set).to_dict()
    degrees = {item: len(neighbours) for item, neighbours in adjacency.items()}
    cores = {}
    k = 0
    while adjacency:
        item = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        cores[item] = k = max(k, len(adjacency[item]))
        for neighbour in adjacency.pop(item):
            adjacency[neighbour].remove(item)
    result = answer(graphs.item_core_numbers)
    assert set(result.item) > set(cores)
    assert list(zip(result.degree, result.core)) == [
        (degrees.get(item, 0), cores.get(item, 0)) for item in result.item
    ]


def test_communities_are_connected_with_high_modularity(answer, truth):
    edges = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.supports()} FROM supports WHERE support >= 2"
    )
    result = answer(graphs.item_communities).set_index("item").sort_index()
    assert result.strength.to_dict() == edges.groupby("l_item").support.sum().to_dict()
    internal_edges = edges[
        edges.l_item.map(result.community) == edges.r_item.map(result.community)
    ]
    total_weight = edges.support.sum()
    assert (
        internal_edges.support.sum() / total_weight
        - ((result.groupby("community").strength.sum() / total_weight) ** 2).sum()
        >= 0.6
    )
    adjacency = defaultdict(
        set, internal_edges.groupby("l_item").r_item.agg(set).to_dict()
    )
    for community_id, members in result.groupby("community").groups.items():
        visited, frontier = set(), {community_id}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for item in frontier for neighbour in adjacency[item]
            } - visited
        assert visited == set(members) and community_id == min(members)


def test_minhash_has_high_recall_and_no_false_positives(answer, truth):
    expected = reference_item_pairs(
        truth, sql.INTERACTIONS, "holdings", sql.TANIMOTO
    ).query("exact >= 0.5")
    joined = expected.merge(
        answer(estimates.approx_tanimoto_pairs), "outer", on=PAIR_KEYS, validate="1:1"
    )
    is_retrieved = joined.similarity.notna()
    np.testing.assert_allclose(
        joined.similarity[is_retrieved], joined.exact[is_retrieved]
    )
    assert is_retrieved.mean() >= 0.98 and is_retrieved[joined.exact == 1].all()


def test_approx_cosine_pairs_match_exact_pairs(answer, truth):
    expected = reference_item_pairs(
        truth, sql.RATINGS, "ratings", f"round({sql.COSINE}, 9)"
    ).query("exact >= 0.5")
    joined = expected.merge(
        answer(estimates.approx_cosine_pairs), "outer", on=PAIR_KEYS, validate="1:1"
    )
    np.testing.assert_allclose(joined.estimate, joined.exact, atol=1e-9)


def test_approx_dense_neighbours_have_high_recall(answer, truth):
    cells = truth(
        "FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS x"
        " FROM embeddings) WHERE isfinite(x) AND x <> 0"
    )
    vectors = to_dense_matrix(cells, "vec_id", "axis", "x")
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    result = answer(estimates.approx_dense_neighbours).sort_values(["vec_id", "rank"])
    assert (
        list(result["rank"]) == list(range(1, 11)) * len(unit_vectors)
        and not result.duplicated(["vec_id", "neighbour_id"]).any()
    )
    query_idx = vectors.index.get_indexer(result.vec_id)
    neighbour_idx = vectors.index.get_indexer(result.neighbour_id)
    np.testing.assert_allclose(
        result.similarity, cosines[query_idx, neighbour_idx], atol=1e-12
    )
    assert (result.groupby("vec_id").similarity.diff().dropna() <= 0).all()
    assert (
        result.similarity >= np.sort(cosines, axis=1)[query_idx, -10] - 1e-6
    ).mean() >= 0.85


def test_audience_estimates_are_within_tolerance(answer, truth):
    expected = truth(
        f"""SELECT window_days, item_id, count(DISTINCT user_id) AS exact
        FROM preferences, (SELECT unnest([7, 30, 180]) AS window_days)
        WHERE {sql.HAS_IDS} AND DATE '2024-07-28' - dt BETWEEN 0 AND window_days - 1 GROUP BY ALL"""
    )
    joined = expected.merge(
        answer(estimates.approx_item_audience), "outer", validate="1:1"
    )
    assert (
        (joined.n_users - joined.exact).abs() <= np.maximum(0.05 * joined.exact, 1)
    ).all()


def test_audience_overlaps_are_within_tolerance(answer, truth):
    top_items = truth(
        f"""SELECT item_id, list(user_id) AS users FROM preferences WHERE {sql.HAS_IDS}
        GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100"""
    )
    audiences = dict(zip(top_items.item_id, map(set, top_items.users)))
    result = answer(estimates.approx_audience_overlap)
    assert sorted(zip(result.item_a, result.item_b)) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, n_intersection, n_union in result.itertuples(index=False):
        tolerance = max(0.05 * len(audiences[a] | audiences[b]), 1)
        assert (
            abs(n_intersection - len(audiences[a] & audiences[b])) <= tolerance
            and abs(n_union - len(audiences[a] | audiences[b])) <= tolerance
        )


def test_heavy_pair_estimates_are_within_error_bound(answer, truth):
    expected = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.supports()}"
        " SELECT l_item AS item_a, r_item AS item_b, support FROM supports WHERE l_item < r_item"
    )
    joined = expected.merge(
        answer(estimates.approx_heavy_pairs), "outer", validate="1:1"
    )
    total = expected.support.sum()
    reported = joined.dropna(subset="estimate")
    assert joined.estimate[joined.support >= total / 10_000].notna().all() and set(
        reported.total
    ) == {total}
    assert (reported.support >= total / 20_000).all()
    assert ((reported.support - reported.estimate).abs() <= total / 20_000).all()


def test_similarity_quantiles_are_within_rank_error_bound(answer, truth):
    scores = reference_item_pairs(
        truth, sql.INTERACTIONS, "holdings", sql.TANIMOTO
    ).exact
    result = answer(estimates.approx_similarity_quantiles)
    assert list(result.pct) == [10, 25, 50, 75, 90, 95, 99] and set(result.n_pairs) == {
        len(scores)
    }
    for pct, quantile in zip(result.pct, result.similarity):
        assert (
            (scores < quantile).mean() - 0.001
            <= pct / 100
            <= (scores <= quantile).mean() + 0.001
        )
        assert (scores == quantile).any()


def test_rating_model_outperforms_mean_baseline(answer, truth):
    ratings = truth(
        f"""SELECT user_id, item_id, max(pref) AS actual, bool_or({BEFORE_CUTOFF_FILTER}) AS early FROM preferences
        WHERE {sql.HAS_IDS} AND pref BETWEEN 0.5 AND 5 GROUP BY ALL"""
    )
    training = ratings[ratings.early]
    result = answer(models.rating_factor_model).merge(
        ratings[~ratings.early], "outer", validate="1:1"
    )
    assert (
        len(result) == len(ratings) - len(training)
        and result.predicted.between(0.5, 5).all()
    )
    assert list(result.cold) == list(
        ~(result.user_id.isin(training.user_id) & result.item_id.isin(training.item_id))
    )
    assert np.linalg.norm(result.actual - result.predicted) <= 0.85 * np.linalg.norm(
        result.actual - training.actual.mean()
    )


def test_embeddings_predict_held_out_cooccurrence(answer, truth):
    result = answer(models.basket_item_embeddings).set_index("item")
    counts = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.supports(f'items WHERE {BEFORE_CUTOFF_FILTER}')} FROM freqs WHERE freq >= 5"
    )
    assert result.n_baskets.to_dict() == dict(zip(counts.item, counts.freq))
    vectors = np.stack(result.embedding)
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
    holdout = truth(
        f"WITH {sql.BASKET_ITEMS}, {sql.supports(f'items WHERE NOT {BEFORE_CUTOFF_FILTER}')} FROM supports"
    )
    holdout = holdout[
        holdout.l_item.isin(result.index) & holdout.r_item.isin(result.index)
    ]
    cosines = vectors @ vectors.T
    positive_scores = cosines[
        result.index.get_indexer(holdout.l_item),
        result.index.get_indexer(holdout.r_item),
    ]
    assert (
        area_under_curve(positive_scores, cosines[np.triu_indices(len(result), 1)])
        >= 0.65
    )


def test_learned_rule_score_meets_auc_and_calibration_targets(answer, truth):
    def get_pair_supports(date_filter):
        return truth(
            f"WITH {sql.BASKET_ITEMS}, {sql.supports(f'items WHERE {date_filter}')}"
            " SELECT l_item AS item_a, r_item AS item_b, support FROM supports WHERE l_item < r_item"
        ).set_index(PAIR_KEYS)

    result = answer(models.learned_rule_score).set_index(PAIR_KEYS)
    assert (
        result.support.to_dict()
        == get_pair_supports(BEFORE_CUTOFF_FILTER)
        .query("support >= 2")
        .support.to_dict()
    )
    in_holdout = result.index.isin(
        get_pair_supports("dt BETWEEN '2024-07-01' AND '2024-07-31'").index
    )
    assert (
        area_under_curve(
            result.probability[in_holdout], result.probability[~in_holdout]
        )
        >= 0.65
    )
    assert result.probability.mean() == pytest.approx(in_holdout.mean(), abs=0.06)


def test_clusters_converge_and_outperform_arbitrary_assignment(answer, truth):
    vectors = to_dense_matrix(
        truth(f"WITH {sql.vector_cells_sql()} FROM cells"), "row_id", "col_id", "weight"
    )
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_centroid_similarities(labels):
        centroids = np.eye(20)[labels].T @ unit_vectors
        cosines = (
            unit_vectors
            @ centroids.T
            / np.maximum(np.linalg.norm(centroids, axis=1), 1e-300)
        )
        return cosines[np.arange(len(unit_vectors)), labels], cosines.max(axis=1)

    result = answer(models.cluster_matrix_rows).sort_values("row_id")
    assert list(result.row_id) == list(vectors.index)
    assigned_similarity, max_similarity = compute_centroid_similarities(
        result.cluster.to_numpy()
    )
    np.testing.assert_allclose(result.similarity, assigned_similarity, atol=1e-9)
    assert (max_similarity <= assigned_similarity + 1e-6).mean() >= 0.95
    assert (
        assigned_similarity.mean()
        >= 1.5 * compute_centroid_similarities(vectors.index.to_numpy() % 20)[0].mean()
    )


def test_singular_vectors_match_full_svd(answer, truth):
    matrix = to_dense_matrix(
        truth(f"WITH {sql.INTERACTIONS} FROM holdings"), "item_id", "user_id", "pref"
    )
    result = answer(models.item_singular_vectors)
    loadings = to_dense_matrix(result, "item_id", "component", "loading")
    singular_values = result.groupby("component").singular_value.max()
    assert list(loadings.index) == list(matrix.index) and len(result) == 10 * len(
        matrix
    )
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(matrix, compute_uv=False)[:10], rtol=0.005
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-6)
    np.testing.assert_allclose(
        np.linalg.norm(matrix.T @ loadings, axis=0), singular_values, rtol=0.005
    )
