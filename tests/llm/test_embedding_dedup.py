import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmate.llm.embedding_dedup import (
    CosineSearchSettings,
    find_near_duplicate_vectors,
)
from shelfmate.llm.kernels import quantisation
from shelfmate.llm.kernels.arrays import to_list_array, to_matrix
from shelfmate.llm.kernels.quantisation import fit_quantiser, normalize_rows
from tests.llm.corpus import reference_connected_components, collect_sorted, sort_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - np.sum(orthogonal * unit_vectors, axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.normal(size=(500, 32)))
    dense_cluster = rotate_to_cosine(
        np.repeat(unit_vectors[:1], 450, axis=0), rng.uniform(0.975, 1, (450, 1)), rng
    )
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(
                unit_vectors[:400], rng.uniform(0.93, 0.99, (400, 1)), rng
            ),
            dense_cluster,
            3 * unit_vectors[:30],
        ]
    )
    vectors = np.vstack([vectors, vectors[::40]])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = (
        find_near_duplicate_vectors(df, CosineSearchSettings(block_vectors=64))
        .toPandas()
        .sort_values("vec_id")
    )

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), np.argwhere(adjacency)
            ).values()
        )
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.99 * adjacency.sum()
    assert (components[result.component_id] == components).all()
    assert (result.component_id == components).mean() >= 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_long_codes_for_large_tables_count_each_link_once(spark, monkeypatch):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(200, 32)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(unit_vectors, rng.uniform(0.951, 0.97, (200, 1)), rng),
        ]
    )
    quantiser = fit_quantiser(unit_vectors, 10**9, 0.95, 0.99)
    assert quantiser.screened < quantiser.tables / 4
    monkeypatch.setattr(quantisation, "fit_quantiser", lambda *_: quantiser)
    result = find_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    ).toPandas()
    assert result.n_links.max() == 1
    assert result.n_links.mean() >= 0.98


@pytest.mark.parametrize(
    "sample_size", [4096, 1], ids=["learned", "lengths_that_the_sample_lacks"]
)
def test_mixed_dimension_vectors_are_encoded_without_truncation(spark, sample_size):
    rng = np.random.default_rng(3)
    vectors_by_dimension = {}
    for dimension, n_pairs in ((64, 700), (128, 300), (200, 50)):
        # Most of the magnitude is in the second half, so encoding only the leading components would miss it.
        unit_vectors = normalize_rows(
            rng.normal(size=(n_pairs, dimension)) * np.repeat([0.1, 1], dimension // 2)
        )
        vectors_by_dimension[dimension] = np.vstack(
            [unit_vectors, rotate_to_cosine(unit_vectors, 0.96, rng)]
        )
    vectors = [
        vector for matrix in vectors_by_dimension.values() for vector in matrix.tolist()
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    result = (
        find_near_duplicate_vectors(df, CosineSearchSettings(sample_size=sample_size))
        .toPandas()
        .sort_values("vec_id")
    )
    for dimension, matrix in vectors_by_dimension.items():
        link_counts = result.n_links[[len(vector) == dimension for vector in vectors]]
        expected_counts = (matrix @ matrix.T >= 0.95).sum(axis=1) - 1
        assert (
            link_counts <= expected_counts
        ).all() and link_counts.sum() >= 0.97 * expected_counts.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (22, [-1.0, -1.0]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (24, [1.0, 1.0, 0.01]),
        (25, [1.0]),
        (None, None),
        *enumerate(invalid_vectors),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"vector": F.lit(0), "kept": F.lit("mine")}
    )
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
        (23, 1, 23, True),
    ]
    expected += [
        (24, 1, 23, False),
        *((vec_id, 0, vec_id, True) for vec_id in (22, 25, None, *range(7))),
    ]
    assert collect_sorted(
        find_near_duplicate_vectors(df).drop("component_size")
    ) == sort_rows(expected)
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("dimension, offset", [(3, 0), (64, 0), (200, 1)])
def test_codes_are_balanced_and_collide_for_pairs_at_threshold(dimension, offset):
    rng = np.random.default_rng(1)
    sample, held_out = normalize_rows(rng.normal(offset, 1, (4000, dimension))).reshape(
        2, 2000, dimension
    )
    quantiser = fit_quantiser(sample, 100_000, 0.95, 0.99)
    codes = (
        quantiser.encode(to_list_array(unit_vectors))
        for unit_vectors in (held_out, rotate_to_cosine(held_out, 0.95, rng))
    )
    keys, neighbour_keys = (to_matrix(code.field("keys")) for code in codes)
    within_radius = (
        np.bitwise_count(keys ^ neighbour_keys).sum(axis=1) <= quantiser.radius
    )
    assert np.mean((keys == neighbour_keys).any(axis=1) & within_radius) >= 0.97
    assert (
        np.abs(
            (keys[..., None] >> np.arange(quantiser.key_bits) & 1).mean(axis=0) - 0.5
        ).max()
        < 0.08
    )
