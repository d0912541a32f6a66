"""Approximate queries based on sketches and pruned searches, for when exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import sketches
from shelfmate.operators.preferences import to_matrix_cells
from shelfmate.queries.inputs import (
    LATEST_DAY,
    load_basket_items,
    load_embedding_vectors,
    load_user_items,
    load_user_ratings,
)
from shelfmate.similarity.approximate import minhash_pairs, pruned_cosine_pairs
from shelfmate.similarity.dense import approximate_cosine_neighbours
from shelfmate.similarity.distribution import tanimoto_quantiles
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import load_table, write_table


def approx_tanimoto_pairs(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Find item pairs with a Tanimoto similarity of at least 0.5 using MinHash. A few pairs may be missed."""
    return minhash_pairs(
        to_matrix_cells(load_user_items(spark, sf_dir)), 0.5, seed=seed
    ).toDF("item_a", "item_b", "similarity")


def approx_cosine_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find item pairs with a cosine similarity of at least 0.5, pruning to limit the pair explosion from heavy users."""
    return pruned_cosine_pairs(
        to_matrix_cells(load_user_ratings(spark, sf_dir)), 0.5
    ).toDF("item_a", "item_b", "estimate")


def approx_dense_neighbours(
    spark: SparkSession, sf_dir: str, seed: int = 0
) -> DataFrame:
    """Find 10 approximate nearest neighbours per embedding by cosine similarity, without an all-pairs comparison."""
    neighbours = approximate_cosine_neighbours(
        load_embedding_vectors(spark, sf_dir), 10, seed=seed
    )
    return neighbours.selectExpr(
        "id AS vec_id", "rank", "match_id AS neighbour_id", "score AS similarity"
    )


def approx_item_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per item over the last 7, 30 and 180 days from persisted daily sketches."""
    daily_sketches = sketches.daily_audience_sketches(
        load_table(spark, sf_dir, "preferences")
    ).sortWithinPartitions("dt")
    persisted_sketches = write_table(
        daily_sketches, f"{new_scratch_path(spark, 'audiences')}/daily_sketches"
    )
    return sketches.estimate_trailing_audiences(
        persisted_sketches, LATEST_DAY, (7, 30, 180)
    )


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of the 100 most active items from per-item sketches."""
    return sketches.estimate_audience_overlaps(
        load_table(spark, sf_dir, "preferences"), most_active=100
    )


def approx_heavy_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter item pairs (at least 1 in 10,000 of all pair occurrences) using bounded memory."""
    return sketches.find_heavy_hitter_pairs(
        load_basket_items(spark, sf_dir), one_in=10_000
    )


def approx_similarity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate Tanimoto similarity quantiles to help choose a threshold."""
    return tanimoto_quantiles(
        to_matrix_cells(load_user_items(spark, sf_dir)), (10, 25, 50, 75, 90, 95, 99)
    )
