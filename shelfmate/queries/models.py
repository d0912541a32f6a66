"""Machine learning queries. Predictive models are trained on data from before the holdout day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmate.models.clustering import cluster_rows
from shelfmate.models.decomposition import singular_vectors
from shelfmate.models.embeddings import basket_embeddings, write_embedding_matrix
from shelfmate.models.factors import ImplicitFactorModel, RatingFactorModel
from shelfmate.models.repurchase import RepurchaseModel
from shelfmate.operators.baskets import explode_distinct_items
from shelfmate.operators.preferences import to_matrix_cells, holdings, split_ratings
from shelfmate.queries.inputs import (
    BEFORE_HOLDOUT,
    HOLDOUT_DAY,
    RATING_SCALE,
    load_basket_items,
    load_matrix_cells,
    load_user_items,
)
from shelfmate.sources.scratch import new_scratch_path, store
from shelfmate.sources.tables import load_table, write_table


def implicit_factor_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen items per user from stored latent factors trained on implicit feedback."""
    training = store(
        holdings(load_table(spark, sf_dir, "preferences").where(BEFORE_HOLDOUT))
    )
    model = ImplicitFactorModel(spark, new_scratch_path(spark, "implicit-factors"))
    model.train(training)
    return model.recommend(training, 10)


def rating_factor_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out ratings from the stored biases and latent factors of users and items."""
    training, holdout = split_ratings(
        load_table(spark, sf_dir, "preferences"), HOLDOUT_DAY, RATING_SCALE
    )
    model = RatingFactorModel(spark, new_scratch_path(spark, "rating-factors"))
    model.train(training, RATING_SCALE)
    return model.predict(holdout).withColumnRenamed("pref", "actual")


def basket_item_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 32-dimensional, unit-length item embeddings and write them in the row similarity job's input format."""
    items = explode_distinct_items(
        load_table(spark, sf_dir, "baskets").where(BEFORE_HOLDOUT)
    )
    embeddings = write_embedding_matrix(
        basket_embeddings(items), f"{new_scratch_path(spark, 'embeddings')}/matrix"
    )
    return embeddings.selectExpr("item", "n_baskets", "cells.weight AS embedding")


def learned_rule_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that a pair is bought together again in July, using a model trained on June outcomes."""
    items = store(load_basket_items(spark, sf_dir, "dt").where(BEFORE_HOLDOUT))
    model = RepurchaseModel(spark, new_scratch_path(spark, "rule-score"))
    model.train(items, date(2024, 6, 1), days=30)
    return model.score(items, HOLDOUT_DAY, days=31)


def cluster_matrix_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign matrix rows to 20 clusters by cosine similarity and write the centroids."""
    clustering = cluster_rows(load_matrix_cells(spark, sf_dir), k=20)
    write_table(
        clustering.centres, f"{new_scratch_path(spark, 'row-clusters')}/centres"
    )
    return clustering.assignments


def item_singular_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's loadings on the top ten SVD components of the item-by-user matrix."""
    return singular_vectors(
        to_matrix_cells(load_user_items(spark, sf_dir)), 10
    ).withColumnRenamed("row_id", "item_id")
