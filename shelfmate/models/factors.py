"""Latent factor models for users, items and baskets, trained with alternating least squares (ALS)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import global_rank
from shelfmate.similarity.dense import top_dot_products
from shelfmate.sources.files import Folder
from shelfmate.sources.scratch import (
    MaterializedFrame,
    Table,
    wrap_table_scan,
    store,
    materialize_to_path,
)
from shelfmate.sources.tables import write_table

MAX_INDEX = 2**31 - 1
_MAX_BLOCKS = 2000


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. Setting ``confidence`` treats the input as implicit feedback."""

    rank: int
    regularization: float
    confidence: float | None = None
    iterations: int = 5
    seed: int = 0


IMPLICIT_SETTINGS = FactorSettings(rank=32, regularization=1.0, confidence=20.0)
RESIDUAL_SETTINGS = FactorSettings(rank=8, regularization=0.3, iterations=4)


def factorize(
    cells: Table, first: str, second: str, value: str, settings: FactorSettings
) -> list[DataFrame]:
    """Return a (key, vector) table for each of the two key columns, such that dot products approximate ``value``.

    Keys may be of any type. They are mapped to consecutive integers because ALS requires 32-bit indexes.
    """
    cells, keys = store(cells), (first, second)
    if not cells.rows:
        return [cells.frame.selectExpr(key, "array(0D) AS vector") for key in keys]
    indexes = [
        store(global_rank(cells.frame.select(key).distinct(), [key], "id"))
        for key in keys
    ]
    if max(index.rows for index in indexes) > MAX_INDEX:
        raise ValueError(f"cannot factorize more than {MAX_INDEX} distinct keys")
    indexed = cells.frame
    for key, index, index_col in zip(keys, indexes, ("first_index", "second_index")):
        indexed = lookup(indexed, index.project(key, f"int(id) AS {index_col}"), key)
    n_blocks = min(limits.estimate_task_count(cells.spark, cells.rows), _MAX_BLOCKS)
    model = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        implicitPrefs=settings.confidence is not None,
        alpha=settings.confidence or 1.0,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=settings.seed,
    ).fit(
        indexed.selectExpr(
            "first_index AS user", "second_index AS item", f"float({value}) AS rating"
        )
    )
    return [
        index.frame.join(factors, "id").selectExpr(
            key, "CAST(features AS array<double>) AS vector"
        )
        for key, index, factors in zip(
            keys, indexes, (model.userFactors, model.itemFactors)
        )
    ]


class ImplicitFactorModel:
    """Implicit-feedback matrix factorization of user-item interactions (Hu, Koren and Volinsky, 2008).

    An extra dimension encodes item popularity, which dominates the ranking for users with little history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def train(
        self, interactions: Table, settings: FactorSettings = IMPLICIT_SETTINGS
    ) -> None:
        interactions = store(interactions)
        user_factors, item_factors = factorize(
            interactions, "user_id", "item_id", "1", settings
        )
        user_factors = user_factors.selectExpr(
            "user_id", "array_append(vector, 1D) AS vector"
        )
        n_users = max(
            materialize_to_path(user_factors, f"{self._path}/user_factors").rows, 1
        )
        item_factors = item_factors.join(
            interactions.frame.groupBy("item_id").count(), "item_id"
        )
        item_factors = item_factors.selectExpr(
            "item_id", f"array_append(vector, sqrt(count / {n_users})) AS vector"
        )
        write_table(item_factors, f"{self._path}/item_factors")

    def recommend(self, interactions: Table, k: int = 10) -> DataFrame:
        """Return (user_id, rank, item_id, score): each known user's top ``k`` items, excluding ``interactions``."""
        user_factors = wrap_table_scan(
            self._spark.read.parquet(f"{self._path}/user_factors").toDF("id", "vector")
        )
        item_factors = self._spark.read.parquet(f"{self._path}/item_factors").toDF(
            "id", "vector"
        )
        excluded_pairs = store(interactions).project(
            "user_id AS id", "item_id AS match_id"
        )
        recommendations = top_dot_products(
            user_factors, item_factors, k, excluded_pairs
        )
        return recommendations.selectExpr(
            "id AS user_id", "rank", "match_id AS item_id", "score"
        )


class RatingFactorModel:
    """Biased matrix factorization of explicit ratings (Koren, Bell and Volinsky, 2009).

    rating = mean + user bias + item bias + dot(user factors, item factors)
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def train(
        self,
        ratings: Table,
        scale: tuple[float, float],
        settings: FactorSettings = RESIDUAL_SETTINGS,
        shrinkage: float = 2.0,
    ) -> None:
        """Fit the biases, each regularized by ``shrinkage`` average pseudo-ratings, then factorize the residuals."""
        ratings = store(ratings, mean="avg(pref)")
        mean = (
            sum(scale) / 2 if ratings.facts["mean"] is None else ratings.facts["mean"]
        )
        centred = ratings.project("user_id", "item_id", f"pref - {mean!r}D AS error")

        def subtract_bias(
            errors: Table, bias: MaterializedFrame, key: str
        ) -> DataFrame:
            return lookup(errors, bias, key).selectExpr(
                "user_id", "item_id", "error - bias AS error"
            )

        def fit_bias(errors: DataFrame, key: str) -> MaterializedFrame:
            return store(
                errors.groupBy(key).agg(
                    F.expr(f"sum(error) / (count(*) + {shrinkage}D) AS bias")
                )
            )

        item_bias = fit_bias(centred.frame, "item_id")
        user_bias = fit_bias(subtract_bias(centred, item_bias, "item_id"), "user_id")
        item_bias = fit_bias(subtract_bias(centred, user_bias, "user_id"), "item_id")
        residuals = subtract_bias(
            subtract_bias(centred, item_bias, "item_id"), user_bias, "user_id"
        )
        factors = factorize(residuals, "user_id", "item_id", "error", settings)
        for side, bias, vectors in zip(
            ("user", "item"), (user_bias, item_bias), factors
        ):
            write_table(
                bias.frame.join(vectors, f"{side}_id"), f"{self._path}/{side}_traits"
            )
        Folder(self._spark, self._path).write_json(
            "model.json", {"mean": mean, "scale": scale}
        )

    def predict(self, cells: Table) -> DataFrame:
        """Add ``cold`` and ``predicted`` to (user_id, item_id) rows, treating cold-start users and items as average."""
        model = Folder(self._spark, self._path).read_json("model.json")
        cells = store(cells)
        joined = cells.frame
        for side in ("user", "item"):
            factors = self._spark.read.parquet(f"{self._path}/{side}_traits")
            factors = factors.toDF(f"{side}_id", f"{side}_bias", f"{side}_traits")
            joined = lookup(joined, wrap_table_scan(factors), f"{side}_id", "left")
        dot_product_sql = "aggregate(zip_with(user_traits, item_traits, (x, y) -> x * y), 0D, (total, x) -> total + x)"
        prediction_sql = f"{model['mean']!r}D + coalesce(user_bias, 0D) + coalesce(item_bias, 0D) + coalesce({dot_product_sql}, 0D)"
        min_rating, max_rating = model["scale"]
        return joined.selectExpr(
            *cells.frame.columns,
            "user_bias IS NULL OR item_bias IS NULL AS cold",
            f"least(greatest({prediction_sql}, {min_rating}D), {max_rating}D) AS predicted",
        )
