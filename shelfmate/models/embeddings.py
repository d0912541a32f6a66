"""Low-dimensional item embeddings in which co-purchased items have similar vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.mining.pairs import item_frequencies
from shelfmate.models.factors import FactorSettings, factorize
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import global_rank
from shelfmate.similarity.dense import normalize_vectors
from shelfmate.sources.scratch import Table, store
from shelfmate.sources.tables import write_table

THEMES = FactorSettings(rank=31, regularization=1.0, confidence=20.0)


def basket_embeddings(
    items: Table,
    min_baskets: int = 5,
    settings: FactorSettings = THEMES,
    popularity_weight: float = 0.35,
) -> DataFrame:
    """Return (item, n_baskets, vector): unit vectors of item-by-basket matrix factors plus a popularity dimension.

    Items interact only through basket factors, so the cost of a basket is linear in its size.

    Normalizing the factors loses the fact that bestsellers also co-occur across latent topics. The last dimension
    restores that signal: it grows with the logarithm of an item's basket count relative to the geometric mean.
    """
    items = store(items)
    basket_counts = (
        item_frequencies(items)
        .where(f"freq >= {min_baskets}")
        .withColumnRenamed("freq", "n_baskets")
    )
    frequent_items = store(
        basket_counts, typical="coalesce(exp(avg(ln(n_baskets))), 1D)"
    )
    cells = lookup(items, frequent_items, "item", "semi").withColumn("bought", F.lit(1))
    item_factors, _ = factorize(cells, "item", "basket_id", "bought", settings)
    popularity_sql = f"{popularity_weight}D * log1p(n_baskets / {frequent_items.facts['typical']!r}D)"
    normalized_factors = frequent_items.frame.join(
        normalize_vectors(item_factors), "item"
    )
    return normalize_vectors(
        normalized_factors.selectExpr(
            "item", "n_baskets", f"array_append(vector, {popularity_sql}) AS vector"
        )
    )


def write_embedding_matrix(embeddings: DataFrame, path: str) -> DataFrame:
    """Write embeddings as a matrix (row_id, num_cols, cells) for the row similarity job, keeping the item column."""
    cells_sql = "transform(vector, (weight, axis) -> struct(bigint(axis) AS col_id, weight AS weight)) AS cells"
    matrix = global_rank(embeddings, ["item"], "row_id").selectExpr(
        "*", "size(vector) AS num_cols", cells_sql
    )
    return write_table(matrix.drop("vector"), path)
