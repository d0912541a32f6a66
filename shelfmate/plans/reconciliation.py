"""Reconciliation of the preference and transaction text feeds before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.baskets import count_units, explode_items
from shelfmate.sources.text import (
    Paths,
    TextFormat,
    read_valid_preferences,
    read_transactions,
)


def reconcile_feeds(
    spark: SparkSession,
    preference_paths: Paths,
    transaction_paths: Paths,
    rejected_path: str,
    text: TextFormat = TextFormat(),
) -> DataFrame:
    """Return per-item counts (item, n_prefs, n_users, freq, n_baskets) for every item in either feed.

    Both feeds are parsed with the same readers that the training jobs use.
    """
    preferences, _ = read_valid_preferences(
        spark, preference_paths, rejected_path, text=text
    )
    user_item_counts = preferences.groupBy(
        F.expr("string(item_id) AS item"), "user_id"
    ).count()
    preference_stats = user_item_counts.groupBy("item").agg(
        F.expr("sum(count) AS n_prefs"), F.expr("count(*) AS n_users")
    )
    basket_item_counts = count_units(
        explode_items(read_transactions(spark, transaction_paths, text=text))
    )
    transaction_stats = basket_item_counts.groupBy("item").agg(
        F.expr("sum(units) AS freq"), F.expr("count(*) AS n_baskets")
    )
    return preference_stats.join(transaction_stats, "item", "full").fillna(0)
