"""Score association rules by the predicted probability that a pair is bought together again in the next period."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.mining.pairs import pair_supports, reduce_frequent_pairs
from shelfmate.operators.joins import lookup, lookup_pair_members
from shelfmate.sources.files import Folder
from shelfmate.sources.scratch import MaterializedFrame, Table, store

RECENT_DAYS = 30

# Counts are scaled to their expected value in the prediction window at the historical rate, so a model trained
# on a shorter history can score a longer one.
FEATURES = {
    "expected_support": "ln((support - 0.5D) * pace)",
    "recent_support": "ln(1 + recent_support)",
    "loyalty": "ln(support / (freq_a + freq_b - support))",
    "expected_rarer": "ln(least(freq_a, freq_b) * pace)",
    "expected_commoner": "ln(greatest(freq_a, freq_b) * pace)",
    "recent_rarer": "ln(1 + least(recent_freq_a, recent_freq_b))",
    "focus": "ln(focus)",
}


def pair_features(
    items: MaterializedFrame, start_date: date, days: int, min_support: int
) -> DataFrame:
    """Compute :data:`FEATURES` for item pairs from the basket rows (basket_id, dt, item) before ``start_date``.

    ``focus`` is the mean of 1 / basket size: co-occurrence is a stronger signal in a small basket than in a bulk order.
    """
    past_items = items.frame.selectExpr(
        "basket_id", "item", f"datediff(DATE '{start_date}', dt) AS age"
    ).where("age > 0")
    basket_sizes = store(
        past_items.groupBy("basket_id", "age").agg(F.expr("count(*) AS size")),
        typical_age="avg(age)",
    )
    history = store(
        lookup(past_items, basket_sizes.project("basket_id", "size"), "basket_id")
    )
    recent_count_sql = f"count_if(age <= {RECENT_DAYS})"

    def aggregate_pair_stats(pairs: DataFrame) -> DataFrame:
        statistics = pairs.groupBy("item_a", "item_b").agg(
            F.expr("count(*) AS support"),
            F.expr(f"{recent_count_sql} AS recent_support"),
            F.expr("avg(1 / size) AS focus"),
        )
        return statistics.where(f"support >= {min_support}")

    pair_stats = reduce_frequent_pairs(
        history, ["basket_id", "age", "size"], min_support, aggregate_pair_stats
    )
    item_counts = store(
        history.frame.groupBy("item").agg(
            F.expr("count(*) AS freq"), F.expr(f"{recent_count_sql} AS recent_freq")
        )
    )
    pair_stats = lookup_pair_members(pair_stats, item_counts, "item")
    # Twice the mean age equals the history length for evenly spread baskets and is robust to a few old outliers.
    window_ratio = days / (2 * (basket_sizes.facts["typical_age"] or days))
    return pair_stats.withColumn("pace", F.lit(window_ratio)).selectExpr(
        "item_a",
        "item_b",
        "support",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


class RepurchaseModel:
    """A logistic regression on pair statistics, stored as its coefficients."""

    def __init__(self, spark: SparkSession, path: str, min_support: int = 2) -> None:
        self._folder = Folder(spark, path)
        self._min_support = min_support

    def train(self, items: Table, start_date: date, days: int) -> None:
        """Train on the history before ``start_date`` to predict which pairs co-occur in the ``days`` starting then."""
        items = store(items)
        label_window_items = items.frame.where(
            f"datediff(dt, DATE '{start_date}') BETWEEN 0 AND {days - 1}"
        )
        positive_pairs = pair_supports(label_window_items).selectExpr(
            "item_a", "item_b", "1D AS label"
        )
        features = pair_features(items, start_date, days, self._min_support)
        labelled = features.join(positive_pairs, ["item_a", "item_b"], "left").fillna(
            {"label": 0.0}
        )
        examples = store(labelled, hits="count_if(label = 1)")
        n_positive = examples.facts["hits"]
        n_negative = examples.rows - examples.facts["hits"]
        if n_positive and n_negative:
            assembled = VectorAssembler(
                inputCols=list(FEATURES), outputCol="features"
            ).transform(examples.frame)
            fitted = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
                assembled
            )
            intercept = fitted.intercept
            weights = fitted.coefficients.toArray().tolist()
        else:
            # With a single class only the base rate can be estimated, so use an intercept-only model.
            intercept = math.log((n_positive + 1) / (n_negative + 1))
            weights = [0.0] * len(FEATURES)
        model = {
            "intercept": intercept,
            "weights": dict(zip(FEATURES, weights)),
            "hits": n_positive,
            "misses": n_negative,
        }
        self._folder.write_json(
            "model.json", {**model, "is_constant": not (n_positive and n_negative)}
        )

    def score(self, items: Table, start_date: date, days: int) -> DataFrame:
        """Predict (item_a, item_b, support, probability) for the ``days`` from ``start_date``, using prior history."""
        model = self._folder.read_json("model.json")
        terms = (f"{weight!r}D * {name}" for name, weight in model["weights"].items())
        logit_sql = " + ".join([f"{model['intercept']!r}D", *terms])
        features = pair_features(store(items), start_date, days, self._min_support)
        return features.selectExpr(
            "item_a",
            "item_b",
            "support",
            f"1 / (1 + exp(-({logit_sql}))) AS probability",
        )
