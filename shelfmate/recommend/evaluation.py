"""Backtests and health checks for recommendations and item lists."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.functions.scores import RuleScore
from shelfmate.mining.pairs import frequent_items
from shelfmate.operators.joins import join_and_reduce, lookup
from shelfmate.operators.preferences import HoldoutSplit
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import TANIMOTO, Measure
from shelfmate.similarity.search import find_nearest_neighbours_from_index
from shelfmate.sources.scratch import MaterializedFrame, Table, store


def union_with_label(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, recording each one's name in the ``label`` column."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label, F.lit(name)) for name, df in frames.items()),
    )


def _unpivot_scores(scores: Mapping[str, Column], label: str) -> Column:
    """Unpivot to one row per score, with its name in ``label`` and its value in ``score``."""
    entries = (
        F.struct(F.lit(name).alias(label), value.alias("score"))
        for name, value in scores.items()
    )
    return F.inline(F.array(*entries))


def find_returning_users(split: HoldoutSplit) -> MaterializedFrame:
    """Return (user_id, n_holdout) for users present in both the training and holdout sets."""
    holdout_counts = split.holdout.frame.groupBy("user_id").agg(
        F.expr("count(*) AS n_holdout")
    )
    return store(
        holdout_counts.join(
            split.training.frame.select("user_id").distinct(), "user_id"
        )
    )


def evaluate_recommendations(
    methods: Mapping[str, DataFrame],
    holdout: MaterializedFrame,
    users: MaterializedFrame,
    k: int,
) -> DataFrame:
    """Compute hits, precision, recall and hit rate of each method's top-``k`` lists (user_id, item_id) for ``users``."""
    recommendations = union_with_label(
        {name: df.select("user_id", "item_id") for name, df in methods.items()},
        "method",
    )
    hits_per_user = (
        recommendations.join(holdout.frame, ["user_id", "item_id"], "semi")
        .groupBy("method", "user_id")
        .count()
    )
    method_names = users.spark.range(1).select(
        F.explode(F.lit(list(methods))).alias("method")
    )
    return (
        lookup(hits_per_user, users, "user_id")
        .unionByName(method_names, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            F.expr(f"{users.rows}L AS n_users"),
            F.expr("coalesce(sum(count), 0) AS hits"),
            F.expr(
                f"try_divide(coalesce(sum(count), 0), {k * users.rows}) AS precision"
            ),
            F.expr(
                f"try_divide(coalesce(sum(count / n_holdout), 0), {users.rows}) AS recall"
            ),
            F.expr(f"try_divide(count(user_id), {users.rows}) AS hit_rate"),
        )
    )


def evaluate_rule_scores(
    rules: DataFrame, scores: Mapping[str, RuleScore], holdout_items: Table, k: int = 10
) -> DataFrame:
    """Compute, per score, how often an item's top ``k`` rules predict another item in the same holdout basket.

    Each item of a multi-item holdout basket is one test case.
    """
    holdout_items = store(holdout_items)
    multi_item_baskets = (
        holdout_items.frame.groupBy("basket_id")
        .count()
        .where("count > 1")
        .select("basket_id")
    )
    test_cases = store(
        lookup(
            holdout_items.project("basket_id", "item AS l_item"),
            multi_item_baskets,
            "basket_id",
            "semi",
        )
    )

    score_args = [F.expr(name) for name in ("double(support)", "idf", "loyalty")]
    rescored = rules.select(
        "l_item",
        "r_item",
        _unpivot_scores(
            {name: score_fn(*score_args) for name, score_fn in scores.items()}, "method"
        ),
    )
    top_rules = top_k(
        rescored, ["l_item", "method"], score_desc_order("score", "r_item"), k
    ).select("l_item", "method", "r_item")
    basket_items = test_cases.project("basket_id", "l_item AS r_item", "true AS held")

    def flag_hits(predictions: DataFrame) -> DataFrame:
        joined = lookup(
            predictions, basket_items, ["basket_id", "r_item"], "left", even_keys=True
        )
        return joined.groupBy("basket_id", "l_item", "method").agg(
            F.expr("any(held) AS hit")
        )

    method_names = test_cases.spark.range(1).select(
        F.explode(F.lit(list(scores))).alias("method")
    )
    return (
        join_and_reduce(
            test_cases, top_rules, "l_item", ["basket_id", "l_item"], flag_hits
        )
        .unionByName(method_names, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            F.expr(f"{test_cases.rows}L AS n_cases"),
            F.expr("count(l_item) AS covered"),
            F.expr("count_if(hit) AS hits"),
            F.expr(f"try_divide(count_if(hit), {test_cases.rows}) AS hit_rate"),
        )
    )


def top_neighbours_by_measure(
    cells: Table, measures: Mapping[str, Measure], k: int
) -> DataFrame:
    """Return (measure, row_id, neighbour_id, rank, similarity) for several measures based on counts and row sizes.

    Overlaps are computed once for all measures, unless matrix size or long columns make a search per measure cheaper.
    """
    index = MatrixIndex.build(cells, Comparison(TANIMOTO, threshold=0.0))
    columns = ["measure", "row_id", "neighbour_id", "rank", "similarity"]
    if index.load.crowded or index.cells.rows >= limits.get_min_block_cells(
        index.cells.spark
    ):
        neighbours = {
            name: find_nearest_neighbours_from_index(index.compared_by(measure), k)
            for name, measure in measures.items()
        }
        return union_with_label(neighbours, "measure").select(*columns)

    score_args = [*map(F.expr, ("dot", "norm_a", "norm_b")), index.num_columns]
    scores = _unpivot_scores(
        {name: measure.similarity(*score_args) for name, measure in measures.items()},
        "measure",
    )

    def select_top_neighbours(overlaps: DataFrame) -> DataFrame:
        scored = overlaps.select("row_id_a", "row_id_b", scores)
        ranked = top_k(
            scored, ["row_id_a", "measure"], score_desc_order("score", "row_id_b"), k
        )
        return ranked.select("measure", "row_id_a", "row_id_b", "rank", "score").toDF(
            *columns
        )

    return index.overlaps(select_top_neighbours, both_directions=True)


def list_agreement(neighbours: DataFrame, measures: list[str]) -> DataFrame:
    """Count shared entries and shared top-1 neighbours for each pair of measures from :func:`top_neighbours_by_measure`."""
    measure_names = sorted(measures)
    ranks = (
        neighbours.groupBy("row_id", "neighbour_id")
        .pivot("measure", measure_names)
        .agg(F.min("rank"))
    )
    pair_metrics = [
        F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.expr(f"count(`{measure_a}`) AS n_entries"),
            F.expr(f"count(`{measure_a}`, `{measure_b}`) AS n_common"),
            F.expr(f"count_if(`{measure_a}` = 1 AND `{measure_b}` = 1) AS same_best"),
        )
        for measure_a, measure_b in combinations(measure_names, 2)
    ]
    totals = ranks.agg(F.array(*pair_metrics).alias("reports")).selectExpr(
        "inline(reports)"
    )
    return totals.withColumn("overlap", F.try_divide("n_common", "n_entries"))


def exposure_by_decile(recommendations: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Count how often the items in each popularity decile appear in recommendations (l_item, r_item)."""
    exposure_counts = recommendations.groupBy(F.expr("r_item AS item")).agg(
        F.expr("count(*) AS rec_times")
    )
    items = store(
        frequencies.join(exposure_counts, "item", "left"),
        exposures="coalesce(sum(rec_times), 0)",
    )
    decile = F.expr(f"int(10 * (rank - 1) DIV {max(items.rows, 1)} + 1) AS decile")
    return (
        frequent_items(items.frame, min_support=1)
        .groupBy(decile)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(rec_times IS NULL) AS never_listed"),
            F.expr("coalesce(sum(rec_times), 0) AS exposures"),
        )
        .withColumn(
            "exposure_share",
            F.expr(f"try_divide(exposures, {items.facts['exposures']})"),
        )
    )
