"""Approximate audience sizes and pair counts using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import in_window
from shelfmate.kernels.counters import frequent_keys
from shelfmate.operators.joins import lookup, reduce_pairs
from shelfmate.operators.preferences import HAS_IDS
from shelfmate.operators.ranking import global_rank
from shelfmate.sources.scratch import Table, store


def daily_audience_sketches(log: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build daily HyperLogLog sketches of users as (dt, item_id, sketch), with a standard error of 2^(-bits / 2)."""
    return (
        log.where(HAS_IDS)
        .groupBy("dt", "item_id")
        .agg(F.hll_sketch_agg("user_id", precision_bits).alias("sketch"))
    )


def estimate_trailing_audiences(
    sketches: DataFrame, last_day: date, window_days: Sequence[int]
) -> DataFrame:
    """Estimate (window_days, item_id, n_users) for each trailing window by merging :func:`daily_audience_sketches`."""
    return (
        sketches.where(in_window(last_day, max(window_days)))
        .withColumn("window_days", F.explode(F.lit(list(window_days))))
        .where(f"datediff(DATE '{last_day}', dt) < window_days")
        .groupBy("window_days", "item_id")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_users"))
    )


def estimate_audience_overlaps(
    log: DataFrame, most_active: int = 100, precision_bits: int = 14
) -> DataFrame:
    """(item_a < item_b, shared_users, either_users) for every two of the most active items, from theta sketches."""
    interactions = log.where(HAS_IDS).select("user_id", "item_id")
    top_items = (
        interactions.groupBy("item_id")
        .count()
        .orderBy(F.desc("count"), "item_id")
        .limit(most_active)
    )
    sketches = store(
        lookup(
            interactions,
            global_rank(top_items.select("item_id"), ["item_id"]),
            "item_id",
        )
        .groupBy("item_id", "rank")
        .agg(F.expr(f"theta_sketch_agg(user_id, {precision_bits}) AS sketch"))
    )
    item_b_sketches = sketches.frame.where("rank > 1").selectExpr(
        "item_id AS item_b", "sketch AS other", "explode(sequence(1, rank - 1)) AS rank"
    )
    return lookup(item_b_sketches, sketches, "rank").selectExpr(
        "item_id AS item_a",
        "item_b",
        "theta_sketch_estimate(theta_intersection(sketch, other)) AS shared_users",
        # Size the union to fit both sketches, so it samples at the same rate as the intersection and contains it.
        f"theta_sketch_estimate(theta_union(sketch, other, {precision_bits + 2})) AS either_users",
    )


def find_heavy_hitter_pairs(basket_items: Table, one_in: int = 10_000) -> DataFrame:
    """(item_a < item_b, estimate, total): the pairs that make up at least one in ``one_in`` of all ``total`` pairs.

    An item in fewer baskets than that limit is in no such pair and is not paired at all. For the others, each
    task keeps 2 * ``one_in`` counters. An estimate is low by at most half the limit, so every pair above the
    limit is reported, and none below half of it.
    """
    basket_items = store(basket_items).project("basket_id", "item")
    capacity = 2 * one_in
    basket_sizes = basket_items.frame.groupBy("basket_id").count()
    total = basket_sizes.selectExpr(
        "coalesce(sum(count * (count - 1) DIV 2), 0)"
    ).first()[0]
    frequent_items = (
        basket_items.frame.groupBy("item")
        .count()
        .where(f"count * {one_in} >= {total}")
        .select("item")
    )

    def sketch_pair_counts(pairs: DataFrame) -> DataFrame:
        unit_counts = pairs.selectExpr("item_a", "item_b", "1L AS count")
        return unit_counts.mapInArrow(
            partial(frequent_keys, capacity=capacity), unit_counts.schema
        )

    return (
        reduce_pairs(
            lookup(basket_items, frequent_items, "item", "semi"),
            "basket_id",
            "item",
            sketch_pair_counts,
        )
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(count) AS estimate"), F.expr(f"{total}L AS total"))
        .where(f"estimate * {capacity} >= total")
    )
