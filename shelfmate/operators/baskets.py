"""Baskets as rows (basket_id, item), with a ``units`` column where item quantities matter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup


def explode_items(baskets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``item_list`` into one row per item, dropping null and empty items."""
    return baskets.selectExpr(
        "basket_id", *extra_cols, "explode(item_list) AS item"
    ).where("item != ''")


def explode_distinct_items(baskets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode baskets into deduplicated item rows, passing ``extra_cols`` through."""
    return explode_items(baskets, *extra_cols).distinct()


def count_units(basket_items: DataFrame) -> DataFrame:
    """Count the occurrences of every (basket_id, item) as ``units``."""
    return basket_items.groupBy("basket_id", "item").agg(F.expr("count(*) AS units"))


def order_lines_to_items(order_lines: DataFrame) -> DataFrame:
    """Convert warehouse order lines to (basket_id, item) rows, dropping lines with a null part key."""
    return order_lines.where("l_partkey IS NOT NULL").selectExpr(
        "l_orderkey AS basket_id", "l_partkey AS item"
    )


def roll_up_items(basket_items: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each item with its ``parent``, such as its brand. Items without a parent are dropped."""
    return lookup(basket_items, parents.where("parent != ''"), "item").selectExpr(
        "basket_id", "parent AS item"
    )


def format_transaction_lines(basket_items: DataFrame) -> DataFrame:
    """Format each basket as a space-separated ``line`` of items in ascending order, with n_items and n_distinct.

    Duplicate items are aggregated before the shuffle and only expanded when the line is built.
    """
    item_runs = "transform(sort_array(collect_list(struct(item, units))), x -> repeat(concat(x.item, ' '), int(x.units)))"
    return (
        count_units(basket_items)
        .groupBy("basket_id")
        .agg(
            F.expr(f"rtrim(array_join({item_runs}, '')) AS line"),
            F.expr("sum(units) AS n_items"),
            F.expr("count(*) AS n_distinct"),
        )
    )


def parse_exception_items(exception_lists: DataFrame) -> DataFrame:
    """Split the comma-separated ``item_csv`` column into distinct ``item`` rows. Whitespace is not trimmed."""
    return exception_lists.selectExpr(
        "explode(split(item_csv, ',')) AS item"
    ).distinct()


def create_item_table(spark: SparkSession, items: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a local list of items."""
    return spark.createDataFrame([(item,) for item in items], "item string")


def flag_items(
    items: DataFrame, items_to_flag: DataFrame | None, flag_col: str
) -> DataFrame:
    """Add a boolean column marking whether ``item`` is in ``items_to_flag``. Expects one row per item in ``items``."""
    if items_to_flag is None:
        return items.withColumn(flag_col, F.lit(False))
    flags = items_to_flag.selectExpr("item", f"true AS {flag_col}").distinct()
    return items.join(flags, "item", "left").fillna({flag_col: False})
