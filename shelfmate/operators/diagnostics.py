"""Input quality reports and cost estimates for a similarity run, computed without generating pairs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import window_days
from shelfmate.functions.text import parse_day
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import Table, materialize, store
from shelfmate.sources.text import parse_preferences


def sweep_parameter(
    df: DataFrame,
    param_name: str,
    values: Sequence[int],
    metrics_fn: Callable[[int], Mapping[str, str]],
) -> DataFrame:
    """Compute one row of metrics per parameter value in a single pass.

    ``metrics_fn`` takes a value and returns the SQL expressions to sum, keyed by output column name.
    """
    reports = []
    for value in values:
        totals = ", ".join(
            f"coalesce(sum(bigint({expr})), 0) AS {name}"
            for name, expr in metrics_fn(value).items()
        )
        reports.append(f"struct({int(value)} AS {param_name}, {totals})")
    return df.selectExpr(f"array({', '.join(reports)}) AS reports").selectExpr(
        "inline(reports)"
    )


def audit_window(lines: DataFrame, last_day: date, days: int) -> DataFrame:
    """Count lines, rejected lines, users and new (user, item) pairs per day of a window over (folder, line) rows."""
    first_day = window_days(last_day, days)[0]
    window_lines = lines.where(f"folder BETWEEN '{first_day}' AND '{last_day}'").select(
        "folder", "line"
    )
    daily_interactions = materialize(
        parse_preferences(window_lines, boolean=True)
        .groupBy(parse_day(F.expr("folder")).alias("dt"), "user_id", "item_id")
        .agg(F.expr("count(*) AS n_lines"))
        .where("dt IS NOT NULL")
    )
    by_user = daily_interactions.groupBy("dt", "user_id").agg(
        F.expr("sum(n_lines) AS n_lines")
    )
    first_seen = (
        daily_interactions.where("user_id IS NOT NULL")
        .groupBy("user_id", "item_id")
        .agg(F.expr("min(dt) AS dt"))
    )
    calendar = lines.sparkSession.range(days, numPartitions=1).selectExpr(
        f"date_add(DATE '{first_day}', int(id)) AS dt"
    )
    count_cols = ["n_lines", "n_rejected", "n_users", "n_new_pairs"]
    return (
        by_user.selectExpr(
            "dt",
            "n_lines",
            "if(user_id IS NULL, n_lines, 0) AS n_rejected",
            "int(user_id IS NOT NULL) AS n_users",
        )
        .unionByName(
            first_seen.selectExpr("dt", "1 AS n_new_pairs"), allowMissingColumns=True
        )
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("dt")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .selectExpr("dt", "n_lines > 0 AS present", *count_cols)
    )


def estimate_cap_impact(interactions: Table, caps: Sequence[int]) -> DataFrame:
    """Report capped users, retained and dropped cells, co-occurrences and items at risk for each per-user item cap."""
    interactions = store(interactions)
    user_counts = store(
        interactions.frame.groupBy("user_id").agg(F.expr("count(*) AS size"))
    )
    item_stats = (
        lookup(interactions, user_counts, "user_id")
        .groupBy("item_id")
        .agg(F.expr("min(size) AS lightest_holder"))
    )
    return sweep_parameter(
        user_counts.frame.unionByName(item_stats, allowMissingColumns=True),
        "cap",
        caps,
        lambda cap: {
            "users_capped": f"size > {cap}",
            "used": f"if(size > {cap}, {cap}, size)",
            "neglected": f"if(size > {cap}, size - {cap}, 0)",
            "cooccurrences": f"if(size > {cap}, {cap * (cap + 1) // 2}, size * (size + 1) DIV 2)",
            "items_at_risk": f"lightest_holder > {cap}",
        },
    )


def pruning_report(interactions: Table, thresholds_pct: Sequence[int]) -> DataFrame:
    """Count the co-occurrences that per-item user counts alone would prune at each Tanimoto threshold (in percent).

    Each user's items are aggregated into a histogram of their user counts; a table of n rows has fewer than
    sqrt(2n) distinct counts. One cumulative sum then gives, for each item, how many of that user's items have too
    few users to reach the threshold with it.
    """
    interactions = store(interactions)
    item_counts = store(
        interactions.frame.groupBy("item_id").agg(F.expr("count(*) AS size"))
    )
    position_exprs = ["struct(100 * size AS position, int(NULL) AS pct)"]
    position_exprs += [
        f"struct({int(pct)} * size - 1 AS position, {int(pct)} AS pct)"
        for pct in thresholds_pct
    ]
    cumulative_sum = "coalesce(sum(if(pct IS NULL, items, 0)) OVER (PARTITION BY user_id ORDER BY position), 0)"
    histogram = (
        lookup(interactions, item_counts, "item_id")
        .groupBy("user_id", "size")
        .agg(F.expr("count(*) AS items"))
        .selectExpr("user_id", "items", f"inline(array({', '.join(position_exprs)}))")
        .withColumn("up_to_here", F.expr(cumulative_sum))
    )
    pair_count = "items * (up_to_here - items) + items * (items + 1) DIV 2"
    report = sweep_parameter(
        histogram,
        "threshold_pct",
        thresholds_pct,
        lambda pct: {
            "total": f"if(pct IS NULL, {pair_count}, 0)",
            "pruned": f"if(pct = {pct}, items * up_to_here, 0)",
        },
    )
    return report.selectExpr(
        "threshold_pct",
        f"{item_counts.rows}L AS n_rows",
        "total - pruned AS cooccurrences",
        "pruned",
    )
