"""For every item, the items that most users take up soon after it, without pairing up what giant users do.

A pair that one giant alone links loses every tie to that giant's links with a smaller follow-up. So the candidates are
the pairs of ordinary users, the pairs that two giants hold, and every giant's ``k`` smallest follow-ups of each item.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import to_microseconds
from shelfmate.mining.giants import (
    OversizedGroupSets,
    find_oversized_groups,
    giant_sets,
)
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import running_total, top_k
from shelfmate.operators.sessions import reduce_follow_ups
from shelfmate.sources.scratch import store

_PAIR = ["item", "next_item"]
_RUN = ["giant", "run"]

# The two sides of a pair as one kind of item, although their types may differ.
_EARLIER = "struct(item, if(false, next_item, NULL) AS next_item)"
_LATER = "struct(if(false, item, NULL) AS item, next_item)"


def top_follow_ups(
    earlier: DataFrame, later: DataFrame, within: timedelta, k: int
) -> DataFrame:
    """(item, next_item, n_users, rank): every item's ``k`` best by users, ties to the smaller next_item.

    Both inputs are slot spans of width ``within``, and a user links two items that are 0 to ``within`` apart.
    """

    def best(counts: DataFrame) -> DataFrame:
        return top_k(counts, "item", [F.desc("n_users"), "next_item"], k)

    later = store(later)
    giants = find_oversized_groups(later, "user_id")
    if not giants.rows:
        return reduce_follow_ups(
            earlier, later.frame, within, lambda links: best(_count(links))
        )
    usual = reduce_follow_ups(
        *(lookup(spans, giants, "user_id", "anti") for spans in (earlier, later)),
        within,
        _count,
    )

    # A slot makes two runs, latest first and earliest first. An item reaches the start of a run, up to its ``limit``.
    limits = f"2 * slot, -unix_micros(first_time), 2 * slot + 3, unix_micros(last_time) + {to_microseconds(within)}"
    times = "2 * slot, -unix_micros(last_time), 2 * slot + 1, unix_micros(first_time)"
    own_earlier, own_later = (
        lookup(spans, giants, "user_id") for spans in (earlier, later)
    )
    seeking = store(
        own_earlier.selectExpr("giant", "item", f"stack(2, {limits}) AS (run, limit)")
    )
    offered = store(
        own_later.selectExpr(
            "giant", "item AS next_item", f"stack(2, {times}) AS (run, time)"
        )
    )

    sides = seeking.frame.unionByName(offered.frame, allowMissingColumns=True)
    sets = OversizedGroupSets(
        giant_sets(sides.select("giant", F.struct(*_PAIR).alias("item")))
    )
    firsts, seconds = (sets.classes.where(f"item.{side} IS NOT NULL") for side in _PAIR)
    named = (
        sets.pairs(2, firsts, seconds)
        .select("item_a.item", "item_b.next_item")
        .union(_smallest_follow_up_candidates(sides, k))
    )
    candidates = store(_total(usual.union(named.withColumn("n_users", F.lit(0))))).frame

    held = sets.holders(
        candidates.selectExpr(*_PAIR, f"{_EARLIER} AS item_a", f"{_LATER} AS item_b")
    )
    links = lookup(
        lookup(held, seeking, ["giant", "item"]), offered, [*_RUN, "next_item"]
    ).where("time <= limit")
    return best(
        _total(candidates.union(_count(links.select("giant", *_PAIR).distinct())))
    )


def _smallest_follow_up_candidates(sides: DataFrame, k: int) -> DataFrame:
    """Pairs among which are each item's ``k`` smallest follow-ups within its ``limit``.

    The first n entries of a run are one aligned block for every bit of n, and a block offers only its smallest.
    """
    in_order = [*_RUN, F.coalesce("time", "limit"), F.isnull("time")]
    counted = store(running_total(sides, in_order, "int(time IS NOT NULL)", "total"))
    runs = counted.frame.groupBy(*_RUN).agg(
        F.expr("max(total) - count(time) AS before"), F.count("time").alias("size")
    )
    by_level = lookup(counted, runs.where("size > 0"), _RUN).selectExpr(
        "*",
        "total - before AS n",
        "explode(sequence(0, length(bin(size)) - 1)) AS level",
    )
    entries = by_level.where("time IS NOT NULL")
    entries = entries.selectExpr(
        *_RUN, "level", "shiftright(n - 1, level) AS block", "next_item"
    )
    wanted = by_level.where("time IS NULL AND bit_get(n, level) = 1")
    wanted = wanted.selectExpr(
        *_RUN, "level", "shiftright(n, level) - 1 AS block", "item"
    )
    block = [*_RUN, "level", "block"]
    return lookup(wanted, top_k(entries, block, ["next_item"], k), block).select(*_PAIR)


def _count(links: DataFrame) -> DataFrame:
    return links.groupBy(*_PAIR).agg(F.count("*").alias("n_users"))


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAIR).agg(F.sum("n_users").alias("n_users"))
