"""Sessionization and time-window joins over user events.

Events are first aggregated into time slots. The number of slots per user is bounded by the time range rather than
the event count, and joins are keyed by user and slot, so a very active user does not skew a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import to_microseconds, time_slot
from shelfmate.operators.joins import Reduce, join_and_reduce, lookup
from shelfmate.sources.scratch import store

SESSION_GAP = timedelta(minutes=30)


def events_to_spans(events: DataFrame, item: str = "item_id") -> DataFrame:
    """Convert events to zero-length spans (user_id, item, first_time, last_time)."""
    return events.selectExpr(
        "user_id",
        f"{item} AS item",
        "event_time AS first_time",
        "event_time AS last_time",
    )


def bucket_spans_by_slot(spans: DataFrame, width: timedelta) -> DataFrame:
    """Merge spans into one row per user, item and time ``slot``, assigning slots by start time."""
    return spans.groupBy(
        "user_id", time_slot("first_time", width).alias("slot"), "item"
    ).agg(
        F.expr("min(first_time) AS first_time"), F.expr("max(last_time) AS last_time")
    )


def sessionize(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's spans into sessions, splitting on inactivity longer than ``gap``.

    Returns one row per session and item, with the session's start and end times. The output has the span schema,
    so existing sessions can be merged with later events.
    """
    slotted_spans = store(bucket_spans_by_slot(spans, gap))
    user_window = "PARTITION BY user_id ORDER BY slot"
    previous_end = f"max(last_time) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_same_session = f"unix_micros(first_time) - unix_micros({previous_end}) <= {to_microseconds(gap)}"
    sessions = (
        slotted_spans.frame.groupBy("user_id", "slot")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
        )
        .selectExpr(
            "user_id",
            "slot",
            "last_time",
            f"if({is_same_session}, NULL, first_time) AS opening",
        )
        .selectExpr(
            "user_id",
            "slot",
            f"max(opening) OVER ({user_window}) AS first_time",
            "last_time",
        )
        .withColumn(
            "last_time",
            F.expr("max(last_time) OVER (PARTITION BY user_id, first_time)"),
        )
    )
    return (
        lookup(
            slotted_spans.project("user_id", "slot", "item"),
            sessions,
            ["user_id", "slot"],
        )
        .drop("slot")
        .distinct()
    )


def sessions_to_baskets(sessions: DataFrame) -> DataFrame:
    """Convert sessions to baskets (basket_id, item) for itemset mining."""
    return sessions.selectExpr(
        "concat(user_id, '@', unix_micros(first_time)) AS basket_id", "item"
    )


def aggregate_session_items(sessions: DataFrame) -> DataFrame:
    """Return one row per session: user_id, session_start, session_end and its sorted, distinct item_ids."""
    return sessions.groupBy(
        "user_id",
        F.expr("first_time AS session_start"),
        F.expr("last_time AS session_end"),
    ).agg(F.expr("sort_array(collect_list(item)) AS item_ids"))


def reduce_follow_ups(
    earlier: DataFrame, later: DataFrame, max_gap: timedelta, reduce_fn: Reduce
) -> DataFrame:
    """Aggregate, per ``item``, the distinct (user_id, item, next_item) where next_item follows by 0 to ``max_gap``.

    Both inputs must come from :func:`bucket_spans_by_slot` with width ``max_gap``. Only event order matters within
    a slot, and only elapsed time matters across adjacent slots, so the first and last timestamps give an exact result.
    """
    expanded_spans = earlier.selectExpr(
        "user_id",
        "item",
        "first_time",
        "last_time",
        "posexplode(array(slot, slot + 1)) AS (ahead, slot)",
    )
    next_spans = later.selectExpr(
        "user_id",
        "slot",
        "item AS next_item",
        "first_time AS next_first",
        "last_time AS next_last",
    )
    gap_micros = "unix_micros(next_first) - unix_micros(last_time)"
    is_follow_up = f"if(ahead = 0, first_time <= next_last, {gap_micros} <= {to_microseconds(max_gap)})"
    return join_and_reduce(
        expanded_spans,
        next_spans,
        ["user_id", "slot"],
        "item",
        lambda matches: reduce_fn(
            matches.where(is_follow_up)
            .select("user_id", "item", "next_item")
            .distinct()
        ),
    )
