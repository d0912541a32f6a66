"""Streaming jobs for sessionisation and co-visitation counts. The stream must be ordered by dt.

Their state is a table of the last days' activity, updated with the batch operators. Unlike per-key state,
this spreads one very active user over many tasks, and sessions can be read while they are still open.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import is_delivered_on_time, to_microseconds
from shelfmate.operators.joins import lookup
from shelfmate.operators.preferences import filter_timestamped_events
from shelfmate.operators.sessions import (
    SESSION_GAP,
    events_to_spans,
    reduce_follow_ups,
    aggregate_session_items,
    sessionize,
    bucket_spans_by_slot,
)
from shelfmate.sources.ledger import MergeFunction, sum_by_key
from shelfmate.sources.scratch import materialize, store
from shelfmate.streaming.job import MAX_DELAY_DAYS, BatchChanges, TableJob


def _open_spans_sql(events: DataFrame, max_delay_days: int, max_gap: timedelta) -> str:
    """Build a SQL predicate for the spans that an event in a later batch can still fall within ``max_gap`` of."""
    max_epoch_day = events.selectExpr("max(unix_date(dt))").first()[0]
    if max_epoch_day is None:
        return "true"
    return f"unix_micros(last_time) >= {to_microseconds(timedelta(days=max_epoch_day - max_delay_days) - max_gap)}"


@dataclass(kw_only=True)
class SessionBaskets(TableJob):
    """Sessionises the preference log. An out-of-order event extends or merges the adjacent sessions."""

    gap: timedelta = SESSION_GAP
    max_delay_days: int = MAX_DELAY_DAYS

    def transform(self, preferences: DataFrame) -> DataFrame:
        return preferences.where("event_time IS NOT NULL")

    def changes(self, batch: DataFrame) -> BatchChanges:
        is_on_time = is_delivered_on_time(self.max_delay_days)
        spans = events_to_spans(filter_timestamped_events(batch.where(is_on_time)))
        if self.tables.has("open"):
            spans = spans.unionByName(self.tables.read("open"))
        sessions = materialize(sessionize(spans, self.gap))
        is_open = _open_spans_sql(batch, self.max_delay_days, self.gap)
        return BatchChanges(
            merge={
                "closed": aggregate_session_items(sessions.where(f"NOT {is_open}")),
                "set_aside": batch.where(~is_on_time),
            },
            replace={"open": sessions.where(is_open)},
        )

    def result(self) -> DataFrame:
        return self.tables.read("closed").unionByName(
            aggregate_session_items(self.tables.read("open"))
        )

    def set_aside(self) -> DataFrame:
        return self.tables.read("set_aside")


@dataclass(kw_only=True)
class CovisitedPairs(TableJob):
    """Counts, for every pair of items, the distinct users who viewed both at most ``within`` apart."""

    within: timedelta = timedelta(minutes=10)
    max_delay_days: int = MAX_DELAY_DAYS
    keys = {"counted": "user_id"}

    def folds(self) -> Mapping[str, MergeFunction]:
        return {"pairs": sum_by_key(["item_a", "item_b"], "n_users")}

    def transform(self, preferences: DataFrame) -> DataFrame:
        return (
            filter_timestamped_events(preferences)
            .where(is_delivered_on_time(self.max_delay_days))
            .drop("pref")
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        has_state = self.tables.has("recent")
        spans = events_to_spans(batch)
        if has_state:
            spans = spans.unionByName(self.tables.read("recent").drop("slot"))
        slots = store(bucket_spans_by_slot(spans, self.within))
        # A new event can pair only with events in its own slot or the two adjacent slots.
        new_spans = bucket_spans_by_slot(events_to_spans(batch), self.within)
        affected_slots = new_spans.selectExpr(
            "user_id", "explode(array(slot - 1, slot)) AS slot"
        )
        left_spans = lookup(
            slots, affected_slots.distinct(), ["user_id", "slot"], "semi"
        )
        follow_ups = reduce_follow_ups(
            left_spans,
            slots.frame,
            self.within,
            lambda df: df.where("item != next_item"),
        )
        pair_exprs = [
            "least(item, next_item) AS item_a",
            "greatest(item, next_item) AS item_b",
        ]
        covisits = follow_ups.selectExpr("user_id", *pair_exprs).distinct()
        if has_state:
            covisits = covisits.join(
                self.tables.matching("counted", batch), covisits.columns, "anti"
            )
        covisits = store(covisits)
        count_deltas = covisits.frame.groupBy("item_a", "item_b").agg(
            F.expr("count(*) AS n_users")
        )
        return BatchChanges(
            merge={"counted": covisits, "pairs": count_deltas},
            replace={
                "recent": slots.frame.where(
                    _open_spans_sql(batch, self.max_delay_days, self.within)
                )
            },
        )

    def result(self) -> DataFrame:
        return self.tables.read("pairs")
