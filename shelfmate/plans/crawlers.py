"""Detect crawlers by their browsing rate and quarantine them from the training data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import to_microseconds
from shelfmate.limits import require_positive
from shelfmate.operators.joins import lookup
from shelfmate.operators.preferences import filter_timestamped_events
from shelfmate.operators.ranking import running_total
from shelfmate.operators.sessions import events_to_spans, bucket_spans_by_slot
from shelfmate.sources.files import VersionedOutput
from shelfmate.sources.scratch import store


@dataclass(frozen=True)
class RateLimit:
    """Crawler threshold: users who view more than ``max_items`` distinct items within any ``span`` are flagged."""

    max_items: int = 25
    span: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        require_positive(max_items=self.max_items, span=to_microseconds(self.span))


class QuarantineResult(NamedTuple):
    """The per-user classification (``users``), crawler rows (``quarantine``) and all other rows (``clean``)."""

    users: DataFrame
    quarantine: DataFrame
    clean: DataFrame


def run_quarantine(
    log: DataFrame, output: str, limit: RateLimit = RateLimit()
) -> QuarantineResult:
    """Split a preference log without modifying its rows, and publish the three tables together under ``output``."""
    users = store(compute_user_rates(log, limit))
    crawlers = store(users.frame.where("is_crawler").select("user_id"))
    splits = (
        lookup(log, crawlers, "user_id", how).select(*log.columns)
        for how in ("semi", "anti")
    )
    tables = QuarantineResult(users.frame, *splits)._asdict()
    with VersionedOutput(log.sparkSession, output).staged() as staging_dir:
        for name, table in tables.items():
            table.write.parquet(f"{staging_dir}/{name}")
    reader = log.sparkSession.read
    return QuarantineResult(
        *(
            reader.schema(table.schema).parquet(f"{output}/{name}")
            for name, table in tables.items()
        )
    )


def compute_user_rates(log: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Return (user_id, n_rows, n_items, peak_items, peak_start, is_crawler) for every user.

    Users without timestamped events are included.
    """
    user_item_counts = (
        log.where("user_id IS NOT NULL").groupBy("user_id", "item_id").count()
    )
    totals = user_item_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_rows"), F.count("item_id").alias("n_items")
    )
    rates = totals.join(
        find_peak_windows(filter_timestamped_events(log), limit.span), "user_id", "left"
    ).fillna({"peak_items": 0})
    return rates.withColumn("is_crawler", F.col("peak_items") > limit.max_items)


def find_peak_windows(events: DataFrame, window_size: timedelta) -> DataFrame:
    """Return (user_id, peak_items, peak_start) for each user's sliding window with the most distinct items.

    Windows start at an event, and ties go to the earliest one.

    An item counts towards every window that starts between ``window_size`` before a view and the view itself. These
    intervals are made disjoint per item and encoded as +1 and -1 deltas at their endpoints, so a running total (sweep
    line) gives each window's distinct item count. Each user's deltas sum to zero, so a single running total covers
    all users and can be range-partitioned at any boundary.
    """
    views = store(events_to_spans(events).distinct()).frame
    previous_end = (
        "lag(unix_micros(last_time)) OVER (PARTITION BY user_id, item ORDER BY slot)"
    )
    intervals = bucket_spans_by_slot(views, window_size).selectExpr(
        "user_id",
        f"greatest(unix_micros(first_time) - {to_microseconds(window_size)}, {previous_end} + 1) AS opens",
        "unix_micros(last_time) + 1 AS closes",
    )
    deltas = (
        intervals.selectExpr(
            "user_id",
            "stack(2, opens, 1, closes, -1) AS (instant, change)",
            "false AS is_event",
        )
        .union(views.selectExpr("user_id", "unix_micros(first_time)", "0", "true"))
        .groupBy("user_id", "instant")
        .agg(F.sum("change").alias("change"), F.bool_or("is_event").alias("is_event"))
    )
    window_counts = running_total(
        deltas, ["user_id", "instant"], "change", "items"
    ).where("is_event")
    peaks = window_counts.groupBy("user_id").agg(
        F.expr("max(struct(items, -instant AS earliness)) AS peak")
    )
    return peaks.selectExpr(
        "user_id",
        "peak.items AS peak_items",
        "timestamp_micros(-peak.earliness) AS peak_start",
    )
