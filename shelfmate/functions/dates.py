"""Date windows and time buckets, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmate.limits import require_positive


def window_days(end_date: date, days: int) -> list[date]:
    """Return the ``days`` consecutive dates ending on ``end_date``, oldest first."""
    require_positive(days=days)
    return [end_date - timedelta(days=offset) for offset in reversed(range(days))]


def in_window(end_date: date, days: int, column: str = "dt") -> Column:
    """Check whether a date is in the trailing window, using a plain range predicate to allow partition pruning."""
    return F.expr(
        f"{column} BETWEEN DATE '{window_days(end_date, days)[0]}' AND DATE '{end_date}'"
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    epoch_micros = f"unix_micros({column})"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {to_microseconds(width)})) DIV {to_microseconds(width)}"
    )


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(column, timedelta(days=1)).cast("int"))


def is_delivered_on_time(max_delay_days: int) -> Column:
    """Check whether ``dt`` is 0 to ``max_delay_days`` days after the UTC date of ``event_time``; false on nulls."""
    return F.coalesce(
        F.datediff("dt", utc_day("event_time")).between(0, max_delay_days), F.lit(False)
    )
