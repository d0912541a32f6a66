"""Test rate-based crawler detection against a brute-force sliding window count."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from shelfmate.plans.crawlers import RateLimit, compute_user_rates
from shelfmate.sources.tables import SCHEMAS
from tests.support import rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SPAN_MICROS = 900_000_000


def make_view_log(spark, views):
    """Build a preferences DataFrame from (user, item, microseconds since the epoch) tuples."""
    events = (
        (user, item, None if micros is None else EPOCH + timedelta(microseconds=micros))
        for user, item, micros in views
    )
    records = [
        (user, item, 1.0, event_time, date(2024, 1, 1))
        for user, item, event_time in events
    ]
    return spark.createDataFrame(records, SCHEMAS["preferences"])


def test_peak_rates_match_brute_force(spark):
    rng = random.Random(0)
    # Timestamps fall on, just before and just after multiples of a third of the window. User 0 has about a third of the views.
    timestamps = [
        SPAN_MICROS // 3 * rng.randint(-9, 9) + rng.randint(-1, 1) for _ in range(1500)
    ]
    views = [
        (max(rng.randrange(-30, 60), 0), rng.randrange(40), ts) for ts in timestamps
    ]
    expected = []
    for user in sorted({view[0] for view in views}):
        user_views = [(item, ts) for viewer, item, ts in views if viewer == user]
        window_counts = (
            (
                len(
                    {item for item, ts in user_views if 0 <= ts - start <= SPAN_MICROS}
                ),
                -start,
            )
            for _, start in user_views
        )
        peak, negated_start = max(window_counts)
        expected.append(
            (
                user,
                len(user_views),
                len(dict(user_views)),
                peak,
                -negated_start,
                peak > 5,
            )
        )
    rates_df = compute_user_rates(make_view_log(spark, views), RateLimit(5))
    assert (
        rows(
            rates_df.selectExpr(
                *rates_df.columns[:4], "unix_micros(peak_start)", "is_crawler"
            )
        )
        == expected
    )


def test_command_quarantines_exactly_the_crawler_rows(spark, job, tmp_path):
    crawler_views = [
        (1, 10, 0),
        (1, 11, 0),
        (1, 12, SPAN_MICROS),
        (1, 12, SPAN_MICROS),
        (1, None, 5),
        (1, 13, None),
    ]
    clean_views = [
        (2, 10, 0),
        (2, 11, 0),
        (2, 12, SPAN_MICROS + 1),
        (3, None, None),
        *((None, item, 0) for item in range(5)),
    ]
    make_view_log(spark, crawler_views + clean_views).write.parquet(f"{tmp_path}/log")
    report = job(
        f"quarantine-crawlers --log {tmp_path}/log --output {tmp_path}/out --max-items 2"
    )
    assert report == {
        "crawlers": 1,
        "quarantined": len(crawler_views),
        "clean": len(clean_views),
    }
    for name, views in {"quarantine": crawler_views, "clean": clean_views}.items():
        assert (
            spark.read.parquet(f"{tmp_path}/out/{name}")
            .exceptAll(make_view_log(spark, views))
            .isEmpty()
        )
    assert rows(spark.read.parquet(f"{tmp_path}/out/users").where("user_id = 3")) == [
        (3, 1, 0, 0, None, False)
    ]


def test_rate_limit_rejects_zero_length_span():
    with pytest.raises(ValueError, match="span"):
        RateLimit(span=timedelta(0))
