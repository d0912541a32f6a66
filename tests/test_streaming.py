"""Tests for streaming jobs: micro-batch boundaries, late data and crash recovery."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from shelfmate.sources.files import Folder
from shelfmate.sources.tables import SCHEMAS
from shelfmate.streaming.baskets import (
    DailyItemFrequency,
    PairRules,
    PurchaseAttribution,
)
from shelfmate.streaming.browsing import CovisitedPairs, SessionBaskets
from shelfmate.streaming.preferences import PreferenceIngest, TopItems
from shelfmate.streaming.suggestions import SuggestionUptake, VersionedSuggestions
from tests.support import rows


def make_timestamp(day, minute=0):
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(minutes=minute)


def view(user_id, item_id, event_time, arrival_day):
    return user_id, item_id, None, event_time, date(2024, 1, arrival_day)


def basket(basket_id, items, event_time, arrival_day):
    return basket_id, 1, items, event_time, date(2024, 1, arrival_day)


def deliver(job, **records_by_table):
    """Append records to each table's input folder and run the job from its checkpoint until they are processed."""
    streams = []
    for table, records in records_by_table.items():
        input_path = f"{job.path}/inbox-{table}"
        job.spark.createDataFrame(records, SCHEMAS[table]).coalesce(1).write.mode(
            "append"
        ).parquet(input_path)
        streams.append(job.spark.readStream.schema(SCHEMAS[table]).parquet(input_path))
    job.run(*streams)


def delete_first_checkpoint_commit(job):
    """Simulate a crash after the first batch's output is written but before its checkpoint commit."""
    for commit_file in Path(job.path).glob("checkpoints/*/commits/*0*"):
        commit_file.unlink()


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    job = PairRules(spark, str(tmp_path))
    first_basket = basket(1, ["a", "b", "b"], None, 1)
    deliver(job, baskets=[first_basket])
    delete_first_checkpoint_commit(job)
    deliver(
        PairRules(spark, job.path),
        baskets=[
            first_basket,
            basket(2, ["a", "b"], None, 2),
            basket(3, ["a"], None, 2),
        ],
    )
    assert rows(job.result()) == [
        ("a", "b", 2, 2 / 3, 2 / 3),
        ("b", "a", 2, 1.0, 2 / 3),
    ]


def test_ingest_writes_each_line_exactly_once(spark, tmp_path):
    job = PreferenceIngest(spark, str(tmp_path))
    deliver(job, pref_lines=[(1, "2024-01-09", "1,2"), (2, "tmp", "1,2")])
    delete_first_checkpoint_commit(job)
    deliver(job, pref_lines=[(3, "2023-01-01", "1,2"), (4, "2024-01-09", "1")])
    assert rows(job.result(), "line_id", "dt") == [
        (1, date(2024, 1, 9)),
        (3, date(2023, 1, 1)),
    ]
    assert rows(job.quarantine(), "line_id", "reason") == [
        (2, "bad_folder"),
        (4, "too_few_fields"),
    ]
    assert (tmp_path / "preferences" / "dt=2023-01-01").is_dir()


def test_ingest_scans_input_once_and_recovers_partially_written_batch(
    spark, tmp_path, monkeypatch
):
    job = PreferenceIngest(spark, str(tmp_path))
    original_rename = Folder.rename

    def fail_on_second_partition(folder, name, new_name):
        if "2024-01-02" in name:
            raise OSError("a made-up stop")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(Folder, "rename", fail_on_second_partition)
        deliver(
            job,
            pref_lines=[
                (1, "2024-01-01", "1,2"),
                (2, "2024-01-02", "1,3"),
                (3, "2024-01-02", "1"),
            ],
        )
    lines_df = spark.readStream.schema(SCHEMAS["pref_lines"]).parquet(
        f"{tmp_path}/inbox-pref_lines"
    )
    with job.running(lines_df) as (query,):
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert rows(job.result(), "line_id") == [(1,), (2,)] and rows(
        job.quarantine(), "line_id"
    ) == [(3,)]


def test_watermark_keeps_basket_at_max_allowed_lateness(spark, tmp_path):
    job = DailyItemFrequency(spark, str(tmp_path))
    on_time_basket = basket(1, ["a"], make_timestamp(10, 1439.999), 10)
    deliver(job, baskets=[on_time_basket, basket(2, ["a"], make_timestamp(25), 10)])
    deliver(job, baskets=[on_time_basket])
    deliver(
        job,
        baskets=[
            basket(3, ["a", "a"], make_timestamp(3), 10),
            basket(4, ["a"], make_timestamp(3, -0.001), 10),
        ],
    )
    assert rows(job.result()) == [
        (date(2024, 1, 3), "a", 2, 1),
        (date(2024, 1, 10), "a", 1, 1),
    ]
    assert rows(job.set_aside(), "basket_id") == [(2,), (4,)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = SessionBaskets(spark, str(tmp_path))
    first_batch = [
        view(1, 9, make_timestamp(1), 1),
        view(1, 10, make_timestamp(3, -30), 2),
        view(1, 12, make_timestamp(3, 30), 3),
        view(2, 10, make_timestamp(10), 10),
    ]
    deliver(job, preferences=first_batch)
    assert job.result().count() == 4 and rows(
        job.tables.read("closed"), "item_ids"
    ) == [([9],)]
    deliver(
        job,
        preferences=[
            view(1, 11, make_timestamp(3), 10),
            view(1, 13, make_timestamp(3, -1), 10),
        ],
    )
    assert rows(job.result(), "user_id", "item_ids") == [
        (1, [9]),
        (1, [10, 11, 12]),
        (2, [10]),
    ]
    assert rows(job.set_aside(), "item_id") == [(13,)]


def test_covisits_count_distinct_users_across_batches(spark, tmp_path):
    job = CovisitedPairs(spark, str(tmp_path))
    deliver(
        job,
        preferences=[
            view(1, 10, make_timestamp(1), 1),
            view(1, 11, make_timestamp(1), 1),
            view(2, 11, make_timestamp(2, -10), 1),
        ],
    )
    second_batch = [
        view(1, 10, make_timestamp(9), 9),
        view(1, 11, make_timestamp(9), 9),
        view(2, 10, make_timestamp(2), 9),
        view(2, 12, make_timestamp(2, 10.001), 9),
    ]
    deliver(job, preferences=second_batch)
    assert rows(job.result()) == [(10, 11, 2)]


def test_late_event_updates_top_items_ranking(spark, tmp_path):
    job = TopItems(spark, str(tmp_path), size=1, days=1)
    deliver(
        job,
        preferences=[
            view(1, 10, make_timestamp(1), 1),
            view(1, 11, make_timestamp(1), 1),
        ],
    )
    deliver(
        job,
        preferences=[
            view(2, 11, make_timestamp(1), 30),
            view(1, 10, make_timestamp(1, 5), 30),
        ],
    )
    assert rows(job.result()) == [(date(2024, 1, 1), 11, 1, 2)]


def test_attribution_joins_views_and_purchases_in_either_arrival_order(spark, tmp_path):
    job = PurchaseAttribution(spark, str(tmp_path))
    views = [
        view(1, 10, make_timestamp(1), 1),
        view(1, 11, make_timestamp(7), 7),
        view(2, 99, make_timestamp(15, 1439), 15),
    ]
    deliver(
        job,
        preferences=views,
        baskets=[
            basket(1, ["11"], make_timestamp(8, 1), 8),
            basket(2, ["x"], make_timestamp(15, 1439), 15),
        ],
    )
    deliver(job, preferences=views[-1:], baskets=[])
    deliver(
        job,
        preferences=[view(1, 11, make_timestamp(8), 15)],
        baskets=[basket(3, ["10"], make_timestamp(8), 15)],
    )
    attributions_df = job.result().selectExpr(
        "basket_id", "item", "unix_seconds(last_seen)"
    )
    assert rows(attributions_df) == [
        (1, "11", make_timestamp(8).timestamp()),
        (3, "10", make_timestamp(1).timestamp()),
    ]


def test_attribution_processes_backlog_without_state_store(spark, tmp_path):
    job = PurchaseAttribution(spark, str(tmp_path))
    days = range(1, 31)
    baskets = [basket(day, [str(day)], make_timestamp(day, 5), day) for day in days]
    deliver(
        job,
        preferences=[view(1, day, make_timestamp(day), day) for day in days] * 2,
        baskets=baskets,
    )
    assert rows(job.result(), "basket_id", "item") == [(day, str(day)) for day in days]
    assert not (tmp_path / "checkpoints" / "tables" / "state").exists()
    assert rows(job.tables.read("waiting").groupBy("side").count()) == [
        ("purchases", 9),
        ("views", 15),
    ]


def test_suggestion_conversion_counts_once_regardless_of_arrival_order(spark, tmp_path):
    job = SuggestionUptake(spark, str(tmp_path))
    version = date(2023, 12, 31)
    job.models.publish(
        version,
        spark.createDataFrame([("a", "b", 0.5)], ["l_item", "r_item", "confidence"]),
    )
    deliver(
        job,
        baskets=[
            basket(1, ["a"], make_timestamp(1), 1),
            basket(2, ["a"], make_timestamp(1, -0.001), 1),
            basket(3, ["b"], make_timestamp(20), 1),
        ],
    )
    assert rows(job.result()) == [(date(2024, 1, 1), version, 3, 2, 0)]
    delete_first_checkpoint_commit(job)
    guest_basket = (9, None, ["b"], make_timestamp(2), date(2024, 1, 21))
    user_basket = basket(4, ["b"], make_timestamp(8), 21)
    deliver(
        job,
        baskets=[
            guest_basket,
            user_basket,
            basket(5, ["a"], make_timestamp(19), 21),
            basket(6, ["a"], make_timestamp(20), 21),
        ],
    )
    deliver(job, baskets=[user_basket, basket(7, ["b"], make_timestamp(19, 1), 22)])
    assert rows(job.result().drop("dt", "model_version")) == [
        (1, 0, 0),
        (3, 2, 1),
        (3, 2, 1),
    ]
    assert (
        rows(job.tables.read("taken"), "basket_id") == [(1,), (5,)]
        and job.answers().count() == 7
    )


def test_stream_command_loads_published_models_from_model_folder(spark, job, tmp_path):
    baskets = [
        basket(1, ["a", "b"], None, 1),
        basket(2, ["a", "b"], None, 1),
        basket(3, ["a"], None, 2),
    ]
    spark.createDataFrame(baskets, SCHEMAS["baskets"]).write.parquet(f"{tmp_path}/feed")
    command = f"stream versioned-suggestions --input {tmp_path}/feed --model {tmp_path}/models --output {tmp_path}/out"
    with pytest.raises(SystemExit, match="no model"):
        job(command)
    assert job(f"publish-model {tmp_path}/feed {tmp_path}/models 2024-01-01") == {
        "versions": ["2024-01-01"]
    }
    job(command)
    suggestions_df = VersionedSuggestions(spark, f"{tmp_path}/out").result()
    assert (
        rows(suggestions_df.dropna()) == [(3, date(2024, 1, 1), "b", "a", 1.0)]
        and suggestions_df.count() == 3
    )
