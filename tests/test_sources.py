"""Tests for text formats, folder handling and the versioned table store."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from shelfmate.functions.dates import in_window, utc_day
from shelfmate.functions.ids import id_to_index
from shelfmate.functions.text import DELIMITED_SPLITTER
from shelfmate.operators.preferences import holdings
from shelfmate.sources.ledger import VersionedTableStore, sum_by_key
from shelfmate.sources.scratch import get_scratch_root, store
from shelfmate.sources.tables import load_table, write_table
from shelfmate.sources.text import (
    TextFormat,
    list_daily_folders,
    read_preferences,
    read_transactions,
)
from tests.support import get_physical_plan, rows, write_text


def test_read_preferences_reports_first_parse_error_per_line(spark, tmp_path):
    # Synthetic test data, including deliberately malformed lines.
    expected = {
        "7\t8,2.5": ("ok", 7, 8, 2.5),
        "+7,-008": ("ok", 7, -8, 1.0),
        "7,8,,web": ("ok", 7, 8, 1.0),
        "7,8,-.5E1": ("ok", 7, 8, -5.0),
        "7;8": ("too_few_fields", None, None, None),
        " 7,x,y": ("bad_user", None, None, None),
        "7,9223372036854775808": ("bad_item", None, None, None),
        "7,8,NaN": ("bad_value", None, None, None),
        "7,8,1e400": ("bad_value", None, None, None),
    }
    parsed_df = read_preferences(spark, write_text(tmp_path, expected))
    assert {row.line: tuple(row[1:]) for row in parsed_df.collect()} == expected


def test_read_transactions_handles_latin1_and_crlf(spark, tmp_path):
    (tmp_path / "tags.txt").write_bytes(
        "thé vert , b||c\r\n\r\nb\t\r\n".encode("latin-1")
    )
    baskets_df = read_transactions(
        spark, str(tmp_path), DELIMITED_SPLITTER, TextFormat(None, "ISO-8859-1")
    )
    assert [items for _, items in rows(baskets_df)] == [
        ["thé vert", "b", "c"],
        [],
        ["b"],
    ]


@pytest.mark.parametrize("prefix", ["", "dt="])
def test_list_daily_folders_skips_missing_days_and_invalid_names(
    spark, tmp_path, prefix
):
    for name in (
        "2024-01-07",
        "2024-01-08",
        "2024-01-10",
        "2024-01-11",
        "2024-1-9",
        "2024-01-09.bak",
    ):
        (tmp_path / f"{prefix}{name}").mkdir()
    folders = list_daily_folders(spark, f"{tmp_path}/{prefix}2024-01-10/", 3)
    assert [Path(folder).name for folder in folders] == [
        f"{prefix}2024-01-08",
        f"{prefix}2024-01-10",
    ]
    with pytest.raises(ValueError, match="not named after a day"):
        list_daily_folders(spark, f"{tmp_path}/latest", 3)


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, data_root, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    preferences_df = load_table(session, f"{data_root}/sf0.001", "preferences").where(
        in_window(date(2024, 7, 28), 180)
    )
    plan = get_physical_plan(holdings(preferences_df), capsys)
    assert "GreaterThanOrEqual(dt,2024-01-31)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,dt:date>" in plan


def test_id_to_index_maps_64_bit_ids_to_non_negative_indexes(spark):
    ids_df = spark.createDataFrame([(5,), (-1,), (2**32,), (2**32 + 3,)], "id bigint")
    assert [row[0] for row in ids_df.select(id_to_index("id")).collect()] == [
        5,
        0,
        1,
        2,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    times_df = session.sql(
        "VALUES (TIMESTAMP '2024-03-01 23:59:59.9Z'), (TIMESTAMP '1969-12-31 23:00:00Z') AS t(at)"
    )
    assert rows(times_df.select(utc_day("at"))) == [
        (date(1969, 12, 31),),
        (date(2024, 3, 1),),
    ]


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    folder = write_text(tmp_path / "precious", ["keep me"])
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), folder)
    assert (tmp_path / "precious" / "lines.txt").exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)


def test_task_retry_does_not_duplicate_stored_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    stored = store(
        spark.range(60_000).mapInArrow(fail_first_attempt, "id bigint"), total="sum(id)"
    )
    assert (stored.rows, stored.facts["total"], stored.frame.count()) == (
        60_000,
        sum(range(60_000)),
        60_000,
    )


def test_generational_compaction_preserves_table_contents(spark, tmp_path):
    table_store = VersionedTableStore(
        spark, str(tmp_path), {"totals": sum_by_key(["key"], "n")}, fan_in=2
    )
    for step, delta in enumerate([3, -3, 1, 1, 5]):
        table_store.commit(
            {"totals": spark.sql(f"VALUES ('a', {delta}L), ('b', 1L) AS t(key, n)")},
            step=step,
        )
    reopened_store = VersionedTableStore(
        spark, str(tmp_path), {"totals": sum_by_key(["key"], "n")}
    )
    assert (
        rows(reopened_store.read("totals")) == [("a", 7), ("b", 5)]
        and reopened_store.fact("step") == 4
    )
    assert len(reopened_store.retired_folders()) == 3


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    table_store = VersionedTableStore(spark, str(tmp_path))
    table_store.commit({"first": spark.range(1), "second": spark.range(1)}, step=1)
    with pytest.raises(Exception, match="disk full"):
        table_store.commit(
            {
                "first": spark.range(5),
                "second": spark.sql("SELECT bigint(raise_error('disk full')) AS id"),
            },
            step=2,
        )
    assert rows(table_store.read("first")) == [(0,)] and table_store.fact("step") == 1
