"""Test overwriting published results: a failed or interrupted write must leave the previous version intact."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfmate.sources.files import Folder, VersionedOutput
from shelfmate.sources.tables import SCHEMAS, write_table
from tests.support import read_text, rows, write_text

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_failing_column(col_name):
    """Return a column expression that raises only when the write tasks execute."""
    return F.when(
        F.monotonically_increasing_id() >= 0, F.raise_error("made-up full disk")
    ).otherwise(F.col(col_name))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_table_supports_self_overwrite_and_rollback(spark, job, tmp_path):
    path = f"{tmp_path}/table"
    original_df = write_table(spark.range(1), path)
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, path).roll_back()
    assert rows(write_table(original_df.selectExpr("id + 1 AS id"), path)) == [(1,)]
    (replaced_path,) = job(f"roll-back {path}")["replaced"]
    assert (
        rows(spark.read.parquet(path)) == [(0,)]
        and len(list(Path(replaced_path).glob("*.parquet"))) > 0
    )


@pytest.mark.parametrize(
    "path", ["/made-up-result", "file:///made-up-result", "made-up-result"]
)
def test_versioned_output_accepts_top_level_paths(spark, path):
    assert VersionedOutput(spark, path).replaced_versions() == []


def test_interrupted_directory_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    original_rename = Folder.rename

    def interrupt_after_first_rename(folder, name, new_name):
        if name != "table":
            raise KeyboardInterrupt
        original_rename(folder, name, new_name)

    write_table(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", interrupt_after_first_rename)
        write_table(spark.range(5), path)
    VersionedOutput(spark, path).claim()
    assert rows(spark.read.parquet(path)) == [(0,)]


def make_orders_df(spark, *baskets):
    """Build a batch of baskets from (basket_id, items, checkout month) tuples."""
    records = [
        (
            basket_id,
            None,
            items,
            month and datetime(2024, month, 28, 23, tzinfo=UTC),
            MARCH,
        )
        for basket_id, items, month in baskets
    ]
    return spark.createDataFrame(records, SCHEMAS["baskets"])
