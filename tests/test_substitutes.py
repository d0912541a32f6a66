"""Tests for substitutes: items that co-occur with the same items but are never bought together."""

import random

import pytest

from shelfmate.plans.row_similarity import read_similarity_matrix
from shelfmate.similarity import index
from tests.support import rows, write_text


def test_command_finds_substitutes_and_writes_matrix_for_row_similarity(
    spark, job, tmp_path
):
    lines = ["tea milk", "tea honey", "coffee milk", "cocoa milk"] * 2 + [
        "cocoa coffee"
    ]
    job(
        f"substitutes --input {write_text(tmp_path / 'in', lines)} --output {tmp_path}/out"
    )
    substitutes_df = spark.read.parquet(f"{tmp_path}/out/substitutes")
    assert rows(substitutes_df, "item", "rank", "substitute", "shared_companions") == [
        ("cocoa", 1, "tea", 1),
        ("coffee", 1, "tea", 1),
        ("honey", 1, "milk", 1),
        ("milk", 1, "honey", 1),
        ("tea", 1, "cocoa", 1),
        ("tea", 2, "coffee", 1),
    ]
    path_args = f"--matrix {tmp_path}/out/companions --output {tmp_path}/rows --work-dir {tmp_path}/work"
    job(f"row-similarity {path_args} --measure cosine --exclude-self --list-size 1")
    assert rows(read_similarity_matrix(spark, f"{tmp_path}/rows"))[0] == (
        1,
        2,
        1,
        pytest.approx(1),
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/item_ids"))[:2] == [
        ("cocoa", 1),
        ("coffee", 2),
    ]
