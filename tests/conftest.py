from __future__ import annotations

import json
import os

import pytest

from shelfmate import limits
from shelfmate.cli import main
from shelfmate.operators.joins import JoinCost, join_and_reduce
from shelfmate.session import build_session
from shelfmate.sources.scratch import store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.buffer.pageSize": "1m",
    }
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 4g pyspark-shell")
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _create_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def pruning_spark(spark):
    """A session that prunes even small matrices and treats groups of more than 70 rows as oversized."""
    return _create_session(
        spark,
        {
            limits.LONG_COLUMN_KEY: 4,
            limits.PRUNING_PAIRS_KEY: 0,
            limits.TASK_ROWS_KEY: 4900,
        },
    )


@pytest.fixture(scope="session")
def large_data_spark(spark):
    """A session that forces the large-data code paths: pruning enabled and broadcast joins disabled."""
    pruning_settings = {
        limits.LONG_COLUMN_KEY: 4,
        limits.PRUNING_PAIRS_KEY: 0,
        limits.TASK_ROWS_KEY: 4900,
    }
    return _create_session(spark, {**pruning_settings, limits.BROADCAST_BYTES_KEY: -1})


@pytest.fixture(scope="session")
def block_spark(spark):
    """A session that splits even small matrices into several packed blocks for multiplication."""
    pruning_settings = {limits.LONG_COLUMN_KEY: 4, limits.PRUNING_PAIRS_KEY: 0}
    return _create_session(
        spark,
        {**pruning_settings, limits.BLOCK_CELLS_KEY: 0, limits.TASK_ROWS_KEY: 250},
    )


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session in which even small groups exceed the per-task row limit."""
    return _create_session(spark, {limits.TASK_ROWS_KEY: 100})


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that splits small groups and disables broadcast joins."""
    return _create_session(
        spark, {limits.TASK_ROWS_KEY: 100, limits.BROADCAST_BYTES_KEY: -1}
    )


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def matches_of(monkeypatch):
    """Return a function that patches ``join_and_reduce`` in the given modules to record each join's row count."""

    def record(*modules):
        def join_spy(left, right, on, *args):
            left, right = store(left), store(right)
            match_counts.append(JoinCost.between(left, right, on).matches)
            return join_and_reduce(left, right, on, *args)

        match_counts = []
        for module in modules:
            monkeypatch.setattr(module, "join_and_reduce", join_spy)
        return match_counts

    return record


@pytest.fixture
def job(spark, capsys):
    """Return a function that runs a CLI command and parses its JSON report."""

    def run(command):
        main(command.split())
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run
