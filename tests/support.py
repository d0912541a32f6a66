"""Helpers shared by the tests."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from shelfmate.queries.catalogue import STANDARD_RUNS

# Planning and scheduling overhead dominates small Spark jobs, so tests run several concurrently.
PARALLEL_JOBS = 6


def run_in_parallel(function, cases):
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        return list(pool.map(function, cases))


def run_queries(spark, data_dir, queries):
    """Run queries concurrently and return a function that gets a query's Arrow table or re-raises its error."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(data_dir)).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


def get_standard_queries():
    """Map each standard query function to its SQL statement, or to ``None`` if it has none."""
    return {
        query: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in STANDARD_RUNS.items()
    }


def rows(frame, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting ``columns`` first."""
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def make_basket_rows(spark, baskets):
    """Build a (basket_id, item) DataFrame with one row per distinct item in each basket."""
    records = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in set(basket)
    ]
    return spark.createDataFrame(records, "basket_id bigint, item string")


def write_text(directory, lines):
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, "lines.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_text(directory):
    return sorted(
        line
        for part_file in Path(directory).glob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    )


def get_physical_plan(frame, capsys):
    frame.explain()
    return capsys.readouterr().out
