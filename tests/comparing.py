"""Helpers for comparing query results against reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def _is_float(dtype: pa.DataType) -> bool:
    return (
        _is_float(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )


def _sort_by_keys(table: pa.Table) -> pa.Table:
    keys = ", ".join(
        f'"{field.name}"' for field in table.schema if not _is_float(field.type)
    )
    return duckdb.connect().from_arrow(table).order(keys).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _sort_by_keys(actual)
    expected = _sort_by_keys(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if not _is_float(field.type):
            assert actual_col.equals(expected_col), f"column {field.name} differs"
            continue
        if pa.types.is_list(field.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=1e-11,
            err_msg=field.name,
        )
