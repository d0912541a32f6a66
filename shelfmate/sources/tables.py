"""Parquet I/O for the shop's input tables and job output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.sources.files import VersionedOutput

_CELLS_TYPE = "array<struct<col_id: bigint, weight: double>>"

SCHEMAS = {
    "preferences": "user_id bigint, item_id bigint, pref double, event_time timestamp, dt date",
    "pref_lines": "line_id bigint, folder string, line string",
    "baskets": "basket_id bigint, user_id bigint, item_list array<string>, event_time timestamp, dt date",
    "basket_lines": "line_id bigint, line string",
    "tag_lines": "line_id bigint, line string",
    "matrix_rows": f"row_id bigint, num_cols int, cells {_CELLS_TYPE}",
    "matrix_updates": f"update_id bigint, row_id bigint, cells {_CELLS_TYPE}, dt date",
    "exception_lists": "list_name string, item_csv string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. A declared schema avoids reading Parquet footers for schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a job's output table and read it back. A failed write leaves the previous version intact."""
    with VersionedOutput(df.sparkSession, path).staged() as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
