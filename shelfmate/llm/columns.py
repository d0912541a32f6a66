"""Column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm.kernels.texts import MAX_BATCH_BYTES, rebatch_by_size

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnOrName = Column | str
TextStream = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size suited to text processing, unless the session already configures one.

    Several copies of a batch are held in memory while it is transferred to Python.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def stream_texts(func: TextStream, text: ColumnOrName, result_type: str) -> Column:
    """Apply ``func`` to each task's iterator of text batches. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in func(batches):
            yield results
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(
        F.make_valid_utf8(null_to_empty(text))
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """Apply a stateless function via :func:`stream_texts`, passing it a few megabytes of text at a time."""
    return stream_texts(
        lambda batches: map(func, rebatch_by_size(batches)), text, result_type
    )


def hash128(value: ColumnOrName) -> Column:
    """Return a 128-bit hash, for datasets large enough that 64-bit hashes would collide."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("anonymous"),
        F.col(id_column).alias("id"),
        F.xxhash64(null_to_empty(text_column)).alias("version"),
    )


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``columns`` beside it, avoiding name collisions with the input."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by :func:`wrap_rows`, adding or replacing ``columns`` by name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(f"`{name}`", column)
    return rows.select(row.alias("row")).select("row.*")
