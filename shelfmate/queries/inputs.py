"""Input loaders and date constants shared by the standard queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.baskets import (
    count_units,
    parse_exception_items,
    explode_distinct_items,
    explode_items,
)
from shelfmate.operators.matrices import explode_sparse_vectors
from shelfmate.operators.preferences import holdings, ratings
from shelfmate.similarity.dense import clean_vectors
from shelfmate.sources.sinks import write_lines
from shelfmate.sources.tables import load_table
from shelfmate.sources.text import TextFormat, parse_transactions

# The last day of the nightly training window, and the first day of the backtest holdout period.
LATEST_DAY = date(2024, 7, 28)
HOLDOUT_DAY = date(2024, 7, 1)
BEFORE_HOLDOUT = f"dt < DATE '{HOLDOUT_DAY}'"
RATING_SCALE = (0.5, 5.0)

# Split exported text on newlines only, so a row containing a carriage return is read back as one line.
EXPORT_FORMAT = TextFormat(line_end="\n")


def load_user_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return holdings(load_table(spark, sf_dir, "preferences"))


def load_user_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratings(load_table(spark, sf_dir, "preferences"))


def load_basket_items(
    spark: SparkSession, sf_dir: str, *passthrough_cols: str
) -> DataFrame:
    return explode_distinct_items(
        load_table(spark, sf_dir, "baskets"), *passthrough_cols
    )


def load_line_occurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explode_items(parse_transactions(load_table(spark, sf_dir, "basket_lines")))


def load_line_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_units(load_line_occurrences(spark, sf_dir))


def exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_exception_items(load_table(spark, sf_dir, "exception_lists"))


def load_matrix_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explode_sparse_vectors(load_table(spark, sf_dir, "matrix_rows"))


def load_embedding_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_vectors(load_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")


def export_text(spark: SparkSession, sf_dir: str, table: str, scratch_dir: str) -> str:
    """Export a table of lines as text input files for the jobs and return their directory."""
    return write_lines(load_table(spark, sf_dir, table), f"{scratch_dir}/input")
