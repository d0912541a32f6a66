"""Job that builds and persists a rating matrix from preference text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.ids import id_to_index
from shelfmate.operators.matrices import pack_vector_segments
from shelfmate.operators.preferences import (
    PreparationSettings,
    prepare_cells_for_write,
    item_index,
)
from shelfmate.sources.files import Folder
from shelfmate.sources.scratch import MaterializedFrame, materialize_to_path
from shelfmate.sources.tables import write_table
from shelfmate.sources.text import (
    Paths,
    TextFormat,
    select_valid_rows,
    parse_preferences,
    materialize_parsed_lines,
    read_valid_preferences,
    select_rejected_lines,
)

logger = logging.getLogger(__name__)

RATING_MATRIX_SCHEMA = "item_id bigint, user_id bigint, pref double, item_index int"


def validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write good lines to ``output/preferences`` and bad ones to ``output/quarantine``; return every verdict."""
    parsed = materialize_parsed_lines(parse_preferences(lines))
    valid_df = write_table(
        select_valid_rows(parsed), f"{output_dir}/preferences"
    ).withColumn("status", F.lit("ok"))
    rejected_df = write_table(
        select_rejected_lines(parsed), f"{output_dir}/quarantine"
    ).withColumnRenamed("reason", "status")
    return valid_df.unionByName(rejected_df.drop("line"), allowMissingColumns=True)


def write_rating_matrix(
    spark: SparkSession,
    input_paths: Paths,
    matrix_path: str,
    rejected_path: str,
    preparation: PreparationSettings,
    text: TextFormat,
) -> tuple[MaterializedFrame, dict[str, int]]:
    """Write the matrix cells and rejected lines, and return the cells with counters for used and dropped records."""
    preferences, rejected_count = read_valid_preferences(
        spark, input_paths, rejected_path, preparation.boolean, text
    )
    prepared, dropped_count = prepare_cells_for_write(preferences, preparation)
    cells = materialize_to_path(
        prepared.withColumn("item_index", id_to_index("item_id")), matrix_path
    ).project(*prepared.columns)
    return cells, {
        "lines_rejected": rejected_count,
        "ratings_used": cells.rows,
        "ratings_neglected": dropped_count,
    }


def run_preparation(
    spark: SparkSession,
    input_paths: Paths,
    output_dir: str,
    preparation: PreparationSettings = PreparationSettings(),
    text: TextFormat = TextFormat(),
) -> dict[str, int]:
    """Write rating_matrix, item_index, user_vectors, rejected_lines and counters.json; return the counters."""
    cells, counters = write_rating_matrix(
        spark,
        input_paths,
        f"{output_dir}/rating_matrix",
        f"{output_dir}/rejected_lines",
        preparation,
        text,
    )
    write_table(item_index(cells.frame), f"{output_dir}/item_index")
    vectors = pack_vector_segments(
        cells, "user_id", {"item_id": "item_ids", "pref": "prefs"}
    )
    counters["num_users"] = materialize_to_path(
        vectors, f"{output_dir}/user_vectors", users="count_if(segment = 0)"
    ).facts["users"]
    Folder(spark, output_dir).write_json("counters.json", counters)
    logger.info("prepared the rating matrix: %s", counters)
    return counters


def read_rating_matrix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rating matrix written by :func:`run_preparation` and add a constant ``num_users`` column."""
    num_users = Folder(spark, output_dir).read_json("counters.json")["num_users"]
    matrix = spark.read.schema(RATING_MATRIX_SCHEMA).parquet(
        f"{output_dir}/rating_matrix"
    )
    return matrix.selectExpr("*", f"{num_users}L AS num_users")


def read_item_index(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the item index (item_index, kept_id, n_ids) from a job's ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/item_index")
