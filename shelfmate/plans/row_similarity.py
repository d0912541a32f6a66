"""Job that reads a sparse matrix and writes its row similarity matrix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.operators.matrices import (
    get_declared_num_columns,
    explode_sparse_vectors,
)
from shelfmate.plans.phases import (
    JobReport,
    Phase,
    PhaseRange,
    get_input_state,
    read_phase_counters,
    run_phases,
)
from shelfmate.similarity.index import Comparison, MatrixIndex, normalize_cells
from shelfmate.similarity.search import top_k_from_pairs, find_similar_pairs_from_index
from shelfmate.sources.scratch import MaterializedFrame, materialize_to_path
from shelfmate.sources.tables import SCHEMAS, write_table

PHASES = ("weights", "pairwise", "best_per_row")


def run_row_similarity(
    spark: SparkSession,
    matrix_path: str,
    output_dir: str,
    work_dir: str,
    comparison: Comparison,
    list_size: int = 100,
    phases: PhaseRange = PhaseRange(),
) -> JobReport:
    """Write each row's nearest neighbours to ``output_dir`` as a sparse vector, ordered by descending similarity.

    ``matrix_path`` is a Parquet table (row_id, num_cols, cells). The number of columns defaults to the declared
    vector length unless ``comparison`` sets it. The pairwise phase persists every pair that meets the threshold. The
    report includes the ``rows`` and ``pairs`` counts and the metrics from :meth:`MatrixIndex.counters`.
    """
    require_positive(list_size=list_size)
    vectors = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(matrix_path)
    weights_dir = f"{work_dir}/weights"
    pairwise_dir = f"{work_dir}/pairwise"

    def write_normalized_weights() -> dict[str, int]:
        normalized_df = normalize_cells(
            explode_sparse_vectors(vectors), comparison
        ).frame
        if "norm" not in normalized_df.columns:
            normalized_df = normalized_df.withColumn("norm", F.lit(1.0))
        cells = materialize_to_path(normalized_df, weights_dir)
        return {
            "rows": vectors.count(),
            "cells": cells.rows,
            "cell_bytes": cells.nbytes,
        }

    def write_pairwise_similarities() -> dict[str, int]:
        resolved_comparison = replace(
            comparison,
            num_columns=comparison.num_columns or get_declared_num_columns(vectors),
        )
        counters = read_phase_counters(spark, weights_dir)
        index = MatrixIndex(
            MaterializedFrame(
                spark.read.parquet(weights_dir),
                counters["cells"],
                counters["cell_bytes"],
            ),
            resolved_comparison,
        )
        pairs = materialize_to_path(
            find_similar_pairs_from_index(index).select("row_a", "row_b", "similarity"),
            pairwise_dir,
        )
        return {**index.counters(), "pairs": pairs.rows}

    def write_top_k_neighbours() -> None:
        neighbours = top_k_from_pairs(
            spark.read.parquet(pairwise_dir), comparison, list_size
        )
        entry_expr = (
            "struct(rank, struct(neighbour_id AS col_id, similarity AS weight) AS cell)"
        )
        cells_expr = f"sort_array(collect_list({entry_expr})).cell"
        write_table(
            neighbours.groupBy("row_id").agg(F.expr(f"{cells_expr} AS cells")),
            output_dir,
        )

    dependencies = [get_input_state(spark, [matrix_path]), comparison]
    job_phases = [
        Phase("weights", weights_dir, dependencies, write_normalized_weights),
        Phase("pairwise", pairwise_dir, dependencies, write_pairwise_similarities),
        Phase(
            "best_per_row",
            output_dir,
            [dependencies, list_size],
            write_top_k_neighbours,
        ),
    ]
    return run_phases(spark, job_phases, phases)


def read_similarity_matrix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`run_row_similarity` as (row_id, neighbour_id, rank, similarity) rows."""
    vectors = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(output_dir)
    entries = vectors.selectExpr("row_id", "posexplode(cells) AS (position, cell)")
    return entries.selectExpr(
        "row_id",
        "cell.col_id AS neighbour_id",
        "position + 1 AS rank",
        "cell.weight AS similarity",
    )
