"""Tiled similarity scoring for dense vectors (id, vector).

Dense rows share every column, so a cell-level join has no benefit. Spark partitions the vectors into tiles of
bounded size, and tasks score each tile with a matrix multiplication and emit only the top k matches per query.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.kernels.vectors import EXCLUDED, QUERY, TARGET, Metric, top_k_in_tile
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.sources.scratch import MaterializedFrame, Table, store

_TILE_KEYS = ["cell", "query_block", "target_block"]
_TILES_PER_TASK = 8


def get_block_size(spark: SparkSession) -> int:
    """Return the vector count per tile side. Matrix multiplication is fast enough for 64 tasks' worth of pairs."""
    return 8 * limits.get_max_group_rows(spark)


def best_matches(
    queries: Table,
    targets: Table,
    metric: Metric,
    k: int,
    *,
    skip_self: bool = False,
    excluded: Table | None = None,
    homes: int = 1,
) -> DataFrame:
    """Return each query's top ``k`` targets as (id, match_id, score, rank), omitting ``excluded`` (id, match_id) pairs.

    If both sides have a ``cell`` column, a query is compared only with targets in its assigned cells. A target may be
    assigned to up to ``homes`` cells; repeated matches for the same query are deduplicated.
    """
    limits.require_positive(k=k)
    queries = _with_cell_id(store(queries))
    targets = _with_cell_id(store(targets))
    vectors = queries.frame.selectExpr(
        "*", "bigint(NULL) AS match_id", f"{QUERY} AS role"
    ).unionByName(targets.frame.selectExpr("*", "id AS match_id", f"{TARGET} AS role"))
    grid_sizes = _compute_grid_sizes(vectors, queries.rows)
    if excluded is not None:
        exclusions = lookup(excluded, queries.project("id", "cell"), "id").withColumn(
            "role", F.lit(EXCLUDED)
        )
        vectors = vectors.unionByName(exclusions, allowMissingColumns=True)

    def score_tile(tile: pa.Table) -> pa.Table:
        return top_k_in_tile(tile, metric, k, skip_self)

    estimated_cost = (
        grid_sizes.facts["tiles"]
        / _TILES_PER_TASK
        * limits.get_rows_per_task(queries.spark)
    )
    matches = (
        lookup(vectors, grid_sizes, "cell")
        .selectExpr(
            "*", _block_assignment_sql("query_block", hashed="id", copied_role=TARGET)
        )
        .selectExpr(
            "*",
            _block_assignment_sql("target_block", hashed="match_id", copied_role=QUERY),
        )
        .drop("query_blocks", "target_blocks")
        .repartition(
            limits.estimate_task_count(queries.spark, estimated_cost), *_TILE_KEYS
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(score_tile, "id bigint, match_id bigint, score double")
    )
    if homes > 1:
        candidates = top_k(
            matches, "id", score_desc_order("score", "match_id"), k * homes
        )
        matches = candidates.groupBy("id", "match_id").agg(
            F.max("score").alias("score")
        )
    return top_k(matches, "id", score_desc_order("score", "match_id"), k)


def _with_cell_id(vectors: MaterializedFrame) -> MaterializedFrame:
    return vectors.project(
        "bigint(cell)" if "cell" in vectors.frame.columns else "0L AS cell",
        "bigint(id)",
        "vector",
    )


def _compute_grid_sizes(vectors: DataFrame, num_queries: int) -> MaterializedFrame:
    """Count the query and target blocks per cell. Small query sets use smaller blocks to keep all cores busy."""
    spark = vectors.sparkSession
    target_block_size = get_block_size(spark)
    query_block_size = min(
        target_block_size,
        num_queries // (2 * spark.sparkContext.defaultParallelism) + 1,
    )
    sizes = vectors.groupBy("cell").agg(
        F.expr(f"ceil(count_if(role = {QUERY}) / {query_block_size}) AS query_blocks"),
        F.expr(
            f"ceil(count_if(role = {TARGET}) / {target_block_size}) AS target_blocks"
        ),
    )
    tile_count = "query_blocks * target_blocks"
    return store(
        sizes.where(f"{tile_count} > 0"), tiles=f"coalesce(sum({tile_count}), 0)"
    )


def _block_assignment_sql(block_col: str, hashed: str, copied_role: int) -> str:
    """Build SQL that hashes rows to one block along a grid axis and replicates ``copied_role`` rows to every block."""
    all_blocks = f"sequence(0, {block_col}s - 1)"
    hashed_block = f"array(pmod(xxhash64({hashed}), {block_col}s))"
    return f"explode(if(role = {copied_role}, {all_blocks}, {hashed_block})) AS {block_col}"
