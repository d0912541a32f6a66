"""Sparse matrices in coordinate (COO) format, as cells (row_id, col_id, weight). Missing cells are zero."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import quantize_score
from shelfmate.operators.joins import Keys, as_key_list, lookup
from shelfmate.sources.scratch import MaterializedFrame, Table, store

_VALID_CELL_FILTER = (
    "col_id IS NOT NULL AND weight != 0 AND abs(weight) < double('inf')"
)


def explode_sparse_vectors(vectors: DataFrame, keys: Keys = "row_id") -> DataFrame:
    """Explode sparse vectors into valid cells, keeping the largest weight for duplicate columns in a vector."""
    key_cols = as_key_list(keys)
    cells = vectors.selectExpr(*key_cols, "inline(cells)").where(_VALID_CELL_FILTER)
    return cells.groupBy(*key_cols, "col_id").agg(F.expr("max(weight) AS weight"))


def explode_dense_vectors(
    vectors: DataFrame, key_col: str, vector_col: str
) -> DataFrame:
    """Explode dense vectors into valid cells, using the array index as col_id."""
    cells = vectors.selectExpr(
        f"{key_col} AS row_id", f"posexplode({vector_col}) AS (col_id, weight)"
    )
    return cells.selectExpr("row_id", "bigint(col_id)", "double(weight)").where(
        _VALID_CELL_FILTER
    )


def explode_vector_updates(updates: DataFrame) -> DataFrame:
    """Explode partial vector updates into valid cells, deduplicating redeliveries by update_id."""
    return explode_sparse_vectors(
        updates.where("row_id IS NOT NULL"), ["update_id", "row_id"]
    )


def get_declared_num_columns(vectors: DataFrame) -> int | None:
    """Return the largest declared vector length, or ``None`` if no vector declares a positive length."""
    return vectors.where("num_cols > 0").agg(F.max("num_cols")).first()[0]


def profile_rows(vectors: DataFrame) -> DataFrame:
    """Compute non-zero, dropped and out-of-range cell counts, max weight and norms per vector, including empty ones."""
    cells = (
        vectors.selectExpr(
            "row_id", "num_cols", "array_size(cells) AS listed", "inline_outer(cells)"
        )
        .groupBy("row_id", "num_cols", "listed", "col_id")
        .agg(F.expr(f"max(if({_VALID_CELL_FILTER}, weight, NULL)) AS weight"))
    )
    return cells.groupBy("row_id").agg(
        F.expr("count(weight) AS nnz"),
        F.expr("coalesce(max(listed), 0) - count(weight) AS n_dropped"),
        F.expr(
            "count_if(weight IS NOT NULL AND (col_id < 0 OR col_id >= num_cols)) AS n_out_of_range"
        ),
        F.expr("max(weight) AS max_weight"),
        F.expr("coalesce(sum(abs(weight)), 0D) AS sum_abs"),
        F.expr("coalesce(sum(weight * weight), 0D) AS sum_squares"),
    )


def with_row_statistics(cells: Table, *statistics: Column) -> MaterializedFrame:
    """Join numeric per-row aggregates to every cell. Unlike a window, this never forces a matrix row into one task."""
    cells = store(cells)
    row_stats = store(cells.frame.groupBy("row_id").agg(*statistics))
    joined = lookup(cells, row_stats, "row_id")
    if not row_stats.broadcastable:
        return store(joined)
    # Recomputing a broadcast join is cheaper than materializing the cells again.
    return replace(
        cells, frame=joined, nbytes=cells.nbytes + 8 * len(statistics) * cells.rows
    )


class Rescaling(NamedTuple):
    """A row normalization step that maps each weight to ``apply(weight, statistic(row_weights))``.

    Without a ``statistic``, ``apply`` takes only the weight. Cells that become zero or null are dropped.
    """

    apply: Callable[..., Column]
    statistic: Callable[[Column], Column] | None = None


def rescale_rows(cells: Table, steps: Sequence[Rescaling]) -> MaterializedFrame:
    """Apply the rescaling steps in order. Weights default to 1 if there is no ``weight`` column."""
    cells = store(cells)
    for step in steps:
        arguments = [get_weight_column(cells)]
        if step.statistic:
            step_input = with_row_statistics(
                cells, step.statistic(*arguments).alias("statistic")
            )
            arguments.append(F.expr("statistic"))
        else:
            step_input = cells
        rescaled = step_input.frame.select(
            "row_id", "col_id", step.apply(*arguments).cast("double").alias("weight")
        )
        cells = replace(step_input, frame=rescaled.where("weight != 0"))
    return cells


def get_weight_column(cells: MaterializedFrame) -> Column:
    return F.expr("weight" if "weight" in cells.frame.columns else "1D")


def euclidean_length(weight: Column) -> Column:
    """Return an L2 norm aggregate. Rows with extreme weights are rescaled to avoid overflow and underflow."""

    def norm_with_scaling(factor: float) -> Column:
        scaled = weight * factor
        return F.sqrt(F.sum(scaled * scaled)) / factor

    max_abs = F.max(F.abs(weight))
    return (
        F.when(max_abs > 1e140, norm_with_scaling(1e-200))
        .when(max_abs < 1e-140, norm_with_scaling(1e200))
        .otherwise(norm_with_scaling(1.0))
    )


UNIT_LENGTH = Rescaling(F.try_divide, euclidean_length)


def sum_cells(updates: DataFrame) -> DataFrame:
    """Sum the updates to each cell and count them in ``n_updates``. Cells whose sum rounds to zero are dropped."""
    totals = updates.groupBy("row_id", "col_id").agg(
        F.expr("sum(weight) AS weight"), F.expr("count(*) AS n_updates")
    )
    return totals.where(quantize_score("abs(weight)") > 0)


def pack_vectors(
    entries: DataFrame, keys: Keys, array_cols: Mapping[str, str]
) -> DataFrame:
    """Collect entries into one row per key with parallel arrays, sorted by the first array.

    ``array_cols`` maps input columns to output array names. Each vector must fit in a single row, so use
    :func:`pack_vector_segments` if its length is unbounded.
    """
    key_cols = as_key_list(keys)
    packed = entries.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct(*array_cols))).alias("entries")
    )
    return packed.selectExpr(
        *key_cols,
        *(f"entries.{column} AS {name}" for column, name in array_cols.items()),
    )


def pack_vector_segments(
    entries: Table, key_col: str, array_cols: Mapping[str, str], size: int = 50_000
) -> DataFrame:
    """Like :func:`pack_vectors`, but hash long vectors into ``segment`` rows of about ``size`` entries each."""
    entries = store(entries)
    index_col = next(iter(array_cols))
    long_vectors = (
        entries.frame.groupBy(key_col)
        .agg(F.expr(f"ceil(count(*) / {size}) AS segments"))
        .where("segments > 1")
    )
    segment = F.expr(f"int(pmod(xxhash64({index_col}), coalesce(segments, 1)))")
    segmented = lookup(entries, long_vectors, key_col, "left").withColumn(
        "segment", segment
    )
    return pack_vectors(segmented, [key_col, "segment"], array_cols)
