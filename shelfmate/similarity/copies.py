"""Detect duplicate rows and columns, so that a large group of duplicates is paired only once.

Rows and columns are fingerprinted by their size and a 128-bit hash of their cells, computed with a regular aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import top_k
from shelfmate.sources.scratch import MaterializedFrame, store

_FINGERPRINT_COLUMNS = ["size", "low_hash", "high_hash"]

# Duplicate columns are merged only if at most this fraction of the pairs would remain.
_MAX_REMAINING_PAIR_RATIO = 0.8


def _cell_columns_sql(cells: MaterializedFrame, other_key: str) -> str:
    return f"{other_key}, weight" if "weight" in cells.frame.columns else other_key


def _compute_fingerprints(
    cells: MaterializedFrame, group_key: str, other_key: str, *extra_aggs: Column
) -> DataFrame:
    cell_sql = _cell_columns_sql(cells, other_key)
    return cells.frame.groupBy(group_key).agg(
        F.expr("count(*) AS size"),
        F.expr(f"bit_xor(xxhash64(1, {cell_sql})) AS low_hash"),
        F.expr(f"bit_xor(xxhash64(2, {cell_sql})) AS high_hash"),
        *extra_aggs,
    )


def column_digest(cells: MaterializedFrame) -> Column:
    """Return a 32-bit hash aggregate that matches for duplicate columns and is cheap to compute alongside column counts."""
    return F.expr(f"bit_xor(hash({_cell_columns_sql(cells, 'row_id')})) AS digest")


def should_merge_columns(column_stats: DataFrame) -> bool:
    """Return whether the columns (size, digest) have enough duplicates to merge. Hash collisions can only overcount them."""
    groups = column_stats.groupBy("size", "digest").count()
    return (
        groups.selectExpr("sum(pow(size, 2)) / sum(count * pow(size, 2))").first()[0]
        <= _MAX_REMAINING_PAIR_RATIO
    )


def merge_equal_columns(cells: MaterializedFrame) -> MaterializedFrame:
    """Deduplicate columns, recording their multiplicity in ``copies``, if that removes at least a fifth of the pairs."""
    existing_copies = F.expr(
        "max(copies)" if "copies" in cells.frame.columns else "1L"
    ).alias("copies")
    groups = store(
        _compute_fingerprints(cells, "col_id", "row_id", existing_copies)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.expr("min(col_id) AS col_id"),
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS columns"),
        ),
        pairs_left="sum(pow(size, 2)) / sum(columns * pow(size, 2))",
    )
    if groups.facts["pairs_left"] > _MAX_REMAINING_PAIR_RATIO:
        return cells
    return store(
        lookup(cells.frame.drop("copies"), groups.project("col_id", "copies"), "col_id")
    )


def find_excess_duplicate_rows(
    cells: MaterializedFrame, kept: int
) -> MaterializedFrame:
    """Return (row_id, stand_in) for all but the first ``kept`` rows of each duplicate group; stand_in is the last row retained."""
    fingerprints = store(_compute_fingerprints(cells, "row_id", "col_id"))
    representatives = top_k(
        fingerprints.frame, _FINGERPRINT_COLUMNS, ["row_id"], kept
    ).where(f"rank = {kept}")
    duplicates = lookup(
        fingerprints,
        representatives.selectExpr(*_FINGERPRINT_COLUMNS, "row_id AS stand_in"),
        _FINGERPRINT_COLUMNS,
    )
    return store(duplicates.where("row_id > stand_in").select("row_id", "stand_in"))
