"""Similar-pair and nearest-neighbour search over the rows of a sparse matrix.

All searches are exact. Column length statistics determine how much pruning is applied: none if the matrix is not
skewed; otherwise rows are deduplicated, and the similarity threshold or top-k limit prunes most of the long columns.
Large matrices use packed block multiplication when the measure and shape allow it, and fall back to a join otherwise.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import quantize_score
from shelfmate.limits import (
    get_long_column_threshold,
    require_positive,
    get_rows_per_task,
)
from shelfmate.operators.joins import join_and_reduce, lookup
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.similarity.blocks import compute_pruned_overlaps
from shelfmate.similarity.copies import find_excess_duplicate_rows
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.prefix_filter import PrefixFilter
from shelfmate.similarity.shortlists import TopKCandidateSearch
from shelfmate.sources.scratch import MaterializedFrame, Table, store

_VALUES = ("similarity", "dot", "shared")

# Fraction of the stored pairs sampled to estimate each row's top-k similarity cutoff.
_FLOOR_SAMPLE = 0.08


def find_similar_pairs(cells: Table, comparison: Comparison) -> DataFrame:
    """Return all pairs (row_a <= row_b, similarity, dot, shared) that share a column and pass the threshold."""
    return find_similar_pairs_from_index(MatrixIndex.build(cells, comparison))


def find_nearest_neighbours(
    cells: Table, comparison: Comparison, k: int = 100
) -> DataFrame:
    """Return each row's top ``k`` neighbours as (row_id, neighbour_id, rank, similarity, dot, shared).

    Ties are broken by ascending id.
    """
    require_positive(k=k)
    return find_nearest_neighbours_from_index(MatrixIndex.build(cells, comparison), k)


def find_similar_pairs_from_index(index: MatrixIndex) -> DataFrame:
    """Run :func:`find_similar_pairs` on a prebuilt index."""
    duplicates = _find_duplicate_rows(index, kept=1)
    return normalize_pair_order(
        _find_pairs_via_representatives(index, duplicates)
        if duplicates
        else _score_pairs(index)
    )


def normalize_pair_order(scored: DataFrame) -> DataFrame:
    """Return the scored pairs with the smaller id as row_a and the larger as row_b."""
    return scored.selectExpr(
        "least(row_id_a, row_id_b) AS row_a",
        "greatest(row_id_a, row_id_b) AS row_b",
        *_VALUES,
    )


def find_nearest_neighbours_from_index(index: MatrixIndex, k: int) -> DataFrame:
    """Run :func:`find_nearest_neighbours` on a prebuilt index."""
    # A row with more than k duplicates of smaller id loses every tie-break, so it is never in any row's top k.
    # Its own neighbours are the same as those of the last retained duplicate.
    duplicates = _find_duplicate_rows(index, kept=k + 1)
    if not duplicates:
        return _search(index, k)
    neighbours = store(
        _search(_exclude_duplicate_rows(index, duplicates, index.comparison), k)
    )
    expanded = lookup(
        duplicates,
        neighbours.project("row_id AS stand_in", "neighbour_id", "rank", *_VALUES),
        "stand_in",
    )
    return neighbours.frame.unionByName(expanded.drop("stand_in"))


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each unordered pair in both directions. Self-pairs are emitted once."""
    forward = f"struct({first}, {second})"
    backward = f"struct({second} AS {first}, {first} AS {second})"
    value_cols = [name for name in pairs.columns if name not in (first, second)]
    return pairs.selectExpr(
        f"inline(if({first} = {second}, array({forward}), array({forward}, {backward})))",
        *value_cols,
    )


def top_k_from_pairs(pairs: DataFrame, comparison: Comparison, k: int) -> DataFrame:
    """Build top-k neighbour lists from a materialized table of unordered pairs (row_a, row_b, similarity, ...).

    For large tables, a sample is used to estimate a similarity cutoff for each row with many pairs, and only pairs at
    or above it are shuffled. To stay exact, the few rows left with fewer than ``k`` pairs fall back to all their pairs.
    """
    spark = pairs.sparkSession
    quantized_score = quantize_score("similarity", comparison.decimals)

    def to_directed_pairs(df: DataFrame) -> DataFrame:
        return symmetrize_pairs(df, "row_a", "row_b").withColumnsRenamed(
            {"row_a": "row_id_a", "row_b": "row_id_b"}
        )

    if pairs.count() <= get_rows_per_task(spark):
        return _rank(to_directed_pairs(pairs), comparison, k)
    cutoff_rank = math.ceil(k * _FLOOR_SAMPLE + 2.5 * math.sqrt(k * _FLOOR_SAMPLE)) + 1
    sample = to_directed_pairs(pairs.sample(_FLOOR_SAMPLE, seed=0)).select(
        "row_id_a", quantized_score.alias("floor")
    )
    cutoffs = store(
        top_k(sample, "row_id_a", [F.desc("floor")], cutoff_rank)
        .where(f"rank = {cutoff_rank}")
        .drop("rank")
    )
    # Process the rows in batches, one scan each, so that no broadcast of cutoffs exceeds the per-task row limit.
    num_batches = cutoffs.rows // get_rows_per_task(spark) + 1
    results = []
    for batch in range(num_batches):
        in_batch = f"pmod(xxhash64(row_id_a), {num_batches}) = {batch}"
        with_cutoffs = (
            to_directed_pairs(pairs)
            .where(in_batch)
            .join(F.broadcast(cutoffs.frame.where(in_batch)), "row_id_a", "left")
        )
        meets_cutoff = quantized_score >= F.col("floor")
        underfilled = store(
            with_cutoffs.where(meets_cutoff)
            .groupBy("row_id_a")
            .count()
            .where(f"count < {k}")
        )
        flagged = with_cutoffs.join(F.broadcast(underfilled.frame), "row_id_a", "left")
        neighbours = _rank(
            flagged.where(meets_cutoff | F.isnull("floor") | F.isnotnull("count")),
            comparison,
            k,
        )
        results.append(
            store(neighbours).frame if batch < num_batches - 1 else neighbours
        )
    return reduce(DataFrame.union, results)


def neighbour_lists_to_pairs(neighbours: DataFrame) -> DataFrame:
    """Return the distinct pairs (row_a <= row_b) in which either row is a neighbour of the other.

    A pair's two entries are rarely in the same partition, so partial aggregation before the shuffle would only spill.
    """
    value_cols = [name for name in _VALUES if name in neighbours.columns]
    pairs = neighbours.selectExpr(
        "least(row_id, neighbour_id) AS row_a",
        "greatest(row_id, neighbour_id) AS row_b",
        *value_cols,
    )
    return (
        pairs.repartition("row_a", "row_b")
        .groupBy("row_a", "row_b")
        .agg(*(F.max(c).alias(c) for c in value_cols))
    )


def _rank(scored: DataFrame, comparison: Comparison, k: int) -> DataFrame:
    return _to_neighbour_lists(
        top_k(
            scored,
            "row_id_a",
            score_desc_order("similarity", "row_id_b", decimals=comparison.decimals),
            k,
        )
    )


def _to_neighbour_lists(ranked: DataFrame) -> DataFrame:
    value_cols = (name for name in _VALUES if name in ranked.columns)
    return ranked.selectExpr(
        "row_id_a AS row_id", "row_id_b AS neighbour_id", "rank", *value_cols
    )


def _find_duplicate_rows(index: MatrixIndex, kept: int) -> MaterializedFrame | None:
    """Return the excess duplicate rows if their count exceeds the long-column threshold, otherwise None."""
    duplicates = (
        find_excess_duplicate_rows(index.stored, kept) if index.load.crowded else None
    )
    return (
        duplicates
        if duplicates
        and duplicates.rows > get_long_column_threshold(index.stored.spark)
        else None
    )


def _exclude_duplicate_rows(
    index: MatrixIndex, duplicates: MaterializedFrame, comparison: Comparison
) -> MatrixIndex:
    return MatrixIndex(
        lookup(index.cells, duplicates.project("row_id"), "row_id", "anti"), comparison
    )


def _score_pairs(index: MatrixIndex) -> DataFrame:
    if (overlaps := compute_pruned_overlaps(index, None)) is not None:
        return index.score(overlaps.where("row_id_a <= row_id_b"))
    if PrefixFilter.applies(index):
        return PrefixFilter(index).pairs()
    return index.overlaps(index.score, both_directions=False)


def _find_pairs_via_representatives(
    index: MatrixIndex, duplicates: MaterializedFrame
) -> DataFrame:
    pairs = _score_pairs(
        _exclude_duplicate_rows(
            index, duplicates, replace(index.comparison, include_self=True)
        )
    )
    return expand_pairs_to_duplicates(pairs, duplicates, index.comparison.include_self)


def expand_pairs_to_duplicates(
    pairs: DataFrame, duplicates: MaterializedFrame, include_self: bool
) -> DataFrame:
    """Expand pairs of representative rows to their duplicates. ``pairs`` must include self-pairs."""
    pairs = pairs.withColumn("same_group", F.expr("row_id_a = row_id_b"))
    for id_col, other_id_col in (("row_id_a", "row_id_b"), ("row_id_b", "row_id_a")):
        stored_pairs = store(pairs)
        keyed_pairs = stored_pairs.project(
            *(
                f"{name} AS stand_in" if name == id_col else name
                for name in pairs.columns
            )
        )
        duplicate_ids = duplicates.project("stand_in", f"row_id AS {id_col}")
        expanded = join_and_reduce(
            keyed_pairs,
            duplicate_ids,
            "stand_in",
            other_id_col,
            lambda df: df.drop("stand_in"),
        )
        pairs = stored_pairs.frame.unionByName(expanded)
    return pairs.where(
        f"NOT same_group OR row_id_a {'<=' if include_self else '<'} row_id_b"
    )


def _search(index: MatrixIndex, k: int) -> DataFrame:
    def rank(scored: DataFrame) -> DataFrame:
        return _rank(scored, index.comparison, k)

    if (overlaps := compute_pruned_overlaps(index, k)) is not None:
        return (
            _to_neighbour_lists(index.score(overlaps, "rank"))
            if "rank" in overlaps.columns
            else rank(index.score(overlaps))
        )
    prefix_filter = PrefixFilter(index) if PrefixFilter.applies(index) else None
    if TopKCandidateSearch.applies(index) and (
        prefix_filter is None or prefix_filter.load.crowded
    ):
        candidate_search = TopKCandidateSearch(index, k)
        # Candidate search costs more per match, so use it only if it produces substantially fewer matches.
        if candidate_search.work < 0.7 * (
            prefix_filter.work if prefix_filter else index.load.matches
        ):
            return candidate_search.candidates(rank)
    if prefix_filter:
        return rank(symmetrize_pairs(prefix_filter.pairs(), "row_id_a", "row_id_b"))
    return index.overlaps(
        lambda overlaps: rank(index.score(overlaps)), both_directions=True
    )
