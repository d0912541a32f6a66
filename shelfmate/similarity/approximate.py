"""Find highly similar pairs without the cost of a full all-pairs similarity search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import join_and_reduce, lookup, reduce_pairs
from shelfmate.similarity.blocks import compute_pruned_overlaps
from shelfmate.similarity.copies import find_excess_duplicate_rows
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import COSINE
from shelfmate.similarity.prefix_filter import PrefixFilter
from shelfmate.similarity.search import expand_pairs_to_duplicates, normalize_pair_order
from shelfmate.sources.scratch import MaterializedFrame, Table, store


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the fewest two-hash LSH bands for a pair at ``threshold`` to collide twice with probability >= 1 - ``miss_rate``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    collision_prob = threshold**2
    return next(
        n
        for n in count(2)
        if (1 - collision_prob) ** (n - 1) * (1 - collision_prob + n * collision_prob)
        <= miss_rate
    )


def minhash_pairs(
    cells: Table, threshold: float = 0.5, miss_rate: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return nearly all pairs (row_a < row_b, similarity) with a Tanimoto similarity of at least ``threshold``.

    Rows whose MinHash signatures collide in two bands are candidates (Broder, 1997). Each candidate is verified
    exactly, so there are no false positives. Rows are deduplicated before hashing, and pairs are expanded back to duplicates.
    """
    cells = store(cells).project("row_id", "col_id")
    duplicates = find_excess_duplicate_rows(cells, kept=1)
    deduplicated = store(lookup(cells, duplicates.project("row_id"), "row_id", "anti"))
    self_pairs = duplicates.frame.selectExpr(
        "stand_in AS row_id_a", "stand_in AS row_id_b", "1D AS similarity"
    ).distinct()
    pairs = expand_pairs_to_duplicates(
        self_pairs.union(
            _find_verified_pairs(deduplicated, threshold, miss_rate, seed)
        ),
        duplicates,
        False,
    )
    return pairs.selectExpr(
        "least(row_id_a, row_id_b) AS row_a",
        "greatest(row_id_a, row_id_b) AS row_b",
        "similarity",
    )


def _find_verified_pairs(
    cells: MaterializedFrame, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    bands_sql = ", ".join(
        f"xxhash64({band}, min(xxhash64({seed}, {band}, 0, col_id)), min(xxhash64({seed}, {band}, 1, col_id)))"
        for band in range(compute_num_bands(threshold, miss_rate))
    )
    signatures = cells.frame.groupBy("row_id").agg(
        F.expr("count(*) AS size"), F.expr(f"array({bands_sql}) AS buckets")
    )

    def select_candidates(collisions: DataFrame) -> DataFrame:
        size_filtered = collisions.where(
            f"least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}"
        )
        return (
            size_filtered.groupBy("row_id_a", "row_id_b", "size_a", "size_b")
            .count()
            .where("count >= 2")
        )

    def count_shared_columns(probes: DataFrame) -> DataFrame:
        longer_row_cells = cells.project("row_id AS longer", "col_id")
        intersection = lookup(
            probes, longer_row_cells, ["longer", "col_id"], "semi", even_keys=True
        )
        return intersection.groupBy("row_id", "longer", "sizes").count()

    buckets = signatures.selectExpr("row_id", "size", "explode(buckets) AS bucket")
    candidates = reduce_pairs(
        buckets, "bucket", "row_id", select_candidates
    ).selectExpr(
        "if(size_a <= size_b, row_id_a, row_id_b) AS row_id",
        "if(size_a <= size_b, row_id_b, row_id_a) AS longer",
        "size_a + size_b AS sizes",
    )
    return (
        join_and_reduce(
            candidates, cells, "row_id", ["row_id", "longer"], count_shared_columns
        )
        .selectExpr("row_id", "longer", "count / (sizes - count) AS similarity")
        .where(f"similarity >= {threshold}")
    )


def pruned_cosine_pairs(cells: Table, threshold: float = 0.5) -> DataFrame:
    """Return the pairs (row_a < row_b, similarity) with a cosine of at least ``threshold``, pruning long columns.

    Most rows in a long column have only a small fraction of their norm in it and are not joined on it.
    Unlike sampling those pairs, pruning has no false negatives and keeps the similarities exact.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be above 0, got {threshold}")
    index = MatrixIndex.build(cells, Comparison(COSINE, threshold))
    overlaps = compute_pruned_overlaps(index, None, always_skips=True)
    scored = (
        PrefixFilter(index).pairs()
        if overlaps is None
        else index.score(overlaps.where("row_id_a < row_id_b"))
    )
    return normalize_pair_order(scored).drop("dot", "shared")
