"""Exact threshold search that uses prefix filtering to keep long columns out of pair generation (after Bayardo et al., 2007).

Columns are sorted by descending length. Each row skips the longest prefix of its long columns whose combined
contribution cannot reach the threshold with any other row. Neither row of a qualifying pair then skips their last
shared column, so the pair is still found. A 64-bit mask of each row's long columns prunes most candidate pairs,
which lack a skipped column they would need, and the skipped terms are looked up for the few that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.joins import (
    JoinCost,
    with_side_suffix,
    join_and_reduce,
    lookup,
)
from shelfmate.operators.ranking import top_k
from shelfmate.similarity.index import MatrixIndex
from shelfmate.similarity.measures import MatrixStats
from shelfmate.sources.scratch import store

# Maximum number of columns a row can skip; the rest are used for pair generation. This bounds the running sum per row.
MAX_SKIPPED = 500


class PrefixFilter:
    """Execution plan for one threshold search; ``work`` is the number of cell matches left after filtering."""

    def __init__(self, index: MatrixIndex) -> None:
        self._index = index
        cells = store(index.sized_cells(), max_norm="coalesce(max(norm), 0D)")
        self._matrix = MatrixStats(index.num_columns, F.lit(cells.facts["max_norm"]))
        self._long_cells = cells.where(
            f"length > {limits.get_long_column_threshold(cells.spark)}"
        )

        prefix_cells = top_k(
            self._long_cells.frame, "row_id", [F.desc("length"), "col_id"], MAX_SKIPPED
        )
        cumulative_mass = F.sum(index.term("weight", "weight")).over(
            Window.partitionBy("row_id").orderBy("rank")
        )
        self._skipped = store(
            prefix_cells.withColumn("mass", cumulative_mass).where(
                ~self._may_reach("mass", "norm")
            )
        )

        column_bit = "shiftleft(1L, hash(col_id) & 63)"
        prefix_stats = (
            self._skipped.frame.unionByName(
                self._long_cells.frame.select("row_id", "col_id"),
                allowMissingColumns=True,
            )
            .groupBy("row_id")
            .agg(
                F.expr("-min(length) AS last_order"),
                F.expr("max_by(col_id, rank) AS last_col"),
                F.expr(f"bit_or({column_bit}) AS long_mask"),
                F.expr(f"bit_or(if(rank > 0, {column_bit}, 0L)) AS skipped_mask"),
                F.expr("max(mass) AS skipped_mass"),
                F.min(F.when(F.expr("rank > 0"), index.term("weight", "weight"))).alias(
                    "skipped_least"
                ),
            )
        )
        suffix_cells = lookup(cells, prefix_stats, "row_id", "left").where(
            "last_order IS NULL OR -length > last_order OR (-length = last_order AND col_id > last_col)"
        )
        self._kept = store(
            suffix_cells.select(*index.cells.frame.columns, *prefix_stats.columns[1:])
        )
        self.load = JoinCost.within(self._kept, "col_id")

    @staticmethod
    def applies(index: MatrixIndex) -> bool:
        return (
            index.load.crowded
            and index.measure.ceiling is not None
            and index.comparison.bar is not None
        )

    @property
    def work(self) -> float:
        return self.load.matches

    def _may_reach(self, mass: str, norm: str) -> Column:
        return (
            self._index.measure.ceiling(F.expr(mass), F.expr(norm), self._matrix)
            >= self._index.comparison.bar
        )

    def pairs(self) -> DataFrame:
        """Return each qualifying pair once with its score. The two rows of a pair may be in either order."""
        right_cells = self._kept.project(
            *(
                name
                for name in self._kept.frame.columns
                if not name.startswith("skipped_")
            )
        )
        left = with_side_suffix(self._kept, "a", "col_id")
        right = with_side_suffix(right_cells, "b", "col_id")
        return join_and_reduce(
            left, right, "col_id", "row_id_a", self._complete, self.load
        )

    def _complete(self, matches: DataFrame) -> DataFrame:
        index = self._index
        # Put the row whose skipped prefix extends further first, so that its prefix covers every shared column the join missed.
        oriented_matches = matches.where(
            """CASE WHEN last_col_a <=> last_col_b THEN row_id_a >= row_id_b
                    WHEN last_order_a = last_order_b THEN last_col_a > last_col_b
                    ELSE last_order_a > last_order_b OR last_order_b IS NULL END"""
        )
        missing_count = "bit_count(skipped_mask_a & ~coalesce(long_mask_b, 0L))"
        remaining_mass = F.expr(
            f"coalesce(max(greatest(skipped_mass_a - {missing_count} * skipped_least_a, 0D)), 0D)"
        )
        mass_upper_bound = (
            F.sum(index.term("weight_a", "weight_a", "copies_a")) + remaining_mass
        )
        candidates = index.sum_terms(
            oriented_matches, mass_upper_bound.alias("best_mass")
        ).where(self._may_reach("best_mass", "norm_a"))
        return index.score(
            index.with_skipped_terms(candidates, self._skipped, self._long_cells)
            .groupBy("row_id_a", "row_id_b", "norm_a", "norm_b")
            .agg(
                F.expr("max(dot) + sum(extra_dot) AS dot"),
                F.expr("max(shared) + sum(extra_shared) AS shared"),
            )
        )
