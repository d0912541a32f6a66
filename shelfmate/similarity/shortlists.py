"""Exact neighbour search that avoids a full self-join on very long columns, such as those produced by crawlers.

Each row finds candidates by joining on all of its columns except the longest. Any candidate it misses shares only
that column, so the similarity depends only on the candidate's weight and norm. The rows of a long column are
therefore sorted into about sqrt(n) blocks with min/max statistics, and a query row probes only the blocks that could
contain one of its top k. A column of n rows costs about n^1.5 steps instead of n^2. If the measure has no monotonic
trend, min/max statistics give no bounds, so each block holds rows of equal weight and norm and is scored once.

A row that appears in several hot columns skips all of them and probes the leaves of a :class:`HotColumnTrie` instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.joins import Reduce, with_side_suffix, join_and_reduce, lookup
from shelfmate.operators.ranking import global_rank
from shelfmate.similarity.bounds import (
    with_columns_evaluated_once,
    with_similarity_bounds,
    within_bar,
)
from shelfmate.similarity.index import MatrixIndex
from shelfmate.similarity.trie import BEAM, WORD_GIANTS, HotColumnTrie
from shelfmate.sources.scratch import MaterializedFrame, store

# Sentinel block id for cells that are joined against their whole column.
_WHOLE_COLUMN = -1
_IS_ORDINARY = f"block = {_WHOLE_COLUMN}"

# Approximate number of passes needed to build and search the trie, relative to the other pruning strategies.
_TRIE_PASSES = 4


class TopKCandidateSearch:
    """Execution plan for a top-``k`` neighbour search. ``work`` estimates the cell matches left after pruning."""

    def __init__(self, index: MatrixIndex, k: int) -> None:
        self._index, spark = index, index.cells.spark
        self._is_giant = f"length > {limits.get_max_group_rows(spark)}"
        cells = index.sized_cells()
        cells = (
            cells.withColumn("weight", F.lit(1.0))
            if index.measure.ignores_weights
            else cells
        )
        self._cells = store(
            cells,
            crawled_rows=f"approx_count_distinct(if({self._is_giant}, row_id, NULL))",
        )
        plans = store(
            self._plan_rows(k),
            in_blocks="coalesce(sum(saved), 0D)",
            more_in_trie="coalesce(sum(greatest(trie_saved - saved, 0D)), 0D)",
            any_giant="max(if(trie_saved > saved, col_id, NULL))",
        )
        self._any_giant = plans.facts["any_giant"]
        trie_is_cheaper = plans.facts[
            "more_in_trie"
        ] > _TRIE_PASSES * limits.get_pruning_threshold(spark)
        self.uses_trie = trie_is_cheaper and index.measure.trend is not None
        self.work = (
            index.load.matches
            - plans.facts["in_blocks"]
            - self.uses_trie * plans.facts["more_in_trie"]
        )
        is_trie_row = f"{self.uses_trie} AND trie_saved > saved"
        self._trie_rows = plans.where(is_trie_row).project(
            "row_id", "trie_places AS places"
        )
        block_plans = plans.where(f"saved > 0 AND NOT ({is_trie_row})")
        self._skipped = block_plans.project(
            "row_id", "col_id", "weight", "copies", "norm", "places"
        )

    @staticmethod
    def applies(index: MatrixIndex) -> bool:
        return index.load.crowded

    def candidates(self, reducer: Reduce) -> DataFrame:
        """Apply ``reducer``, per row_id_a, to scored candidate pairs that include the row's top ``k``."""
        block_results = self._through_blocks(reducer)
        return (
            block_results.unionByName(self._through_trie(reducer))
            if self.uses_trie
            else block_results
        )

    def _plan_rows(self, k: int) -> DataFrame:
        """Find each row's longest column and estimate the matches saved by skipping it, or all of its hot columns.

        A candidate matched on another column may score lower than the skipped columns suggest, so each such
        candidate, and the row itself, adds one to the required candidate count (``places``).
        """
        row_stats = (
            self._cells.frame.groupBy("row_id")
            .agg(
                F.expr("max(struct(length, col_id, weight, copies, norm)) AS cell"),
                F.expr(f"{k} + 1 + sum(length - 1) AS all_places"),
                F.expr(f"sum(if({self._is_giant}, length - 1, 0)) AS in_giants"),
                F.expr(f"count_if({self._is_giant}) AS giants"),
            )
            .selectExpr("* EXCEPT (cell)", "cell.*")
            .selectExpr(
                "*",
                "all_places - length + 1 AS places",
                "all_places - in_giants AS trie_places",
            )
        )
        if self._index.measure.trend is None:
            class_counts = (
                self._cells.frame.select("col_id", "weight", "norm")
                .distinct()
                .groupBy("col_id")
                .count()
            )
            row_stats = lookup(
                row_stats, class_counts.withColumnRenamed("count", "classes"), "col_id"
            )
        else:
            row_stats = row_stats.withColumn("classes", F.lit(0))
        # In the worst case the trie matches a row with every other row twice. Its candidates must fit in one task.
        max_trie_cost = (
            f"2.5D * {self._cells.facts['crawled_rows']} * ceil(giants / {WORD_GIANTS})"
        )
        trie_cost = f"least(({BEAM}D + giants) * trie_places + 3 * sqrt(in_giants), {max_trie_cost})"
        can_use_trie = f"giants > 1 AND trie_places <= {limits.get_rows_per_task(self._cells.spark)}"
        return row_stats.selectExpr(
            "*",
            "greatest(length - places - classes - 3 * sqrt(length), 0D) AS saved",
            f"if({can_use_trie}, in_giants - {trie_cost}, 0D) AS trie_saved",
        )

    def _through_blocks(self, reducer: Reduce) -> DataFrame:
        index = self._index
        block_cells = self._blocked_members()
        selected_blocks = join_and_reduce(
            self._skipped,
            _compute_block_stats(block_cells),
            "col_id",
            "row_id",
            self._open_blocks,
        )
        # Attach each row's skipped cell to its query cells, so its overlaps need a lookup on the target side only.
        skipped_cells = self._skipped.project(
            "row_id",
            "xxhash64(col_id) AS skipped",
            "weight AS own",
            "copies AS own_copies",
        )
        target_weights = block_cells.project(
            "row_id AS row_id_b", "xxhash64(col_id) AS skipped", "weight AS other"
        )
        cells = (
            lookup(self._cells, self._trie_rows, "row_id", "anti")
            if self.uses_trie
            else self._cells.frame
        )
        regular_cells = lookup(
            cells,
            self._skipped.project("row_id", "col_id"),
            ["row_id", "col_id"],
            "anti",
            even_keys=True,
        )
        probes = lookup(
            selected_blocks,
            block_cells.project("* EXCEPT (block)"),
            ["row_id", "col_id"],
            even_keys=True,
        )

        def score_and_reduce(matches: DataFrame) -> DataFrame:
            passthrough_aggs = (
                F.max(f"{name}_a").alias(name)
                for name in skipped_cells.frame.columns[1:]
            )
            overlaps = index.sum_terms(matches, *passthrough_aggs, counted=_IS_ORDINARY)
            joined = lookup(overlaps, target_weights, ["row_id_b", "skipped"], "left")
            term = F.when(
                F.expr("other IS NOT NULL"), index.term("own", "other", "own_copies")
            ).otherwise(0.0)
            sums = {
                "dot": F.col("dot") + term,
                "shared": F.expr("shared + nvl2(other, own_copies, 0)"),
            }
            return reducer(index.score(with_columns_evaluated_once(joined, **sums)))

        queries = lookup(
            self._with_blocks(regular_cells, probes), skipped_cells, "row_id", "left"
        )
        return _join_queries_to_targets(
            queries,
            self._with_blocks(self._cells.frame, block_cells.frame),
            score_and_reduce,
        )

    def _through_trie(self, reducer: Reduce) -> DataFrame:
        index = self._index
        hot_cells = self._cells.where(self._is_giant)
        trie = HotColumnTrie(index, hot_cells)
        regular_cells = self._cells.where(f"NOT {self._is_giant}")
        # Leaf matches need only row-level attributes, which are present on every cell of the row.
        row_attrs = store(
            hot_cells.frame.dropDuplicates(["row_id"]).withColumn(
                "col_id", F.lit(self._any_giant)
            )
        )
        with_row_attrs = partial(lookup, table=row_attrs, on="row_id")
        query_cells = lookup(regular_cells, self._trie_rows, "row_id", "semi")
        return _join_queries_to_targets(
            self._with_blocks(
                query_cells, with_row_attrs(trie.open_leaves(self._trie_rows.frame))
            ),
            self._with_blocks(regular_cells.frame, with_row_attrs(trie.leaves)),
            lambda matches: reducer(
                index.score(
                    trie.add_terms(index.sum_terms(matches, counted=_IS_ORDINARY))
                )
            ),
        )

    def _with_blocks(self, regular_cells: DataFrame, in_blocks: DataFrame) -> DataFrame:
        columns = self._index.cells.frame.columns
        return regular_cells.selectExpr(*columns, f"{_WHOLE_COLUMN}L AS block").union(
            in_blocks.select(*columns, "block")
        )

    def _blocked_members(self) -> MaterializedFrame:
        """Assign a ``block`` to each cell of the skipped columns. All weights in a block have the same sign."""
        cells = lookup(
            self._cells,
            self._skipped.frame.select("col_id").distinct(),
            "col_id",
            "semi",
        )
        group_keys = "sign(weight)" if self._index.measure.trend else "weight, norm"
        block = F.expr(
            f"shiftrightunsigned(xxhash64(rank DIV ceil(sqrt(length)), {group_keys}), 1)"
        )
        ranked = global_rank(cells, ["col_id", "weight", "norm", "row_id"])
        return store(ranked.withColumn("block", block).drop("rank"))

    def _open_blocks(self, blocks: DataFrame) -> DataFrame:
        endpoints = [
            self._index.term("weight", bound) for bound in ("low_weight", "high_weight")
        ]
        dot_bounds = blocks.withColumns(
            {"low_dot": F.least(*endpoints), "high_dot": F.greatest(*endpoints)}
        )
        return within_bar(with_similarity_bounds(dot_bounds, self._index)).select(
            "row_id", "col_id", "block"
        )


def _compute_block_stats(block_cells: MaterializedFrame) -> DataFrame:
    return block_cells.frame.groupBy("col_id", "block").agg(
        F.expr("count(*) AS members"),
        F.expr("min(weight) AS low_weight"),
        F.expr("max(weight) AS high_weight"),
        F.expr("min(norm) AS low_norm"),
        F.expr("max(norm) AS high_norm"),
        F.expr("min(row_id) AS first_row"),
        F.expr("max(row_id) AS last_row"),
    )


def _join_queries_to_targets(
    queries: DataFrame, offers: DataFrame, reducer: Reduce
) -> DataFrame:
    join_keys = ["col_id", "block"]
    return join_and_reduce(
        with_side_suffix(store(queries), "a", join_keys),
        with_side_suffix(store(offers), "b", join_keys),
        join_keys,
        "row_id_a",
        reducer,
    )
