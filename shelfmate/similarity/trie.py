"""Branch-and-bound nearest-neighbour search over any number of hot columns.

Rows are sorted by their hot-column bitmap, longest column first, and split where adjacent bitmaps diverge earliest.
This gives a trie whose nodes are about equal in size on each level, regardless of the number of hot columns. Each node
stores the union and intersection of its rows' bitmaps, and the min/max of their weights, norms and ids.

All rows traverse the trie together, one join per level. A first pass uses beam search to find a threshold that each
row's top k is guaranteed to reach. A second pass expands every node that could beat it, so no neighbour is missed.

Bitmaps and weights are stored sparsely in *words* of a few hot columns, one record per non-empty word. A word has one
weight *slot* per hot column, or a single slot if every row has the same weight in all of its hot columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import Reduce, join_and_reduce, lookup
from shelfmate.operators.ranking import global_rank, top_k
from shelfmate.similarity.bounds import (
    Corners,
    with_columns_evaluated_once,
    with_similarity_bounds,
    within_bar,
)
from shelfmate.similarity.index import MatrixIndex
from shelfmate.sources.scratch import MaterializedFrame, store

WORD_GIANTS = 16
FAN_OUT = 8

# Beam width: the first pass keeps enough nodes to cover this many rows per required candidate.
BEAM = 2

# Number of words that determine a row's position in the trie. Row order does not affect the results.
_PATH_WORDS = 16

_FULL_WORD = (1 << WORD_GIANTS) - 1

# The (dot, norm) bounding box, minus the corner that is infeasible because norm - dot is at least ``excess``.
_TOP_DOT = "least(high_dot, high_norm - excess)"
_LEAST_NORM = "greatest(low_norm, low_dot + excess)"
_CORNERS = (
    ("low_dot", _LEAST_NORM),
    ("low_dot", "high_norm"),
    (_TOP_DOT, "high_norm"),
    (_TOP_DOT, f"greatest(low_norm, {_TOP_DOT} + excess)"),
    (f"greatest(low_dot, least(low_norm - excess, {_TOP_DOT}))", _LEAST_NORM),
)


class HotColumnTrie:
    """Trie over the rows in ``cells``, which must hold every cell of the hot columns with its column length.

    ``leaves`` holds (row_id, block) for the nodes one level above individual rows.
    """

    def __init__(self, index: MatrixIndex, cells: MaterializedFrame) -> None:
        self._index = index
        hot_columns = store(
            global_rank(
                cells.frame.select("col_id", "length").distinct(),
                [F.desc("length"), "col_id"],
            )
        )
        weights_vary = F.expr(
            "min(weight) < max(weight) OR min(copies) < max(copies) AS varies"
        )
        has_one_slot = (
            cells.frame.groupBy("row_id").agg(weights_vary).where("varies").isEmpty()
        )
        self._slots = range(1 if has_one_slot else min(hot_columns.rows, WORD_GIANTS))
        self._masks = (
            [1 << (WORD_GIANTS - 1 - slot) for slot in self._slots]
            if len(self._slots) > 1
            else [_FULL_WORD]
        )
        self._has_one_word = hot_columns.rows <= WORD_GIANTS
        bit = (
            f"shiftleft(1, int({WORD_GIANTS - 1} - (rank - 1) % {WORD_GIANTS})) AS bit"
        )
        self._words = store(
            lookup(
                cells,
                hot_columns.project(
                    "col_id", f"(rank - 1) DIV {WORD_GIANTS} AS word", bit
                ),
                "col_id",
            )
            .withColumn("mass", F.greatest(index.term("weight", "weight"), F.lit(0.0)))
            .groupBy("row_id", "norm", "word")
            .agg(
                F.expr("bit_or(bit) AS bits"),
                self._by_slot("max(if(bit & {mask} != 0, weight, NULL))").alias(
                    "weights"
                ),
                self._by_slot("max(if(bit & {mask} != 0, int(copies), NULL))").alias(
                    "copies"
                ),
                self._by_slot("max(if(bit & {mask} != 0, mass, NULL))").alias("masses"),
                F.sum("mass").alias("mass"),
            )
        )
        rows = store(self._rows_in_order())
        depth = max(1, math.ceil(math.log(rows.rows, FAN_OUT)) - 2)
        assignments = store(_assign_trie_nodes(rows, depth))
        self.leaves = assignments.project("row_id", "nodes[1] AS block")
        self._levels = [
            store(self._describe_nodes(assignments, level))
            for level in range(depth + 1)
        ]

    def open_leaves(self, queries: DataFrame) -> DataFrame:
        """Return the leaves to probe, as (row_id, block), for each query (row_id, places).

        The leaves contain the query's top ``places`` candidates, scored on hot columns only.
        """
        unbounded = queries.selectExpr(
            "row_id",
            "places",
            "if(false, struct(0D AS loss, row_id AS tie), NULL) AS bar",
        )
        row_level, *upper_levels = self._levels
        beam = self._descend(
            unbounded.withColumn("node", F.expr("0L")),
            upper_levels,
            _select_best_branches,
        )
        beam_rows = self._descend(
            beam, [row_level], within_bar, [("low_dot", "low_norm")]
        )
        bounded = lookup(
            queries,
            beam_rows.select("row_id", "bar").distinct(),
            "row_id",
            "left",
            even_keys=True,
        )
        selected_leaves = self._descend(
            bounded.withColumn("node", F.expr("0L")), upper_levels, within_bar
        )
        return selected_leaves.selectExpr("row_id", "node AS block")

    def add_terms(self, overlaps: DataFrame) -> DataFrame:
        """Add the hot columns' contributions to ``dot`` and ``shared`` for overlaps computed without them."""
        query_words = self._words.project(
            "row_id AS row_id_a", "word", "bits", "weights", "copies"
        )
        target_words = self._words.project(
            "row_id AS row_id_b", "word", "bits AS other_bits", "weights AS others"
        )
        joined = lookup(
            lookup(overlaps, query_words, "row_id_a"),
            target_words,
            ["row_id_b", "word"],
            "left",
        )
        counts = self._common("coalesce(other_bits, 0)")
        dot = sum(term * count for term, count in zip(self._terms("others"), counts))
        shared = sum(
            F.expr(f"coalesce(copies[{slot}], 0)") * count
            for slot, count in zip(self._slots, counts)
        )
        sums = self._over_words(
            joined, overlaps.columns, more_dot=dot, more_shared=shared
        )
        return with_columns_evaluated_once(
            sums,
            dot=F.expr("dot + more_dot"),
            shared=F.expr("shared + bigint(more_shared)"),
        )

    def _rows_in_order(self) -> DataFrame:
        """Rank rows in trie order as (row_id, norm, rest, path, rank). ``rest`` is the norm excluding hot columns."""
        path_element = F.expr(f"shiftleft(word, {WORD_GIANTS}) + {_FULL_WORD} - bits")
        paths = (
            top_k(self._words.frame, "row_id", ["word"], _PATH_WORDS)
            .groupBy("row_id")
            .agg(
                F.array_append(
                    F.sort_array(F.collect_list(path_element)), 1 << 62
                ).alias("path"),
                F.min_by("weights", "word").alias("weights"),
            )
        )
        residual_norms = self._words.frame.groupBy("row_id", "norm").agg(
            F.expr("norm - sum(mass) AS rest")
        )
        sort_keys = [
            "path",
            F.expr("transform(weights, weight -> sign(weight))"),
            "weights",
            "norm",
            "row_id",
        ]
        return global_rank(
            lookup(paths, residual_norms, "row_id", even_keys=True), sort_keys
        ).drop("weights")

    def _describe_nodes(self, assignments: MaterializedFrame, level: int) -> DataFrame:
        """Compute statistics per node and word, including the union and intersection of the rows' bitmaps.

        ``floor`` is a lower bound on the norms in the node.
        """
        rows = assignments.frame.selectExpr(
            "*", f"nodes[{level}] AS node", f"nvl(get(nodes, {level + 1}), 0) AS parent"
        )
        node_stats = rows.groupBy("parent", "node").agg(
            F.expr("count(*) AS members"),
            F.expr("min(norm) AS low_norm"),
            F.expr("max(norm) AS high_norm"),
            F.expr("min(row_id) AS first_row"),
            F.expr("max(row_id) AS last_row"),
            F.expr("min(rest) AS floor"),
        )
        word_stats = (
            self._words.frame.join(rows.select("row_id", "node"), "row_id")
            .groupBy("node", "word")
            .agg(
                F.expr("count(*) AS holders"),
                F.expr("bit_or(bits) AS any_bits"),
                F.expr("bit_and(bits) AS all_bits"),
                self._by_slot("min(weights[{slot}])").alias("lows"),
                self._by_slot("max(weights[{slot}])").alias("highs"),
                self._by_slot("coalesce(min(masses[{slot}]), 0)").alias("masses"),
            )
        )
        min_hot_norm = " + ".join(
            f"masses[{slot}] * bit_count(all_bits & {mask})"
            for slot, mask in enumerate(self._masks)
        )
        return (
            word_stats.join(node_stats, "node")
            .withColumn("all_bits", F.expr("if(holders = members, all_bits, 0)"))
            .withColumn(
                "floor", F.expr(f"floor + sum({min_hot_norm}) OVER (PARTITION BY node)")
            )
            .drop("holders")
        )

    def _descend(
        self,
        kept: DataFrame,
        levels: list[MaterializedFrame],
        prune: Reduce,
        corners: Corners = _CORNERS,
    ) -> DataFrame:
        """Traverse ``levels`` top-down, expanding the nodes that ``prune`` retains, and return the final frontier."""

        def bound_and_prune(matches: DataFrame) -> DataFrame:
            candidates = with_similarity_bounds(
                self._prospects(matches), self._index, corners
            )
            return prune(candidates.where("bar IS NULL OR best_case <= bar"))

        words = self._words.project("* EXCEPT (mass, masses)")
        for nodes in reversed(levels):
            frontier = lookup(
                kept.selectExpr("row_id", "places", "bar", "node AS parent"),
                words,
                "row_id",
            )
            kept = join_and_reduce(
                frontier, nodes, ["parent", "word"], "row_id", bound_and_prune
            )
        return kept

    def _prospects(self, matches: DataFrame) -> DataFrame:
        """Compute dot product bounds for each query row and node.

        A hot column present in only some rows of a node adds to their dot product, but also to their norm.
        ``gain`` is therefore an upper bound on dot - (norm - floor).
        """
        lower_bounds, upper_bounds, gains = [], [], []
        counts = self._common("all_bits"), self._common("any_bits")
        for slot, min_count, max_count, *endpoints in zip(
            self._slots, *counts, self._terms("lows"), self._terms("highs")
        ):
            low = F.least(*endpoints)
            high = F.greatest(*endpoints)
            optional_count = max_count - min_count
            lower_bounds.append(F.least(low * min_count, low * max_count))
            upper_bounds.append(F.greatest(high * min_count, high * max_count))
            gains.append(
                high * min_count
                + optional_count * F.greatest(high - F.col("masses")[slot], F.lit(0.0))
            )
        group_cols = [
            "row_id",
            "norm",
            "places",
            "bar",
            "node",
            "members",
            "low_norm",
            "high_norm",
            "first_row",
            "last_row",
        ]
        overlapping = matches.where("bits & any_bits != 0")
        sums = self._over_words(
            overlapping,
            [*group_cols, "floor"],
            low_dot=sum(lower_bounds),
            high_dot=sum(upper_bounds),
            gain=sum(gains),
        )
        tolerance = 0 if self._index.measure.ignores_weights else 1e-12
        return sums.withColumn(
            "excess",
            F.expr(f"floor - gain - {tolerance}D * (abs(high_norm) + abs(gain) + 1)"),
        )

    def _common(self, other_bits: str) -> list[Column]:
        """Count, per slot, the hot columns that a row shares with another bitmap."""
        return [
            F.expr(f"double(bit_count(bits & {other_bits} & {mask}))")
            for mask in self._masks
        ]

    def _terms(self, other_weights: str) -> list[Column]:
        """Return, per slot, one hot column's contribution to the dot product of ``weights`` and ``other_weights``."""
        terms = []
        for slot in self._slots:
            weight, other_weight, copies = (
                f"{name}[{slot}]" for name in ("weights", other_weights, "copies")
            )
            is_shared = F.expr(f"{weight} IS NOT NULL AND {other_weight} IS NOT NULL")
            terms.append(
                F.when(
                    is_shared, self._index.term(weight, other_weight, copies)
                ).otherwise(0.0)
            )
        return terms

    def _over_words(
        self, rows: DataFrame, kept: list[str], **parts: Column
    ) -> DataFrame:
        """Sum each expression in ``parts`` over the words of a pair, grouping by the ``kept`` columns."""
        if self._has_one_word:
            return rows.select(
                *kept, *(part.alias(name) for name, part in parts.items())
            )
        return rows.groupBy(*kept).agg(
            *(F.sum(part).alias(name) for name, part in parts.items())
        )

    def _by_slot(self, template: str) -> Column:
        return F.array(
            *(
                F.expr(template.format(slot=slot, mask=mask))
                for slot, mask in enumerate(self._masks)
            )
        )


def _assign_trie_nodes(rows: MaterializedFrame, depth: int) -> DataFrame:
    """Return (row_id, norm, rest, nodes), where ``nodes`` lists the row's node on each level, from the row itself up.

    On level n, each segment of ``FAN_OUT ** n`` rows is split once, where adjacent rows differ in the longest hot
    column. That point also splits the smaller segment that contains it, so nodes nest.
    """
    lower = "least(x, y)"
    upper = f"least(greatest(x, y), least(x, y) | {_FULL_WORD})"
    divergences = f"zip_with(path, before, (x, y) -> if(x != y, ({lower} & ~{_FULL_WORD}) - ({lower} ^ {upper}), NULL))"
    segments = lookup(
        rows,
        rows.project("rank + 1 AS rank", "path AS before"),
        "rank",
        "left",
        even_keys=True,
    )
    segments = segments.selectExpr(
        "row_id",
        "norm",
        "rest",
        "rank",
        f"if(rank = 1, double('-inf'), coalesce(array_min({divergences}), double('inf'))) AS fork",
        f"posexplode(array({', '.join(f'(rank - 1) DIV {FAN_OUT**n}' for n in range(depth + 1))})) AS (level, stretch)",
    )
    split_points = segments.groupBy("level", "stretch").agg(
        F.expr("min(struct(fork, rank)).rank AS cut")
    )
    return (
        lookup(segments, split_points, ["level", "stretch"])
        .groupBy("row_id", "norm", "rest")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(level, stretch - int(rank < cut) AS node))).node AS nodes"
            )
        )
    )


def _select_best_branches(cases: DataFrame) -> DataFrame:
    preceding_window = "OVER (PARTITION BY row_id ORDER BY best_case ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    in_beam = f"count(*) {preceding_window} < {FAN_OUT} OR sum(members) {preceding_window} < {BEAM} * places"
    return cases.withColumn("follows", F.expr(in_beam)).where("follows")
