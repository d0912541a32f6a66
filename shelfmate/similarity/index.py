"""Index over a normalised matrix for computing row similarities."""

from __future__ import annotations

import copy
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import DECIMALS, quantize_score
from shelfmate.limits import (
    get_min_block_cells,
    get_pruning_threshold,
    require_positive,
)
from shelfmate.operators.joins import (
    JoinCost,
    Reduce,
    with_side_suffix,
    join_and_reduce,
    lookup,
)
from shelfmate.operators.matrices import (
    rescale_rows,
    get_weight_column,
    with_row_statistics,
)
from shelfmate.similarity.copies import (
    column_digest,
    merge_equal_columns,
    should_merge_columns,
)
from shelfmate.similarity.measures import Measure, RowStats, get_measure
from shelfmate.sources.scratch import MaterializedFrame, Table, as_dataframe, store

# Detecting duplicate columns costs about as much as processing this many pairs per cell.
_PAIRS_WORTH_A_PASS = 20

_OVERLAP = ("row_id_a", "row_id_b", "dot", "shared")


@dataclass(frozen=True)
class Comparison:
    """Configuration for comparing rows.

    Attributes:
        measure: A :class:`Measure` or the name of a built-in one.
        threshold: Minimum similarity to keep. If unset, only positive similarities are kept.
        num_columns: Total number of matrix columns, including empty ones. Defaults to the number of non-empty columns.
        include_self: Whether a row is compared with itself.
        decimals: Precision used to rank similarities and check that they are positive; ``None`` disables rounding.
        threshold_decimals: Precision used to compare similarities with the threshold; ``None`` disables rounding.
    """

    measure: Measure | str
    threshold: float | None = None
    num_columns: int | None = None
    include_self: bool = False
    decimals: int | None = DECIMALS
    threshold_decimals: int | None = DECIMALS

    def __post_init__(self) -> None:
        object.__setattr__(self, "measure", get_measure(self.measure))
        require_positive(num_columns=self.num_columns)

    @property
    def bar(self) -> float | None:
        """Lower bound on any retained similarity, or ``None`` if the threshold allows no pruning."""
        if self.threshold is None or self.threshold <= 0:
            return None
        rounding_margin = (
            0
            if self.threshold_decimals is None
            else 0.501 * 10.0**-self.threshold_decimals
        )
        return self.threshold * (1 - 1e-12) - rounding_margin

    @property
    def cuts_in_rank_order(self) -> bool:
        """Whether :meth:`keeps` treats tied similarities alike, and so can only drop the tail of a ranked list."""
        return self.threshold is None or self.decimals in (
            None,
            self.threshold_decimals,
        )

    def keeps(self, similarity: Column) -> Column:
        score_or_null = F.nanvl(similarity, F.lit(None))
        if self.threshold is None:
            return quantize_score(score_or_null, self.decimals) > 0
        quantized_score, min_score = (
            quantize_score(value, self.threshold_decimals)
            for value in (score_or_null, F.lit(self.threshold))
        )
        return quantized_score >= min_score


def normalize_cells(cells: Table, comparison: Comparison) -> MaterializedFrame:
    """Normalise cells and attach the row statistics that the comparison needs. ``weight`` defaults to 1 if absent.

    The statistics are denormalised onto the cells to avoid a join against the much larger table of pairs.
    """
    measure = comparison.measure
    cells = rescale_rows(cells, measure.normalize)
    weight = get_weight_column(cells)
    row_stats = (
        [measure.norm(weight).cast("double").alias("norm")] if measure.norm else []
    )
    if (measure.pair_bound or measure.least_columns) and comparison.bar is not None:
        row_stats += [
            F.count("*").alias("nnz"),
            F.max(F.abs(weight)).alias("max_weight"),
        ]
    return with_row_statistics(cells, *row_stats) if row_stats else cells


class MatrixIndex:
    """Weighted cells and their column lengths, with the operations shared by all search strategies.

    Strategies operate on *overlaps*: row_id_a, row_id_b, norm_a, norm_b, dot (the sum of the terms) and
    shared (the number of shared columns). Duplicate columns may be merged into one, with their count in ``copies``.

    Packed blocks compute each row's cell count themselves. When that count is the norm, cells can be ``stored``
    ``without_norms``, and the norms are joined lazily when a strategy accesses :attr:`cells`.
    ``short_columns``, such as baskets, are rarely worth deduplicating, so they are not hashed while being counted.
    """

    def __init__(
        self,
        weighted_cells: Table,
        comparison: Comparison,
        *,
        without_norms: bool = False,
        short_columns: bool = False,
    ) -> None:
        self.stored = stored = store(weighted_cells)
        self.without_norms = without_norms
        self._with_norms = cache(lambda: normalize_cells(stored, comparison))
        self.load = JoinCost.within(
            stored, "col_id", *([] if short_columns else [column_digest(stored)])
        )
        self.comparison = replace(
            comparison,
            num_columns=comparison.num_columns or max(self.load.sizes.rows, 1),
        )
        self.measure: Measure = comparison.measure
        self._cooccurrences = (int(self.load.matches) + stored.rows) // 2
        self._recounts = self.measure.recount is not None and not _sums_are_exact(
            self.cells
        )
        is_expensive_join = self.load.matches > max(
            get_pruning_threshold(stored.spark), _PAIRS_WORTH_A_PASS * stored.rows
        )
        column_stats = self.load.sizes.frame.withColumnRenamed("right_rows", "size")
        if is_expensive_join and (short_columns or should_merge_columns(column_stats)):
            merged = merge_equal_columns(self.cells)
            if merged is not self.cells:
                self.stored = merged
                self.without_norms = False
                self.load = JoinCost.within(merged, "col_id")

    @classmethod
    def build(cls, cells: Table, comparison: Comparison) -> MatrixIndex:
        """Build an index from raw cells, which must be unique by (row_id, col_id)."""
        measure = comparison.measure
        if measure.norm is F.count and not measure.normalize:
            null_condition = " OR ".join(
                f"`{name}` IS NULL" for name in as_dataframe(cells).columns
            )
            cells = store(cells, incomplete_cells=f"count_if({null_condition})")
            if (
                cells.rows >= get_min_block_cells(cells.spark)
                and not cells.facts["incomplete_cells"]
            ):
                return cls(cells, comparison, without_norms=True)
        return cls(normalize_cells(cells, comparison), comparison)

    @property
    def cells(self) -> MaterializedFrame:
        """The cells with their row statistics."""
        return self._with_norms() if self.without_norms else self.stored

    def compared_by(self, measure: Measure) -> MatrixIndex:
        """Return a shallow copy that uses ``measure``, which must have the same normalisation and norm."""
        new_index = copy.copy(self)
        new_index.measure, new_index.comparison = measure, replace(
            self.comparison, measure=measure
        )
        return new_index

    @property
    def num_columns(self) -> Column:
        return F.lit(float(self.comparison.num_columns))

    def filled_cells(self) -> DataFrame:
        """Return the cells, adding default ``weight``, ``norm`` and ``copies`` columns if they are missing."""
        return _with_defaults(self.cells.frame, weight=1.0, norm=0.0, copies=1)

    def packable_cells(self) -> DataFrame:
        """Return :meth:`filled_cells`, omitting ``norm`` when the packed blocks can compute it."""
        return (
            _with_defaults(self.stored.frame, weight=1.0, copies=1)
            if self.without_norms
            else self.filled_cells()
        )

    def sized_cells(self) -> DataFrame:
        """Return the cells with ``weight``, ``norm``, and the ``copies`` and ``length`` of their column."""
        column_lengths = self.load.sizes.project("col_id", "right_rows AS length")
        return _with_defaults(
            lookup(self.cells, column_lengths, "col_id"), weight=1.0, norm=0.0, copies=1
        )

    def overlaps(self, reduce: Reduce, *, both_directions: bool) -> DataFrame:
        """Compute the overlaps of all rows that share a column and reduce them per row_id_a."""
        pair_filter = "true" if both_directions else "row_id_a <= row_id_b"
        return join_and_reduce(
            with_side_suffix(self.cells, "a", "col_id"),
            with_side_suffix(self.cells, "b", "col_id"),
            "col_id",
            "row_id_a",
            lambda matches: reduce(self.sum_terms(matches.where(pair_filter))),
            self.load,
        )

    def sum_terms(
        self, matches: DataFrame, *extra_aggs: Column, counted: str = "true"
    ) -> DataFrame:
        """Aggregate matched cells into overlaps. A match that fails ``counted`` still emits its pair but contributes 0."""
        matches = _with_defaults(
            matches, weight_a=1.0, weight_b=1.0, norm_a=0.0, norm_b=0.0, copies_a=1
        )
        if not self.comparison.include_self:
            matches = matches.where("row_id_a != row_id_b")
        if (
            "nnz_a" in matches.columns
            and (lower_bound := self.comparison.bar) is not None
        ):
            stats_a, stats_b = (
                RowStats(*(F.expr(f"{field}_{side}") for field in RowStats._fields))
                for side in "ab"
            )
            if min_columns := self.measure.least_columns:
                matches = matches.where(
                    (stats_b.nnz >= min_columns(stats_a, lower_bound))
                    & (stats_a.nnz >= min_columns(stats_b, lower_bound))
                )
            if self.measure.pair_bound:
                matches = matches.where(
                    self.measure.pair_bound(stats_a, stats_b, lower_bound)
                )
        return matches.groupBy("row_id_a", "row_id_b").agg(
            F.expr("max(norm_a) AS norm_a"),
            F.expr("max(norm_b) AS norm_b"),
            F.sum(
                F.when(
                    F.expr(counted), self.term("weight_a", "weight_b", "copies_a")
                ).otherwise(0.0)
            ).alias("dot"),
            F.expr(f"sum(if({counted}, copies_a, 0)) AS shared"),
            *extra_aggs,
        )

    def with_skipped_terms(
        self,
        overlaps: DataFrame,
        skipped_cells: MaterializedFrame,
        column_cells: MaterializedFrame,
    ) -> DataFrame:
        """Left-join each overlap to the ``skipped_cells`` of its first row, adding each column's extra_dot and extra_shared.

        ``column_cells`` holds all cells of the skipped columns.
        """
        cells_a = skipped_cells.project("row_id AS row_id_a", "col_id", "weight AS own")
        cells_b = column_cells.project(
            "row_id AS row_id_b", "col_id", "weight AS other", "copies"
        )
        joined = lookup(
            lookup(overlaps, cells_a, "row_id_a", "left"),
            cells_b,
            ["row_id_b", "col_id"],
            "left",
        )
        extra_dot = F.when(
            F.expr("other IS NOT NULL"), self.term("own", "other")
        ).otherwise(0.0)
        return joined.withColumns(
            {"extra_dot": extra_dot, "extra_shared": F.expr("coalesce(copies, 0)")}
        )

    def term(self, first: str, second: str, copies: str = "copies") -> Column:
        """Return the contribution of a matrix column and its duplicates, given the names of the two weight columns."""
        return self.measure.term(F.expr(first), F.expr(second)) * F.expr(copies)

    def score(self, overlaps: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Add ``similarity`` and keep the qualifying pairs. Terms that sum to zero count as no overlap."""
        similarity = self.measure.similarity(
            F.expr("dot"), F.expr("norm_a"), F.expr("norm_b"), self.num_columns
        )
        overlaps = overlaps.where("dot != 0")
        is_unstable = self.doubtful(*map(F.col, ("dot", "norm_a", "norm_b")))
        scored = overlaps.where(~is_unstable).select(
            *_OVERLAP, *passthrough_cols, similarity.cast("double").alias("similarity")
        )
        if self._recounts:
            scored = scored.unionByName(self._recount(overlaps.where(is_unstable)))
        return scored.where(self.comparison.keeps(F.expr("similarity")))

    def doubtful(self, dot: Column, norm_a: Column, norm_b: Column) -> Column:
        """Return whether the similarity computed from these sums may be numerically unstable."""
        return (
            self.measure.recount.doubtful(dot, norm_a, norm_b)
            if self._recounts
            else F.lit(False)
        )

    def _recount(self, overlaps: DataFrame) -> DataFrame:
        fallback = self.measure.recount

        def recompute_similarity(cells: DataFrame) -> DataFrame:
            weights = (F.expr(f"sum(if(side = {side}, weight, 0D))") for side in (0, 1))
            grouped = _with_defaults(cells, copies=1).groupBy(
                *_OVERLAP, "col_id", "copies"
            )
            terms = grouped.agg(
                (fallback.term(*weights) * F.col("copies")).alias("term")
            )
            return terms.groupBy(*_OVERLAP).agg(
                fallback.finish(F.sum("term")).alias("similarity")
            )

        exploded_pairs = overlaps.selectExpr(
            *_OVERLAP, "posexplode(array(row_id_a, row_id_b)) AS (side, row_id)"
        )
        return join_and_reduce(
            exploded_pairs,
            self.cells,
            "row_id",
            ["row_id_a", "row_id_b"],
            recompute_similarity,
        )

    def counters(self) -> dict[str, int]:
        """Count the retained and ``pruned`` pairs of cells that share a column, including self-pairs.

        A pair is pruned when one row has fewer columns than the other requires. Counts are derived from groups of
        rows with the same size and minimum partner size, without enumerating the pairs.
        """
        if self.measure.least_columns is None or self.comparison.bar is None:
            return {"cooccurrences": self._cooccurrences, "pruned": 0}
        cells = _with_defaults(self.cells.frame, norm=0.0, copies=1)
        min_columns = F.ceil(
            self.measure.least_columns(
                RowStats(*map(F.col, RowStats._fields)), self.comparison.bar
            )
        )
        size_groups = cells.groupBy(
            "col_id", "copies", "nnz", F.coalesce(min_columns, F.lit(0)).alias("need")
        ).count()
        pruned_count = _count_size_mismatched_pairs(
            size_groups.where("col_id IS NOT NULL")
        )
        return {
            "cooccurrences": self._cooccurrences - pruned_count,
            "pruned": pruned_count,
        }


def _count_size_mismatched_pairs(sizes: DataFrame) -> int:
    """Count the pairs within each column that fail the size filter, given (col_id, copies, nnz, need, count).

    Two rows are compatible if their [need, nnz] intervals overlap, so one sweep-line pass per column counts them.
    A row with need > nnz is compatible only with rows whose interval covers both values. That case takes a join,
    which runs only if such a pair can exist.
    """
    size_groups = store(
        sizes,
        least_need="min(if(need <= nnz, need, NULL))",
        most_in_vain="max(if(need > nnz, nnz, NULL))",
    )
    endpoints = size_groups.frame.repartition("col_id").selectExpr(
        "col_id",
        "copies",
        "need <= nnz AS is_range",
        "stack(2, need, count, nnz, -count) AS (position, change)",
    )
    window_spec = (
        "PARTITION BY col_id ORDER BY position, change DESC ROWS UNBOUNDED PRECEDING"
    )
    interval_starts = endpoints.withColumn(
        "open", F.expr(f"sum(if(is_range, change, 0)) OVER ({window_spec})")
    ).where("change > 0")
    compatible_pairs_expr = (
        "sum(if(is_range, change * open - change * (change - 1) DIV 2, 0))"
    )
    column_counts = interval_starts.groupBy("col_id", "copies").agg(
        F.expr(
            f"sum(change) * (sum(change) + 1) DIV 2 - {compatible_pairs_expr} AS rest"
        )
    )
    pair_counts = column_counts.selectExpr("copies * rest AS pairs")

    def compute_corrections(matches: DataFrame) -> DataFrame:
        return matches.where("need_b <= nnz_a AND need_a <= nnz_b").selectExpr(
            "-copies * count_a * count_b AS pairs"
        )

    min_required_nnz = size_groups.facts["least_need"]
    max_undersized_nnz = size_groups.facts["most_in_vain"]
    if (
        None not in (min_required_nnz, max_undersized_nnz)
        and min_required_nnz <= max_undersized_nnz
    ):
        join_keys = ["col_id", "copies"]
        join_sides = with_side_suffix(
            size_groups.where("need > nnz"), "a", join_keys
        ), with_side_suffix(size_groups.where("need <= nnz"), "b", join_keys)
        pair_counts = pair_counts.union(
            join_and_reduce(
                *join_sides,
                join_keys,
                ["col_id", "nnz_a", "need_a"],
                compute_corrections,
            )
        )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _sums_are_exact(cells: MaterializedFrame) -> bool:
    """Return whether all weights are multiples of 1/16, like ratings, and small enough for exact sums of products."""
    inexact_condition = "weight * 16 != rint(weight * 16) OR norm > 1e12"
    return (
        "weight" not in cells.frame.columns
        or cells.frame.where(inexact_condition).isEmpty()
    )


def _with_defaults(frame: DataFrame, **defaults: float) -> DataFrame:
    missing = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in frame.columns
    }
    return frame.withColumns(missing) if missing else frame
