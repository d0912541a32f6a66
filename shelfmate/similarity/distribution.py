"""Distribution of Tanimoto similarity over all pairs of rows that share a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup, reduce_pairs
from shelfmate.operators.ranking import running_total
from shelfmate.similarity.index import Comparison, MatrixIndex
from shelfmate.similarity.measures import TANIMOTO
from shelfmate.similarity.search import find_similar_pairs_from_index
from shelfmate.sources.scratch import MaterializedFrame, Table, store


def tanimoto_quantiles(cells: Table, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact quantiles (pct, similarity, n_pairs) from a histogram of the similarities.

    Similarities are ratios of small integers, so there are far fewer distinct values than pairs, and no pair is
    materialised. If one oversized column produces most of the pairs, they are counted by row size, not enumerated.
    """
    index = MatrixIndex.build(cells, Comparison(TANIMOTO, threshold=0.0))
    dominant_column = index.load.sizes.frame.where(
        f"pow(left_rows, 2) > {index.load.matches / 2}D"
    ).select("col_id")
    if index.load.crowded and (oversized_column := store(dominant_column)).rows:
        histogram = _count_similarities_with_oversized_column(index, oversized_column)
    else:
        histogram = (
            find_similar_pairs_from_index(index)
            .groupBy("similarity")
            .agg(F.expr("count(*) AS pairs"))
        )
    counts = store(histogram, total="coalesce(sum(pairs), 0)")
    total_pairs = counts.facts["total"]
    quantile_exprs = ", ".join(
        f"min(if(so_far >= {pct / 100 * total_pairs}D, similarity, NULL))"
        for pct in percentiles
    )
    cumulative = running_total(counts.frame, ["similarity"], "pairs", "so_far")
    summary = cumulative.selectExpr(
        f"array({quantile_exprs}) AS quantiles", "sum(pairs) AS n_pairs"
    )
    unpivot_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), quantiles)) AS (pct, similarity)"
    return summary.where("n_pairs > 0").selectExpr(unpivot_expr, "n_pairs")


def _count_similarities_with_oversized_column(
    index: MatrixIndex, oversized_column: MaterializedFrame
) -> DataFrame:
    """Return a histogram (similarity, pairs) of the number of pairs per similarity value.

    All pairs in the oversized column are first counted as if they shared no other column. Each pair generated by another
    column is then added at its true similarity and, if both rows are in the oversized column, subtracted from that count.
    """
    cells = store(index.sized_cells().select("row_id", "col_id", "norm", "copies"))
    oversized_column_rows = store(
        lookup(cells, oversized_column, "col_id", "semi").selectExpr(
            "row_id", "norm", "copies AS in_giant"
        )
    )
    other_cells = lookup(
        lookup(cells, oversized_column, "col_id", "anti"),
        oversized_column_rows.project("row_id", "in_giant"),
        "row_id",
        "left",
    )

    def compute_corrections(matches: DataFrame) -> DataFrame:
        pairs = matches.groupBy("row_id_a", "row_id_b").agg(
            F.expr("max(norm_a + norm_b) AS sizes"),
            F.expr("sum(copies) AS elsewhere"),
            F.expr("max(if(in_giant_a = in_giant_b, in_giant_a, 0L)) AS in_giant"),
        )
        return pairs.selectExpr(
            "sizes",
            "stack(2, elsewhere + in_giant, 1L, in_giant, -1L) AS (shared, pairs)",
        )

    # One record per distinct row size; n cells allow fewer than sqrt(2n) distinct sizes.
    size_groups = store(oversized_column_rows.frame.groupBy("in_giant", "norm").count())
    within_group_counts = size_groups.frame.selectExpr(
        "2 * norm", "in_giant", "count * (count - 1) DIV 2"
    )
    cross_group_counts = reduce_pairs(
        size_groups,
        "in_giant",
        "norm",
        lambda group_pairs: group_pairs.selectExpr(
            "norm_a + norm_b", "in_giant", "count_a * count_b"
        ),
    )
    return (
        reduce_pairs(other_cells, ["col_id", "copies"], "row_id", compute_corrections)
        .union(within_group_counts)
        .union(cross_group_counts)
        .where("shared > 0")
        .groupBy(F.expr("shared / (sizes - shared) AS similarity"))
        .agg(F.expr("sum(pairs) AS pairs"))
        .where("pairs > 0")
    )
