"""Upper and lower bounds on the similarity between a row and a group of rows summarized by value ranges.

A *candidate group* record pairs a row (row_id, norm, and its shortlist size ``places``) with a group's statistics:
``members``, first_row and last_row, low_norm and high_norm, and the range low_dot to high_dot of their dot products with
the row. A *case* is a ranking sort key, the struct (loss, tie), so smaller is better.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import quantize_score
from shelfmate.similarity.index import MatrixIndex
from shelfmate.similarity.measures import Monotonicity

Corners = Sequence[tuple[str, str]]

BOUNDING_BOX_CORNERS = tuple(
    product(("low_dot", "high_dot"), ("low_norm", "high_norm"))
)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns via a one-element generator, so predicate pushdown cannot duplicate their large expressions."""
    temp_columns = {f"_{name}": column for name, column in columns.items()}
    generator = F.inline(F.array(F.struct(*temp_columns))).alias(*columns)
    return rows.withColumns(temp_columns).select(
        *(name for name in rows.columns if name not in columns), generator
    )


def with_similarity_bounds(
    candidate_groups: DataFrame,
    index: MatrixIndex,
    corners: Corners = BOUNDING_BOX_CORNERS,
) -> DataFrame:
    """Add best_case and worst_case by scoring ``corners``, the (dot, norm) SQL expressions that bound a group's members.

    Groups that cannot pass the threshold are dropped. Where the measure guarantees no bound, the score is unbounded.
    """
    monotonicity = index.measure.trend
    comparison = index.comparison
    corner_args = [(F.expr(dot), F.col("norm"), F.expr(norm)) for dot, norm in corners]
    scores = [
        F.when(
            ~index.doubtful(*args), index.measure.similarity(*args, index.num_columns)
        )
        for args in corner_args
    ]
    scores = [F.coalesce(score.cast("double"), F.lit(float("nan"))) for score in scores]
    scored = with_columns_evaluated_once(
        candidate_groups,
        high_score=F.greatest(scores[0], *scores),
        low_score=F.least(scores[0], *scores),
    )

    is_uniform = "low_dot = high_dot AND low_norm = high_norm"
    has_upper_bound = "true" if monotonicity else is_uniform
    has_lower_bound = f"{'true' if monotonicity is Monotonicity.MONOTONE else is_uniform} AND (low_dot > 0 OR high_dot < 0)"
    upper_bound = F.expr(
        f"if(NOT isnan(high_score) AND {has_upper_bound}, high_score, double('inf'))"
    )
    lower_bound = F.expr(
        f"if(NOT isnan(high_score) AND {has_lower_bound}, low_score, double('-inf'))"
    )
    sort_keys = {
        name: F.struct(
            (-quantize_score(score, comparison.decimals) + 0.0).alias("loss"),
            F.expr(f"{tiebreaker} AS tie"),
        )
        for name, score, tiebreaker in (
            ("best_case", upper_bound, "first_row"),
            ("worst_case", lower_bound, "last_row"),
        )
    }
    return scored.where(comparison.keeps(upper_bound)).withColumns(sort_keys)


def within_bar(cases: DataFrame) -> DataFrame:
    """Keep each row's groups whose best case is no worse than its cutoff ``bar``, the worst case of a full shortlist.

    An existing cutoff can only be tightened. The cutoff is null if the shortlist is not guaranteed to be filled.
    """
    existing_cutoff = "bar" if "bar" in cases.columns else "NULL"
    new_cutoff = (
        "min(if(filled >= places, worst_case, NULL)) OVER (PARTITION BY row_id)"
    )
    return (
        cases.withColumn(
            "filled",
            F.expr("sum(members) OVER (PARTITION BY row_id ORDER BY worst_case)"),
        )
        .withColumn("bar", F.expr(f"least({existing_cutoff}, {new_cutoff})"))
        .where("bar IS NULL OR best_case <= bar")
    )
