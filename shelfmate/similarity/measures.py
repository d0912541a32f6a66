"""Similarity measures. Each is defined by a few column expressions, so custom measures need no UDFs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmate.functions.scores import quantize_score, g_statistic
from shelfmate.kernels.formulas import tanimoto
from shelfmate.operators.matrices import UNIT_LENGTH, Rescaling, euclidean_length


class RowStats(NamedTuple):
    """Statistics of a normalised row, available before pair generation."""

    norm: Column
    nnz: Column
    max_weight: Column


class MatrixStats(NamedTuple):
    """Statistics of the whole normalised matrix."""

    num_columns: Column
    max_norm: Column


class Monotonicity(Enum):
    """How the similarity changes when the sum of the terms, the other row's norm, or both together increase.

    A measure that declares a trend must have a term that is monotone in each weight and a formula that accepts a sum of 0.
    """

    MONOTONE = "both extremes lie at the ends of any range"
    CONVEX = "the maximum lies at an end of any range"


class StableFallback(NamedTuple):
    """A slower, numerically stable formula for pairs that ``doubtful`` flags as at risk of catastrophic cancellation.

    Their similarity is ``finish(sum of term over the columns of either row)``, where a missing weight is 0.
    """

    doubtful: Callable[[Column, Column, Column], Column]
    term: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]


class ArrayFormulas(NamedTuple):
    """NumPy implementations of a measure's ``term`` and ``similarity``. An undefined similarity is NaN."""

    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    similarity: Callable[[np.ndarray, np.ndarray, np.ndarray, float], np.ndarray]


@dataclass(frozen=True)
class Measure:
    """similarity(a, b) = ``similarity(sum of term over the shared columns, norm of a, norm of b, columns)``.

    Attributes:
        term: The contribution of one shared column, given the two weights. It must be symmetric.
        similarity: The final formula. It must be symmetric in the two norms.
        normalize: Rescaling steps applied to each row's weights before any other computation.
        norm: An aggregate over the normalised weights of a row.
        recount: Fallback used to score pairs for which ``similarity`` would lose precision.

    The remaining attributes are optional and enable optimisations that do not change the results:
        least_columns: The minimum number of columns another row needs to reach the threshold with this row.
        pair_bound: A pruning predicate that is false only for two rows that cannot reach the threshold.
        ceiling: An upper bound on the similarity between a row with the given norm and any row that shares
            only a subset of its cells, given the subset's mass, the sum of ``term(weight, weight)``.
        trend: Lets a neighbour search skip most entries of very long columns. Without it, the search can only
            batch the scoring of entries with equal weight and norm.
        arrays: Lets a large matrix be multiplied in packed blocks, which avoids shuffling the matches.
    """

    name: str
    term: Callable[[Column, Column], Column]
    similarity: Callable[[Column, Column, Column, Column], Column]
    normalize: Sequence[Rescaling] = ()
    norm: Callable[[Column], Column] | None = None
    pair_bound: Callable[[RowStats, RowStats, float], Column] | None = None
    ceiling: Callable[[Column, Column, MatrixStats], Column] | None = None
    trend: Monotonicity | None = None
    least_columns: Callable[[RowStats, float], Column] | None = None
    recount: StableFallback | None = None
    arrays: ArrayFormulas | None = None

    @property
    def ignores_weights(self) -> bool:
        """Whether every shared column contributes the same amount regardless of its weights."""
        a, b, c, d = map(F.col, "abcd")
        return str(self.term(a, b)) == str(self.term(c, d))

    def formulas(self) -> list[str]:
        """Return the expressions that determine this measure's results, as strings."""
        a, b, c, d = map(F.col, "abcd")
        exprs = [
            self.term(a, b),
            self.similarity(a, b, c, d),
            self.norm and self.norm(a),
        ]
        exprs += [
            step.apply(a, step.statistic(a)) if step.statistic else step.apply(a)
            for step in self.normalize
        ]
        if self.recount:
            exprs += [
                self.recount.doubtful(a, b, c),
                self.recount.finish(self.recount.term(a, b)),
            ]
        # Strip the numeric suffixes of lambda variables, which Spark regenerates on every call.
        return [re.sub(r"\b([xyz])_\d+\b", r"\1", str(expr)) for expr in exprs]


def _constant_term(first: Column, second: Column) -> Column:
    return F.lit(1.0)


def _product_term(first: Column, second: Column) -> Column:
    return first * second


def _total(dot: Column, norm_a: Column, norm_b: Column, columns: Column) -> Column:
    return dot


def _tanimoto_similarity(
    dot: Column, norm_a: Column, norm_b: Column, columns: Column
) -> Column:
    return dot / F.greatest(norm_a + norm_b - dot, dot)


def _euclidean_similarity(
    dot: Column, norm_a: Column, norm_b: Column, columns: Column
) -> Column:
    return _similarity_from_squared_distance(
        F.greatest(norm_a + norm_b - 2.0 * dot, F.lit(0.0))
    )


def _similarity_from_squared_distance(squared: Column) -> Column:
    return 1.0 / (F.sqrt(squared) + 1.0)


def _loglikelihood(
    dot: Column, norm_a: Column, norm_b: Column, columns: Column
) -> Column:
    return 1.0 - 1.0 / (1.0 + g_statistic(dot, norm_a, norm_b, columns))


def _loglikelihood_ceiling(mass: Column, norm: Column, matrix: MatrixStats) -> Column:
    """Return an upper bound on the similarity. G is convex in the overlap and the other row's size, so it peaks at a corner."""
    one = F.lit(1.0)
    corners = (
        (one, one),
        (mass, mass),
        (one, matrix.max_norm),
        (mass, matrix.max_norm),
    )
    return F.greatest(
        *(
            F.coalesce(_loglikelihood(dot, norm, size, matrix.num_columns), one)
            for dot, size in corners
        )
    )


def _min_weight_filter(first: RowStats, second: RowStats, threshold: float) -> Column:
    """Return whether two unit-length rows can reach the threshold.

    They share at most min(nnz) columns, over which each row's norm is at most max_weight * sqrt(min(nnz)).
    """
    return (
        F.least(first.max_weight, second.max_weight)
        * F.sqrt(F.least(first.nnz, second.nnz))
        >= threshold
    )


# Weighted Jaccard: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
MIN_WEIGHT_FORMULAS = ArrayFormulas(np.minimum, tanimoto)

COOCCURRENCE = Measure(
    "cooccurrence",
    _constant_term,
    _total,
    least_columns=lambda row, threshold: F.lit(threshold),
    ceiling=lambda mass, norm, matrix: mass,
    trend=Monotonicity.MONOTONE,
)

DOT_PRODUCT = Measure("dot_product", _product_term, _total, trend=Monotonicity.MONOTONE)

LOGLIKELIHOOD = Measure(
    "loglikelihood",
    _constant_term,
    _loglikelihood,
    norm=F.count,
    ceiling=_loglikelihood_ceiling,
    trend=Monotonicity.CONVEX,
)

TANIMOTO = Measure(
    "tanimoto",
    _constant_term,
    _tanimoto_similarity,
    norm=F.count,
    least_columns=lambda row, threshold: row.nnz * threshold,
    ceiling=lambda mass, norm, matrix: mass / norm,
    trend=Monotonicity.MONOTONE,
)

CITY_BLOCK = Measure(
    "city_block",
    _constant_term,
    lambda dot, norm_a, norm_b, columns: 1.0 / (norm_a + norm_b - 2.0 * dot + 1.0),
    norm=F.count,
    ceiling=lambda mass, norm, matrix: 1.0 / (norm - mass + 1.0),
    trend=Monotonicity.MONOTONE,
)

BINARY_COSINE = Measure(
    "binary_cosine",
    _constant_term,
    lambda dot, norm_a, norm_b, columns: dot / F.sqrt(norm_a * norm_b),
    norm=F.count,
    ceiling=lambda mass, norm, matrix: F.sqrt(mass / norm),
    trend=Monotonicity.MONOTONE,
)

COSINE = Measure(
    "cosine",
    _product_term,
    lambda dot, norm_a, norm_b, columns: F.least(dot, F.lit(1.0)),
    normalize=(UNIT_LENGTH,),
    least_columns=lambda row, threshold: threshold / row.max_weight,
    pair_bound=_min_weight_filter,
    ceiling=lambda mass, norm, matrix: F.sqrt(mass),
    trend=Monotonicity.MONOTONE,
)

PEARSON = replace(
    COSINE,
    name="pearson",
    normalize=(
        Rescaling(
            lambda weight, centre: weight - centre, lambda weight: F.avg(F.abs(weight))
        ),
        # Centring a constant row leaves only floating-point noise, which must not be scaled to unit length.
        Rescaling(
            F.try_divide,
            lambda weight: F.when(
                quantize_score(F.max(F.abs(weight))) > 0, euclidean_length(weight)
            ),
        ),
    ),
)

EUCLIDEAN = Measure(
    "euclidean",
    _product_term,
    _euclidean_similarity,
    norm=lambda weight: F.sum(weight * weight),
    recount=StableFallback(
        lambda dot, norm_a, norm_b: 2.0 * dot >= (1 - 1e-5) * (norm_a + norm_b),
        lambda first, second: F.pow(first - second, 2),
        _similarity_from_squared_distance,
    ),
    ceiling=lambda mass, norm, matrix: 1.0
    / (F.sqrt(F.greatest(norm * (1 - 1e-12) - mass, F.lit(0.0))) + 1.0),
    trend=Monotonicity.MONOTONE,
)

# This weight cannot occur in a unit-length row. A column that has it penalises a pair by more than any cosine can offset.
VETO_SENTINEL = -2.0

COSINE_WITH_VETO = Measure(
    "cosine_unless_vetoed",
    lambda first, second: F.when(first == VETO_SENTINEL, VETO_SENTINEL).otherwise(
        first * second
    ),
    COSINE.similarity,
    trend=Monotonicity.MONOTONE,
)

MEASURES = {
    measure.name: measure
    for measure in (
        COOCCURRENCE,
        LOGLIKELIHOOD,
        TANIMOTO,
        CITY_BLOCK,
        COSINE,
        PEARSON,
        EUCLIDEAN,
        BINARY_COSINE,
        DOT_PRODUCT,
    )
}


def get_measure(measure: Measure | str) -> Measure:
    """Look up a built-in measure by name. A :class:`Measure` instance is returned unchanged."""
    if isinstance(measure, Measure):
        return measure
    if measure not in MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {', '.join(MEASURES)}"
        )
    return MEASURES[measure]
