"""Scoring formulas and the precision at which scores are compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9

RuleScore = Callable[[Column, Column, Column], Column]


def quantize_score(score: Column | str, decimals: int | None = DECIMALS) -> Column:
    """Scale a score by ``10**decimals`` and round it, so that summation order cannot affect a ranking.

    Rounds half up. ``decimals=None`` returns the score unchanged.
    """
    value = F.expr(score) if isinstance(score, str) else score
    return value if decimals is None else F.rint(value * 10.0**decimals + 1e-6)


def g_statistic(
    joint_count: Column, total_a: Column, total_b: Column, population: Column
) -> Column:
    """Compute the G-test statistic of a 2x2 contingency table from one cell and the marginals (Dunning, 1993).

    Each cell is evaluated relative to its expected count. Unlike a difference of entropies, this is numerically
    stable for billions of users. Returns null for inconsistent marginals.
    """
    not_a = population - total_a
    not_b = population - total_b
    excess = joint_count * population - total_a * total_b

    def cell_term(
        observed: Column, deviation: Column, marginal_product: Column
    ) -> Column:
        return F.when(
            observed != 0, observed * F.log1p(F.try_divide(deviation, marginal_product))
        ).otherwise(0.0)

    diagonal = cell_term(joint_count, excess, total_a * total_b) + cell_term(
        not_a - total_b + joint_count, excess, not_a * not_b
    )
    off_diagonal = cell_term(
        total_a - joint_count, -excess, total_a * not_b
    ) + cell_term(total_b - joint_count, -excess, not_a * total_b)
    return F.abs(diagonal + off_diagonal) * 2.0


def linear_score(support: Column, idf: Column, loyalty: Column) -> Column:
    """Compute ln(1 + support * IDF * loyalty), which favours pairs that are frequently bought together."""
    return F.log1p(support * idf * loyalty)


def damped_score(support: Column, idf: Column, loyalty: Column) -> Column:
    """Compute ln(1 + sqrt(support) * IDF * loyalty), which reduces popularity bias against niche pairs."""
    return linear_score(F.sqrt(support), idf, loyalty)


RULE_SCORES: dict[str, RuleScore] = {"linear": linear_score, "damped": damped_score}
