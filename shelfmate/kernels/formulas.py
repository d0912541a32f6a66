"""Vectorised scores and upper bounds for the built-in similarity measures. Undefined scores are NaN."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def bind_column_count(columns: float, similarity: Callable) -> Callable:
    """Return ``similarity`` with its last argument, the number of columns, bound to ``columns``."""
    return lambda dot, norm_a, norm_b: similarity(dot, norm_a, norm_b, columns)


def total(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    return dot


def with_reserve(
    dot: np.ndarray, reserve_a: np.ndarray, reserve_b: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a count once the columns held out by each side are included."""
    return dot + np.minimum(reserve_a, reserve_b)


def cosine(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    return np.fmin(dot, 1.0)


def binary_cosine(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    return dot / np.sqrt(norm_a * norm_b)


def tanimoto(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    return dot / np.maximum(norm_a + norm_b - dot, dot)


def city_block(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    return 1.0 / (np.maximum(norm_a + norm_b - 2.0 * dot, 0.0) + 1.0)


def loglikelihood(
    dot: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray, columns: float
) -> np.ndarray:
    not_a = columns - norm_a
    not_b = columns - norm_b
    excess = dot * columns - norm_a * norm_b

    def cell_term(
        count: np.ndarray, deviation: np.ndarray, marginal_product: np.ndarray
    ) -> np.ndarray:
        return count * np.log1p(np.where(count != 0, deviation / marginal_product, 0.0))

    diagonal = cell_term(dot, excess, norm_a * norm_b) + cell_term(
        not_a - norm_b + dot, excess, not_a * not_b
    )
    off_diagonal = cell_term(norm_a - dot, -excess, norm_a * not_b) + cell_term(
        norm_b - dot, -excess, not_a * norm_b
    )
    statistic = np.abs(diagonal + off_diagonal) * 2.0
    return np.where(np.isinf(statistic), np.nan, 1.0 - 1.0 / (1.0 + statistic))


def whole_mass(mass: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return mass


def root_of_mass(mass: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return np.sqrt(mass)


def root_of_masses(mass: np.ndarray, other_mass: np.ndarray) -> np.ndarray:
    return np.sqrt(mass * other_mass)
