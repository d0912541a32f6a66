"""Truncated SVD of a sparse matrix by subspace iteration (Halko, Martinsson and Tropp, 2011).

The left and right vectors stay distributed. Only their Gram matrix, a few dozen columns wide, is collected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.kernels.vectors import to_matrix, to_vectors, partial_gram
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store


def singular_vectors(
    cells: DataFrame,
    components: int = 10,
    n_oversamples: int = 22,
    tolerance: float = 0.002,
    max_passes: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Return (row_id, component, singular_value, loading): the left vectors of the largest non-zero singular values.

    ``n_oversamples`` extra dimensions speed up convergence. Iteration stops when the relative change per pass in
    every requested singular value is within ``tolerance``, which is tightened if convergence is slow.
    """
    limits.require_positive(components=components)
    weighted = (
        cells if "weight" in cells.columns else cells.selectExpr("*", "1D AS weight")
    )
    matrix = store(weighted.select("row_id", "col_id", "weight"))
    if not matrix.rows:
        return matrix.frame.selectExpr(
            "row_id", "1 AS component", "0D AS singular_value", "0D AS loading"
        )

    random_projection = [
        f"(xxhash64({seed}, {axis}, col_id) / 9e18)"
        for axis in range(components + n_oversamples)
    ]
    basis, _ = _orthonormalize(
        matrix.frame.groupBy("row_id").agg(_weighted_sum(random_projection)),
        len(random_projection),
    )
    singular_values = np.zeros(0)
    for iteration in range(1, max_passes + 1):
        element_exprs = [f"vector[{axis}]" for axis in range(basis.facts["width"])]
        col_vectors = (
            lookup(matrix, basis, "row_id")
            .groupBy("col_id")
            .agg(_weighted_sum(element_exprs))
        )
        row_vectors = (
            lookup(matrix, col_vectors, "col_id")
            .groupBy("row_id")
            .agg(_weighted_sum(element_exprs))
        )
        basis, eigenvalues = _orthonormalize(row_vectors, len(element_exprs))
        previous_values = singular_values
        singular_values = np.sqrt(eigenvalues[:components])
        # In the worst case the error decays as 1 / iteration, so it is about the last change times the iteration count.
        if len(previous_values) == len(singular_values) and np.allclose(
            previous_values,
            singular_values,
            rtol=tolerance * min(1, 4 / iteration),
            atol=0,
        ):
            break
    else:
        raise RuntimeError(
            f"singular values were still moving after {max_passes} passes"
        )

    loadings = basis.frame.selectExpr(
        "row_id",
        f"posexplode(slice(vector, 1, {len(singular_values)})) AS (axis, loading)",
    )
    singular_value_col = F.lit(singular_values.tolist())[F.col("axis")]
    return loadings.select(
        "row_id",
        F.expr("axis + 1 AS component"),
        singular_value_col.alias("singular_value"),
        "loading",
    )


def _weighted_sum(element_exprs: list[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(weight * {expr})' for expr in element_exprs)}) AS vector"
    )


def _orthonormalize(
    row_vectors: DataFrame, width: int
) -> tuple[MaterializedFrame, np.ndarray]:
    """Return the left singular vectors and non-zero singular values of a tall-and-skinny matrix, largest first."""
    vectors_df = store(row_vectors).frame
    partial_grams = vectors_df.select("vector").mapInArrow(
        partial(partial_gram, width=width), "entry bigint, value double"
    )
    entries = sorted(partial_grams.groupBy("entry").sum("value").collect())
    gram = np.array([value for _, value in entries]).reshape(width, width)
    # Normalize the columns first so that rounding errors in large components do not dominate the small ones.
    norms = np.sqrt(np.maximum(np.diag(gram), np.finfo(float).tiny))
    spectrum, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    nonzero_mask = spectrum > 1e-12 * spectrum.max()
    spectrum = np.sqrt(spectrum[nonzero_mask])
    eigenvectors = eigenvectors[:, nonzero_mask]
    left_vectors, singular_values, _ = np.linalg.svd(
        spectrum[:, None] * eigenvectors.T * norms, full_matrices=False
    )
    transform_matrix = (eigenvectors / norms[:, None] / spectrum) @ left_vectors
    transform_udf = F.arrow_udf(
        lambda vectors: to_vectors(to_matrix(vectors, width) @ transform_matrix),
        "array<double>",
    )
    return (
        store(
            vectors_df.withColumn("vector", transform_udf("vector")),
            width="max(size(vector))",
        ),
        singular_values,
    )
