"""Row overlaps of a large matrix via packed block multiplication, for measures that have a vectorized formula.

The vectorized formula duplicates the measure's own. It is only used within a task, to prune pairs below the threshold
or outside the top k and to rank the rest. The remaining pairs are scored by the measure itself.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.kernels import formulas
from shelfmate.kernels.products import PairFilter
from shelfmate.operators.products import plan_blocks
from shelfmate.similarity import measures
from shelfmate.similarity.index import MatrixIndex

# Above this many pairs per cell, pruning long columns is cheaper than multiplying them as dense matrices.
_DENSE_PAIRS_PER_CELL = 4000

# The equivalent threshold for long columns stored as bitmasks, where most candidate groups are pruned without being scanned.
_MASKED_PAIRS_PER_CELL = 100_000


class _ArrayForm(NamedTuple):
    """Components of a :class:`PairFilter`. By default, a term is the left weight times ``factor`` of the right weight."""

    score: Callable
    ceiling: Callable | None = None
    gain: Callable = np.minimum
    factor: Callable[[Column], Column] = F.positive
    term: Callable | None = None


def _replace_veto_weight(weight: Column) -> Column:
    return F.when(weight == measures.VETO_SENTINEL, 1.0).otherwise(weight)


_UNIT_ROWS = _ArrayForm(formulas.cosine, formulas.root_of_mass, formulas.root_of_masses)

_FORMS = (
    (measures.COOCCURRENCE, _ArrayForm(formulas.total, formulas.whole_mass)),
    (measures.TANIMOTO, _ArrayForm(formulas.tanimoto, np.divide)),
    (measures.COSINE, _UNIT_ROWS),
    (measures.PEARSON, _UNIT_ROWS),
    (measures.BINARY_COSINE, _ArrayForm(formulas.binary_cosine)),
    (measures.CITY_BLOCK, _ArrayForm(formulas.city_block)),
    (measures.DOT_PRODUCT, _ArrayForm(formulas.total)),
    (measures.LOGLIKELIHOOD, _ArrayForm(formulas.loglikelihood)),
    (
        measures.COSINE_WITH_VETO,
        _ArrayForm(formulas.cosine, factor=_replace_veto_weight),
    ),
)


def _get_array_form(measure: measures.Measure) -> _ArrayForm | None:
    if measure.arrays and not measure.recount:
        return _ArrayForm(measure.arrays.similarity, term=measure.arrays.term)
    return next(
        (form for builtin_measure, form in _FORMS if builtin_measure == measure), None
    )


def compute_pruned_overlaps(
    index: MatrixIndex, k: int | None, *, always_skips: bool = False
) -> DataFrame | None:
    """Return overlaps in both directions covering each row's top ``k`` or, without ``k``, all pairs that pass the threshold.

    Return ``None`` if a join-based search is preferable. With ``always_skips``, long columns are pruned where the
    threshold allows, even if the matrix is not skewed. The result includes ``rank`` if ranking finished within the tasks.
    """
    form = _get_array_form(index.measure)
    cutoff = index.comparison.bar
    spark = index.stored.spark
    if form is None or index.stored.rows < limits.get_min_block_cells(spark):
        return None
    if not (
        blocks := plan_blocks(
            index.stored.frame, index.stored.frame, index.load.matches, k
        )
    ):
        return None
    num_pairs = index.load.matches if form.term else blocks.pairs
    is_worth_pruning = (
        num_pairs > _DENSE_PAIRS_PER_CELL * index.stored.rows
        if k
        else cutoff is not None
    )
    should_prune = always_skips or (index.load.crowded and is_worth_pruning)
    is_count_based = (
        index.measure.ignores_weights
        and not form.term
        and "copies" not in index.stored.frame.columns
    )
    if should_prune and (cutoff is None or form.ceiling is None):
        if (
            not (k and is_count_based)
            or blocks.pairs > _MASKED_PAIRS_PER_CELL * index.stored.rows
        ):
            return None
        should_prune = False

    cells = index.sized_cells() if should_prune else index.packable_cells()
    common_columns = [
        name for name in ("row_id", "col_id", "norm") if name in cells.columns
    ]
    common_columns.append(F.expr("bigint(copies) AS copies"))
    if should_prune:
        # The fractional part breaks ties between columns of equal length consistently across rows.
        sort_key = F.expr(
            f"if(length > {limits.get_long_column_threshold(spark)}, length + pmod(hash(col_id), 65536) / 65536D, 0D)"
        )
        common_columns += [
            sort_key.alias("heft"),
            index.term("weight", "weight").alias("mass"),
        ]
    weight = F.lit(1.0) if index.measure.ignores_weights else F.expr("double(weight)")
    score_fn = formulas.bind_column_count(
        float(index.comparison.num_columns), form.score
    )
    min_score = (
        0.0
        if index.comparison.threshold is None
        else -np.inf if cutoff is None else cutoff
    )
    # Each row also matches itself, which may take one of its top-k slots.
    shortlist_size = k and k + 1
    upper_bound = form.ceiling if should_prune else None
    pair_filter = PairFilter(
        score_fn,
        shortlist_size,
        index.comparison.decimals,
        min_score,
        ceiling=upper_bound,
        gain=form.gain,
        counts=is_count_based,
        term=form.term,
    )
    left = cells.select(
        *common_columns,
        (weight if form.term else weight * F.col("copies")).alias("weight"),
    )
    right = cells.select(*common_columns, form.factor(weight).alias("weight"))
    if form.factor is F.positive and "copies" not in index.stored.frame.columns:
        left = right
    if k and blocks.can_rank and index.comparison.cuts_in_rank_order:
        return blocks.rank(
            left, right, pair_filter, index.comparison.include_self
        ).where(f"rank <= {k}")
    overlaps = blocks.multiply(left, right, pair_filter)
    return (
        overlaps
        if index.comparison.include_self
        else overlaps.where("row_id_a != row_id_b")
    )
