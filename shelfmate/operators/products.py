"""Block sparse matrix multiplication that never shuffles or spills intermediate matches.

Each side is shuffled once, into packed blocks of whole rows. A task takes one left block, streams through a band of
materialized right blocks, and emits only the pairs that pass a pair filter. Write volume therefore scales with the
input and output sizes, not with the number of matches. Read volume scales with the number of block pairs, so
:func:`plan_blocks` leaves very large, very sparse products to a regular join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from shelfmate import limits
from shelfmate.kernels.formulas import bind_column_count, total
from shelfmate.kernels.products import (
    PairFilter,
    count_partners,
    multiply,
    multiply_asked,
    pack,
    rank,
)
from shelfmate.sources.scratch import store

# Number of full right blocks read per task. A task may read more to avoid shuffling long top-k lists.
BAND_BLOCKS = 32

# Each band emits its own top-k list per row. This caps their combined length, unless there is only one band.
_BANDED_ENTRIES = 16

# Maximum cells in a row, as a multiple of the block size, since rows are never split across blocks.
_LONGEST_ROW = 4

# Maximum skew factor: a task may hold top-k lists for this many times the average number of rows per task.
_UNEVEN_ROWS = 2

# Rows per right block in a dense product. The first block fills the top-k lists, so only it is scored in full.
_DENSE_ROWS = 4096

# One match in a regular join costs about as much as reading this many packed cells.
_PER_JOINED_MATCH = 64

_OVERLAP = "norm_a double, norm_b double, dot double, shared bigint"

_EVERY_PAIR = PairFilter(bind_column_count(0, total), None, None, keeps_zero=True)


@dataclass(frozen=True)
class BlockPlan:
    """Block partitioning for a matrix product. ``pairs`` is an upper bound on the row pairs that share a column.

    The right side has ``dense_right`` blocks if the pair filter allows long columns to be multiplied as dense matrices.
    """

    left: int
    right: int
    dense_right: int
    bands: int
    pairs: float

    def multiply(
        self, left: DataFrame, right: DataFrame, screen: PairFilter
    ) -> DataFrame:
        """Return (row_id_a, row_id_b, norm_a, norm_b, dot, shared) for a superset of the pairs that pass ``screen``.

        Both sides have row_id, col_id, and optionally ``weight`` and the row's ``norm``, which defaults to its cell
        count. ``shared`` sums the ``copies`` of the shared columns. A filter that uses a score upper bound requires
        ``norm``, each cell's ``mass`` and its column's ``heft``.
        """
        pairs = self._tiles(left, right, screen).mapInArrow(
            partial(multiply, screen=screen), _build_pair_schema(left, right)
        )
        return (
            pairs.repartition(self.left * self.bands, "row_id_a") if screen.k else pairs
        )

    @property
    def can_rank(self) -> bool:
        """Whether all candidate pairs for a row are processed by a single task."""
        return self.bands == 1

    def rank(
        self,
        left: DataFrame,
        right: DataFrame,
        screen: PairFilter,
        include_self: bool = True,
    ) -> DataFrame:
        """Like :meth:`multiply`, but return the final top-k lists with their ``rank``, without another shuffle."""
        rank_fn = partial(rank, screen=screen, include_self=include_self)
        return self._tiles(left, right, screen).mapInArrow(
            rank_fn, f"{_build_pair_schema(left, right)}, rank int"
        )

    def count_partners(self, cells: DataFrame) -> DataFrame:
        """Return (row_id, shared, partners), listing each row's co-occurring rows in arrays no longer than a block."""
        cells, id_type = (
            cells.selectExpr("row_id", "col_id", "0D AS norm"),
            cells.schema["row_id"].dataType.simpleString(),
        )
        schema = f"row_id {id_type}, shared bigint, partners array<{id_type}>"
        return self._tiles(cells, cells, _EVERY_PAIR).mapInArrow(
            partial(count_partners, screen=_EVERY_PAIR), schema
        )

    def multiply_asked(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return (row_id_a, row_id_b, dot, mass, shared) for the requested pairs that share a column.

        Each left cell requests the right row identified by its col_id, unless ``is_known`` is set. ``mass`` is the
        sum of the right weights in the shared columns.
        """
        tiles = self._tiles(left, right, _EVERY_PAIR)
        return tiles.mapInArrow(
            multiply_asked,
            _build_pair_schema(left, right, "dot double, mass double, shared bigint"),
        )

    def _tiles(
        self, left: DataFrame, right: DataFrame, screen: PairFilter
    ) -> DataFrame:
        def pack_blocks(cells: DataFrame) -> DataFrame:
            value_cols = [
                name for name in cells.columns if name not in ("row_id", "col_id")
            ]
            with_partition_id = cells.select(
                F.spark_partition_id().alias("number"), "row_id", "col_id", *value_cols
            )
            return with_partition_id.mapInArrow(
                partial(pack, screen=screen), "number int, block binary, rows bigint"
            )

        reuse_blocks = left is right and self.right == self.dense_right
        left, right = (cells.where("col_id IS NOT NULL") for cells in (left, right))
        num_right_blocks = (
            self.dense_right
            if screen.sets_long_columns_apart and not screen.counts
            else self.right
        )
        partitioned = right.repartitionByRange(
            self.left if reuse_blocks else num_right_blocks, "row_id"
        )
        stored = store(
            pack_blocks(partitioned),
            is_even=f"max(rows) * {self.left} <= {_UNEVEN_ROWS} * sum(rows)",
        )
        right_blocks = stored.frame.drop("rows")
        # A self-product reuses the packed blocks for both sides, unless one task would hold too many top-k lists.
        if reuse_blocks and screen.k:
            reuse_blocks = (
                stored.facts["is_even"]
                and right_blocks.rdd.getNumPartitions() >= stored.rows
            )
        block_id = F.expr(f"int(pmod(xxhash64(row_id), {self.left}))")
        left_blocks = (
            right_blocks
            if reuse_blocks
            else pack_blocks(left.repartitionById(self.left, block_id)).drop("rows")
        )
        return right_blocks.coalesce(self.bands).crossJoin(
            left_blocks.toDF("own", "own_block").hint("shuffle_replicate_nl")
        )


def _build_pair_schema(
    left: DataFrame, right: DataFrame, values: str = _OVERLAP
) -> str:
    left_type, right_type = (
        cells.schema["row_id"].dataType.simpleString() for cells in (left, right)
    )
    return f"row_id_a {left_type}, row_id_b {right_type}, {values}"


def plan_blocks(
    left: DataFrame, right: DataFrame, matches: float, k: int | None
) -> BlockPlan | None:
    """Plan the block product of two cell tables (row_id, col_id), or return ``None`` if a join is a better fit."""
    id_types = [
        cells.schema[name].dataType
        for name in ("col_id", "row_id")
        for cells in (left, right)
    ]
    if id_types[0] != id_types[1] or not all(
        isinstance(dtype, IntegralType) or dtype == StringType() for dtype in id_types
    ):
        return None
    spark = left.sparkSession
    left_stats = _get_matrix_stats(left)
    right_stats = left_stats if right is left else _get_matrix_stats(right)
    block_size = limits.get_rows_per_task(spark)
    if any(
        not stats.rows or stats.nameless or stats.longest > _LONGEST_ROW * block_size
        for stats in (left_stats, right_stats)
    ):
        return None
    max_pairs = min(matches, left_stats.rows * right_stats.rows)
    is_dense = matches > left_stats.rows * right_stats.rows / 5
    num_left_blocks = limits.estimate_task_count(
        spark, max(left_stats.cells, min(left_stats.rows * (k or 0), max_pairs))
    )
    num_right_blocks = limits.estimate_task_count(spark, right_stats.cells)
    if (
        num_left_blocks * right_stats.cells + num_right_blocks * left_stats.cells
        > _PER_JOINED_MATCH * matches
    ):
        return None
    num_dense_blocks = max(num_right_blocks, is_dense * right_stats.rows // _DENSE_ROWS)
    num_bands = math.ceil(right_stats.cells / block_size / BAND_BLOCKS)
    return BlockPlan(
        num_left_blocks,
        num_right_blocks,
        num_dense_blocks,
        min(num_bands, max(_BANDED_ENTRIES // k, 1)) if k else num_bands,
        max_pairs,
    )


def _get_matrix_stats(cells: DataFrame) -> Row:
    agg_exprs = (
        "count(*) AS rows",
        "sum(count) AS cells",
        "max(count) AS longest",
        "any(row_id IS NULL) AS nameless",
    )
    return cells.groupBy("row_id").count().selectExpr(*agg_exprs).first()
