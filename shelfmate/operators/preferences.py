"""Build rating matrix cells from a preference log (user_id, item_id, pref)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.ids import id_to_index
from shelfmate.limits import require_positive
from shelfmate.operators.joins import lookup
from shelfmate.operators.matrices import pack_vectors
from shelfmate.operators.ranking import Order, limit_per_key, top_k
from shelfmate.sources.scratch import (
    MaterializedFrame,
    Table,
    as_dataframe,
    project,
    store,
)

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_RATING = f"{HAS_IDS} AND coalesce(abs(pref) < double('inf'), true)"


def holdings(log: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, item_id) pairs in a log, ignoring rating values."""
    return log.where(HAS_IDS).select("user_id", "item_id").distinct()


def filter_timestamped_events(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null user_id, item_id and event_time."""
    return log.where(f"{HAS_IDS} AND event_time IS NOT NULL")


def ratings(log: DataFrame, shift: float = 0.0) -> DataFrame:
    """Return the largest finite ``pref`` per user and item, plus ``shift``.

    Null values count as 1, and results of zero are dropped.
    """
    shifted_max = F.max(F.expr("coalesce(double(pref), 1D)")) + float(shift)
    return (
        log.where(IS_RATING)
        .groupBy("user_id", "item_id")
        .agg(shifted_max.alias("pref"))
        .where("pref != 0")
    )


def orders_to_preferences(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Build a preference log from warehouse orders, with customers as users and quantities as preference values."""
    lines = order_lines.selectExpr(
        "l_orderkey AS order_id", "l_partkey AS item_id", "double(l_quantity) AS pref"
    )
    customers = orders.selectExpr("o_orderkey AS order_id", "o_custkey AS user_id")
    return lookup(lines.dropna(), customers.dropna(), "order_id").drop("order_id")


def filter_users_by_min_items(cells: Table, min_items: int) -> Table:
    """Filter out users with fewer than ``min_items`` cells."""
    if min_items <= 1:
        return cells
    cells = store(cells)
    eligible_users = (
        cells.frame.groupBy("user_id")
        .count()
        .where(f"count >= {min_items}")
        .select("user_id")
    )
    return lookup(cells, eligible_users, "user_id", "semi")


def sample_order(seed: int | None = None) -> Order:
    """Return a deterministic pseudorandom sort order: a seeded hash, or the MD5 of ``user,item`` without a seed."""
    hash_expr = (
        "md5(concat(user_id, ',', item_id))"
        if seed is None
        else f"xxhash64({int(seed)}L, user_id, item_id)"
    )
    return [F.expr(hash_expr), "user_id", "item_id"]


def sample_cells(
    cells: Table, key_col: str, limit: int, seed: int | None = None
) -> MaterializedFrame:
    """Uniformly sample at most ``limit`` cells per ``key_col`` (user_id or item_id), independent of input order."""
    return limit_per_key(cells, key_col, sample_order(seed), limit)


class SampledVectors(NamedTuple):
    """Sampled vectors with the total counts of retained (``used``) and dropped (``neglected``) cells."""

    vectors: DataFrame
    used: int
    neglected: int


def sample_vectors(
    cells: Table, key_col: str, limit: int, seed: int = 0
) -> SampledVectors:
    """Build one sampled vector per ``key_col`` (user_id or item_id), with ``used`` and ``neglected`` cell counts."""
    cells = store(cells)
    sampled = sample_cells(cells, key_col, limit, seed)
    array_cols = {name: f"{name}s" for name in cells.frame.columns if name != key_col}
    counts = cells.frame.groupBy(key_col).agg(
        F.expr(f"least(count(*), {limit}) AS used"),
        F.expr(f"greatest(count(*) - {limit}, 0) AS neglected"),
    )
    return SampledVectors(
        counts.join(pack_vectors(sampled.frame, key_col, array_cols), key_col),
        sampled.rows,
        cells.rows - sampled.rows,
    )


def user_vectors(cells: Table, min_items: int = 1) -> DataFrame:
    """Build one vector per user with at least ``min_items`` items.

    Each row has item_ids, prefs, n_items and num_users, the total number of eligible users.
    """
    eligible = as_dataframe(filter_users_by_min_items(cells, min_items))
    vectors = store(
        pack_vectors(eligible, "user_id", {"item_id": "item_ids", "pref": "prefs"})
    )
    return vectors.frame.selectExpr(
        "*", "bigint(size(item_ids)) AS n_items", f"{vectors.rows}L AS num_users"
    )


def item_index(cells: DataFrame) -> DataFrame:
    """Return one row per 31-bit item_index with the smallest id (kept_id) and number of ids (n_ids) mapped to it."""
    items = cells.select("item_id").dropna().distinct()
    return items.groupBy(id_to_index("item_id").alias("item_index")).agg(
        F.expr("min(item_id) AS kept_id"), F.expr("count(*) AS n_ids")
    )


def with_item_index(cells: DataFrame) -> DataFrame:
    """Join each distinct item to its :func:`item_index` row."""
    items = store(cells.select("item_id").dropna().distinct()).frame
    indexed = lookup(
        items.withColumn("item_index", id_to_index("item_id")),
        item_index(items),
        "item_index",
    )
    return indexed.select("item_id", "item_index", "kept_id", "n_ids")


def to_matrix_cells(cells: Table, rows: str = "item_id") -> Table:
    """Convert preferences to cells of an item-user matrix, or of a user-item matrix if ``rows="user_id"``."""
    column_key = "user_id" if rows == "item_id" else "item_id"
    select_exprs = [f"{rows} AS row_id", f"{column_key} AS col_id"]
    if "pref" in as_dataframe(cells).columns:
        select_exprs.append("pref AS weight")
    return project(cells, *select_exprs)


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for converting a preference log to a rating matrix.

    Attributes:
        max_items: Users with more items are downsampled to this many; ``None`` disables sampling.
        min_items: Users with fewer items, counted before sampling, are filtered out.
        boolean: Ignore preference values and set every cell to 1.
        shift: Offset added to every value.
        seed: Sampling seed; see :func:`sample_order`.
    """

    max_items: int | None = None
    min_items: int = 1
    boolean: bool = False
    shift: float = 0.0
    seed: int | None = None

    def __post_init__(self) -> None:
        require_positive(max_items=self.max_items, min_items=self.min_items)


class PreparedCells(NamedTuple):
    """Rating matrix cells (user_id, item_id, pref) and the number of cells dropped by sampling."""

    cells: MaterializedFrame
    neglected: int


def prepare_cells(log: DataFrame, preparation: PreparationSettings) -> PreparedCells:
    """Deduplicate a log, filter out users below ``min_items`` and downsample users above ``max_items``."""
    eligible = store(_filter_eligible_cells(log, preparation))
    if preparation.max_items is None:
        return PreparedCells(eligible, 0)
    sampled = sample_cells(eligible, "user_id", preparation.max_items, preparation.seed)
    return PreparedCells(sampled, eligible.rows - sampled.rows)


def prepare_cells_for_write(
    log: DataFrame, preparation: PreparationSettings
) -> tuple[DataFrame, int]:
    """Like :func:`prepare_cells`, for when the log is cheap to scan and the caller writes the cells itself.

    Users whose row count is within the limit need no sampling, so only the other users' cells are materialized.
    """
    log = log.where(HAS_IDS)
    limit = preparation.max_items
    heavy_users = (
        store(log.groupBy("user_id").count().where(f"count > {limit}").drop("count"))
        if limit
        else None
    )
    if heavy_users is None or not heavy_users.rows:
        return _filter_eligible_cells(log, preparation), 0
    eligible = store(
        _filter_eligible_cells(lookup(log, heavy_users, "user_id", "semi"), preparation)
    )
    sampled = store(
        top_k(eligible.frame, "user_id", sample_order(preparation.seed), limit).drop(
            "rank"
        )
    )
    within_limit = _filter_eligible_cells(
        lookup(log, heavy_users, "user_id", "anti"), preparation
    )
    return within_limit.unionByName(sampled.frame), eligible.rows - sampled.rows


def _filter_eligible_cells(
    log: DataFrame, preparation: PreparationSettings
) -> DataFrame:
    cells = (
        holdings(log).withColumn("pref", F.lit(1.0))
        if preparation.boolean
        else ratings(log, preparation.shift)
    )
    return as_dataframe(filter_users_by_min_items(cells, preparation.min_items))


class HoldoutSplit(NamedTuple):
    """A temporal split: cells first seen before the cutoff date are ``training``, and the rest are ``holdout``."""

    training: MaterializedFrame
    holdout: MaterializedFrame


def split_interactions(log: DataFrame, first_holdout_day: date) -> HoldoutSplit:
    """Split (user_id, item_id) pairs into training and holdout sets by their earliest delivery date (``dt``)."""
    cells = (
        log.where(HAS_IDS)
        .groupBy("user_id", "item_id")
        .agg(F.expr("min(dt) AS first_day"))
    )
    return _split_by_day(cells, first_holdout_day)


def split_ratings(
    log: DataFrame, first_holdout_day: date, scale: tuple[float, float]
) -> HoldoutSplit:
    """Like :func:`split_interactions` for ratings within ``scale``, keeping each cell's maximum as ``pref``."""
    valid_ratings = log.where(f"{HAS_IDS} AND pref BETWEEN {scale[0]}D AND {scale[1]}D")
    cells = valid_ratings.groupBy("user_id", "item_id").agg(
        F.expr("max(pref) AS pref"), F.expr("min(dt) AS first_day")
    )
    return _split_by_day(cells, first_holdout_day)


def _split_by_day(cells: DataFrame, first_holdout_day: date) -> HoldoutSplit:
    output_cols = [name for name in cells.columns if name != "first_day"]
    stored = store(cells)
    is_training = f"first_day < DATE '{first_holdout_day}'"
    return HoldoutSplit(
        stored.where(is_training).project(*output_cols),
        stored.where(f"NOT {is_training}").project(*output_cols),
    )
