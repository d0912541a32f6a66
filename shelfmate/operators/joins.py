"""Skew-aware equi-joins.

A side is broadcast only after its size has been measured. If it is too large, each hot key is salted on both
sides into a grid of tiles, which bounds the number of matches that one task produces for that key.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.sources.scratch import MaterializedFrame, Table, as_dataframe, store

# Maximum number of hot keys to salt, most expensive first. This bounds the broadcast of those keys, and every
# remaining key accounts for less than 1/10,000 of the work.
MAX_SPLIT_KEYS = 10_000

Keys = str | Sequence[str]
Reduce = Callable[[DataFrame], DataFrame]


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


@dataclass(frozen=True)
class JoinCost:
    """Cardinality statistics for a join. ``sizes`` holds left_rows and right_rows for every join key."""

    sizes: MaterializedFrame

    @classmethod
    def between(cls, left: Table, right: Table, on: Keys) -> JoinCost:
        keys = as_key_list(on)
        tagged_keys = (
            as_dataframe(left)
            .selectExpr(*keys, "true AS is_left")
            .union(as_dataframe(right).selectExpr(*keys, "false"))
        )
        counts = (
            F.expr("count_if(is_left) AS left_rows"),
            F.expr("count_if(NOT is_left) AS right_rows"),
        )
        return cls._measure(tagged_keys.groupBy(*keys).agg(*counts))

    @classmethod
    def within(cls, table: Table, on: Keys, *extra_aggs: Column) -> JoinCost:
        counts = (F.expr("count(*) AS left_rows"), F.expr("count(*) AS right_rows"))
        return cls._measure(
            as_dataframe(table).groupBy(*as_key_list(on)).agg(*counts, *extra_aggs)
        )

    @classmethod
    def _measure(cls, sizes: DataFrame) -> JoinCost:
        matches = "double(left_rows) * right_rows"
        is_large_group = (
            f"right_rows > {limits.get_long_column_threshold(sizes.sparkSession)}"
        )
        return cls(
            store(
                sizes,
                matches=f"coalesce(sum({matches}), 0)",
                long_matches=f"coalesce(sum(if({is_large_group}, {matches}, 0)), 0)",
            )
        )

    @property
    def matches(self) -> float:
        """Number of rows that the inner join produces."""
        return self.sizes.facts["matches"]

    @property
    def crowded(self) -> bool:
        """Whether large key groups produce most of the matches, and enough of them to justify pruning."""
        return self.sizes.facts["long_matches"] > max(
            limits.get_pruning_threshold(self.sizes.spark), self.matches / 2
        )


def lookup(
    rows: Table, table: Table, on: Keys, how: str = "inner", *, even_keys: bool = False
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key. ``how`` is inner, left, semi or anti.

    ``even_keys`` skips skew detection. Use it for distinct pairs or cells, where a key's row count is bounded by
    the number of distinct ids it is paired with, however often it occurs in the raw input.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys, table = as_key_list(on), store(table)
    if table.broadcastable:
        return as_dataframe(rows).join(F.broadcast(table.frame), keys, how)
    if not even_keys:
        rows = store(rows)
        if rows.rows > limits.get_rows_per_task(rows.spark):
            grid = _SkewJoinGrid(
                _estimate_key_sizes(rows, keys),
                keys,
                limits.estimate_task_count(rows.spark, rows.rows + table.rows),
            )
            if grid.heavy_keys:
                return grid.join(rows.frame, table.frame, how)
    return as_dataframe(rows).join(table.frame.hint("merge"), keys, how)


def lookup_pair_members(
    pairs: Table, table: Table, key: str, how: str = "inner"
) -> DataFrame:
    """Look up both members, ``key_a`` and ``key_b``, of distinct pairs. The table's columns get the same suffixes."""
    table = store(table)
    for side in "ab":
        pairs = lookup(pairs, with_side_suffix(table, side), f"{key}_{side}", how)
    return as_dataframe(pairs)


def bloom_prefilter(
    rows: DataFrame, filter_keys: MaterializedFrame, on: Keys
) -> DataFrame:
    """Keep rows whose key is in ``filter_keys``, plus some false positives, without shuffling or materializing them.

    The keys are broadcast as a Bloom filter whose word count is capped at the rows-per-task limit. The false
    positive rate rises as the filter fills up.
    """
    key_hash = f"xxhash64({', '.join(as_key_list(on))})"
    word_index = f"pmod(shiftright({key_hash}, 18), {min(filter_keys.rows // 4 + 1, limits.get_rows_per_task(filter_keys.spark))})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    keys = filter_keys.frame.select(
        *(
            F.col(key).try_cast(rows.schema[key].dataType).alias(key)
            for key in as_key_list(on)
        )
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "semi",
    )


def with_side_suffix(
    table: MaterializedFrame, side: str, shared: Keys = ()
) -> MaterializedFrame:
    """Append ``_<side>`` to every column name except those in ``shared``."""
    shared_cols = as_key_list(shared)
    return table.project(
        *(
            name if name in shared_cols else f"{name} AS {name}_{side}"
            for name in table.frame.columns
        )
    )


def _estimate_key_sizes(rows: MaterializedFrame, keys: list[str]) -> DataFrame:
    """Estimate row counts per key from a sample large enough to contain each hot key several hundred times.

    The estimates only affect partitioning.
    """
    fraction = min(1.0, 500 / limits.get_rows_per_task(rows.spark))
    sample = rows.frame.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(
        F.expr(f"count(*) / {fraction}D AS left_rows"), F.expr("1 AS right_rows")
    )


def join_and_reduce(
    left: Table,
    right: Table,
    on: Keys,
    group_by: Keys,
    reduce_fn: Reduce,
    cost: JoinCost | None = None,
) -> DataFrame:
    """Compute ``reduce_fn(left JOIN right)`` for a fan-out join and a reducer that works per ``group_by`` key.

    ``group_by`` names columns of the left side. Right rows reach each group's task by broadcast or packed in
    arrays, and are only expanded there, so per-group aggregates and rankings need no further shuffle. Groups with
    too many matches for one task are spread across tasks and rely on Spark's map-side aggregation.

    Pass ``cost`` to skip measuring the join, provided the left side has at most one row per group and join key.
    """
    keys = as_key_list(on)
    group_cols = as_key_list(group_by)
    left, right = store(left), store(right)
    skip_skew_check = cost is not None and min(
        cost.matches, right.rows
    ) <= limits.get_rows_per_task(left.spark)
    if cost is None and not right.broadcastable:
        cost = JoinCost.between(left, right, keys)
    matches, skewed_groups = (
        (cost.matches, None)
        if skip_skew_check
        else _find_skewed_owners(left, right, keys, group_cols, cost)
    )
    num_tasks = limits.estimate_task_count(left.spark, matches + left.rows)
    non_skewed = (
        left.frame
        if skewed_groups is None
        else left.frame.join(skewed_groups, group_cols, "anti")
    )

    if right.broadcastable:
        clustered = non_skewed.repartition(num_tasks, *group_cols).sortWithinPartitions(
            *group_cols, *keys
        )
        joins = [clustered.join(F.broadcast(right.frame), keys)]
        if skewed_groups is not None:
            joins.append(
                left.frame.join(skewed_groups, group_cols, "semi")
                .repartition(num_tasks)
                .join(F.broadcast(right.frame), keys)
            )
    else:
        grid = _SkewJoinGrid(cost.sizes.frame, keys, num_tasks)
        joins = [grid.join_at_owner(non_skewed, right.frame, group_cols)]
        if skewed_groups is not None:
            joins.append(
                grid.join(
                    left.frame.join(skewed_groups, group_cols, "semi"),
                    right.frame,
                    "inner",
                )
            )
    return functools.reduce(DataFrame.unionByName, map(reduce_fn, joins))


def _find_skewed_owners(
    left: MaterializedFrame,
    right: MaterializedFrame,
    keys: list[str],
    group_cols: list[str],
    cost: JoinCost | None,
) -> tuple[float, DataFrame | None]:
    """Return the total match count and the groups that exceed the per-task limit (``None`` if there are none)."""
    left_keys = left.project(*dict.fromkeys([*keys, *group_cols]))
    if cost is None:
        with_counts = left_keys.frame.join(
            F.broadcast(
                right.frame.groupBy(*keys).agg(F.expr("count(*) AS right_rows"))
            ),
            keys,
        )
    else:
        with_counts = lookup(left_keys, cost.sizes.project(*keys, "right_rows"), keys)
    is_skewed = f"matches > {limits.get_rows_per_task(left.spark)}"
    group_matches = with_counts.groupBy(*group_cols).agg(
        F.expr("sum(double(right_rows)) AS matches")
    )
    group_stats = store(
        group_matches, total="coalesce(sum(matches), 0)", hot=f"count_if({is_skewed})"
    )
    if not group_stats.facts["hot"]:
        return group_stats.facts["total"], None
    skewed_groups = (
        group_stats.frame.where(is_skewed)
        .orderBy(F.desc("matches"))
        .limit(MAX_SPLIT_KEYS)
    )
    return group_stats.facts["total"], F.broadcast(
        store(skewed_groups.select(*group_cols)).frame
    )


def reduce_pairs(
    members: Table,
    group_keys: Keys,
    member_col: str,
    reduce_fn: Reduce,
    cost: JoinCost | None = None,
) -> DataFrame:
    """Self-join members on ``group_keys`` and reduce the unordered pairs, keyed by the smaller member.

    ``reduce_fn`` receives the group columns once and every other column twice, suffixed ``_a`` and ``_b``.
    """
    keys = as_key_list(group_keys)
    members = store(members)
    return join_and_reduce(
        with_side_suffix(members, "a", keys),
        with_side_suffix(members, "b", keys),
        keys,
        f"{member_col}_a",
        lambda pairs: reduce_fn(pairs.where(f"{member_col}_a < {member_col}_b")),
        cost or JoinCost.within(members, keys),
    )


class _SkewJoinGrid:
    """Salts hot keys on both sides of a join.

    Each row is hashed to one salt bucket on its own side and replicated to every bucket of the other side.
    """

    def __init__(self, sizes: DataFrame, keys: list[str], num_tasks: int) -> None:
        rows_per_task = limits.get_rows_per_task(sizes.sparkSession)
        self._keys = keys
        # Identify hot keys by hash so that null keys can be salted too.
        self._key = f"xxhash64({', '.join(keys)})"
        self._tile_keys = [*keys, "_left_piece", "_right_piece"]
        self._side = limits.get_max_group_rows(sizes.sparkSession)
        self._tasks = num_tasks
        hot_keys = (
            sizes.selectExpr(
                f"{self._key} AS _key",
                f"greatest(1, ceil(left_rows / {rows_per_task} * least(right_rows + 1, {self._side}))) AS _left_pieces",
                f"greatest(1, ceil(right_rows / {self._side})) AS _right_pieces",
                "(left_rows + 1D) * (right_rows + 1) AS _work",
            )
            .where("_left_pieces > 1 OR _right_pieces > 1")
            .orderBy(F.desc("_work"))
            .limit(MAX_SPLIT_KEYS)
        )
        salt_counts = store(hot_keys.drop("_work"))
        self.heavy_keys = salt_counts.rows
        self._heavy = F.broadcast(salt_counts.frame)

    def _deal(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [f"`{name}`" for name in rows.columns]
        salted = (
            rows.withColumn("_key", F.expr(self._key))
            .join(self._heavy, "_key", "left")
            .selectExpr(
                *columns,
                f"pmod(xxhash64({', '.join(columns)}), coalesce(_{side}_pieces, 1)) AS _{side}_piece",
                f"explode(sequence(0L, coalesce(_{other_side}_pieces, 1) - 1)) AS _{other_side}_piece",
            )
        )
        return salted.repartition(self._tasks, *self._tile_keys)

    def _meet(self, left: DataFrame, salted_right: DataFrame, how: str) -> DataFrame:
        joined = self._deal(left, "left", "right").join(
            salted_right.hint("merge"), self._tile_keys, how
        )
        return joined.drop("_left_piece", "_right_piece")

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return self._meet(left, self._deal(right, "right", "left"), how)

    def join_at_owner(
        self, left: DataFrame, right: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        """Return the inner join, partitioned by ``group_cols``.

        Right rows are packed into arrays of bounded size and exploded after the shuffle.
        """
        value_cols = [name for name in right.columns if name not in self._keys]
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self._tile_keys)} ORDER BY _right_piece)"
        packed_right = (
            self._deal(right, "right", "left")
            .withColumn("_pack", F.expr(f"{row_number} DIV {self._side}"))
            .groupBy(*self._tile_keys, "_pack")
            .agg(F.collect_list(F.struct(*value_cols)).alias("_matches"))
        )
        joined = self._meet(left, packed_right, "inner").repartition(
            self._tasks, *group_cols
        )
        return joined.select(*left.columns, F.inline("_matches"))
