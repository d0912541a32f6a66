"""Frequent purchase sequences of length two and three.

Each user's history is aggregated to the first and last purchase of each item, so repeat purchases add no cost.
Candidates are generated by extending frequent sequences one item at a time (Agrawal and Srikant, 1995).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfmate import limits
from shelfmate.kernels.formulas import with_reserve
from shelfmate.kernels.products import PairFilter
from shelfmate.mining.giants import (
    OversizedGroupSets,
    find_oversized_groups,
    giant_sets,
)
from shelfmate.operators.joins import (
    JoinCost,
    Reduce,
    join_and_reduce,
    lookup,
    bloom_prefilter,
)
from shelfmate.operators.products import plan_blocks
from shelfmate.sources.scratch import MaterializedFrame, store


def frequent_sequences(purchases: DataFrame, min_users: int) -> DataFrame:
    """Mine frequent sequences (item_sequence, n_users) from purchases (user_id, item, event_time).

    A user supports a sequence by buying its items at strictly increasing times. A frequent sequence either has
    support from a regular user, or at least ``min_users`` heavy users (those with oversized histories) bought all
    of its items. Heavy users therefore generate candidates only from such pairs, found through
    ``OversizedGroupSets``, and are otherwise only checked against the candidates from regular users.
    """
    limits.require_positive(min_users=min_users)
    purchases = store(
        purchases.select("user_id", "item", "event_time").dropna().distinct()
    )
    spans = store(
        purchases.frame.groupBy("user_id", "item").agg(
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
            F.expr("count(*) AS times"),
        )
    )
    frequent_spans = store(
        lookup(
            spans,
            spans.frame.groupBy("item").count().where(f"count >= {min_users}"),
            "item",
            "semi",
        )
    )
    heavy_users = find_oversized_groups(spans, "user_id")
    regular_spans = (
        store(lookup(frequent_spans, heavy_users, "user_id", "anti"))
        if heavy_users.rows
        else frequent_spans
    )
    counter = (
        _HeavyUserSupportCounter(min_users, purchases, frequent_spans, heavy_users)
        if heavy_users.rows
        else _SupportCounter(min_users)
    )

    join_cost = JoinCost.within(regular_spans, "user_id")
    pairs, triples = _mine_with_block_products(
        regular_spans, purchases, counter, join_cost
    ) or _mine_with_joins(regular_spans, purchases, counter, join_cost)
    return pairs.frame.selectExpr(
        "array(first, last) AS item_sequence", "n_users"
    ).union(
        counter.confirm(triples).selectExpr("array(first, middle, last)", "n_users")
    )


def _mine_with_joins(
    spans: MaterializedFrame,
    purchases: MaterializedFrame,
    counter: _SupportCounter,
    join_cost: JoinCost,
) -> tuple[MaterializedFrame, DataFrame]:
    """Return the frequent pairs and candidate triples, computed with self-joins."""
    starts = spans.project(
        "user_id", "item AS first", "first_time", "false AS is_giant"
    )
    ends = spans.project("user_id", "item AS last", "last_time")

    def reduce_steps(reduce: Reduce) -> DataFrame:
        order_condition = "first_time < last_time"
        return join_and_reduce(
            starts,
            ends,
            "user_id",
            "first",
            lambda df: reduce(df.where(order_condition)),
            join_cost,
        )

    # Compute the steps (each user's ordered item pairs) twice so that only the frequent ones are materialized.
    pairs = store(
        counter.frequent_pairs(
            reduce_steps(lambda df: counter.count(df, "first", "last"))
        )
    )
    frequent_pairs = pairs.project("first", "last")
    steps = reduce_steps(
        lambda df: lookup(df, frequent_pairs, ["first", "last"], "semi")
    )
    if (heavy_user_steps := counter.giant_steps()) is not None:
        steps = steps.unionByName(heavy_user_steps)
    return pairs, _count_triples_by_join(
        store(steps), frequent_pairs, purchases, counter
    )


def _count_triples_by_join(
    steps: MaterializedFrame,
    frequent_pairs: MaterializedFrame,
    purchases: MaterializedFrame,
    counter: _SupportCounter,
) -> DataFrame:
    def count_triples(matches: DataFrame) -> DataFrame:
        candidates = lookup(
            matches.where("middle_time < last_time"),
            frequent_pairs,
            ["first", "last"],
            "semi",
        )
        return counter.count(candidates, "first", "middle", "last")

    prefixes = _with_middle_time(
        steps.frame.withColumnRenamed("last", "middle").drop("last_time"), purchases
    )
    suffixes = steps.project("user_id", "first AS middle", "last", "last_time")
    return join_and_reduce(
        prefixes, suffixes, ["user_id", "middle"], ["first", "middle"], count_triples
    )


def _mine_with_block_products(
    spans: MaterializedFrame,
    purchases: MaterializedFrame,
    counter: _SupportCounter,
    join_cost: JoinCost,
) -> tuple[MaterializedFrame, DataFrame] | None:
    """Mine a large table with block matrix products, or return ``None`` if :func:`_mine_with_joins` is a better fit.

    Sequences and items form the rows of two matrices with one column per user. Their product counts the users who
    bought an item after completing a sequence. Each task filters its own counts and emits only those that could
    be frequent.
    """
    if (
        spans.rows < limits.get_min_block_cells(spans.spark)
        or spans.frame.schema["last_time"].dataType != TimestampType()
    ):
        return None
    spans = counter.with_giant_counts(spans)

    def build_cells(time_col: str) -> MaterializedFrame:
        return spans.project(
            "item AS row_id",
            "user_id AS col_id",
            "giants AS norm",
            f"unix_micros({time_col}) AS weight",
        )

    def count_extensions(
        prefixes: MaterializedFrame, n_matches: float
    ) -> DataFrame | None:
        if not (block_plan := plan_blocks(prefixes.frame, ends.frame, n_matches, None)):
            return None
        pair_filter = PairFilter(
            with_reserve, None, None, counter.min_users, term=np.less
        )
        counts = block_plan.multiply(prefixes.frame, ends.frame, pair_filter)
        return counts.selectExpr(
            "row_id_a AS row_id", "row_id_b AS last", "bigint(dot) AS n_users"
        )

    ends = build_cells("last_time")
    if (
        counts := count_extensions(build_cells("first_time"), join_cost.matches)
    ) is None:
        return None
    pairs = counter.frequent_pairs(
        counter.hopeful(counts.withColumnRenamed("row_id", "first"))
    )
    pairs = store(pairs.withColumn("row_id", F.monotonically_increasing_id()))
    prefix_index = pairs.project("row_id", "first", "last AS middle")
    prefixes = lookup(
        _earliest_pair_completions(spans, purchases, prefix_index, join_cost),
        prefix_index,
        ["first", "middle"],
        even_keys=True,
    )
    prefixes = store(
        prefixes.selectExpr(
            "row_id", "user_id AS col_id", "norm", "unix_micros(middle_time) AS weight"
        )
    )
    if (
        counts := count_extensions(
            prefixes, JoinCost.between(prefixes, ends, "col_id").matches
        )
    ) is None:
        return None
    triples = lookup(counts, prefix_index, "row_id", even_keys=True).select(
        "first", "middle", "last", "n_users"
    )
    triples = counter.hopeful(triples)
    if (heavy_user_steps := counter.giant_steps()) is not None:
        triples = triples.union(
            _count_triples_by_join(
                store(heavy_user_steps),
                pairs.project("first", "last"),
                purchases,
                counter,
            )
        )
    return pairs, triples


def _earliest_pair_completions(
    spans: MaterializedFrame,
    purchases: MaterializedFrame,
    target_pairs: MaterializedFrame,
    join_cost: JoinCost,
) -> DataFrame:
    """Return (user_id, first, middle, norm, middle_time): the earliest time each user completes each pair.

    A regular user's pairs fit in one task and are prefiltered there, so the result covers ``target_pairs`` but may
    include others. The join to ``purchases`` is needed only when the user bought ``middle`` at least three times,
    both before and after ``first``.
    """
    by_user = spans.frame.repartition(
        limits.estimate_task_count(spans.spark, join_cost.matches), "user_id"
    )
    starts = by_user.selectExpr(
        "user_id", "item AS first", "first_time", "giants AS norm"
    )
    middles = by_user.selectExpr(
        "user_id", "item AS middle", "first_time AS earliest", "last_time", "times"
    )
    steps = starts.join(middles.hint("merge"), "user_id").where(
        "first_time < last_time"
    )
    middle_time_sql = "CASE WHEN earliest > first_time THEN earliest WHEN times = 2 THEN last_time END"
    base_cols = "user_id", "first", "middle", "norm"
    time_exprs = (
        f"{middle_time_sql} AS middle_time",
        f"if({middle_time_sql} IS NULL, first_time, NULL) AS first_time",
    )
    steps = store(
        bloom_prefilter(steps, target_pairs, ["first", "middle"]).selectExpr(
            *base_cols, *time_exprs
        )
    )
    resolved_steps = _with_middle_time(
        steps.frame.where("middle_time IS NULL").drop("middle_time"), purchases
    )
    return (
        steps.frame.where("middle_time IS NOT NULL")
        .drop("first_time")
        .unionByName(resolved_steps)
    )


def _with_middle_time(prefixes: DataFrame, purchases: MaterializedFrame) -> DataFrame:
    """Add the user's earliest purchase time of ``middle`` after ``first_time`` to each (user_id, first, middle)."""
    group_cols = [name for name in prefixes.columns if name != "first_time"]
    return join_and_reduce(
        prefixes,
        purchases.project("user_id", "item AS middle", "event_time"),
        ["user_id", "middle"],
        ["user_id", "first", "middle"],
        lambda df: df.where("event_time > first_time")
        .groupBy(*group_cols)
        .agg(F.expr("min(event_time) AS middle_time")),
    )


class _SupportCounter:
    """Counts sequence support when there are no heavy users."""

    def __init__(self, min_users: int) -> None:
        self.min_users = min_users

    def count(self, occurrences: DataFrame, *sequence_cols: str) -> DataFrame:
        """Count support from regular users and return the sequences that could be frequent."""
        return self.hopeful(
            occurrences.groupBy(*sequence_cols).agg(
                F.expr("count_if(NOT is_giant) AS n_users")
            )
        )

    def hopeful(self, counts: DataFrame) -> DataFrame:
        """Prune sequences whose support cannot reach ``min_users``."""
        return counts.where(f"n_users >= {self.min_users}")

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the frequent candidates with their total support."""
        return candidates

    def frequent_pairs(self, candidates: DataFrame) -> DataFrame:
        """Return frequent pairs as :meth:`confirm` does, including those supported only by heavy users."""
        return candidates

    def giant_steps(self) -> DataFrame | None:
        """Return the ordered pairs used to build sequences supported only by heavy users, if there are such users."""
        return None

    def with_giant_counts(self, spans: MaterializedFrame) -> MaterializedFrame:
        """Add a ``giants`` column with the number of heavy users who bought each item."""
        return spans.project("*", "0D AS giants")


class _HeavyUserSupportCounter(_SupportCounter):
    """Adds support from heavy users, checking only those who bought both the first and last item of a sequence."""

    def __init__(
        self,
        min_users: int,
        purchases: MaterializedFrame,
        spans: MaterializedFrame,
        giants: MaterializedFrame,
    ) -> None:
        super().__init__(min_users)
        self._purchases = purchases
        self._spans = store(lookup(spans, giants, "user_id"))
        self._sets = OversizedGroupSets(giant_sets(self._spans.frame))
        self._own_pairs = store(self._sets.pairs(min_users)).frame.toDF("first", "last")

    def hopeful(self, counts: DataFrame) -> DataFrame:
        candidates = self._sets.with_support(_with_pair_columns(counts)).where(
            f"n_users + in_giants >= {self.min_users}"
        )
        return candidates.select(*counts.columns)

    def confirm(self, candidates: DataFrame) -> DataFrame:
        sequence_cols = candidates.columns[:-1]
        materialized = store(candidates)
        occurrences = store(
            self._with_steps(materialized.frame.select(*sequence_cols).distinct())
        ).frame
        if "middle" in sequence_cols:
            prefixes = occurrences.select(
                "user_id", "first", "middle", "first_time"
            ).distinct()
            timestamped = lookup(
                occurrences,
                _with_middle_time(prefixes, self._purchases),
                ["user_id", "first", "middle"],
            )
            occurrences = timestamped.where("middle_time < last_time")
        partial_counts = materialized.frame.union(
            occurrences.selectExpr(*sequence_cols, "1L")
        )
        return (
            partial_counts.groupBy(*sequence_cols)
            .agg(F.expr("sum(n_users) AS n_users"))
            .where(f"n_users >= {self.min_users}")
        )

    def frequent_pairs(self, candidates: DataFrame) -> DataFrame:
        return self.confirm(
            candidates.union(self._own_pairs.withColumn("n_users", F.lit(0)))
        )

    def giant_steps(self) -> DataFrame:
        steps = self._with_steps(self._own_pairs)
        return steps.selectExpr(
            "user_id", "first", "first_time", "true AS is_giant", "last", "last_time"
        )

    def with_giant_counts(self, spans: MaterializedFrame) -> MaterializedFrame:
        spans_with_counts = lookup(
            spans, self._spans.frame.groupBy("item").count(), "item", "left"
        )
        return store(
            spans_with_counts.selectExpr(
                *spans.frame.columns, "double(coalesce(count, 0)) AS giants"
            )
        )

    def _with_steps(self, sequences: DataFrame) -> DataFrame:
        """Return one row per sequence and heavy user who bought its first item before its last, with both times."""
        starts = self._spans.project("giant", "item AS first", "user_id", "first_time")
        ends = self._spans.project("giant", "item AS last", "last_time")
        with_first_time = lookup(
            self._sets.holders(_with_pair_columns(sequences)),
            starts,
            ["giant", "first"],
        )
        return lookup(with_first_time, ends, ["giant", "last"]).where(
            "first_time < last_time"
        )


def _with_pair_columns(sequences: DataFrame) -> DataFrame:
    return sequences.selectExpr("*", "first AS item_a", "last AS item_b")
