"""Exact pair counts without enumerating all item pairs in oversized groups, such as crawlers or bulk orders.

A table assigns ids (``giant``) to any number of oversized groups. Each item's group set is a compressed bitmap of rows
(item, word, units, bits), one per non-empty 64-group word and unit count. The support these groups add to a pair is then
a popcount of the intersection. Items with identical sets form an *equivalence class* that is compared only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.operators.joins import (
    JoinCost,
    with_side_suffix,
    join_and_reduce,
    lookup,
    lookup_pair_members,
    reduce_pairs,
)
from shelfmate.operators.ranking import global_rank, top_k
from shelfmate.sources.scratch import MaterializedFrame, Table, as_dataframe, store

WORD_GIANTS = 64

_SET_BITS = f"filter(sequence(0, {WORD_GIANTS - 1}), bit -> bit_get(bits, bit) = 1)"
_EACH_GIANT = (
    f"explode(transform({_SET_BITS}, bit -> word * {WORD_GIANTS} + bit)) AS giant"
)


def find_oversized_groups(
    members: Table, group_column: str, start_id: int = 0
) -> MaterializedFrame:
    """Return (``group_column``, giant), assigning consecutive ids to groups too large to self-join in one task."""
    group_sizes = as_dataframe(members).groupBy(group_column).count()
    oversized = store(
        group_sizes.where(
            f"count > {limits.get_max_group_rows(group_sizes.sparkSession)}"
        )
    )
    if not oversized.rows:
        return oversized.project(group_column, "count AS giant")
    return store(
        global_rank(oversized.frame, [group_column]).selectExpr(
            group_column, f"rank + {start_id - 1} AS giant"
        )
    )


def giant_sets(members: DataFrame) -> DataFrame:
    """Build compressed bitmaps from (giant, item[, units]) rows."""
    units_sql = "units" if "units" in members.columns else "1L AS units"
    bitmask_sql = f"shiftleft(1L, int(giant % {WORD_GIANTS})) AS bits"
    return united(
        members.selectExpr(
            "item", f"giant DIV {WORD_GIANTS} AS word", units_sql, bitmask_sql
        )
    )


def united(sets: DataFrame) -> DataFrame:
    """Merge each item's compressed bitmaps with a bitwise OR."""
    return sets.groupBy("item", "word", "units").agg(F.expr("bit_or(bits) AS bits"))


class OversizedGroupSets:
    """Item pair queries over compressed bitmaps of oversized group membership."""

    def __init__(self, sets: Table) -> None:
        self._words = store(
            sets, is_flat="min(word) = max(word) AND min(units) = max(units)"
        )

    def with_support(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_giants``, the support of (item_a, item_b) in oversized groups. Input rows must be distinct."""
        if not self._words.rows:
            return pairs.withColumn("in_giants", F.lit(0))
        common_words = self._common_words(pairs)
        support_sql = "coalesce(units * bit_count(bits), 0)"
        if self._words.facts["is_flat"]:
            return common_words.selectExpr(
                *pairs.columns, f"{support_sql} AS in_giants"
            )
        return common_words.groupBy(*pairs.columns).agg(
            F.expr(f"sum({support_sql}) AS in_giants")
        )

    def holders(self, pairs: DataFrame) -> DataFrame:
        """Explode each pair into one row per oversized group (``giant``) that contains both item_a and item_b."""
        return (
            self._common_words(pairs)
            .where("bits != 0")
            .selectExpr(*pairs.columns, _EACH_GIANT)
        )

    def pairs(
        self,
        min_overlap: int,
        items: Table | None = None,
        partners: Table | None = None,
    ) -> DataFrame:
        """Return all (item_a, item_b) sharing at least ``min_overlap`` groups, including both orders and self-pairs.

        If given, ``items`` restricts item_a and ``partners`` restricts item_b.
        """
        classes_a, classes_b = (
            (
                self.classes
                if item_filter is None
                else store(lookup(self.classes, item_filter, "item", "semi"))
            )
            for item_filter in (items, partners)
        )
        matched_pairs = self.class_pairs(
            min_overlap,
            (
                None
                if items is None
                else classes_a.frame.selectExpr("leader AS item").distinct()
            ),
        )
        matched_pairs = matched_pairs.selectExpr(
            "item_a AS leader_a", "item_b AS leader_b"
        )
        if partners is not None:
            matched_pairs = lookup(
                matched_pairs,
                classes_b.frame.selectExpr("leader AS leader_b").distinct(),
                "leader_b",
                "semi",
            )
        for side, side_classes, partition_key in (
            ("a", classes_a, "leader_b"),
            ("b", classes_b, "item_a"),
        ):
            class_members = with_side_suffix(
                side_classes.project("leader", "item"), side
            )
            matched_pairs = join_and_reduce(
                matched_pairs,
                class_members,
                f"leader_{side}",
                partition_key,
                lambda matches: matches,
            )
        return matched_pairs.select("item_a", "item_b")

    def class_pairs(
        self, min_overlap: int = 1, representatives: DataFrame | None = None
    ) -> DataFrame:
        """Return (item_a, item_b, members_b, in_giants) for class representatives sharing at least ``min_overlap`` groups."""
        eligible_classes = self.classes.where(
            f"item = leader AND giants >= {min_overlap}"
        ).project("item", "members")
        entries = store(
            lookup(self._words, eligible_classes, "item").selectExpr(
                "item", "members", _EACH_GIANT
            )
        )
        signatures = _prefix_filter_signatures(entries, min_overlap)
        probes = (
            signatures
            if representatives is None
            else store(lookup(signatures, representatives, "item", "semi"))
        )

        def verify_candidates(matches: DataFrame) -> DataFrame:
            pairs = matches.select("item_a", "item_b", "members_b").distinct()
            return self.with_support(pairs).where(f"in_giants >= {min_overlap}")

        join_keys = ["giant", "other_giant"]
        return join_and_reduce(
            with_side_suffix(probes, "a", join_keys),
            with_side_suffix(signatures, "b", join_keys),
            join_keys,
            "item_a",
            verify_candidates,
        )

    @cached_property
    def classes(self) -> MaterializedFrame:
        """Each item's group count, class representative (smallest item) and class size, as (item, giants, leader, members)."""
        classes = self._items.frame.groupBy("content").agg(
            F.min("item").alias("leader"), F.count("*").alias("members")
        )
        return store(
            lookup(self._items, classes, "content").select(
                "item", "giants", "leader", "members"
            )
        )

    @cached_property
    def _items(self) -> MaterializedFrame:
        """Per-item bitmap sizes and a 128-bit ``content`` hash for comparing sets, computed with built-in aggregates."""
        hashes = (
            F.expr(f"bit_xor(xxhash64({seed}, word, units, bits))") for seed in (1, 2)
        )
        sizes = F.expr("count(*) AS words"), F.expr("sum(bit_count(bits)) AS giants")
        return store(
            self._words.frame.groupBy("item").agg(
                *sizes, F.struct(*hashes).alias("content")
            )
        )

    def _common_words(self, pairs: DataFrame) -> DataFrame:
        """Intersect each pair's bitmaps, returning the word, product of units and shared bits, or nulls if unmatched."""
        base_columns = [*pairs.columns, "units_a * units_b AS units"]
        if self._words.facts["is_flat"]:
            joined = lookup_pair_members(pairs, self._words, "item", "left")
            return joined.selectExpr(
                *base_columns, "word_a AS word", "bits_a & bits_b AS bits"
            )
        # Probe the larger bitmap with the words of the smaller one, so a popular item's many words add no cost.
        pairs_with_sizes = lookup_pair_members(
            pairs, self._items.project("item", "words"), "item", "left"
        )
        items_by_size_sql = "if(coalesce(words_a, 0) <= coalesce(words_b, 0), array(item_a, item_b), array(item_b, item_a))"
        ordered_pairs = pairs_with_sizes.selectExpr(
            *pairs.columns,
            f"{items_by_size_sql}[0] AS smaller",
            f"{items_by_size_sql}[1] AS larger",
        )
        smaller_bitmaps = self._words.project(
            "item AS smaller", "word", "units AS units_a", "bits AS bits_a"
        )
        larger_bitmaps = self._words.project(
            "item AS larger", "word", "units AS units_b", "bits AS bits_b"
        )
        joined = lookup(
            lookup(ordered_pairs, smaller_bitmaps, "smaller", "left"),
            larger_bitmaps,
            ["larger", "word"],
            "left",
        )
        return joined.selectExpr(*base_columns, "word", "bits_a & bits_b AS bits")


def _prefix_filter_signatures(
    entries: MaterializedFrame, min_overlap: int
) -> MaterializedFrame:
    """Build join keys (giant, other_giant) such that items with ``min_overlap`` groups in common share at least one key.

    Such items still share one group after each drops its ``min_overlap - 1`` largest, and two if each drops one fewer.
    Group pairs are far more selective, but numerous for an item in many groups, so both join costs are measured.
    """
    group_sizes = entries.frame.groupBy("giant").count()
    largest_groups = store(
        top_k(
            lookup(entries, group_sizes, "giant"),
            "item",
            [F.desc("count"), "giant"],
            max(min_overlap - 1, 1),
        )
    )

    def drop_largest_groups(n: int) -> DataFrame:
        dropped = largest_groups.where(f"rank <= {n}").project("item", "giant")
        return lookup(entries, dropped, ["item", "giant"], "anti", even_keys=True)

    single_signatures = store(
        drop_largest_groups(min_overlap - 1).withColumn("other_giant", F.col("giant"))
    )
    if min_overlap == 1 or (
        single_matches := JoinCost.within(single_signatures, "giant").matches
    ) <= limits.get_rows_per_task(entries.spark):
        return single_signatures
    prefix_entries = store(drop_largest_groups(min_overlap - 2))
    if (
        join_cost := JoinCost.within(prefix_entries, ["item", "members"])
    ).matches >= single_matches:
        return single_signatures
    signature_columns = (
        "item",
        "members",
        "giant_a AS giant",
        "giant_b AS other_giant",
    )
    pair_signatures = store(
        reduce_pairs(
            prefix_entries,
            ["item", "members"],
            "giant",
            lambda pairs: pairs.selectExpr(*signature_columns),
            join_cost,
        )
    )
    return (
        pair_signatures
        if JoinCost.within(pair_signatures, ["giant", "other_giant"]).matches
        < single_matches
        else single_signatures
    )
