"""Incrementally update item similarities from new preferences, without a full recompute."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.mining.giants import (
    OversizedGroupSets,
    find_oversized_groups,
    giant_sets,
    united,
)
from shelfmate.operators.joins import (
    join_and_reduce,
    lookup,
    lookup_pair_members,
    bloom_prefilter,
)
from shelfmate.operators.preferences import holdings
from shelfmate.operators.products import plan_blocks
from shelfmate.similarity.search import symmetrize_pairs
from shelfmate.sources.ledger import VersionedTableStore, sum_by_key
from shelfmate.sources.scratch import MaterializedFrame, Table, store

_PAIR_KEYS = ["item_a", "item_b"]


def _get_latest_similarities(similarities: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "delivery").alias(name)
        for name in ("shared_users", "similarity", "delivery")
    )
    return similarities.groupBy(*_PAIR_KEYS).agg(*latest_values)


_MERGE_FUNCTIONS = {
    "audiences": sum_by_key(["item"], "users"),
    "giant_sets": united,
    "overlaps": lambda deltas: deltas.groupBy(*_PAIR_KEYS).agg(
        F.sum("shared_users").alias("shared_users")
    ),
    "links": lambda totals: totals.groupBy(*_PAIR_KEYS).agg(
        F.max("shared_users").alias("shared_users")
    ),
    "similarities": _get_latest_similarities,
}

_OVERLAP_TABLES = ("overlaps", "overlap_lists")

# Overlaps and links are stored in both directions, so all pairs for an item are in a single bucket.
_TABLE_KEYS = {
    "holdings": "user_id",
    "giants": "user_id",
    "audiences": "item",
    "giant_sets": "item",
}
_TABLE_KEYS |= dict.fromkeys([*_OVERLAP_TABLES, "links"], "item_a")


class IncrementalSimilarity:
    """Incrementally maintained Tanimoto similarities for item pairs with at least ``min_shared_users`` in common.

    Only a user's new items are paired, with each other and with that user's history, and only the similarities
    of items with new users are rewritten. A batch reads only the stored buckets for its users, their new items and
    the items paired with those. Existing (user, item) pairs are dropped first, so updates are idempotent. Each
    batch is committed atomically.

    Overlaps count regular users only. Oversized users ("giants"), such as crawlers, are stored as
    :class:`OversizedGroupSets` and added at scoring time. A pair shared by enough oversized users gets an overlap row
    even if it has no regular users. When a batch has many new users, as in an initial load, their overlaps are stored
    as adjacency lists. Pairs that meet the threshold are also stored in ``links``, so rescoring does not scan the far
    larger set of pairs below it.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_shared_users: int = 2
    ) -> None:
        limits.require_positive(min_shared_users=min_shared_users)
        self._ledger = VersionedTableStore(spark, path, _MERGE_FUNCTIONS, _TABLE_KEYS)
        self._min_shared_users = min_shared_users

    def update(self, batch: DataFrame) -> None:
        """Ingest a batch of the preference log and update the affected similarities."""
        user_items = self._with_history(
            store(holdings(batch).withColumnRenamed("item_id", "item"))
        )
        batch_id = self._ledger.fact("deliveries", 0) + 1
        prior_oversized_count = self._ledger.fact("giants", 0)
        if batch_id > 1 and not user_items.facts["new_rows"]:
            return
        oversized = self._giants_among(user_items, prior_oversized_count)
        flagged_items = store(lookup(user_items, oversized, "user_id", "left"))
        new_items = user_items.where("is_new").project("user_id", "item")
        pending = {
            "holdings": new_items.frame,
            "audiences": store(
                new_items.frame.groupBy("item").agg(F.count("*").alias("users"))
            ),
        }
        overlap_lists, remaining_items = _split_new_users(flagged_items)
        if overlap_lists:
            pending["overlap_lists"] = overlap_lists
        deltas = _compute_overlap_deltas(remaining_items)
        if oversized.rows:
            pending["giants"] = oversized.frame.where("is_admitted").drop("is_admitted")
            pending["giant_sets"] = store(
                giant_sets(
                    flagged_items.frame.where(
                        "is_admitted OR is_new AND giant IS NOT NULL"
                    )
                )
            )
            deltas = deltas.union(
                self._pairs_of_giants(flagged_items, pending["giant_sets"])
            )
        pending["overlaps"] = store(deltas)
        pending["links"] = self._new_links(pending, flagged_items)
        pending["similarities"] = self._rescore(pending).withColumn(
            "delivery", F.lit(batch_id)
        )
        self._ledger.commit(
            pending,
            deliveries=batch_id,
            giants=prior_oversized_count + oversized.facts["admitted"],
        )

    def similarities(self) -> DataFrame:
        return self._ledger.read("similarities").drop("delivery")

    def _with_history(self, batch_items: MaterializedFrame) -> MaterializedFrame:
        """Return (user_id, item, is_new) for all new and previously stored items of the batch's users."""
        user_items = batch_items.frame.withColumn("is_new", F.lit(True))
        if self._ledger.has("holdings"):
            history = self._ledger.matching("holdings", batch_items).withColumn(
                "is_new", F.lit(False)
            )
            user_items = (
                user_items.unionByName(history)
                .groupBy("user_id", "item")
                .agg(F.expr("every(is_new) AS is_new"))
            )
        return store(user_items, new_rows="count_if(is_new)")

    def _giants_among(
        self, user_items: MaterializedFrame, prior_oversized_count: int
    ) -> MaterializedFrame:
        """Return (user_id, giant, is_admitted) for the batch's oversized users.

        ``is_admitted`` flags users who become oversized in this batch. The classification is permanent.
        """
        if prior_oversized_count:
            existing = store(self._ledger.matching("giants", user_items))
            candidates = lookup(user_items, existing, "user_id", "anti")
            oversized = existing.frame.union(
                find_oversized_groups(
                    candidates, "user_id", prior_oversized_count
                ).frame
            )
        else:
            oversized = find_oversized_groups(user_items, "user_id").frame
        oversized = oversized.withColumn(
            "is_admitted", F.col("giant") >= prior_oversized_count
        )
        return store(oversized, admitted="count_if(is_admitted)")

    def _pairs_of_giants(
        self, flagged_items: MaterializedFrame, new_sets: MaterializedFrame
    ) -> DataFrame:
        """Return zero-count placeholder overlaps for pairs that may have just reached enough oversized users.

        Any such pair is shared by at least one oversized user in this batch.
        """
        sets = OversizedGroupSets(
            self._current(
                "giant_sets", flagged_items.where("giant IS NOT NULL"), new_sets.frame
            )
        )
        pairs = sets.pairs(
            self._min_shared_users, new_sets.frame.select("item").distinct()
        ).where("item_a != item_b")
        return (
            symmetrize_pairs(pairs, *_PAIR_KEYS)
            .distinct()
            .withColumn("shared_users", F.lit(0))
        )

    def _touched_overlaps(
        self, pending: dict[str, Table], flagged_items: MaterializedFrame
    ) -> DataFrame:
        """Return current overlaps for items with new users, covering at least the pairs whose count may have grown.

        Stored overlaps are Bloom-filtered on read to avoid shuffling the many rows that the batch does not affect.
        """
        deltas = _union_overlap_tables(
            pending[table].frame for table in _OVERLAP_TABLES if table in pending
        )
        if not self._ledger.has("overlaps"):
            # Only placeholders for oversized users can duplicate a pair, and merging links keeps the larger total.
            return deltas
        affected_items = pending["audiences"].project("item AS item_a")
        affected_deltas = store(lookup(deltas, affected_items, "item_a", "semi"))
        oversized_user_items = store(
            flagged_items.frame.where("is_new AND giant IS NOT NULL")
            .selectExpr("item AS item_a")
            .distinct()
        )

        def read_overlaps(items: Table) -> DataFrame:
            return _union_overlap_tables(
                self._ledger.changes(table, items)
                for table in _OVERLAP_TABLES
                if self._ledger.has(table)
            )

        existing = bloom_prefilter(
            read_overlaps(
                lookup(
                    affected_items,
                    oversized_user_items,
                    "item_a",
                    "anti",
                    even_keys=True,
                )
            ),
            affected_deltas,
            _PAIR_KEYS,
        )
        if oversized_user_items.rows:
            existing = existing.union(read_overlaps(oversized_user_items))
        return self._ledger.fold(
            "overlaps", existing.unionByName(affected_deltas.frame)
        )

    def _new_links(
        self, pending: dict[str, Table], flagged_items: MaterializedFrame
    ) -> MaterializedFrame:
        """Return the pairs that meet ``min_shared_users`` and whose count may have grown, in both directions.

        Counts include oversized users.
        """
        pairs = self._touched_overlaps(pending, flagged_items)
        meets_threshold = f"shared_users >= {self._min_shared_users}"
        is_initial_load = not self._ledger.has("overlaps")
        if "giant_sets" in pending or self._ledger.has("giant_sets"):
            pairs = pairs if is_initial_load else store(pairs).frame
            new_sets = pending["giant_sets"].frame if "giant_sets" in pending else None
            sets = store(
                self._current("giant_sets", _explode_pair_items(pairs), new_sets)
            )
            bitmasks = sets.frame.groupBy("item").agg(F.expr("bit_or(bits) AS bits"))
            candidates = lookup_pair_members(pairs, bitmasks, "item", "left").where(
                f"{meets_threshold} OR (bits_a & bits_b) != 0"
            )
            pairs = OversizedGroupSets(sets).with_support(
                candidates.select(*_PAIR_KEYS, "shared_users")
            )
            pairs = pairs.selectExpr(
                *_PAIR_KEYS, "shared_users + in_giants AS shared_users"
            )
        links = pairs.where(meets_threshold)
        if is_initial_load:
            return store(links)
        if not self._ledger.has("links"):
            links = links.union(self.similarities().select(*links.columns))
        return store(symmetrize_pairs(links, *_PAIR_KEYS).distinct())

    def _rescore(self, pending: dict[str, Table]) -> DataFrame:
        """Recompute the similarities of items with new users."""
        audience_deltas = pending["audiences"]
        affected_links = lookup(
            pending["links"],
            audience_deltas.project("item AS item_a"),
            "item_a",
            "semi",
        )
        pairs = store(
            self._current(
                "links", audience_deltas.project("item AS item_a"), affected_links
            )
        )
        audiences = self._current(
            "audiences", _explode_pair_items(pairs.frame), audience_deltas.frame
        )
        audiences = lookup(
            audiences,
            audience_deltas.project("item", "true AS gains"),
            "item",
            "left",
            even_keys=True,
        )
        return (
            lookup_pair_members(pairs, audiences, "item")
            .where("item_a < item_b OR gains_b IS NULL")
            .selectExpr(
                "least(item_a, item_b) AS item_a",
                "greatest(item_a, item_b) AS item_b",
                "shared_users",
                "shared_users / (users_a + users_b - shared_users) AS similarity",
            )
        )

    def _current(self, table: str, keys: Table, changes: DataFrame | None) -> DataFrame:
        """Return the stored rows for ``keys``, merged with any uncommitted ``changes``."""
        if not self._ledger.has(table):
            return self._ledger.fold(table, changes)
        stored = self._ledger.matching(table, keys)
        return (
            stored
            if changes is None
            else self._ledger.fold(table, stored.unionByName(changes))
        )


def _explode_pair_items(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(item_a, item_b)) AS item")


def _union_overlap_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union pairwise and adjacency-list overlap tables into (item_a, item_b, shared_users)."""

    def flatten_to_pairs(df: DataFrame) -> DataFrame:
        item_b_expr = (
            "explode(partners) AS item_b" if "partners" in df.columns else "item_b"
        )
        return df.selectExpr("item_a", item_b_expr, "shared_users").where(
            "item_a != item_b"
        )

    return reduce(DataFrame.union, map(flatten_to_pairs, tables))


def _split_new_users(
    flagged_items: MaterializedFrame,
) -> tuple[MaterializedFrame | None, MaterializedFrame]:
    """Return overlap lists (item_a, shared_users, partners) for new regular users, and the rows of all other users.

    If the new users do not warrant block multiplication, return ``None`` and the unchanged input.
    """
    min_cells = limits.get_min_block_cells(flagged_items.spark)
    if flagged_items.rows < min_cells:
        return None, flagged_items
    is_new_user = F.expr("every(is_new AND giant IS NULL) AS new")
    user_stats = flagged_items.frame.groupBy("user_id").agg(
        F.expr("count(*) AS n"), is_new_user
    )
    user_stats = store(
        user_stats,
        cells="coalesce(sum(if(new, n, 0)), 0)",
        matches="sum(if(new, double(n) * n, 0))",
    )
    if user_stats.facts["cells"] < max(min_cells, 1):
        return None, flagged_items
    remaining_users = store(user_stats.frame.where("NOT new").select("user_id"))
    cells = lookup(flagged_items, remaining_users, "user_id", "anti").selectExpr(
        "item AS row_id", "user_id AS col_id"
    )
    if not (block_plan := plan_blocks(cells, cells, user_stats.facts["matches"], None)):
        return None, flagged_items
    overlap_lists = block_plan.count_partners(cells).toDF(
        "item_a", "shared_users", "partners"
    )
    return store(overlap_lists), store(
        lookup(flagged_items, remaining_users, "user_id", "semi")
    )


def _compute_overlap_deltas(flagged_items: MaterializedFrame) -> DataFrame:
    """Compute overlap deltas in both directions.

    Adds the new pairs of regular users and retracts the previously counted pairs of newly oversized users.
    """
    signed_items = flagged_items.where(
        "giant IS NULL OR is_admitted AND NOT is_new"
    ).project(
        "user_id",
        "item",
        "CASE WHEN is_admitted THEN -1 WHEN is_new THEN 1 ELSE 0 END AS change",
    )

    def aggregate_deltas(matches: DataFrame) -> DataFrame:
        pairs = matches.where("item != partner").groupBy("item", "partner")
        counts = pairs.agg(
            F.expr("sum(change) AS forward"), F.expr("count_if(is_passive) AS backward")
        )
        bidirectional = counts.selectExpr(
            "stack(2, item, partner, forward, partner, item, backward)"
        )
        return bidirectional.toDF(*_PAIR_KEYS, "shared_users").where(
            "shared_users != 0"
        )

    partners = signed_items.project(
        "user_id", "item AS partner", "change = 0 AS is_passive"
    )
    return join_and_reduce(
        signed_items.where("change != 0"), partners, "user_id", "item", aggregate_deltas
    )
