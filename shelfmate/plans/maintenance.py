"""Persisted tables that are updated incrementally from batches instead of being rebuilt.

Each is backed by a :class:`~shelfmate.sources.ledger.VersionedTableStore`, so commits are atomic and an interrupted
step can safely be retried.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.dates import in_window
from shelfmate.mining.pairs import pair_supports
from shelfmate.operators.baskets import explode_distinct_items
from shelfmate.operators.joins import reduce_pairs
from shelfmate.operators.matrices import explode_sparse_vectors, explode_vector_updates
from shelfmate.operators.preferences import IS_RATING
from shelfmate.sources.ledger import VersionedTableStore, latest_by_key, sum_by_key

_PAIR_KEYS = ["item_a", "item_b"]


class StoredMatrix:
    """A persisted sparse matrix that keeps the value with the highest update_id for each cell."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = VersionedTableStore(
            spark, path, {"cells": latest_by_key(["row_id", "col_id"], "update_id")}
        )

    def start(self, vectors: DataFrame) -> None:
        """Initialize the matrix from ``vectors``. Initial cells have a null update_id, so any update overrides them."""
        self._ledger.commit(
            replace={
                "cells": explode_sparse_vectors(vectors).selectExpr(
                    "*", "bigint(NULL) AS update_id"
                )
            }
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of partial vector updates. Stale and duplicate updates have no effect."""
        self._ledger.commit(
            {
                "cells": explode_vector_updates(updates).select(
                    "row_id", "col_id", "weight", "update_id"
                )
            }
        )

    def cells(self) -> DataFrame:
        return self._ledger.read("cells")


class CurrentRatings:
    """The latest rating for each user and item.

    A deleted rating (a pref of 0) is kept as a tombstone, so a late-arriving older rating cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_functions = {
            "ratings": latest_by_key(["user_id", "item_id"], "event_time", "pref"),
            "ignored": DataFrame.distinct,
        }
        self._ledger = VersionedTableStore(spark, path, merge_functions)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of the preference log.

        Rows with a missing ID, a missing timestamp or a non-finite pref go to the ``ignored`` table.
        """
        is_valid = f"{IS_RATING} AND event_time IS NOT NULL"
        ratings = batch.where(is_valid).selectExpr(
            "user_id", "item_id", "coalesce(pref, 1D) AS pref", "event_time"
        )
        self._ledger.commit(
            {
                "ratings": self._ledger.fold("ratings", ratings),
                "ignored": batch.where(f"NOT ({is_valid})"),
            }
        )

    def live(self) -> DataFrame:
        return self._ledger.read("ratings").where("pref != 0")

    def ignored(self) -> DataFrame:
        return self._ledger.read("ignored")


class SlidingPairSupports:
    """Pair supports over a sliding window of daily partitions. Each step reads and writes only two days of data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = VersionedTableStore(
            spark, path, {"supports": sum_by_key(_PAIR_KEYS, "support")}
        )

    @property
    def last_day(self) -> date | None:
        day = self._ledger.fact("last_day")
        return date.fromisoformat(day) if day else None

    def start(self, baskets: DataFrame, last_day: date, days: int) -> None:
        """Compute supports for the full window, replacing any existing state."""
        supports = pair_supports(
            explode_distinct_items(baskets.where(in_window(last_day, days)))
        )
        self._ledger.commit(
            replace={"supports": supports}, last_day=last_day, days=days
        )

    def advance_to(self, baskets: DataFrame, last_day: date) -> None:
        """Slide the window one day at a time until it ends on ``last_day``, skipping days already processed."""
        if self.last_day is None:
            raise FileNotFoundError(
                f"no window has been started in {self._ledger.path}"
            )
        while (next_day := self.last_day + timedelta(days=1)) <= last_day:
            expired_day = next_day - timedelta(days=self._ledger.fact("days"))
            delta_baskets = baskets.where(
                f"dt IN (DATE '{next_day}', DATE '{expired_day}')"
            )
            signed_items = explode_distinct_items(
                delta_baskets.withColumn(
                    "support", F.expr(f"if(dt = DATE '{next_day}', 1, -1)")
                ),
                "support",
            )
            deltas = reduce_pairs(
                signed_items,
                ["basket_id", "support"],
                "item",
                sum_by_key(_PAIR_KEYS, "support"),
            )
            self._ledger.commit({"supports": deltas}, last_day=next_day)

    def supports(self) -> DataFrame:
        return self._ledger.read("supports")


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates between two snapshots of lists (l_item, r_item, rank, support)."""
    before, after = (
        lists.selectExpr(
            "l_item", "r_item", f"rank AS {prefix}_rank", f"support AS {prefix}_support"
        )
        for prefix, lists in (("old", old), ("new", new))
    )
    change_type = """CASE WHEN old_rank IS NULL THEN 'insert' WHEN new_rank IS NULL THEN 'delete'
                     WHEN old_rank != new_rank OR old_support != new_support THEN 'update' END"""
    return (
        before.join(after, ["l_item", "r_item"], "full")
        .selectExpr(
            "l_item",
            "r_item",
            f"{change_type} AS change",
            "old_rank",
            "new_rank",
            "old_support",
            "new_support",
        )
        .where("change IS NOT NULL")
    )


class ServingLists:
    """The serving table of related-item lists, updated only with changes from :func:`diff_lists`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = VersionedTableStore(
            spark, path, {"entries": latest_by_key(["l_item", "r_item"], "version")}
        )

    def start(self, lists: DataFrame, version: date) -> None:
        entries = lists.selectExpr(
            "l_item", "r_item", "rank", "support", f"DATE '{version}' AS version"
        )
        self._ledger.commit(replace={"entries": entries})

    def merge(self, changes: DataFrame, version: date) -> None:
        """Apply the changes for ``version``. Replays are idempotent and never override a later version."""
        entries = changes.selectExpr(
            "l_item",
            "r_item",
            "new_rank AS rank",
            "new_support AS support",
            f"DATE '{version}' AS version",
        )
        self._ledger.commit({"entries": entries})

    def lists(self) -> DataFrame:
        return self._ledger.read("entries").where("rank IS NOT NULL").drop("version")
