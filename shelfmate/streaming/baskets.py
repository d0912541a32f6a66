"""Streaming jobs over the order feed, which may deliver a basket more than once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.functions.dates import (
    is_delivered_on_time,
    to_microseconds,
    time_slot,
    utc_day,
)
from shelfmate.mining.giants import (
    OversizedGroupSets,
    find_oversized_groups,
    giant_sets,
    united,
)
from shelfmate.mining.pairs import (
    CONFIDENCE,
    LOYALTY,
    item_frequencies,
    pair_supports,
    with_item_stats,
)
from shelfmate.operators.baskets import explode_items
from shelfmate.operators.joins import lookup
from shelfmate.operators.preferences import filter_timestamped_events
from shelfmate.recommend.neighbourhood import best_add_on
from shelfmate.similarity.search import symmetrize_pairs
from shelfmate.sources.ledger import MergeFunction, latest_by_key, sum_by_key
from shelfmate.sources.scratch import wrap_table_scan, store
from shelfmate.sources.tables import write_table
from shelfmate.streaming.job import (
    MAX_DELAY_DAYS,
    BatchChanges,
    TableJob,
    watermark_delay,
)


def distinct_items(baskets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per basket and item. Items are deduplicated within each row, so no state is needed."""
    return explode_items(
        baskets.withColumn("item_list", F.array_distinct("item_list")), *extra_cols
    )


def deduplicate_baskets(baskets: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate baskets by ID. A duplicate may arrive at any time, so the IDs stay in state indefinitely."""
    return baskets.select("basket_id", "item_list", *extra_cols).dropDuplicates(
        ["basket_id"]
    )


@dataclass(kw_only=True)
class DailyItemFrequency(TableJob):
    """Counts units and baskets per item and UTC day. The stream must be ordered by dt.

    Baskets that are not delivered on time go to a side output, so the watermark can evict the state of every
    day that can no longer receive baskets.
    """

    max_delay_days: int = MAX_DELAY_DAYS
    output_mode = "update"

    def folds(self) -> Mapping[str, MergeFunction]:
        return {"frequencies": latest_by_key(["event_day", "item"], "freq")}

    def start(self, baskets: DataFrame) -> list[StreamingQuery]:
        is_on_time = is_delivered_on_time(self.max_delay_days)
        return [
            *super().start(baskets.where(is_on_time)),
            self._append_to_files(baskets.where(~is_on_time), "set_aside"),
        ]

    def transform(self, baskets: DataFrame) -> DataFrame:
        return (
            baskets.withWatermark("event_time", watermark_delay(self.max_delay_days))
            .dropDuplicates(["basket_id", "event_time"])
            .selectExpr(
                "event_time",
                "posexplode(array(item_list, array_distinct(item_list))) AS (once_each, items)",
            )
            .selectExpr("event_time", "once_each", "explode(items) AS item")
            .where("item != ''")
            .groupBy(F.window("event_time", "1 day"), "item")
            .agg(
                F.expr("count_if(once_each = 0) AS freq"),
                F.expr("count_if(once_each = 1) AS n_baskets"),
            )
            .select(
                utc_day("window.start").alias("event_day"), "item", "freq", "n_baskets"
            )
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        return BatchChanges({"frequencies": batch})

    def result(self) -> DataFrame:
        return self.tables.read("frequencies")

    def set_aside(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/set_aside")


@dataclass(kw_only=True)
class PairRules(TableJob):
    """Incrementally maintains item frequencies and pair supports. A batch writes only its own counts.

    Oversized baskets are stored as :class:`OversizedGroupSets`, and count only towards the pairs that can reach
    ``min_support``.
    """

    min_support: int = 2

    def folds(self) -> Mapping[str, MergeFunction]:
        merge_supports = sum_by_key(["item_a", "item_b"], "support")
        return {
            "frequencies": sum_by_key(["item"], "freq"),
            "supports": merge_supports,
            "giant_sets": united,
        }

    def transform(self, baskets: DataFrame) -> DataFrame:
        return deduplicate_baskets(baskets)

    def changes(self, batch: DataFrame) -> BatchChanges:
        items = store(distinct_items(batch))
        oversized = find_oversized_groups(
            items, "basket_id", prior_oversized_count := self.tables.fact("giants", 0)
        )
        regular_items = (
            lookup(items, oversized, "basket_id", "anti") if oversized.rows else items
        )
        deltas = {
            "frequencies": item_frequencies(items),
            "supports": pair_supports(regular_items),
        }
        if oversized.rows:
            deltas["giant_sets"] = giant_sets(lookup(items, oversized, "basket_id"))
        return BatchChanges(
            deltas, facts={"giants": prior_oversized_count + oversized.rows}
        )

    def result(self) -> DataFrame:
        supports = self.tables.read("supports")
        if self.tables.fact("giants"):
            oversized = OversizedGroupSets(self.tables.read("giant_sets"))
            candidates = (
                oversized.pairs(self.min_support)
                .where("item_a < item_b")
                .withColumn("support", F.lit(0))
            )
            base_supports = (
                supports.union(candidates)
                .groupBy("item_a", "item_b")
                .agg(F.sum("support").alias("support"))
            )
            supports = oversized.with_support(base_supports).selectExpr(
                "item_a", "item_b", "support + in_giants AS support"
            )
        pairs = supports.where(f"support >= {self.min_support}").toDF(
            "l_item", "r_item", "support"
        )
        rules = with_item_stats(
            symmetrize_pairs(pairs, "l_item", "r_item"), self.tables.read("frequencies")
        )
        return rules.selectExpr(
            "l_item",
            "r_item",
            "support",
            f"{CONFIDENCE} AS confidence",
            f"{LOYALTY} AS loyalty",
        )


class BasketSuggestions(TableJob):
    """Suggests the best add-on from the stored rule model, once per incoming basket."""

    def store_model(self, rules: DataFrame) -> None:
        """Store rules (l_item, r_item, confidence). Call this while the job is stopped."""
        write_table(
            rules.select("l_item", "r_item", "confidence"), f"{self.path}/model"
        )

    def start(self, baskets: DataFrame) -> list[StreamingQuery]:
        self._rules = wrap_table_scan(self.spark.read.parquet(f"{self.path}/model"))
        return super().start(baskets)

    def transform(self, baskets: DataFrame) -> DataFrame:
        return deduplicate_baskets(baskets)

    def changes(self, batch: DataFrame) -> BatchChanges:
        suggestions = batch.select("basket_id").join(
            best_add_on(distinct_items(batch), self._rules), "basket_id", "left"
        )
        return BatchChanges({"answers": suggestions})

    def result(self) -> DataFrame:
        return self.tables.read("answers")


@dataclass(kw_only=True)
class PurchaseAttribution(TableJob):
    """Attributes each purchased item to the buyer's last view of it. Both streams must be ordered by dt.

    Each side of the join is buffered in a table until the other has advanced far enough that no match can arrive. Only
    the last days of a batch are retained, so a long backlog never enters the state. Views are bucketed by time ``slot``,
    which spreads a hot (user, item) pair over many join keys, and the far rarer purchases are replicated to each slot
    in their lookback window.
    """

    within: timedelta = timedelta(hours=168)
    max_delay_days: int = MAX_DELAY_DAYS
    slot: timedelta = timedelta(days=2)

    def folds(self) -> Mapping[str, MergeFunction]:
        return {"credits": latest_by_key(["basket_id", "item", "user_id"], "last_seen")}

    def transform(self, preferences: DataFrame, baskets: DataFrame) -> DataFrame:
        is_on_time = is_delivered_on_time(self.max_delay_days)
        views = filter_timestamped_events(preferences.where(is_on_time)).selectExpr(
            "user_id", "string(item_id) AS item", "event_time"
        )
        purchases = distinct_items(
            baskets.where(is_on_time).where("user_id IS NOT NULL"),
            "user_id",
            "event_time",
        )
        purchases = purchases.selectExpr(
            "basket_id", *views.columns, "'purchases' AS side"
        )
        return purchases.unionByName(
            views.withColumn("side", F.lit("views")), allowMissingColumns=True
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        max_event_times = dict(self.tables.fact("newest", {}))
        for side, batch_max in (
            batch.groupBy("side").agg(F.max(F.unix_micros("event_time"))).collect()
        ):
            max_event_times[side] = max(batch_max, max_event_times.get(side, batch_max))
        events = batch.withColumn("is_new", F.lit(True))
        if self.tables.has("waiting"):
            events = events.unionByName(
                self.tables.read("waiting").withColumn("is_new", F.lit(False))
            )

        buffered = events.drop("is_new")
        delay = timedelta(days=self.max_delay_days + 1)
        for side, other_side, retention in (
            ("views", "purchases", delay + self.within),
            ("purchases", "views", delay),
        ):
            if other_side in max_event_times:
                cutoff = max_event_times[other_side] - to_microseconds(retention)
                buffered = buffered.where(
                    f"side != '{side}' OR unix_micros(event_time) >= {cutoff}"
                )
        attributions = self.tables.fold("credits", self._new_matches(events))
        return BatchChanges(
            {"credits": attributions},
            {"waiting": buffered.distinct()},
            {"newest": max_event_times},
        )

    def _new_matches(self, events: DataFrame) -> DataFrame:
        window_start = (
            f"event_time - INTERVAL {int(self.within.total_seconds())} SECONDS"
        )
        views = (
            events.where("side = 'views'")
            .selectExpr(
                "user_id", "item", "event_time AS last_seen", "is_new AS is_new_view"
            )
            .distinct()
            .withColumn("slot", time_slot("last_seen", self.slot))
        )
        purchases = (
            events.where("side = 'purchases'")
            .distinct()
            .withColumn(
                "slot",
                F.explode(
                    F.sequence(
                        *(
                            time_slot(bound, self.slot)
                            for bound in (window_start, "event_time")
                        )
                    )
                ),
            )
        )
        matches = purchases.join(
            views.hint("merge"), ["user_id", "item", "slot"]
        ).where("is_new OR is_new_view")
        in_window = f"last_seen >= {window_start} AND last_seen <= event_time"
        return matches.where(in_window).select(
            "basket_id", "item", "user_id", "last_seen"
        )

    def result(self) -> DataFrame:
        return self.tables.read("credits")
