"""Add-on suggestions from date-versioned rule models, with conversion tracking."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.dates import in_window, to_microseconds, time_slot
from shelfmate.mining.pairs import top_partners_with_confidence
from shelfmate.operators.baskets import explode_distinct_items
from shelfmate.operators.joins import lookup
from shelfmate.operators.sessions import events_to_spans, bucket_spans_by_slot
from shelfmate.recommend.neighbourhood import best_add_on
from shelfmate.sources.ledger import MergeFunction, VersionedTableStore
from shelfmate.sources.scratch import store
from shelfmate.streaming.baskets import distinct_items, deduplicate_baskets
from shelfmate.streaming.job import BatchChanges, TableJob

_SUGGESTION_SCHEMA = (
    "basket_id: bigint, suggestion: string, because_of: string, confidence: double"
)
_DAILY_KEYS = ["dt", "model_version"]
_COUNT_COLUMNS = ["n_baskets", "n_suggested", "n_taken"]


class RuleModelRegistry:
    """Stores association rule models in one directory, each versioned by the last day of its training data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = VersionedTableStore(spark, path)

    def publish(self, version: date, rules: DataFrame) -> None:
        """Atomically publish rules (l_item, r_item, confidence) as the model for ``version``."""
        versions = sorted({*self.versions(), version})
        self._ledger.commit(
            replace={str(version): rules.select("l_item", "r_item", "confidence")},
            versions=versions,
        )

    def retrain(self, baskets: DataFrame, version: date, days: int) -> None:
        """Mine and publish rules from the baskets delivered in the ``days`` days up to ``version``."""
        self.publish(
            version,
            top_partners_with_confidence(
                explode_distinct_items(baskets.where(in_window(version, days)))
            ),
        )

    def versions(self) -> list[date]:
        return [date.fromisoformat(day) for day in self._ledger.fact("versions", [])]

    def rules(self, version: date) -> DataFrame:
        return self._ledger.read(str(version))


@dataclass(kw_only=True)
class VersionedSuggestions(TableJob):
    """Scores each incoming basket once, using the latest rule model dated before its ``dt``.

    Models are read from ``model_dir``, by default under the job's directory. Every batch reloads the version list,
    so models can be published while the job runs. A basket with no eligible model gets a row with a null version.
    """

    model_dir: str | None = None

    @property
    def models(self) -> RuleModelRegistry:
        return RuleModelRegistry(self.spark, self.model_dir or f"{self.path}/models")

    def transform(self, baskets: DataFrame) -> DataFrame:
        return deduplicate_baskets(baskets, "dt")

    def changes(self, batch: DataFrame) -> BatchChanges:
        return BatchChanges({"answers": self._answer(batch)})

    def answers(self) -> DataFrame:
        return self.tables.read("answers")

    def result(self) -> DataFrame:
        return self.answers()

    def _answer(self, batch: DataFrame, *passthrough_cols: str) -> DataFrame:
        registry = self.models
        versions = F.lit(registry.versions()).cast("array<date>")
        versioned = batch.withColumn(
            "model_version",
            F.array_max(F.filter(versions, lambda day: day < F.col("dt"))),
        )
        suggestions = self.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{_SUGGESTION_SCHEMA}>>))"
        )
        for (version,) in (
            versioned.select("model_version").dropna().distinct().collect()
        ):
            items = distinct_items(versioned.where(F.col("model_version") == version))
            suggestions = best_add_on(items, registry.rules(version)).unionByName(
                suggestions
            )
        return versioned.select("basket_id", "model_version", *passthrough_cols).join(
            suggestions, "basket_id", "left"
        )


@dataclass(kw_only=True)
class SuggestionUptake(VersionedSuggestions):
    """Scores baskets that have a user and an event time, and counts suggestion conversions per day.

    A suggestion converts if its user buys the item afterwards, inside the ``within`` attribution window. The two
    baskets may arrive in either order with any delay, so a batch reads its users' stored suggestions and purchases,
    scanning only their buckets. Purchases are stored as the first and last timestamp per ``within``-sized time slot,
    so a single row is enough to confirm a conversion.
    """

    within: timedelta = timedelta(hours=168)
    keys = dict.fromkeys(["answers", "purchases", "taken"], "user_id")

    def folds(self) -> Mapping[str, MergeFunction]:
        return {
            "purchases": lambda spans: bucket_spans_by_slot(spans, self.within),
            "uptake": _sum_daily_counts,
        }

    def transform(self, baskets: DataFrame) -> DataFrame:
        return deduplicate_baskets(
            baskets.dropna(subset=["user_id", "event_time"]),
            "user_id",
            "event_time",
            "dt",
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        suggestions = store(self._answer(batch, "user_id", "event_time", "dt"))
        new_purchases = store(
            bucket_spans_by_slot(
                events_to_spans(distinct_items(batch, "user_id", "event_time"), "item"),
                self.within,
            )
        )
        pending = suggestions.frame
        purchases = new_purchases.frame
        if self.tables.has("answers"):
            state = {table: self.tables.matching(table, batch) for table in self.keys}
            pending = pending.union(
                state["answers"].join(state["taken"], "basket_id", "anti")
            )
            purchases = purchases.union(state["purchases"])
        conversions = store(
            self._taken(pending.where("suggestion IS NOT NULL"), purchases)
        )
        counts = suggestions.frame.selectExpr(
            *_DAILY_KEYS, "1L", "bigint(suggestion IS NOT NULL)", "0L"
        )
        counts = counts.union(
            conversions.frame.selectExpr(*_DAILY_KEYS, "0L", "0L", "1L")
        ).toDF(*_DAILY_KEYS, *_COUNT_COLUMNS)
        return BatchChanges(
            {
                "answers": suggestions,
                "purchases": new_purchases,
                "taken": conversions,
                "uptake": _sum_daily_counts(counts),
            }
        )

    def result(self) -> DataFrame:
        """Return daily conversion counts (dt, model_version, n_baskets, n_suggested, n_taken)."""
        return self.tables.read("uptake")

    def _taken(self, suggestions: DataFrame, purchases: DataFrame) -> DataFrame:
        slot = time_slot("event_time", self.within)
        candidates = suggestions.withColumns(
            {"item": F.col("suggestion"), "slot": F.explode(F.array(slot, slot + 1))}
        )
        delay_micros = "unix_micros(first_time) - unix_micros(event_time)"
        in_attribution_window = f"last_time > event_time AND {delay_micros} <= {to_microseconds(self.within)}"
        matched = lookup(candidates, purchases, ["user_id", "item", "slot"]).where(
            in_attribution_window
        )
        return matched.select("user_id", "basket_id", *_DAILY_KEYS).distinct()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
