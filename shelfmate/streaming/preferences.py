"""Streaming jobs over preference text and the typed preference log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.functions.dates import utc_day
from shelfmate.functions.text import parse_day
from shelfmate.operators.joins import lookup
from shelfmate.operators.preferences import filter_timestamped_events
from shelfmate.operators.ranking import top_k
from shelfmate.sources.files import Folder
from shelfmate.sources.ledger import MergeFunction, sum_by_key
from shelfmate.sources.scratch import materialize, store
from shelfmate.sources.text import (
    select_valid_rows,
    parse_preferences,
    select_rejected_lines,
)
from shelfmate.streaming.job import BatchChanges, StreamJob, TableJob

_WINDOW_ITEM_KEYS = ["window_start", "item_id"]


class PreferenceIngest(StreamJob):
    """Ingests lines (line_id, folder, line) into a typed table partitioned by day and quarantines invalid lines.

    Each micro-batch is read and parsed once for both tables. Its output for each day partition and for the quarantine
    is committed by a single rename to a per-batch directory. A retried batch adds only the missing directories.
    """

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        if Folder(self.spark, self.path).exists("preferences/_spark_metadata"):
            raise FileExistsError(
                f"{self.path} was filled by a file sink, whose log would hide the new batches"
            )
        parsed = parse_preferences(lines).withColumn("dt", parse_day(F.expr("folder")))
        validated = parsed.withColumn(
            "status", F.expr("if(status = 'ok' AND dt IS NULL, 'bad_folder', status)")
        )
        return [self._launch(validated.writeStream.foreachBatch(self._land), "lines")]

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch)
        folder = Folder(self.spark, self.path)
        folder.make("preferences")
        with folder.temporary("_staged") as path:
            valid_rows = (
                select_valid_rows(parsed).drop("folder").hint("rebalance", "dt")
            )
            valid_rows.write.partitionBy("dt").parquet(f"{path}/preferences")
            select_rejected_lines(parsed).drop("dt").hint("rebalance").write.parquet(
                f"{path}/quarantine"
            )
            partitions = (
                name
                for name in Folder(self.spark, f"{path}/preferences").names()
                if name.startswith("dt=")
            )
            for subdir in (
                "quarantine",
                *(f"preferences/{partition}" for partition in partitions),
            ):
                if not folder.exists(f"{subdir}/batch={batch_id}"):
                    folder.make(subdir)
                    folder.rename(
                        f"{path.rpartition('/')[2]}/{subdir}",
                        f"{subdir}/batch={batch_id}",
                    )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            "line_id bigint, user_id bigint, item_id bigint, pref double, dt date"
        )
        return reader.parquet(f"{self.path}/preferences").select(
            "line_id", "dt", "user_id", "item_id", "pref"
        )

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/quarantine").drop("batch")


def _top_items_by_key(key: str, value_col: str, k: int) -> MergeFunction:
    """Build a per-key top-k merge function. Values must never decrease; evicted items can re-enter when theirs rise."""

    def merge(df: DataFrame) -> DataFrame:
        max_values = df.groupBy(key, "item_id").agg(F.max(value_col).alias(value_col))
        return top_k(max_values, key, [F.desc(value_col), "item_id"], k).select(
            key, "item_id", "rank", value_col
        )

    return merge


@dataclass(kw_only=True)
class RecentUserItems(TableJob):
    """Maintains each user's ``size`` most recent distinct items, however late their events arrive."""

    size: int = 20

    def folds(self) -> Mapping[str, MergeFunction]:
        return {"recent": _top_items_by_key("user_id", "last_seen", self.size)}

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_timestamped_events(events).selectExpr(
            "user_id", "item_id", "event_time AS last_seen"
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        return BatchChanges({"recent": self.tables.fold("recent", batch)})

    def result(self) -> DataFrame:
        return self.tables.read("recent")


@dataclass(kw_only=True)
class TopItems(TableJob):
    """Maintains the top ``size`` items by distinct users over windows of ``days`` UTC days that slide by one day.

    Late rows always update their windows. Instead of holding state per window, user and item, the job stores
    user-item visit days in a table, and each batch reads only the days that share a window with its own.
    """

    size: int = 10
    days: int = 7

    def folds(self) -> Mapping[str, MergeFunction]:
        return {
            "visits": lambda df: df.distinct().sortWithinPartitions("day"),
            "audiences": lambda df: sum_by_key(_WINDOW_ITEM_KEYS, "n_users")(
                df
            ).sortWithinPartitions("window_start"),
            "charts": _top_items_by_key("window_start", "n_users", self.size),
        }

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_timestamped_events(events).select(
            "item_id", "user_id", F.unix_date(utc_day("event_time")).alias("day")
        )

    def changes(self, batch: DataFrame) -> BatchChanges:
        has_state = self.tables.has("visits")
        max_offset = self.days - 1
        visits = store(batch.distinct(), days="collect_set(day)")
        nearby_days = {
            day + offset
            for day in visits.facts["days"]
            for offset in range(-max_offset, max_offset + 1)
        }
        nearby_days_sql = f"({', '.join(map(str, nearby_days)) or 'NULL'})"

        history = visits.frame.selectExpr("*", "int(NULL) AS known_day")
        if has_state:
            prior_visits = self.tables.changes("visits").where(
                f"day IN {nearby_days_sql}"
            )
            visit_keys = visits.project("item_id", "user_id")
            prior_visits = lookup(
                prior_visits, visit_keys, ["item_id", "user_id"], "semi", even_keys=True
            )
            history = history.unionByName(
                prior_visits.selectExpr("*", "day AS known_day")
            )
        deltas = store(self._gained_users(history))

        totals = deltas.frame
        if has_state:
            prior_counts = self.tables.changes("audiences").where(
                f"window_start IN {nearby_days_sql}"
            )
            prior_counts = lookup(
                prior_counts,
                deltas.project(*_WINDOW_ITEM_KEYS),
                _WINDOW_ITEM_KEYS,
                "semi",
                even_keys=True,
            )
            totals = sum_by_key(_WINDOW_ITEM_KEYS, "n_users")(
                totals.unionByName(prior_counts)
            )
        return BatchChanges(
            {
                "visits": visits.frame.sortWithinPartitions("day"),
                "audiences": deltas.frame.sortWithinPartitions("window_start"),
                "charts": self.tables.fold("charts", totals),
            }
        )

    def _gained_users(self, history: DataFrame) -> DataFrame:
        """Count new users per window and item by their first visit, excluding those counted in earlier batches."""
        window_spec = "PARTITION BY item_id, user_id ORDER BY day DESC"
        return (
            history.selectExpr(
                "item_id",
                f"greatest(day - {self.days}, lead(day) OVER ({window_spec})) + 1 AS first_start",
                f"least(day, min(known_day) OVER ({window_spec}) - {self.days}) AS last_start",
            )
            .where("first_start <= last_start")
            .selectExpr(
                "explode(sequence(first_start, last_start)) AS window_start", "item_id"
            )
            .groupBy(*_WINDOW_ITEM_KEYS)
            .agg(F.expr("count(*) AS n_users"))
        )

    def result(self) -> DataFrame:
        return self.tables.read("charts").withColumn(
            "window_start", F.date_from_unix_date("window_start")
        )
