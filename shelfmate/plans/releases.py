"""Nightly neighbour list releases, promoted only if they cover enough of the live version's items."""

from __future__ import annotations

import uuid
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmate.plans.item_similarity import (
    NIGHTLY,
    TRAINING_DAYS,
    ItemSimilaritySettings,
)
from shelfmate.sources.ledger import VersionedTableStore, latest_by_key
from shelfmate.sources.scratch import materialize_to_path
from shelfmate.sources.text import (
    TextFormat,
    list_daily_folders,
    parse_folder_date,
    read_valid_preferences,
)

_DECISION_SCHEMA = """version date, n_items bigint, n_entries bigint, kept_items bigint, kept_entries bigint,
    released boolean, live_version date, attempt int"""


class ReleaseStore:
    """Versioned neighbour lists stored under one directory.

    Each run writes new lists, then records its release decision and any promotion in a single commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_coverage: Fraction = Fraction(9, 10)
    ) -> None:
        self._ledger = VersionedTableStore(
            spark, path, {"decisions": latest_by_key(["version"], "attempt")}
        )
        self._min_coverage = min_coverage

    def retrain(
        self,
        latest_folder: str,
        window_days: int = TRAINING_DAYS,
        settings: ItemSimilaritySettings = NIGHTLY,
        text: TextFormat = TextFormat(),
    ) -> dict[str, Any]:
        """Train a candidate version on the daily folders up to ``latest_folder`` and return the release decision.

        The candidate is versioned by that folder's date and is promoted if it is non-empty and meets ``min_coverage``.
        """
        spark = self._ledger.spark
        version = parse_folder_date(latest_folder)
        version_dir = f"versions/{version}-{uuid.uuid4().hex}"
        input_paths = list_daily_folders(spark, latest_folder, window_days)
        output_dir = f"{self._ledger.path}/{version_dir}"
        preferences, _ = read_valid_preferences(
            spark,
            input_paths,
            f"{output_dir}/rejected_lines",
            settings.preparation.boolean,
            text,
        )
        candidate = materialize_to_path(
            settings.train(preferences),
            f"{output_dir}/lists",
            items="count_if(rank = 1)",
        )

        live = self._ledger.fact("live")
        decision = {
            "version": version,
            "n_items": candidate.facts["items"],
            "n_entries": candidate.rows,
        }
        decision["kept_items"] = (
            self._kept(candidate.frame, "rank = 1", ["item_id"]) if live else 0
        )
        decision["kept_entries"] = (
            self._kept(candidate.frame, "true", ["item_id", "neighbour_id"])
            if live
            else 0
        )
        min_covered_items = self._min_coverage * live["n_items"] if live else 0
        decision["released"] = (
            candidate.rows > 0 and decision["kept_items"] >= min_covered_items
        )
        if decision["released"]:
            live = {
                "version": str(version),
                "folder": version_dir,
                "n_items": decision["n_items"],
            }
        decision["live_version"] = live and parse_folder_date(live["version"])
        attempt = self._ledger.fact("attempts", 0) + 1
        decision_df = spark.createDataFrame(
            [(*decision.values(), attempt)], _DECISION_SCHEMA
        ).coalesce(1)
        self._ledger.commit({"decisions": decision_df}, live=live, attempts=attempt)
        return decision

    def live_lists(self) -> DataFrame:
        if not (live := self._ledger.fact("live")):
            raise FileNotFoundError(
                f"no version has been released in {self._ledger.path}"
            )
        return self._ledger.spark.read.parquet(
            f"{self._ledger.path}/{live['folder']}/lists"
        )

    def decisions(self) -> DataFrame:
        """Return the latest release decision for each version, with its coverage counts."""
        return self._ledger.read("decisions").drop("attempt")

    def _kept(
        self, candidate_df: DataFrame, condition: str, join_keys: list[str]
    ) -> int:
        return (
            candidate_df.where(condition)
            .join(self.live_lists().where(condition), join_keys, "semi")
            .count()
        )
