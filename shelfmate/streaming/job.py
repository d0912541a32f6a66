"""Base classes for streaming jobs: output folder, checkpoints, and exactly-once commits of each micro-batch."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmate.sources.ledger import MergeFunction, VersionedTableStore
from shelfmate.sources.scratch import Table, materialize

# Allowed lateness: a row is on time if it is delivered on the UTC day of its event or at most this many days later.
MAX_DELAY_DAYS = 7

_start_lock = threading.Lock()


def watermark_delay(max_delay_days: int) -> str:
    """Return a watermark delay that drops no on-time rows, provided the stream is ordered by dt."""
    return f"{max_delay_days + 1} days"


@dataclass
class StreamJob(ABC):
    """A job that stores its checkpoints and tables under ``path`` and resumes from them on restart.

    ``trigger`` holds the arguments of Spark's trigger. By default the job processes all available data and stops.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and wait for it to terminate. If one query fails, the others are stopped too."""
        with self.running(*streams) as queries:
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them when the ``with`` block exits."""
        queries = self.start(*streams)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query. It copies the session config, so defaults for unset keys are applied only during startup."""
        defaults = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            # No output waits for the watermark to advance, so no-data micro-batches are unnecessary.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        writer = writer.option(
            "checkpointLocation", f"{self.path}/checkpoints/{name}"
        ).trigger(**self.trigger)
        with _start_lock:
            unset_keys = [
                key for key in defaults if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, defaults[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)

    def _append_to_files(self, stream: DataFrame, name: str) -> StreamingQuery:
        return self._launch(
            stream.writeStream.format("parquet").option("path", f"{self.path}/{name}"),
            name,
        )


class BatchChanges(NamedTuple):
    """The changes that one micro-batch makes to the job's tables; see :meth:`VersionedTableStore.commit`."""

    merge: Mapping[str, Table]
    replace: Mapping[str, Table] | None = None
    facts: Mapping[str, Any] | None = None


class TableJob(StreamJob):
    """A job that commits each micro-batch, together with its batch ID, to a :class:`VersionedTableStore`.

    ``keys`` maps each table that batches look up by key to its bucketing column.
    """

    output_mode: ClassVar[str] = "append"
    keys: ClassVar[Mapping[str, str]] = {}

    @cached_property
    def tables(self) -> VersionedTableStore:
        return VersionedTableStore(
            self.spark, f"{self.path}/tables", self.folds(), self.keys
        )

    def folds(self) -> Mapping[str, MergeFunction]:
        return {}

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def changes(self, batch: DataFrame) -> BatchChanges:
        """Compute the table changes for one micro-batch of the transformed stream."""

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        return [self._launch(writer, "tables")]

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        # Materialise replayed batches too, so that upstream stateful operators advance their state.
        batch = materialize(batch)
        if batch_id > self.tables.fact("last_batch", -1):
            merge, replace, metadata = self.changes(batch)
            self.tables.commit(merge, replace, **(metadata or {}), last_batch=batch_id)
