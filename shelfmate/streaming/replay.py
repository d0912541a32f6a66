"""Replay historical data through a streaming job for a backfill or a test run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.sources.files import Folder
from shelfmate.streaming.job import StreamJob


class FileStreamSource:
    """Partitions a table by batch number and releases each batch to a file ``stream`` on demand."""

    def __init__(self, table: DataFrame, path: str, batch_col: Column) -> None:
        self._folder = Folder(table.sparkSession, path)
        table.withColumn("waiting", batch_col).write.partitionBy("waiting").parquet(
            path
        )
        # Write an empty initial file so that even an empty table triggers one batch and produces a result.
        table.limit(0).write.parquet(f"{path}/delivered-start")
        self.delivered = f"{path}/delivered-*"
        self.stream = table.sparkSession.readStream.schema(table.schema).parquet(
            self.delivered
        )

    def deliver(self, batch_number: int) -> None:
        if self._folder.exists(f"waiting={batch_number}"):
            self._folder.rename(f"waiting={batch_number}", f"delivered-{batch_number}")


def assign_batch_number(day: Column, end_days: Sequence) -> Column:
    """Return the number of the first batch that ends on or after ``day``. Null days go to batch 0."""
    return sum(
        (F.coalesce(day > end_day, F.lit(False)).cast("int") for end_day in end_days),
        F.lit(0),
    )


def replay_as_stream(
    job: StreamJob,
    tables: Sequence[DataFrame],
    day: Column | str = "dt",
    deliveries: int = 3,
) -> DataFrame:
    """Replay tables through a new job as file streams, in order of ``day``, and return its result.

    The history is split on day boundaries into ``deliveries`` batches of roughly equal size. The job stops after
    each batch and restarts from its checkpoint for the next.
    """
    require_positive(deliveries=deliveries)
    epoch_day = F.unix_date(day)
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    end_days = (
        tables[0].agg(F.percentile_approx(epoch_day, quantiles)).first()[0]
        or [0] * deliveries
    )
    batch_col = assign_batch_number(epoch_day, end_days[:-1])
    sources = [
        FileStreamSource(table, f"{job.path}/input-{index}", batch_col)
        for index, table in enumerate(tables)
    ]
    for batch_number in range(deliveries):
        for source in sources:
            source.deliver(batch_number)
        job.run(*(source.stream for source in sources))
    return job.result()
