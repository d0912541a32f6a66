"""Per-partition heavy-hitter detection in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

_BATCHES_PER_MERGE = 8


def frequent_keys(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Summarise rows (keys..., count) in at most ``capacity`` counters (Misra and Gries, 1982).

    Each counter underestimates the true count by at most total / (capacity + 1). Summaries can be merged by summing.
    """
    summary: list[pa.RecordBatch] = []
    for new_batches in batched(batches, _BATCHES_PER_MERGE):
        table = pa.Table.from_batches([*summary, *new_batches])
        keys = table.column_names[:-1]
        merged = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        summary = (
            pa.table([*merged.select(keys).columns, counts], schema=table.schema)
            .filter(counts > 0)
            .to_batches()
        )
    yield from summary
