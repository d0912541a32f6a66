"""Bloom filters over a 64-bit hash column, which let most rows skip a shuffle.

Each task sends its distinct hashes, packed into arrays, to the filter's shards. The filter that detects duplicates
grows with the key count and stays distributed. Only the requested keys go into the broadcast filter, which never
exceeds ``max_bytes``. Its false positive rate is about 0.5% for up to ``max_bytes / 2`` keys and rises beyond that.
There are no false negatives, so the filter size affects shuffle volume but never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.kernels.arrays import to_matrix
from shelfmate.llm.kernels.bloom import (
    MERGED_SCHEMA,
    PARTIAL_SCHEMA,
    FilterLayout,
    deal_keys,
    merge_shards,
)

MAX_FILTER_BYTES = 64 << 20

_KEYS_PER_CELL = 4

Probe = Callable[[Column], Column]


def seen_filter(
    keys: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a Bloom filter predicate that matches all ``count`` values in the single-column DataFrame ``keys``."""
    return _build_bloom_probe(keys, count, max_bytes, only_repeated=False)


def repeat_filter(
    keys: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a Bloom filter predicate that matches all duplicated values in the single-column DataFrame ``keys``."""
    return _build_bloom_probe(keys, count, max_bytes, only_repeated=True)


def _build_bloom_probe(
    keys: DataFrame, count: int, max_bytes: int, only_repeated: bool
) -> Probe:
    num_cells = max(1, count // _KEYS_PER_CELL)
    num_words = max(1, min(num_cells, max_bytes // 8))
    layout = FilterLayout(
        num_words, layers=math.ceil(num_cells / num_words) if only_repeated else 1
    )
    merged_shards = (
        keys.mapInArrow(partial(deal_keys, layout=layout), PARTIAL_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(merge_shards, layout=layout, only_repeated=only_repeated),
            MERGED_SCHEMA,
        )
    )
    bitmap = np.zeros((layout.shards, layout.shard_words), np.int64)
    for batch in filter(len, merged_shards.toArrow().to_batches()):
        bitmap[batch["shard"].to_numpy()] = to_matrix(batch["words"])
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(
        bitmap.ravel()[:num_words]
    )

    def might_contain(candidates: pa.Array) -> pa.Array:
        return pa.array(layout.contains(broadcast_bitmap.value, candidates.to_numpy()))

    return F.arrow_udf(might_contain, "boolean")
