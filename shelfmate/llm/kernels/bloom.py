"""Blocked Bloom filters with duplicate key detection.

Each key sets one bit in each of the four 16-bit lanes of a single word (Putze et al., 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from shelfmate.llm.kernels.arrays import to_list_array, mix64

PARTIAL_SCHEMA = "shard bigint, keys array<bigint>"
MERGED_SCHEMA = "shard bigint, words array<bigint>"

_LANES = 4
_SHARD_WORDS = 1024


@dataclass(frozen=True)
class FilterLayout:
    """Layout of a filter with ``words`` words, each of which is spread over ``layers`` cells during the build."""

    words: int
    layers: int

    @property
    def shard_words(self) -> int:
        return min(self.words, _SHARD_WORDS)

    @property
    def shard_cells(self) -> int:
        return self.shard_words * self.layers

    @property
    def shards(self) -> int:
        return -(-self.words // self.shard_words)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and bit mask of each key."""
        lane_masks = np.uint16(1) << (mix64(keys.view(np.uint64)).view(np.uint16) & 15)
        return keys % (self.words * self.layers), lane_masks.view(np.int64)

    def contains(self, bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
        cell_indices, masks = self.locate(keys)
        return bitmap[cell_indices // self.layers] & masks == masks


class _BloomFilterPair:
    """Two Bloom filters: one for all inserted keys, and one for keys that already tested positive on insertion."""

    def __init__(self, cells: int) -> None:
        self.seen = np.zeros(cells, np.int64)
        self.repeated = np.zeros(cells, np.int64)

    def add(self, cell_indices: np.ndarray, masks: np.ndarray) -> None:
        """Insert keys by cell and bit mask. A key can be a duplicate only if its bit is already set in every lane."""
        while len(cell_indices):
            unique_cells, first_indices = np.unique(cell_indices, return_index=True)
            shared_bits = self.seen[unique_cells] & masks[first_indices]
            self.repeated[unique_cells] |= shared_bits * shared_bits.view(
                np.uint16
            ).reshape(-1, _LANES).all(axis=1)
            self.seen[unique_cells] |= masks[first_indices]
            cell_indices = np.delete(cell_indices, first_indices)
            masks = np.delete(masks, first_indices)


def deal_keys(
    batches: Iterator[pa.RecordBatch], layout: FilterLayout
) -> Iterator[pa.RecordBatch]:
    """Group one task's keys by shard, keeping at most two copies of each.

    The keys are emitted directly because they are much smaller than the task's partial filters would be.
    """
    input_keys = pa.chunked_array([batch.column(0) for batch in batches], pa.int64())
    keys, counts = np.unique(input_keys.to_numpy(), return_counts=True)
    keys = np.repeat(keys, np.minimum(counts, 2))
    shards = layout.locate(keys)[0] // layout.shard_cells
    order = np.argsort(shards, kind="stable")
    unique_shards, starts = np.unique(shards[order], return_index=True)
    yield pa.record_batch(
        {
            "shard": unique_shards,
            "keys": pa.ListArray.from_arrays([*starts, len(keys)], keys[order]),
        }
    )


def merge_shards(
    batches: Iterator[pa.RecordBatch], layout: FilterLayout, only_repeated: bool
) -> Iterator[pa.RecordBatch]:
    """Build each shard's filter words from key lists sorted by shard, holding one shard in memory at a time."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for shard, shard_rows in groupby(rows, lambda row: row[0].as_py()):
        filters = _BloomFilterPair(layout.shard_cells)
        for _, keys in shard_rows:
            cell_indices, masks = layout.locate(keys.values.to_numpy())
            filters.add(cell_indices % layout.shard_cells, masks)
        cells = filters.repeated if only_repeated else filters.seen
        words = np.bitwise_or.reduce(cells.reshape(1, -1, layout.layers), axis=2)
        yield pa.record_batch({"shard": [shard], "words": to_list_array(words)})
