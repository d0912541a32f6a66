"""Pairwise comparison within a tile: records on the row side are compared with records on the column side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa

# Bit flags for the side of its tile that a record is on. Records in diagonal tiles are on both sides.
ON_ROWS, ON_COLUMNS, ON_BOTH = 1, 2, 3

# Takes (payloads, row indices, column indices) and returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (records, row indices, column indices) for each tile containing a pair. Input must be sorted by tile."""

    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_ids = batch["tile"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(tile_ids)) + 1, len(batch)]
            ):
                yield tile_ids[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_tile_slices(), lambda item: item[0]):
        slices = [tile_slice for _, tile_slice in group]
        tile = slices[0] if len(slices) == 1 else pa.concat_batches(slices)
        sides = tile["side"].to_numpy()
        rows = np.flatnonzero(sides & ON_ROWS)
        columns = np.flatnonzero(sides & ON_COLUMNS)
        if len(tile) > 1 and len(rows) and len(columns):
            yield tile, rows, columns


def build_adjacency_matrix(
    num_nodes: int, rows: np.ndarray, columns: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Expand row-by-column matches into a symmetric adjacency matrix over all nodes, without self-loops."""
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    adjacency[rows[:, None], columns] = matches
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def min_reachable_index(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def spanning_links(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    """Yield at most one (node, other) edge per record, preserving the connected components of the matched labels."""

    def find_edges(
        tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = tile["label"].to_numpy()
        adjacency = build_adjacency_matrix(
            len(tile), rows, columns, compare(tile["payload"], rows, columns)
        )
        root_labels = labels[min_reachable_index(adjacency)]
        return labels[labels != root_labels], root_labels[labels != root_labels]

    return concat_tile_results(
        (find_edges(*tile_args) for tile_args in iter_tiles(batches)), ["node", "other"]
    )


def concat_tile_results(
    results: Iterable[tuple[np.ndarray, ...]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate per-tile result columns into record batches."""
    for chunk in batched(results, 500):
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*chunk)], names=column_names
        )
