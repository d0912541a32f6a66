"""Dense linear algebra on one tile or one batch of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

QUERY, TARGET, EXCLUDED = range(3)

Metric = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MATCH_SCHEMA = pa.schema(
    [("id", pa.int64()), ("match_id", pa.int64()), ("score", pa.float64())]
)
_MAX_SCORES_PER_BATCH = 500_000


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding short vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def dot_product(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return queries @ targets.T


def euclidean_similarity(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return 1 / (1 + distance) for each pair. Pairs with a zero dot product score -inf, which excludes them."""
    dots = queries @ targets.T
    sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(targets).sum(
        axis=1
    )
    sq_dists = sq_norm_sums - 2 * dots
    # The expanded form suffers catastrophic cancellation for near-equal vectors, so compute those distances directly.
    is_close = sq_dists < 1e-3 * sq_norm_sums
    for row in np.flatnonzero(is_close.any(axis=1)):
        sq_dists[row, is_close[row]] = np.square(
            targets[is_close[row]] - queries[row]
        ).sum(axis=1)
    return np.where(dots != 0, 1 / (1 + np.sqrt(sq_dists)), -np.inf)


def top_k_in_tile(tile: pa.Table, metric: Metric, k: int, skip_self: bool) -> pa.Table:
    """Return the top ``k`` targets for each query in a tile.

    Targets are ranked by score rounded to 9 decimals, with ties broken by the smaller id.
    """
    tile = tile.sort_by("id")
    queries, targets, excluded = (
        tile.filter(pc.equal(tile["role"], role)) for role in (QUERY, TARGET, EXCLUDED)
    )
    if not len(queries) or not len(targets):
        return _MATCH_SCHEMA.empty_table()
    width = pc.max(pc.list_value_length(tile["vector"])).as_py()
    query_ids = queries["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], width)
    target_ids = targets["id"].to_numpy()
    target_vectors = to_matrix(targets["vector"], width)
    excluded = excluded.filter(
        pc.is_in(excluded["match_id"], targets["id"].combine_chunks())
    )
    excluded_rows = np.searchsorted(query_ids, excluded["id"].to_numpy())
    excluded_columns = np.searchsorted(target_ids, excluded["match_id"].to_numpy())

    matches = []
    step = max(1, _MAX_SCORES_PER_BATCH // len(targets))
    k = min(k, len(targets))
    for start in range(0, len(queries), step):
        ids = query_ids[start : start + step]
        scores = metric(query_vectors[start : start + step], target_vectors)
        excluded_slice = slice(*np.searchsorted(excluded_rows, [start, start + step]))
        scores[
            excluded_rows[excluded_slice] - start, excluded_columns[excluded_slice]
        ] = -np.inf
        if skip_self:
            scores[ids[:, None] == target_ids] = -np.inf
        rows, columns = _top_k_entries(scores, k)
        matches.append(
            pa.table(
                [ids[rows], target_ids[columns], scores[rows, columns]],
                schema=_MATCH_SCHEMA,
            )
        )
    return pa.concat_tables(matches)


def _top_k_entries(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` finite scores.

    Only scores close to or above the k-th largest are sorted.
    """
    rows, columns = np.nonzero(
        scores >= np.nan_to_num(np.partition(scores, -k, axis=1)[:, [-k]]) - 2e-9
    )
    order = np.lexsort((columns, -np.rint(scores[rows, columns] * 1e9 + 1e-6), rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]


def introduce_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Generate candidate pairs within each ``members`` list of (id, is_new, bar, vector).

    A pair is emitted if at least one member is new and its dot product exceeds the first member's threshold, ``bar``.
    """
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for size in np.unique(sizes):
            groups, step = (
                batch["members"].filter(sizes == size),
                _MAX_SCORES_PER_BATCH // size**2 + 1,
            )
            for members in (
                groups[start : start + step].flatten()
                for start in range(0, len(groups), step)
            ):
                ids, is_new, thresholds = (
                    members.field(name)
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, size, 1)
                    for name in ("id", "is_new", "bar")
                )
                vectors = to_matrix(members.field("vector")).reshape(len(ids), size, -1)
                scores = vectors @ vectors.mT
                group, left, right = pairs = np.nonzero(
                    (scores > thresholds) & (is_new | is_new.mT) & (ids != ids.mT)
                )
                yield pa.record_batch(
                    [ids[group, left, 0], ids[group, right, 0], scores[pairs]],
                    schema=_MATCH_SCHEMA,
                )


def _squared_distances(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances computed by matrix multiplication, and a conservative bound on their rounding error."""
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(centres).sum(
        axis=1
    )
    return sq_norm_sums - 2 * points @ centres.T, 1e-12 * sq_norm_sums.max(
        axis=1, keepdims=True
    )


def apply_in_chunks(
    func: Callable[..., pa.Array], centres: np.ndarray, *columns: pa.Array
) -> pa.Array:
    """Apply ``func(*columns, centres)`` in chunks of rows to bound the size of the distance matrix."""
    step = _MAX_SCORES_PER_BATCH // len(centres) + 1
    starts = range(0, max(len(columns[0]), 1), step)
    return pa.concat_arrays(
        [
            func(*(column[start : start + step] for column in columns), centres)
            for start in starts
        ]
    )


def nearest_centres(vectors: pa.Array, centres: np.ndarray, count: int) -> pa.Array:
    """Return the indices of each vector's ``count`` nearest centres, nearest first."""
    sq_dists, _ = _squared_distances(to_matrix(vectors, centres.shape[1]), centres)
    if count == 1:
        return to_vectors(sq_dists.argmin(axis=1, keepdims=True))
    return to_vectors(np.argsort(sq_dists, axis=1, kind="stable")[:, :count])


def cells_within(vectors: pa.Array, reaches: pa.Array, centres: np.ndarray) -> pa.Array:
    """Return the Voronoi cells that may lie within each vector's search radius, given by ``reaches``.

    The lower bound on a cell's distance is the distance to the hyperplane that bisects its centre and the vector's
    nearest centre.
    """
    sq_dists, error = _squared_distances(to_matrix(vectors, centres.shape[1]), centres)
    centre_sq_dists, centre_error = _squared_distances(
        centres[sq_dists.argmin(axis=1)], centres
    )
    bounds = (sq_dists - sq_dists.min(axis=1, keepdims=True) - error) / (
        2 * np.sqrt(centre_sq_dists + centre_error)
    )
    rows, cells = np.nonzero(bounds <= reaches.to_numpy()[:, None])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32), cells
    )


def partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial Gram matrix of the ``vector`` column, as (entry, value) rows."""
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = to_matrix(batch["vector"], width)
        gram += matrix.T @ matrix
    yield pa.record_batch({"entry": np.arange(width * width), "value": gram.ravel()})
