"""Binary codes via iterative quantisation (Gong and Lazebnik, 2011) and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfmate.llm.kernels.arrays import to_list_array, to_matrix
from shelfmate.llm.kernels.tiles import (
    build_adjacency_matrix,
    iter_tiles,
    min_reachable_index,
    concat_tile_results,
)

# Comparing codes costs far less than shuffling them, so larger buckets in fewer hash tables are cheaper.
_BUCKET_VECTORS = 128

# Maximum length of the code prefix that is replicated to every hash table for screening.
_SCREENED_BITS = 256

# Pseudo-count that shrinks the mean towards the origin, keeping it away from the vectors of a very small sample.
_ORIGIN_WEIGHT = 16

_MAX_KEY_BITS = 31
_MAX_TABLES = 256
_ITERATIONS = 25
_TRIAL_PAIRS = 4096

# Minimum number of neighbouring sample vectors that form a dense cluster.
_DENSE_SPOT = 8

# Minimum sample size for learning a rotation; smaller samples overfit.
_LEAST_SAMPLE = 256


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as one key per hash table; the keys are substrings of a single binary code.

    Pairs whose Hamming distance over the first ``screened`` keys exceeds ``radius`` are not reranked. ``centres``
    holds the centroids of dense clusters in the data.
    """

    threshold: float
    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    screened: int
    radius: int
    centres: np.ndarray

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return a (keys, screened, radius, core) struct for each vector of this quantiser's dimension.

        ``core`` identifies the centroid, if any, within half the threshold angle of the vector. Any two vectors with
        the same core therefore meet the similarity threshold.
        """
        unit_vectors = normalize_rows(to_matrix(vectors))
        in_core = (
            unit_vectors @ self.centres.T > np.sqrt((1 + self.threshold) / 2) + 1e-9
        )
        core_idx = np.column_stack([in_core, np.ones(len(unit_vectors), bool)]).argmax(
            axis=1
        )
        keys = _keys((unit_vectors - self.mean) @ self.projection > 0, self.key_bits)
        # Store the dimension in the high bits so that core ids from different quantisers do not collide.
        core_ids = pa.array(
            core_idx + (len(self.mean) << 32), mask=core_idx == len(self.centres)
        )
        screening_cols = (
            np.full(len(unit_vectors), value, np.int32)
            for value in (self.screened, self.radius)
        )
        return pa.StructArray.from_arrays(
            [to_list_array(keys), *screening_cols, core_ids],
            ["keys", "screened", "radius", "core"],
        )


@dataclass(frozen=True)
class Codebook:
    """Provides one quantiser per vector dimension, so that every vector is encoded without truncation.

    Dimensions that are common in the sample use a ``learned`` quantiser. Any other dimension is assumed to have at
    most about ``others`` vectors and falls back to random hyperplanes, whose recall depends only on the threshold.
    """

    learned: Mapping[int, Quantiser]
    threshold: float
    recall: float
    others: int

    def encode(self, vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = [
            self._for_length(length).encode(vectors.filter(lengths == length))
            for length in np.unique(lengths)
        ]
        return pa.concat_arrays(codes).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    def _for_length(self, length: int) -> Quantiser:
        if length in self.learned:
            return self.learned[length]
        flip_prob = np.arccos(self.threshold) / np.pi
        key_bits, num_tables = _choose_table_shape(
            np.array([1 - flip_prob]), self.others, (1 - self.recall) / 2
        )
        num_screened = min(num_tables, _SCREENED_BITS // key_bits)
        expected_distance = num_screened * key_bits * flip_prob
        hyperplanes = np.random.default_rng(length).standard_normal(
            (length, key_bits * num_tables), np.float32
        )
        radius = int(np.ceil(expected_distance + 4 * np.sqrt(expected_distance)))
        return Quantiser(
            self.threshold,
            np.zeros(length),
            hyperplanes,
            key_bits,
            num_screened,
            radius,
            np.zeros((0, length)),
        )


def fit_codebook(
    sample: pa.Array, num_vectors: int, threshold: float, recall: float
) -> Codebook:
    """Fit a quantiser for each dimension that is well sampled, or whose samples cover most of the dataset.

    ``sample`` must be drawn uniformly from the ``num_vectors`` vectors in the dataset.
    """
    lengths = sample.value_lengths().to_numpy()
    quantisers = {}
    sample_weight = max(num_vectors / max(len(sample), 1), 1)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        if count >= min(_LEAST_SAMPLE, 0.75 * num_vectors):
            subset = to_matrix(sample.filter(lengths == length))
            quantisers[int(length)] = fit_quantiser(
                subset, int(count * sample_weight), threshold, recall
            )
    return Codebook(
        quantisers,
        threshold,
        recall,
        int(min(_LEAST_SAMPLE, len(sample) + 1) * sample_weight),
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, rescaling first so that squaring cannot overflow."""
    scaled = np.ldexp(
        matrix.astype(float), -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser for a dataset of ``num_vectors`` vectors from a sample of it.

    Keys are long enough to keep buckets small. Calibration pairs exactly at the similarity threshold determine the
    number of hash tables and when to stop training: a fraction ``recall`` of them must collide in at least one table.
    """
    rng = np.random.default_rng(0)
    centroids, collapsed = _find_dense_clusters(normalize_rows(sample), threshold)
    mean = collapsed.sum(axis=0) / (len(collapsed) + _ORIGIN_WEIGHT)
    variances, components = np.linalg.eigh((collapsed - mean).T @ (collapsed - mean))
    components = components[
        :, -max(64, np.count_nonzero(np.cumsum(variances) >= 0.05 * variances.sum())) :
    ]
    projected, *pairs = (
        (rows - mean) @ components
        for rows in (collapsed, *_generate_calibration_pairs(collapsed, threshold, rng))
    )

    bit_match_prob = (
        1
        - np.arccos(
            np.clip(
                np.sum(normalize_rows(pairs[0]) * normalize_rows(pairs[1]), axis=1),
                -1,
                1,
            )
        )
        / np.pi
    )
    key_bits, num_tables = _choose_table_shape(
        bit_match_prob, num_vectors, (1 - recall) / 2
    )

    def xor_pair_keys(rotation: np.ndarray) -> np.ndarray:
        return _keys((pairs[0] @ rotation > 0) != (pairs[1] @ rotation > 0), key_bits)

    rotation = _nearest_rotation(
        rng.normal(size=(components.shape[1], key_bits * num_tables))
    )
    for _ in range(_ITERATIONS):
        next_rotation = _nearest_rotation(
            projected.T @ np.sign(projected @ rotation) + rotation
        )
        if (xor_pair_keys(next_rotation) == 0).any(axis=1).mean() < recall:
            break
        rotation = next_rotation
    num_screened = min(num_tables, _SCREENED_BITS // key_bits)
    radius = int(
        np.bitwise_count(xor_pair_keys(rotation)[:, :num_screened]).sum(axis=1).max()
    )
    return Quantiser(
        threshold,
        mean,
        components @ rotation,
        key_bits,
        num_screened,
        radius,
        centroids,
    )


def _find_dense_clusters(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense cluster centroids, and the sample with each cluster collapsed to its centroid to avoid bias."""
    is_neighbour = np.concatenate(
        [
            chunk @ unit_vectors.T >= threshold
            for chunk in np.array_split(unit_vectors, 16)
        ]
    )
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = np.zeros((0, unit_vectors.shape[1]))
    for seed in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if (
            unassigned[seed]
            and np.count_nonzero(cluster := is_neighbour[seed] & unassigned)
            >= _DENSE_SPOT
        ):
            centroids = np.vstack(
                [
                    centroids,
                    normalize_rows(unit_vectors[cluster].mean(axis=0, keepdims=True)),
                ]
            )
            unassigned &= ~cluster
    return centroids, np.vstack([centroids, unit_vectors[unassigned]])


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair random sample vectors with copies rotated by the threshold angle, roughly towards another sample vector."""
    anchors, targets = (
        unit_vectors[rng.integers(len(unit_vectors), size=_TRIAL_PAIRS)]
        for _ in range(2)
    )
    targets = targets + rng.normal(
        0, 0.1 / np.sqrt(unit_vectors.shape[1]), targets.shape
    )
    orthogonal = targets - np.sum(targets * anchors, axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal


def _choose_table_shape(
    bit_match_prob: np.ndarray, num_vectors: int, max_miss_rate: float
) -> tuple[int, int]:
    """Return the longest useful key length and the fewest hash tables that keep misses within ``max_miss_rate``."""
    max_key_bits = int(
        np.clip(np.ceil(np.log2(num_vectors / _BUCKET_VECTORS)), 4, _MAX_KEY_BITS)
    )
    for key_bits in range(max_key_bits, 0, -1):
        for num_tables in range(1, _MAX_TABLES + 1):
            if np.mean((1 - bit_match_prob**key_bits) ** num_tables) <= max_miss_rate:
                return key_bits, num_tables
    raise ValueError("no number of tables reaches this recall")


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _keys(bits: np.ndarray, key_bits: int) -> np.ndarray:
    return (bits.reshape(len(bits), -1, key_bits) @ (1 << np.arange(key_bits))).astype(
        np.int32
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the adjacency matrix of pairs within the Hamming radius that share no core and no earlier table's key.

    Only the keys present in ``tile`` are checked. With full codes, each pair is a candidate in at most one table.
    """
    keys = to_matrix(tile["keys"])
    core_ids = tile["core"].to_numpy()
    table_idx, num_screened, radius = (
        tile[name][0].as_py() for name in ("table", "screened", "radius")
    )
    key_xor = keys[rows, None] ^ keys[columns]
    within_radius = (
        np.bitwise_count(key_xor[:, :, :num_screened]).sum(axis=2, dtype=np.uint16)
        <= radius
    )
    is_new_pair = key_xor[:, :, :table_idx].all(axis=2) & (
        (core_ids[rows, None] != core_ids[columns]) | (core_ids[columns] < 0)
    )
    return build_adjacency_matrix(len(tile), rows, columns, within_radius & is_new_pair)


def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (tile, side, table, node) for the records that belong to at least one candidate pair."""
    column_names = ["tile", "side", "table", "node"]

    def screen_tile(
        tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_candidate = _find_candidate_pairs(tile, rows, columns).any(axis=1)
        return tuple(tile[name].to_numpy()[is_candidate] for name in column_names)

    return concat_tile_results(
        (screen_tile(*tile_args) for tile_args in iter_tiles(batches)), column_names
    )


def rerank_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact cosine similarity and yield (node, other, links) for each record in a tile.

    ``other`` is the first node of the record's connected component within the tile, and ``links`` is its number of
    verified matches, weighted by their ``copies``.
    """

    def rerank_tile(
        tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        unit_vectors = normalize_rows(to_matrix(tile["vector"]))
        nodes = tile["node"].to_numpy()
        adjacency = build_adjacency_matrix(
            len(tile),
            rows,
            columns,
            unit_vectors[rows] @ unit_vectors[columns].T >= threshold,
        )
        adjacency &= _find_candidate_pairs(tile, rows, columns)
        return (
            nodes,
            nodes[min_reachable_index(adjacency)],
            adjacency @ tile["copies"].to_numpy(),
        )

    return concat_tile_results(
        (rerank_tile(*tile_args) for tile_args in iter_tiles(batches)),
        ["node", "other", "links"],
    )
