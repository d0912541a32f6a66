"""BagMinHash (Ertl, 2018) signatures and exact weighted Jaccard similarity for count-weighted word shingles.

Each unit of a shingle's weight (a *level*) has a rate-1 Poisson process whose points are assigned to random slots.
Each signature slot keeps the earliest point across all levels in the bag. Two bags therefore match in a slot with
probability (sum of minimum weights) / (sum of maximum weights).

Slot minima and intersection sizes can both be accumulated incrementally. Only a text's hashes are held in memory in
full, at eight bytes per word; everything else is processed one hash range at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfmate.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_matrix,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from shelfmate.llm.kernels.texts import to_strings, split_words

# Each slot stores one byte of its point's hash, so a band fits in one 64-bit word.
BAND_SLOTS = 8

# Number of shingles processed at a time.
PART_SHINGLES = 1 << 18

_SLOT_BITS = 24
_MATRIX_CELLS = 1 << 20


class ShingleBags(NamedTuple):
    """Distinct shingles of a batch of texts, as parallel arrays of text index, shingle hash and count in that text."""

    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


class Shingles:
    """Hashed shingles of a batch of texts. Iterating yields their bags, one hash range at a time.

    ``sizes`` holds the shingle count of each text. A text with fewer than ``width`` words, including an empty text,
    produces a single shingle.
    """

    def __init__(
        self, texts: pa.Array, width: int, part_size: int = PART_SHINGLES
    ) -> None:
        vocabulary, word_ids, word_counts = split_words(texts)
        vocabulary_chunks = (
            to_strings(vocabulary[start : start + part_size])
            for start in range(0, len(vocabulary), part_size)
        )
        vocabulary_hashes = np.fromiter(
            chain(
                map(xxhash.xxh3_64_intdigest, chain.from_iterable(vocabulary_chunks)),
                [0],
            ),
            np.uint64,
        )
        word_ids = np.insert(
            word_ids,
            np.repeat(np.cumsum(word_counts), np.maximum(width - word_counts, 0)),
            len(vocabulary),
        )
        rolling_hashes = np.zeros(len(word_ids) - width + 1, np.uint64)
        for start in range(0, len(rolling_hashes), part_size):
            chunk = rolling_hashes[start : start + part_size]
            word_hashes = vocabulary_hashes[
                word_ids[start : start + part_size + width - 1]
            ]
            for shift in range(width):
                chunk *= GOLDEN_RATIO_64
                chunk += word_hashes[shift : shift + len(chunk)]

        self.sizes = np.maximum(word_counts - width + 1, 1).astype(np.int64)
        self._part_size = part_size
        self._runs = [
            rolling_hashes[start : start + size]
            for start, size in zip(
                counts_to_offsets(self.sizes + width - 1), self.sizes
            )
        ]
        for run in self._runs:
            run.sort()

    def __iter__(self) -> Iterator[ShingleBags]:
        for runs in self.parts():
            hashes = np.concatenate(runs)
            offsets = counts_to_offsets(list(map(len, runs)))
            is_boundary = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            yield ShingleBags(
                parent_indices(np.diff(boundaries.searchsorted(offsets))),
                hashes[boundaries[:-1]],
                np.diff(boundaries),
            )

    def parts(self) -> Iterable[Sequence[np.ndarray]]:
        """Range-partition the hashes and return each text's hashes per range, skipping empty ranges."""
        num_parts = -(-int(self.sizes.sum()) // self._part_size)
        if num_parts == 1:
            return [self._runs]
        range_bounds = np.arange(1, num_parts, dtype=np.uint64) * np.uint64(
            2**64 // num_parts
        )
        parts = zip(
            *(np.split(run, run.searchsorted(range_bounds)) for run in self._runs)
        )
        return (runs for runs in parts if any(map(len, runs)))

    def tell_repeats_apart(self) -> None:
        """Convert the bags to sets in place by giving each occurrence of a shingle in a text a distinct hash."""
        for run in self._runs:
            if (run[1:] == run[:-1]).any():
                # Iterate in reverse so that the prefix being binary-searched is still sorted.
                for start in reversed(range(0, len(run), self._part_size)):
                    chunk = run[start : start + self._part_size]
                    occurrence_index = np.arange(start, start + len(chunk)) - run[
                        : start + len(chunk)
                    ].searchsorted(chunk)
                    chunk += GOLDEN_RATIO_64 * occurrence_index.view(np.uint64)
                run.sort()


def compute_text_signatures(
    texts: pa.Array, width: int, num_bands: int, part_size: int = PART_SHINGLES
) -> np.ndarray:
    """Return a signature of ``num_bands`` 64-bit words for each text."""
    shingles = Shingles(texts, width, part_size)
    return compute_signatures(shingles, shingles.sizes, num_bands)


def compute_signatures(
    parts: Iterable[ShingleBags], total_weights: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return a signature of ``num_bands`` 64-bit words for each bag. ``parts`` must support repeated iteration.

    Points are sampled up to a time horizon that is expected to fill every slot. If any of a bag's slots lies beyond
    the horizon, the bag is retried with the horizon doubled, so the result is the same as with no horizon.
    """
    num_slots = num_bands * BAND_SLOTS
    min_times = np.full((len(total_weights), num_slots), np.inf)
    horizon = num_slots * (np.log(num_slots) + 2) / total_weights
    is_pending = np.ones(len(total_weights), bool)
    while is_pending.any():
        for bags in parts:
            if (mask := is_pending[bags.owner]).any():
                _draw_points(
                    *_find_levels_before_horizon(
                        ShingleBags(*(column[mask] for column in bags)), horizon
                    ),
                    horizon,
                    min_times,
                )
        is_pending = min_times.max(axis=1) >= horizon
        horizon = 2 * horizon
    return mix64(min_times.view(np.uint64)).astype(np.uint8).view(np.int64)


def _find_levels_before_horizon(
    bags: ShingleBags, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the bag index, seed and first arrival time of each level whose first point is before the horizon.

    The search starts with one process for each of the ranges [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each process is
    split in two: one half inherits the first point, and the other adds a new waiting time to it. Halves that start too
    late or lie above the shingle's weight are pruned, so a high-weight shingle does not cost one step per unit.
    """
    num_ranges = np.frexp(bags.weight - 1)[1] + 1
    shingle_index = parent_indices(num_ranges)
    range_start = (1 << concat_ranges(0, num_ranges)) >> 1
    bag_index = bags.owner[shingle_index]
    width = np.maximum(range_start, 1)
    remaining_weight = bags.weight[shingle_index] - range_start
    seed = mix64(bags.shingle[shingle_index] + range_start.view(np.uint64))
    time = _exponential_waiting_time(seed) / width
    levels = []
    while len(seed):
        is_active = (time < horizon[bag_index]) & (remaining_weight > 0)
        leaves = np.flatnonzero(is_active & (width == 1))
        to_split = np.flatnonzero(is_active & (width > 1))
        levels.append((bag_index[leaves], seed[leaves], time[leaves]))
        parent = np.repeat(to_split, 2)
        is_upper = np.tile([False, True], len(to_split))
        inherits_point = (seed[parent] & 1) == is_upper
        bag_index = bag_index[parent]
        width = width[parent] // 2
        seed = mix64(seed[parent] + GOLDEN_RATIO_64 + is_upper)
        remaining_weight = remaining_weight[parent] - is_upper * width
        time = time[parent] + np.where(
            inherits_point, 0, _exponential_waiting_time(seed) / width
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _draw_points(
    bag_index: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
    min_times: np.ndarray,
) -> None:
    """Sample each level's points up to the horizon, in batches of increasing size, and update ``min_times`` in place."""
    num_slots, num_drawn = min_times.shape[1], 0
    while len(seed):
        batch_size = 1 + num_drawn // 2
        random_bits = mix64(
            seed
            + GOLDEN_RATIO_64
            * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        slot = (
            (random_bits.view(np.int64) & ((1 << _SLOT_BITS) - 1)) * num_slots
        ) >> _SLOT_BITS
        for flat_indices, waiting_times in zip(
            slot + bag_index * num_slots, _exponential_waiting_time(random_bits)
        ):
            np.minimum.at(min_times.ravel(), flat_indices, time)
            time = time + waiting_times
        active = np.flatnonzero(time < horizon[bag_index])
        bag_index = bag_index[active]
        seed = seed[active]
        time = time[active]
        num_drawn = num_drawn + batch_size


def _exponential_waiting_time(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(
        ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


def signatures_agree(
    payloads: pa.Array, rows: np.ndarray, columns: np.ndarray, least_slots: int
) -> np.ndarray:
    """Return a boolean matrix marking the signature pairs that match in at least ``least_slots`` slots."""
    slots = to_matrix(payloads).view(np.uint8)
    right_slots = slots[columns]
    chunk_size = max(1, _MATRIX_CELLS // (len(columns) * slots.shape[1]))
    matches = (
        (slots[rows[start : start + chunk_size], None] == right_slots).view(np.uint64)
        for start in range(0, len(rows), chunk_size)
    )
    return (
        np.concatenate(
            [np.bitwise_count(words).sum(axis=2, dtype=np.uint16) for words in matches]
        )
        >= least_slots
    )


def similarities(
    texts: pa.Array,
    rows: np.ndarray,
    columns: np.ndarray,
    width: int,
    part_size: int = PART_SHINGLES,
) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix between the texts indexed by ``rows`` and by ``columns``."""
    shingles = Shingles(texts, width, part_size)
    shingles.tell_repeats_apart()
    intersection = sum(
        _intersection_sizes(sets, rows, columns) for sets in shingles.parts()
    )
    union = shingles.sizes[rows, None] + shingles.sizes[columns] - intersection
    return np.where(rows[:, None] == columns, 1.0, intersection / union)


def _intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    set_index = parent_indices(list(map(len, sets)))
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(
        np.flatnonzero(np.diff(elements[order])), prepend=-1, append=len(elements) - 1
    )
    set_ids = set_index[order[np.repeat(frequencies > 1, frequencies)]]
    element_ids = parent_indices(frequencies[frequencies > 1])

    intersection = np.zeros((len(rows), len(columns)))
    chunk_size = _MATRIX_CELLS // len(sets)
    for start, stop in pairwise(
        [
            *np.flatnonzero(np.diff(element_ids // chunk_size, prepend=-1)),
            len(element_ids),
        ]
    ):
        membership = np.zeros(
            (len(sets), element_ids[stop - 1] % chunk_size + 1), np.float32
        )
        membership[set_ids[start:stop], element_ids[start:stop] % chunk_size] = 1
        intersection += membership[rows] @ membership[columns].T
    return intersection


def texts_overlap(
    texts: pa.Array, rows: np.ndarray, columns: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the text pairs whose weighted Jaccard similarity is at least ``threshold``."""
    return similarities(texts, rows, columns, width) >= threshold
