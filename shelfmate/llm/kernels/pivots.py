"""Pivotal prefix filter (Deng, Li and Feng, 2014) for edit distance 1, on words of at least four code points.

A word's *prefix* is its three rarest bigrams, and its *pivots* are the lowest-cost non-overlapping pair of them. One
edit changes at most one pivot. So for two words within one edit, the word whose prefix ends with the rarer bigram has
a pivot in the other word's prefix.

The edit is either after the first pivot or before the second. So either the first pivot keeps its offset from the
start or the second keeps its offset from the end, and all characters on that side (the word's *head*) also match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.llm.kernels.arrays import (
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from shelfmate.llm.kernels.texts import to_strings, code_points

# Bigrams are identified by the low bytes of their code points. Colliding bigrams are treated as the same bigram.
NUM_GRAMS = 1 << 16

_PREFIX_GRAMS = 3
_NUM_PIVOTS = 2

# A prefix also includes any later occurrences of its last bigram that a pivot could match. A pivot is at most the
# third occurrence, an edit adds at most two more before it, and at most two rarer bigrams come first.
_PREFIX_WITH_REPEATS = 7

# Candidate pair count above which a posting list is split, and the number of code points compared per batch.
_MAX_LIST_PAIRS = 32
_COMPARISON_BATCH_CHARS = 1 << 20


class WordBatch:
    """A batch of words stored as a flat array of code points with offsets."""

    def __init__(self, words: pa.Array) -> None:
        self.letters = code_points("".join(to_strings(words)))
        self.lengths = pc.utf8_length(words).to_numpy()
        self.offsets = counts_to_offsets(self.lengths)

    def bigrams(self) -> np.ndarray:
        starts = concat_ranges(self.offsets[:-1], self.lengths - 1)
        return (self.letters[starts] & 255) << 8 | self.letters[starts + 1] & 255

    def hash_ends(
        self, words: np.ndarray, head_lengths: np.ndarray, tail_lengths: np.ndarray
    ) -> np.ndarray:
        """Hash the first ``head_lengths`` and last ``tail_lengths`` code points of the words at the given indices."""
        (forward, backward), starts, ends = (
            self._running_hashes,
            self.offsets[words],
            self.offsets[words + 1],
        )
        return (
            mix64(forward[starts + head_lengths] - forward[starts])
            + backward[ends]
            - backward[ends - tail_lengths]
        )

    def common_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the common prefix and suffix lengths of each pair of words, in code points."""
        min_lengths = np.minimum(self.lengths[left], self.lengths[right])
        pair_index = parent_indices(min_lengths)
        position = concat_ranges(0, min_lengths)

        def count_matching_chars(starts: np.ndarray, direction: int) -> np.ndarray:
            left_chars, right_chars = (
                self.letters[starts[words][pair_index] + direction * position]
                for words in (left, right)
            )
            return np.minimum.reduceat(
                np.where(left_chars != right_chars, position, min_lengths[pair_index]),
                counts_to_offsets(min_lengths)[:-1],
            )

        return count_matching_chars(self.offsets[:-1], 1), count_matching_chars(
            self.offsets[1:] - 1, -1
        )

    @cached_property
    def _running_hashes(self) -> list[np.ndarray]:
        position_salts = (
            (concat_ranges(start, self.lengths) << 32).view(np.uint64)
            for start in (1, -self.lengths)
        )
        return [
            np.insert(np.cumsum(mix64(salt + self.letters)), 0, 0)
            for salt in position_salts
        ]


def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in one task's words and yield (gram, count) rows."""
    counts = np.zeros(NUM_GRAMS, np.int64)
    for batch in batches:
        counts += np.bincount(WordBatch(batch["word"]).bigrams(), minlength=NUM_GRAMS)
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def prefix_entries(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield two index entries per prefix bigram: one with ``head`` measured from the start, and one ``from_end``.

    ``last`` is the frequency rank of the last bigram in the prefix. Words that share at least ``claimed`` leading code
    points are handled by the first pivot, so the second pivot skips them.
    """
    frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))
    for batch in filter(len, batches):
        words = WordBatch(batch["word"])
        grams, word_index, position = (
            words.bigrams(),
            parent_indices(words.lengths - 1),
            concat_ranges(0, words.lengths - 1),
        )
        # Each word's bigrams occupy the same index range after sorting, so ``position`` is also the rank within a word.
        rarest_first = np.argsort(
            word_index * NUM_GRAMS + frequency_ranks[grams], kind="stable"
        )
        prefixes = np.sort(
            rarest_first[position < _PREFIX_GRAMS].reshape(-1, _PREFIX_GRAMS)
        )
        last_rank = frequency_ranks[grams[prefixes]].max(axis=1)
        pivots = select_min_cost_disjoint_bigrams(
            prefixes, counts[grams[prefixes]], _NUM_PIVOTS
        )

        extended_prefixes = rarest_first[
            (position < _PREFIX_WITH_REPEATS)
            & (frequency_ranks[grams[rarest_first]] <= last_rank[word_index])
        ]
        gram_index, from_end = np.repeat(extended_prefixes, 2), np.tile(
            [False, True], len(extended_prefixes)
        )
        first_pivot, second_pivot = pivots[word_index[gram_index]].T
        columns = {
            "from_end": from_end,
            "is_pivot": gram_index == np.where(from_end, second_pivot, first_pivot),
            "head": np.where(
                from_end,
                words.lengths[word_index[gram_index]] - position[gram_index],
                position[gram_index] + 2,
            ),
            "claimed": np.where(from_end, position[first_pivot] + 2, 0),
            "last": last_rank[word_index[gram_index]],
        }
        yield pa.record_batch(
            {name: batch[name].take(word_index[gram_index]) for name in ("id", "word")}
            | columns
        )


def select_min_cost_disjoint_bigrams(
    positions: np.ndarray, costs: np.ndarray, num_bigrams: int
) -> np.ndarray:
    """Select the ``num_bigrams`` non-overlapping bigrams with the lowest total cost from each row of sorted positions.

    Uses dynamic programming: the best selection of n bigrams ending with a given bigram is that bigram plus the best
    selection of n - 1 that ends before it starts.
    """
    can_precede = positions[:, None, :] + 2 <= positions[:, :, None]
    total_costs = costs.astype(float)
    backpointers = []
    for _ in range(num_bigrams - 1):
        candidate_costs = np.where(can_precede, total_costs[:, None, :], np.inf)
        backpointers.append(candidate_costs.argmin(axis=2))
        total_costs = costs + candidate_costs.min(axis=2)
    selected = [total_costs.argmin(axis=1, keepdims=True)]
    for predecessors in reversed(backpointers):
        selected.insert(0, np.take_along_axis(predecessors, selected[0], axis=1))
    return np.take_along_axis(positions, np.hstack(selected), axis=1)


def match_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (id_a, id_b) for word pairs within one edit.

    Entries must be sorted by posting list ``key``, with each word oriented so that its head comes first. A list's
    pivots are compared with its words of ``size`` code points. To avoid duplicates, a pair is emitted only by the list
    for which the first mismatch falls between the head and the tail.
    """
    for entries in _align_batches_to_keys(batches):
        words = WordBatch(entries["word"])
        columns = {
            name: entries[name].to_numpy(zero_copy_only=False)
            for name in entries.schema.names
            if name != "word"
        }
        ids, last_rank = columns["id"], columns["last"]
        for pivot, probe, head, tail in _generate_candidates(words, columns):
            is_ordered = (last_rank[pivot] < last_rank[probe]) | (
                last_rank[pivot] == last_rank[probe]
            ) & (ids[pivot] < ids[probe])
            pivot, probe, head, tail = (
                values[is_ordered] for values in (pivot, probe, head, tail)
            )
            prefix_length, suffix_length = words.common_ends(pivot, probe)
            is_within_one_edit = prefix_length + suffix_length + 1 >= np.maximum(
                words.lengths[pivot], words.lengths[probe]
            )
            belongs_to_list = (prefix_length >= head) & (
                (prefix_length < words.lengths[probe] - tail) | (tail == 0)
            )
            is_match = (
                is_within_one_edit
                & belongs_to_list
                & ~(
                    columns["from_end"][pivot]
                    & (suffix_length >= columns["claimed"][pivot])
                )
            )
            yield pa.record_batch(
                {"id_a": ids[pivot[is_match]], "id_b": ids[probe[is_match]]}
            )


def _generate_candidates(
    words: WordBatch, columns: dict[str, np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (pivot, probe) entry pairs that share a posting list, with that list's head and tail lengths.

    The edit must be in one half of the gap between head and tail. An oversized list is therefore split by re-keying its
    entries twice: once with the first half added to the head, and once with the second half added to the tail.
    """
    rows, key, head, tail = (
        np.arange(len(words.lengths)),
        columns["key"].view(np.uint64),
        columns["head"],
        columns["tail"],
    )
    while True:
        list_ids = np.unique(key, return_inverse=True)[1]
        is_pivot, is_probe = (
            columns["is_pivot"][rows],
            columns["size"][rows] == words.lengths[rows],
        )
        pivot_counts, probe_counts = (
            np.bincount(list_ids[mask], minlength=len(rows))
            for mask in (is_pivot, is_probe)
        )
        gap = columns["size"][rows] - head - tail
        needs_split = ((pivot_counts * probe_counts)[list_ids] > _MAX_LIST_PAIRS) & (
            gap > 1
        )

        sorted_probes = rows[is_probe][np.argsort(list_ids[is_probe])]
        active_pivots = np.flatnonzero(is_pivot & ~needs_split)
        cumulative_chars = np.cumsum(
            probe_counts[list_ids[active_pivots]] * words.lengths[rows[active_pivots]]
        )
        for chunk in np.split(
            active_pivots,
            np.flatnonzero(np.diff(cumulative_chars // _COMPARISON_BATCH_CHARS)) + 1,
        ):
            pair_counts = probe_counts[list_ids[chunk]]
            pivot_indices = np.repeat(chunk, pair_counts)
            probe_indices = concat_ranges(
                counts_to_offsets(probe_counts)[list_ids[chunk]], pair_counts
            )
            yield rows[pivot_indices], sorted_probes[probe_indices], head[
                pivot_indices
            ], tail[pivot_indices]
        if not needs_split.any():
            return

        rows, key, head, tail, gap = (
            values[needs_split] for values in (rows, key, head, tail, gap)
        )
        rows, head, tail = (
            np.tile(rows, 2),
            np.r_[head + gap // 2, head],
            np.r_[tail, tail + (gap + 1) // 2],
        )
        key = mix64(np.r_[key, ~key]) + words.hash_ends(rows, head, tail)


def _align_batches_to_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by key so that no key is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        if last_key_start := int(np.argmax(keys == keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)
