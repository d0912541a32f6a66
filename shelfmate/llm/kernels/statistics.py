"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.llm.kernels.arrays import counts_to_offsets, parent_indices
from shelfmate.llm.kernels.texts import (
    TextParts,
    to_strings,
    code_points,
    split_lines,
    split_words,
)

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "exclamation",
    "pause",
    "symbol",
    "control",
)
_PART_STATISTICS = (
    "count",
    "mean_length",
    "length_spread",
    "short",
    "distinct",
    "commonest",
    "echoes",
    "repeated",
)

STATISTICS = (
    "characters",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    *(f"{kind}_runs" for kind in CHARACTER_KINDS),
    *(f"word_{name}" for name in _PART_STATISTICS),
    *(f"line_{name}" for name in _PART_STATISTICS),
)

_CHARACTERS_AT_ONCE = 1 << 20

_PUNCTUATION = {
    "stop": ".。…",
    "exclamation": "!?¡¿！？",
    "pause": ",;:'\"()-–—‘’“”«»，、",
}
_CATEGORIES = {"Lu": "upper", "L": "lower", "M": "lower", "N": "digit", "C": "control"}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in :data:`STATISTICS`."""
    columns = [
        *_character_statistics(texts),
        *_part_statistics(split_words(texts), short=3),
        *_part_statistics(split_lines(texts), short=30),
    ]
    return np.column_stack(columns).astype(np.float32)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    category = unicodedata.category(character)
    default_kind = _CATEGORIES.get(category) or _CATEGORIES.get(category[0], "symbol")
    return next(
        (kind for kind, marks in _PUNCTUATION.items() if character in marks),
        default_kind,
    )


def _classify_code_points(codepoints: np.ndarray) -> np.ndarray:
    kind_lookup = np.zeros(codepoints.max() + 1, np.uint8)
    kind_lookup[codepoints] = 1
    distinct_codepoints = np.flatnonzero(kind_lookup)
    kind_lookup[distinct_codepoints] = [
        CHARACTER_KINDS.index(_classify_character(chr(cp)))
        for cp in distinct_codepoints
    ]
    return kind_lookup[codepoints]


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Return text lengths and, per kind, the fractions of characters that are of that kind and that continue a run."""
    lengths = pc.utf8_length(texts).to_numpy()
    joined = "".join(to_strings(texts))
    offsets = counts_to_offsets(lengths)
    bins_per_text = 2 * len(CHARACTER_KINDS)
    counts = np.zeros((len(texts), len(CHARACTER_KINDS), 2), np.int64)
    prev_kind = np.uint8(0)
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        kinds = _classify_code_points(
            code_points(joined[start : start + _CHARACTERS_AT_ONCE])
        )
        in_run = np.diff(kinds, prepend=prev_kind) == 0
        prev_kind = kinds[-1]
        local_offsets = offsets - start
        in_run[local_offsets[(local_offsets >= 0) & (local_offsets < len(kinds))]] = (
            False
        )
        bin_offsets = np.repeat(
            bins_per_text * np.arange(len(texts)),
            np.diff(np.clip(local_offsets, 0, len(kinds))),
        )
        counts += np.bincount(
            bin_offsets + (2 * kinds + in_run), minlength=counts.size
        ).reshape(counts.shape)
    fractions = counts / np.maximum(lengths, 1)[:, None, None]
    return [lengths, *fractions.sum(axis=2).T, *fractions[:, :, 1].T]


def _part_statistics(parts: TextParts, short: int) -> list[np.ndarray]:
    """Compute length and repetition statistics over words or lines. Every text must have at least one."""
    starts = counts_to_offsets(parts.counts)[:-1]
    text_idx = parent_indices(parts.counts)
    dictionary_lengths = pc.utf8_length(parts.spellings).to_numpy().astype(float)
    lengths = dictionary_lengths[parts.codes]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=float) / parts.counts

    keys = text_idx << 32 | parts.codes
    distinct_keys, key_counts = np.unique(keys, return_counts=True)
    distinct_starts = np.searchsorted(distinct_keys, np.arange(len(starts)) << 32)
    duplicate_chars = np.add.reduceat(
        (key_counts - 1) * dictionary_lengths[distinct_keys & 0xFFFFFFFF],
        distinct_starts,
    )
    mean_length = mean_per_text(lengths)
    return [
        parts.counts,
        mean_length,
        np.sqrt(mean_per_text((lengths - mean_length[text_idx]) ** 2)),
        mean_per_text(lengths <= short),
        np.diff(distinct_starts, append=len(distinct_keys)) / parts.counts,
        np.maximum.reduceat(key_counts, distinct_starts) / parts.counts,
        mean_per_text(np.diff(keys, prepend=-1) == 0),
        duplicate_chars / np.maximum(mean_length * parts.counts, 1),
    ]
