"""Utilities for rebatching texts by size and splitting them into words or lines."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per batch sent by Spark, and per slice of that batch processed at a time.
MAX_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

# Fixed per-row overhead, which also bounds the row count of a slice of very short texts.
_ROW_BYTES = 512

# Matches a space or newline followed by a byte that cannot start a UTF-8 whitespace character.
_BEFORE_WORD = re.compile(rb"[ \n](?=[!-~\xc3-\xe0\xe4-\xf4])")


def rebatch_by_size(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches into slices of about ``target_bytes``. Individual texts are never split."""
    for texts in filter(len, batches):
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
        split_points = (
            np.flatnonzero(
                np.diff(
                    (cumulative_bytes - 1)
                    * round(cumulative_bytes[-1] / target_bytes)
                    // cumulative_bytes[-1]
                )
            )
            + 1
        )
        for start, stop in pairwise([0, *split_points, len(texts)]):
            yield texts[start:stop]


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines: ``codes`` index into ``spellings``, and text i has ``counts[i]`` codes."""

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def _encode_parts(list_array: pa.Array) -> TextParts:
    encoded = list_array.flatten().dictionary_encode()
    return TextParts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        list_array.value_lengths().to_numpy(),
    )


def split_words(texts: pa.Array, piece_bytes: int = SLICE_BYTES) -> TextParts:
    """Lowercase texts and split them on whitespace. A blank text produces one empty word.

    Long texts are processed in chunks, so only their distinct words are held in memory all at once.
    """
    chunks, chunk_starts = _split_at_word_boundaries(
        pc.utf8_trim_whitespace(texts), piece_bytes
    )
    parts = [
        _encode_parts(
            pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(batch)))
        )
        for batch in rebatch_by_size([chunks], 2 * piece_bytes)
    ]
    encoded = pa.chunked_array(
        pa.DictionaryArray.from_arrays(part.codes, part.spellings) for part in parts
    )
    encoded = encoded.unify_dictionaries().combine_chunks()
    counts = np.concatenate([part.counts for part in parts])
    return TextParts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.add.reduceat(counts, chunk_starts),
    )


def _split_at_word_boundaries(
    texts: pa.Array, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of about ``chunk_bytes``; return the chunks and the index of each text's first chunk."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    split_points = []
    for text_idx in np.flatnonzero(np.diff(offsets) > chunk_bytes):
        position = offsets[text_idx]
        while match := _BEFORE_WORD.search(
            data_buffer, position + chunk_bytes, offsets[text_idx + 1]
        ):
            split_points.append(position := match.end())
    chunk_offsets = np.sort(np.concatenate([offsets, np.array(split_points, np.int64)]))
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return chunks, np.arange(len(texts)) + np.searchsorted(split_points, offsets[:-1])


def split_lines(texts: pa.Array) -> TextParts:
    return _encode_parts(pc.split_pattern(texts, "\n"))


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
