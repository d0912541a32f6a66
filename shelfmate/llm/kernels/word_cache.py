"""Tokenisation with a word-level cache.

A byte-level tokenizer never merges a space with preceding non-whitespace text, nor a full stop or comma with a
preceding letter. Texts can therefore be split at these boundaries, and each distinct segment (usually a word with its
leading space) only needs to be tokenised once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.llm.kernels.arrays import counts_to_offsets
from shelfmate.llm.kernels.texts import MAX_BATCH_BYTES, to_strings, rebatch_by_size

EncodeWords = Callable[[list[str]], Iterable[list[int]]]

_CACHE_BYTES = 16 << 20

# Lookup table of the bytes that can end a UTF-8 whitespace character. U+3000 is the highest such code point.
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Lookup table indexed by (previous byte, next byte): whether a text can be split between them.
_IS_SPLIT_POINT = np.zeros((256, 256), bool)
_IS_SPLIT_POINT[~_IS_SPACE_LAST_BYTE, ord(" ")] = True
_IS_SPLIT_POINT[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True


def encode_by_word(
    batches: Iterator[pa.Array], encode_words: EncodeWords
) -> Iterator[pa.Array]:
    """Yield the token ids of each text, calling ``encode_words`` only for cache misses."""
    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.list_(pa.int32())
    )
    for texts in rebatch_by_size(batches, MAX_BATCH_BYTES):
        # Evict the newer half of the cache, since frequent words tend to be inserted first.
        while cached_words.nbytes + cached_ids.nbytes > _CACHE_BYTES:
            cached_words, cached_ids = (
                cached_words[: len(cached_ids) // 2],
                cached_ids[: len(cached_ids) // 2],
            )
        words, word_offsets = _split_into_words(texts)
        # Build the hash table on the batch's words and probe it with the cache, which keeps the table small.
        batch_idx = pc.index_in(cached_words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1, np.int32)
        cache_idx[batch_idx.drop_null()] = np.flatnonzero(batch_idx.is_valid())
        new_words = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))

        new_ids = (
            pa.array(encode_words(to_strings(chunk)), cached_ids.type)
            for chunk in rebatch_by_size([new_words])
        )
        cached_words, cached_ids = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays([cached_ids, *new_ids])
        token_ids = cached_ids.take(cache_idx[words.indices])
        yield pa.ListArray.from_arrays(
            token_ids.offsets.to_numpy()[word_offsets], token_ids.values
        )


def encode_in_runs(
    words: list[str], encode_texts: EncodeWords, token_bytes: np.ndarray
) -> Iterator[list[int]]:
    """Yield each word's token ids, joining words at safe split points to amortise the tokenizer's per-text overhead."""
    run_starts = [
        i
        for i, word in enumerate(words)
        if i % 50 == 0 or word[0] != " " or words[i - 1][-1].isspace()
    ]
    runs = [
        "".join(words[start:stop])
        for start, stop in pairwise([*run_starts, len(words)])
    ]
    token_ids = list(chain.from_iterable(encode_texts(runs)))
    word_bytes = np.fromiter(map(len, map(str.encode, words)), np.int64)
    token_offsets = np.searchsorted(
        counts_to_offsets(token_bytes[token_ids]), counts_to_offsets(word_bytes)
    )
    return (token_ids[start:stop] for start, stop in pairwise(token_offsets.tolist()))


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary array, and each text's offset into it."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_split = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] <= max(b" .,")) + 1
    is_split[candidates] = _IS_SPLIT_POINT[data[candidates - 1], data[candidates]]
    is_split[offsets - offsets[0]] = True
    split_points = np.flatnonzero(is_split) + offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), data_buffer
    )
    return words.dictionary_encode(), np.searchsorted(split_points, offsets)
