"""Tokenization with ``tokenizers`` library files, and binary serialization of token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmate.llm.columns import ColumnOrName, stream_texts
from shelfmate.llm.kernels.arrays import counts_to_offsets
from shelfmate.llm.kernels.texts import to_strings, rebatch_by_size
from shelfmate.llm.kernels.word_cache import encode_by_word, encode_in_runs

ID_BYTES = 4


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(text: ColumnOrName, tokenizer_file: str | Path) -> Column:
    """Encode the full text in :func:`ids_to_bytes` format, adding no special tokens. Null and empty texts yield no ids."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    token_lengths = _token_byte_lengths(json.loads(tokenizer_json))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: list[str]) -> Iterator[list[int]]:
            for batch in batched(texts, 100):
                yield from (
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        if token_lengths is None:
            id_lists = (
                pa.array(encode_texts(to_strings(texts)), pa.list_(pa.int32()))
                for texts in rebatch_by_size(batches)
            )
        else:
            id_lists = encode_by_word(
                batches,
                partial(
                    encode_in_runs, encode_texts=encode_texts, token_bytes=token_lengths
                ),
            )
        return map(_to_binary_array, id_lists)

    return stream_texts(encode_batches, text, "binary")


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a plain byte-level tokenizer that encodes words independently, else None."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"] or token["rstrip"] or set(" .,") & set(token["content"])
        for token in added_tokens
    )
    if not is_plain_byte_level or spans_words or config["normalizer"]:
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def ids_to_bytes(ids: ColumnOrName) -> Column:
    """Serialize token ids as little-endian uint32, the format that training jobs memory-map from disk."""
    return F.arrow_udf(_to_binary_array, "binary")(ids)


def _to_binary_array(lists: pa.Array) -> pa.Array:
    offsets = ID_BYTES * counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(lists.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )
