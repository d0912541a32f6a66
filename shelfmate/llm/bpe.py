"""Byte-level BPE encoding and decoding as column functions. Neither requires a shuffle.

Both operate row by row, so extra columns, duplicate rows and empty tables need no special handling.
"""

from __future__ import annotations

import base64
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmate.llm.columns import ColumnOrName, stream_texts
from shelfmate.llm.kernels.arrays import counts_to_offsets
from shelfmate.llm.kernels.bpe import Encoder


class BytePairCodec:
    """Encodes text to token ids and decodes them back.

    The vocabulary is serialised with the tasks, so only the driver needs access to its file.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoder = Encoder(ranks)
        self._ids = pa.array(ranks.values(), pa.int64())
        self._spellings = pa.array(ranks.keys(), pa.binary())

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a rank file in which each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text to token ids in time linear in its length. Null or empty text gives an empty array.

        Special tokens are not supported: their names are encoded as ordinary text.
        """
        return stream_texts(self._encoder.encode, text, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
        vocab_ids = self._ids
        vocab_tokens = self._spellings

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            tokens = vocab_tokens.take(pc.index_in(id_lists.flatten(), vocab_ids))
            offsets = counts_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
            )

        return F.arrow_udf(decode_batch, "binary")(ids)
