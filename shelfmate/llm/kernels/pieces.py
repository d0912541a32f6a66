"""SentencePiece token counting that avoids holding all tokens of a long text in memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfmate.llm.kernels.texts import to_strings, rebatch_by_size

CHUNK_CHARS = 1 << 15

_END_OF_WORD = re.compile("[A-Za-z0-9](?= )")

# SentencePiece represents a space as U+2581.
_SPANS_WORDS = re.compile("[^▁]▁")

# Prepended to every chunk after the first so it is not tokenized as the start of a text. Its tokens are not counted.
_DUMMY_PREFIX = "a"


def count_pieces(
    batches: Iterator[pa.Array], model: bytes, part_chars: int = CHUNK_CHARS
) -> Iterator[pa.Array]:
    """Count the tokens in each text. Long texts are chunked unless the vocabulary has tokens that span words."""
    processor = SentencePieceProcessor(model_proto=model)
    can_chunk = not any(
        map(_SPANS_WORDS.search, processor.id_to_piece(list(range(len(processor)))))
    )
    prefix_token_count = len(processor.encode(_DUMMY_PREFIX))

    def count_tokens(text: str) -> int:
        chunks = _iter_text_chunks(text, part_chars if can_chunk else len(text))
        first_chunk_count = len(processor.encode(next(chunks)))
        return first_chunk_count + sum(
            len(processor.encode(_DUMMY_PREFIX + chunk)) - prefix_token_count
            for chunk in chunks
        )

    for texts in rebatch_by_size(batches):
        yield pa.array(map(count_tokens, to_strings(texts)), pa.int64())


def _iter_text_chunks(text: str, chunk_size: int) -> Iterator[str]:
    start = 0
    while boundary := _END_OF_WORD.search(text, start + chunk_size):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
