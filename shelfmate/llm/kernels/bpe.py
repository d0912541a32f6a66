"""Byte-pair encoding (BPE) by backtracking instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair of tokens. The
encoder therefore tries the longest token at each position and backtracks when adjacent tokens are incompatible. Each
position is abandoned at most once, so encoding runs in linear time.

Bytes are represented as Latin-1 characters because the Aho-Corasick matcher operates on strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex

from shelfmate.llm.kernels.word_cache import encode_by_word

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 17


class Encoder:
    """BPE encoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in self._ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}

        reachable = {chr(byte): self._ids[chr(byte)] for byte in range(256)}
        for token_text in sorted(self._ids, key=self._ids.get):
            splits = (
                (reachable.get(token_text[:i]), reachable.get(token_text[i:]))
                for i in range(1, len(token_text))
            )
            if merge_pair := next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self.compatible(*pair)
                ),
                None,
            ):
                token = reachable[token_text] = self._merged[merge_pair] = self._ids[
                    token_text
                ]
                self._halves[token] = merge_pair

        # The matcher reports end positions, so match on reversed strings to get the start position of each token.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: dict[int, int | None] = {}
        for token_text, token in reachable.items():
            self._matcher.add_word(token_text[::-1], token)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
        self._matcher.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to those same two tokens.

        Merges next to the token boundary are undone in reverse order. The pair is incompatible if, at any step, a merge
        across the boundary would have been applied first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the merge across the boundary wins a tie here.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode each text as a list of token ids."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

        def encode_word(word: str) -> list[int]:
            return [
                token
                for piece in pretokenize(word)
                for token in self._search(
                    piece.encode().decode("latin-1"), is_compatible
                )
            ]

        return encode_by_word(batches, lambda words: map(encode_word, words))

    def _search(
        self, piece: str, is_compatible: Callable[[int, int], bool]
    ) -> list[int]:
        """Encode one pre-tokenized piece by backtracking. Positions are counted backwards from its last byte."""
        if piece in self._ids:
            return [self._ids[piece]]
        longest_match: dict[int, int] = {}
        for position, token in self._matcher.iter(piece[::-1]):
            if position not in longest_match:
                longest_match[position] = token

        tokens = []
        dead_ends = set()
        position = len(piece) - 1
        lengths = self._lengths
        next_prefix = self._shorter
        token = longest_match[position]
        while position >= 0:
            if token is None:
                dead_ends.add(position)
                position += lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif (next_position := position - lengths[token]) in dead_ends or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                position = next_position
                token = longest_match.get(next_position)
        return tokens
