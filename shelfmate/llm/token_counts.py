"""Cached token counting that encodes each distinct text only once, within and across corpora.

    cache = TokenCountCache(spark, "hdfs:///corpus/token-counts")
    counted = cache.count(docs, TokenCounter(tokenizer_path("piece_bpe_32k.model")))

Counts are keyed by the SHA-256 of the normalised text, with one table per tokenizer version. Only digests are joined
to the cache, and only the buckets that may contain them are read. An uncached text that occurs once is encoded without
a shuffle; repeated texts are deduplicated within each task before being shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm.bloom import seen_filter
from shelfmate.llm.columns import ColumnOrName, null_to_empty, stream_texts
from shelfmate.llm.kernels.pieces import count_pieces
from shelfmate.llm.tokens import ID_BYTES, tokenize
from shelfmate.operators.joins import lookup
from shelfmate.sources.ledger import VersionedTableStore
from shelfmate.sources.scratch import MaterializedFrame, store

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

_IS_CACHE_MISS = "n_tokens IS NULL"
_IS_CACHED_OR_DUPLICATE = "n_tokens IS NOT NULL OR copies > 1"


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with a vocabulary ``file``, using tokenizers for .json and sentencepiece for .model.

    No BOS, EOS or other special tokens are added, and there is no truncation or padding. Special token strings inside
    a text get the library's default handling.
    """

    file: Path

    def __post_init__(self) -> None:
        object.__setattr__(self, "file", Path(self.file))
        if self.file.suffix not in _LIBRARIES:
            raise ValueError(f"{self.file} is neither a .json nor a .model vocabulary")

    @property
    def version(self) -> str:
        """A digest of the vocabulary file and library version, which together determine a text's token count."""
        library = _LIBRARIES[self.file.suffix]
        return hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + self.file.read_bytes()
        ).hexdigest()

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in the full text without using the cache. Null and empty texts have zero tokens."""
        if self.file.suffix == ".json":
            return (F.length(tokenize(text, self.file)) / ID_BYTES).cast("bigint")
        return stream_texts(
            partial(count_pieces, model=self.file.read_bytes()), text, "bigint"
        )


class TokenCountResult(NamedTuple):
    """Result ``rows`` (id, n_bytes, n_tokens), with cache hits and misses counted over distinct texts."""

    rows: DataFrame
    hits: int
    misses: int


@dataclass(frozen=True)
class TokenCountCache:
    """A token count cache at ``path``, shared by any number of tokenizers. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def count(
        self,
        docs: DataFrame,
        counter: TokenCounter,
        normalise: Callable[[Column], Column] | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenCountResult:
        """Count each row's UTF-8 bytes and tokens, and atomically commit the new counts to the cache.

        Nulls become empty strings and invalid UTF-8 becomes U+FFFD, matching what the tokenizer would receive.
        ``normalise`` can transform the text further (e.g. line endings); both counts are based on its output.

        Texts are never truncated. Rows with null or duplicate ids are counted as usual, other columns are
        ignored, and empty input produces an empty result.
        """
        text = F.make_valid_utf8(null_to_empty(text_column))
        text = null_to_empty(normalise(text)) if normalise else text
        texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
        texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        doc_digests = store(
            texts.selectExpr("id", "digest", "bigint(octet_length(text)) AS n_bytes")
        )
        distinct_digests = store(
            doc_digests.frame.groupBy("digest").agg(F.count("*").alias("copies"))
        )

        table_name = f"tokenizer-{counter.version}"
        table_store = VersionedTableStore(
            self.spark, self.path, keys={table_name: "digest"}
        )
        if table_store.has(table_name):
            joined = lookup(
                distinct_digests,
                table_store.matching(table_name, distinct_digests),
                "digest",
                "left",
                even_keys=True,
            )
        else:
            joined = distinct_digests.project("*", "bigint(NULL) AS n_tokens")
        cache_results = store(joined, misses=f"count_if({_IS_CACHE_MISS})")

        counts = cache_results.frame.where(f"NOT {_IS_CACHE_MISS}").select(
            "digest", "n_tokens"
        )
        if misses := cache_results.facts["misses"]:
            new_counts = store(
                _distinct_cache_misses(texts, cache_results).select(
                    "digest", counter.count("text").alias("n_tokens")
                )
            )
            table_store.commit({table_name: new_counts})
            counts = counts.union(new_counts.frame)
        rows = lookup(doc_digests, counts, "digest").select(
            F.col("id").alias(id_column), "n_bytes", "n_tokens"
        )
        return TokenCountResult(rows, cache_results.rows - misses, misses)


def _distinct_cache_misses(
    texts: DataFrame, cache_results: MaterializedFrame
) -> DataFrame:
    """Return one (digest, text) row per distinct text that has no token count in ``cache_results``."""

    def might_match(condition: str) -> Column:
        return seen_filter(
            cache_results.frame.where(condition).select(F.xxhash64("digest")),
            cache_results.rows,
        )(F.xxhash64("digest"))

    texts = texts.select("digest", "text")
    needs_exact_check = might_match(_IS_CACHED_OR_DUPLICATE)
    candidate_misses = texts.where(
        needs_exact_check & might_match(_IS_CACHE_MISS)
    ).dropDuplicates(["digest"])
    confirmed_misses = lookup(
        candidate_misses,
        cache_results.where(_IS_CACHE_MISS).project("digest"),
        "digest",
        "semi",
        even_keys=True,
    )
    return texts.where(~needs_exact_check).union(confirmed_misses)
