"""Two-pass exact deduplication.

The first pass builds a Bloom filter of the hashes that may occur more than once. The second pass shuffles only the
rows that match the filter and compares them by SHA-256. All other rows are unique and skip the shuffle.

Texts are compared in full without normalization, and null is treated as the empty string. Among duplicates, the row
with the largest id is kept, with null ids ranked lowest. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.bloom import MAX_FILTER_BYTES, repeat_filter
from shelfmate.llm.columns import wrap_rows, null_to_empty, unwrap_rows
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import top_k
from shelfmate.sources.scratch import store


def find_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return (id, keep_id, group_size, kept, text_sha256) for each input row.

    Rows with the same id and text each count towards ``group_size`` and get the same result. Other columns are ignored.
    """
    hashed = store(
        docs_df.select(
            F.col(id_column).alias("id"), _hash_text(text_column).alias("text_sha256")
        )
    )
    filter_key = F.xxhash64("text_sha256")
    is_candidate = repeat_filter(
        hashed.frame.select(filter_key), hashed.rows, max_filter_bytes
    )(filter_key)

    candidates = store(hashed.frame.where(is_candidate))
    groups_df = candidates.frame.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = hashed.frame.where(~is_candidate).selectExpr(
        "*", "id AS keep_id", "1L AS group_size"
    )
    result_df = lookup(candidates, groups_df, "text_sha256").unionByName(unique_df)
    is_kept = F.expr("id <=> keep_id AS kept")
    return result_df.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, even if duplicates share the same id."""
    filter_key = F.xxhash64(null_to_empty(text_column))
    is_candidate = repeat_filter(
        docs_df.select(filter_key), docs_df.count(), max_filter_bytes
    )(filter_key)
    candidates_df = wrap_rows(
        docs_df.where(is_candidate), id=F.col(id_column), digest=_hash_text(text_column)
    )
    return docs_df.where(~is_candidate).union(
        unwrap_rows(top_k(candidates_df, "digest", [F.desc("id")], 1))
    )


def _hash_text(text_column: str) -> Column:
    return F.sha2(null_to_empty(text_column), 256)
