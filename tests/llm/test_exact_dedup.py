import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfmate.llm.bloom import repeat_filter, seen_filter
from shelfmate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted, sort_rows

LONG_TEXT = "long " * 400_000
ROWS = [(1, "a"), (5, "a"), (5, "a"), (None, "a"), (2, "A"), (3, None), (4, "")]
ROWS += [(6, LONG_TEXT), (7, LONG_TEXT + "."), (None, "é")]


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_keeps_largest_id_per_text_for_any_filter_size(spark, filter_bytes):
    docs = spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).withColumns(
        {"kept": F.lit("mine"), "id": F.lit(0)}
    )
    expected_groups = [
        (5, 4),
        (5, 4),
        (5, 4),
        (5, 4),
        (2, 1),
        (4, 2),
        (4, 2),
        (6, 1),
        (7, 1),
        (None, 1),
    ]
    assert collect_sorted(
        find_exact_duplicates(docs, max_filter_bytes=filter_bytes)
    ) == sort_rows(
        (
            doc_id,
            keep_id,
            size,
            doc_id == keep_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for (doc_id, text), (keep_id, size) in zip(ROWS, expected_groups)
    )


def test_duplicate_groups_match_in_memory_reference(shuffling_spark):
    rng, ids_by_text = random.Random(0), {}
    rows = [
        (doc_id, rng.choice(["hot", None, str(rng.randrange(3000))]))
        for doc_id in range(-1500, 1500)
    ]
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    assert collect_sorted(
        find_exact_duplicates(shuffling_spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ) == sort_rows(
        (
            doc_id,
            max(doc_ids),
            len(doc_ids),
            doc_id == max(doc_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in ("row", "rank", "id")}
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.drop("text")) == sort_rows(
        (doc_id, "row", "rank", "id") for doc_id in (5, 2, 4, 6, 7, None)
    )


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    # Values below 500 repeat in the last partition, and the hot key 0 accounts for a third of all rows.
    values_df = (
        spark.range(0, 20_500, 1, 4)
        .selectExpr("id % 20000 AS id")
        .union(spark.range(10_000).selectExpr("0"))
    )
    key = F.xxhash64("id")
    probe_df = spark.range(40_000)
    for build_filter, n_members in ((repeat_filter, 500), (seen_filter, 20_000)):
        matched_ids = {
            row.id
            for row in probe_df.where(
                build_filter(values_df.select(key), 30_500)(key)
            ).collect()
        }
        assert matched_ids >= set(range(n_members))
        assert len(matched_ids) < n_members + 200


def test_broadcast_filter_stores_only_repeated_keys(spark):
    # A 4 KiB filter fits 2,000 keys: enough for the 500 repeated keys, but not for all 100,000.
    values_df = spark.range(0, 100_500, 1, 5).selectExpr("id % 100000 AS id")
    key = F.xxhash64("id")
    may_repeat = repeat_filter(values_df.select(key), 100_500, max_bytes=4096)(key)
    matched_ids = {row.id for row in values_df.where(may_repeat).collect()}
    assert matched_ids >= set(range(500))
    assert len(matched_ids) < 1000
