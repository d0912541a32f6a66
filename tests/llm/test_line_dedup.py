import random

from pyspark.sql import functions as F

from shelfmate.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted, sort_rows


def run_line_dedup(spark, rows):
    """Run line deduplication, with each character of the input and output texts representing one line."""
    docs = spark.createDataFrame(
        [(doc_id, text and "\n".join(text)) for doc_id, text in rows], DOCUMENTS_SCHEMA
    )
    return collect_sorted(
        remove_repeated_lines(docs),
        "doc_id",
        F.replace("text", F.lit("\n")),
        "removed_spans",
    )


def test_repeated_windows_are_removed_and_merged_into_spans(spark):
    rows = [
        (2, "xabcdyabzbcd"),
        (1, "abcd"),
        (3, "pqrpqrpqr"),
        (4, "abcd"),
        (5, "ab"),
        (6, "   k   "),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "abcd", []),
        (2, "xyabz", [(1, 4), (9, 3)]),
        (3, "pqr", [(3, 6)]),
        (4, "", [(0, 4)]),
        (5, "ab", []),
        (6, "   k   ", []),
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "abcx"),
        (9, "abc"),
        (9, "abc"),
        (10, "abcy"),
        (10, "abcy"),
        (10, "uvwz"),
        (1, None),
        (2, ""),
    ]
    trimmed = [(None, "x", [(0, 3)]), (10, "y", [(0, 3)]), (10, "y", [(0, 3)])]
    unchanged = [
        (9, "abc", []),
        (9, "abc", []),
        (10, "uvwz", []),
        (1, None, []),
        (2, "", []),
    ]
    assert run_line_dedup(spark, rows) == sort_rows(trimmed + unchanged)
    assert run_line_dedup(spark, []) == []


def test_preserves_extra_columns_and_scans_long_text_in_full(spark):
    long_text = "\n".join(map(str, range(50_000)))
    docs = spark.createDataFrame(
        [(1, long_text), (2, "49997\n49998\n49999\nend")], DOCUMENTS_SCHEMA
    )
    extra_columns = {
        name: F.lit(name) for name in ("key", "row", "spans", "lines", "removed_lines")
    }
    result = remove_repeated_lines(docs.withColumns(extra_columns))
    assert collect_sorted(result, "doc_id", "text", *extra_columns) == [
        (1, long_text, "key", "row", "spans", "lines", 0),
        (2, "end", "key", "row", "spans", "lines", 3),
    ]


def test_skewed_corpus_matches_sequential_scan(shuffling_spark):
    rng = random.Random(0)
    seen_windows = set()
    expected = []
    texts = [
        "".join(rng.choices("abcdefghijk", k=rng.randrange(12))) + "hot" * (n % 2)
        for n in range(400)
    ]
    for text in texts:
        removed_indices = set()
        for i in range(len(text) - 2):
            removed_indices |= (
                {i, i + 1, i + 2} if text[i : i + 3] in seen_windows else set()
            )
            seen_windows.add(text[i : i + 3])
        expected.append(
            "".join(line for i, line in enumerate(text) if i not in removed_indices)
        )
    assert sorted(
        row[:2] for row in run_line_dedup(shuffling_spark, enumerate(texts))
    ) == list(enumerate(expected))
