"""Group rare spelling variants under a frequent word at edit distance 1.

    occurrences = extract_word_occurrences(docs, min_length=7)
    variants = group_variants(count_words(occurrences))

Similar words are found by pivotal prefix filtering on bigrams; see :mod:`shelfmate.llm.kernels.pivots`. Each word is
shuffled once to the posting list of each bigram in its prefix. Candidates are generated and verified within each
list, so only matching pairs are emitted as rows.

There are far fewer bigrams than words, so posting lists grow with the vocabulary. Lists too long for one task are
split before the shuffle; the rest are split within the task as far as is worthwhile. Neither split loses any pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.llm.columns import lower_ascii
from shelfmate.llm.kernels.pivots import (
    NUM_GRAMS,
    count_bigrams,
    match_lists,
    prefix_entries,
)
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import global_rank
from shelfmate.sources.scratch import MaterializedFrame, store

LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"

_ENTRY_SCHEMA = "id bigint, word string, from_end boolean, is_pivot boolean, head bigint, claimed bigint, last bigint"
_LIST_KEY = "xxhash64(from_end, position, size, head, tail, left(word, head), right(word, tail))"

# Approximate task cost of holding one entry and of matching one word, in equivalent join rows.
_ROWS_PER_ENTRY = 20
_ROWS_PER_WORD = 10

# Expected number of entries sampled from a posting list at the size limit when detecting oversized lists.
_SAMPLED_ENTRIES = 200


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, word) for every maximal run of at least ``min_length`` ``letters``, with ASCII letters lowercased.

    Texts are never truncated, null and empty texts yield no words, and other columns are ignored.
    """
    limits.require_positive(min_length=min_length)
    matches = F.regexp_extract_all(text_column, F.lit(f"{letters}{{{min_length},}}"), 0)
    exploded = docs.select(
        F.col(id_column).alias("id"), F.explode(matches).alias("run")
    )
    return exploded.select(
        F.col("id").alias(id_column), lower_ascii("run").alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return (word, n) for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= min_count)


def group_variants(counts: DataFrame, min_ratio: float = 10) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every word in ``counts`` (word, n).

    ``n_near`` counts the word's neighbours: words that differ by one inserted, deleted or substituted code point. The
    most frequent neighbour, with ties broken by code-point order, is its ``form`` if it is at least ``min_ratio`` times
    as frequent; otherwise form and form_n are null. ``root`` is the word reached by following ``form`` transitively.

    Words may have any length. Counts for duplicate words are summed. Rows with a null, empty or invalid UTF-8 word or
    a non-positive ``n`` are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    valid_counts = counts.where("word != '' AND is_valid_utf8(word) AND n > 0")
    word_totals = valid_counts.groupBy("word").agg(F.sum("n").alias("n"))
    words = store(
        global_rank(word_totals, [F.desc("n"), "word"], "id"),
        as_parquet=True,
        rarest="coalesce(min(n), 1)",
    )
    edges = find_one_edit_pairs(words).selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id, other)"
    )
    best_neighbours = edges.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min("other").alias("best")
    )
    candidate_forms = words.frame.where(F.col("n") >= min_ratio * words.facts["rarest"])
    with_forms = lookup(
        best_neighbours,
        candidate_forms.selectExpr("id AS best", "word AS form", "n AS form_n"),
        "best",
        "left",
    )
    has_form = F.col("form_n") >= min_ratio * F.col("n")
    variants = words.frame.join(with_forms.hint("merge"), "id", "left").select(
        "word",
        F.when(has_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
    return _resolve_roots(store(variants, as_parquet=True)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: MaterializedFrame) -> DataFrame:
    """Return each unordered pair (id_a, id_b) of distinct words (id, word) at edit distance 1 exactly once."""
    # Padding preserves edit distance and gives even a single-letter word three bigrams.
    padded = words.frame.selectExpr("id", "concat(' ', word, '  ') AS word")
    bigram_totals = (
        padded.mapInArrow(count_bigrams, "gram bigint, count bigint")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    bigram_counts = np.bincount(
        *(column.to_numpy() for column in bigram_totals.columns), minlength=NUM_GRAMS
    )

    def build_entries(df: DataFrame) -> DataFrame:
        raw_entries = df.mapInArrow(
            partial(prefix_entries, counts=bigram_counts), _ENTRY_SCHEMA
        )
        unsplit_columns = {
            "position": F.col("head"),
            "tail": F.expr("0L"),
            "size": F.expr("bigint(NULL)"),
        }
        return raw_entries.withColumns(
            {"word": F.expr("if(from_end, reverse(word), word)"), **unsplit_columns}
        )

    max_list_size = max(limits.get_rows_per_task(words.spark) // _ROWS_PER_ENTRY, 1)
    sample_modulus = max(max_list_size // _SAMPLED_ENTRIES, 1)
    entries = build_entries(padded)
    sample = build_entries(padded.where(f"pmod(xxhash64(id), {sample_modulus}) = 0"))
    while (
        long_lists := _find_long_lists(sample, max_list_size // sample_modulus)
    ).rows:
        entries = _split_long_lists(entries, long_lists)
        sample = _split_long_lists(sample, long_lists)
    partitioned = entries.repartition(
        limits.estimate_task_count(words.spark, _ROWS_PER_WORD * words.rows),
        F.expr(_LIST_KEY),
    )
    posting_lists = (
        _expand_by_word_length(partitioned, "true")
        .withColumn("key", F.expr(_LIST_KEY))
        .sortWithinPartitions("key")
    )
    return posting_lists.mapInArrow(match_lists, "id_a bigint, id_b bigint")


def _find_long_lists(entries: DataFrame, max_list_size: int) -> MaterializedFrame:
    splittable = entries.where("size IS NULL OR size - head - tail > 1")
    return store(
        splittable.groupBy(F.expr(f"{_LIST_KEY} AS key"))
        .count()
        .where(f"count > {max_list_size}")
    )


def _expand_by_word_length(entries: DataFrame, condition: str) -> DataFrame:
    """Explode entries matching ``condition`` by candidate ``size``: the word's length, and also +/- 1 for pivots."""
    sizes_sql = (
        "sequence(length(word) - bigint(is_pivot), length(word) + bigint(is_pivot))"
    )
    return entries.withColumn(
        "size",
        F.expr(f"explode(if({condition} AND size IS NULL, {sizes_sql}, array(size)))"),
    )


def _split_long_lists(entries: DataFrame, long_lists: MaterializedFrame) -> DataFrame:
    """Split long lists by size and emit their entries twice, each assuming one half of the head-tail gap is unedited."""
    expanded = _expand_by_word_length(
        lookup(entries.withColumn("key", F.expr(_LIST_KEY)), long_lists, "key", "left"),
        "count > 0",
    )
    halves_sql = "array(struct(head + gap DIV 2 AS head, tail), struct(head, tail + (gap + 1) DIV 2 AS tail))"
    return expanded.withColumn("gap", F.expr("size - head - tail")).selectExpr(
        "* EXCEPT (key, count, gap, head, tail)",
        f"inline(if(count > 0 AND gap > 1, {halves_sql}, array(struct(head, tail))))",
    )


def _resolve_roots(variants: MaterializedFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    roots = store(
        variants.frame.where("form IS NOT NULL").selectExpr("word", "form AS root"),
        as_parquet=True,
    )
    while roots.facts.get("moved") != 0:
        with_next_root = lookup(
            roots, roots.project("word AS root", "root AS further"), "root", "left"
        )
        updated_roots = with_next_root.selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        roots = store(
            updated_roots, as_parquet=True, moved="count_if(has_moved)"
        ).project("word", "root")
    return lookup(variants, roots, "word", "left", even_keys=True).withColumn(
        "root", F.coalesce("root", "word")
    )
