import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate.llm import spelling
from shelfmate.llm.kernels import pivots
from shelfmate.llm.spelling import (
    count_words,
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from shelfmate.sources.scratch import store
from tests.llm.corpus import collect_sorted, sort_rows, words
from tests.support import run_in_parallel

COUNTS_SCHEMA = "word string, n bigint"


def reference_variants(counts, min_ratio=10):
    """Compute the expected rows by enumerating every single-character edit of each word."""
    alphabet = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        neighbours[word] = {
            word[:i] + letter + word[i + n_deleted :] for i, letter, n_deleted in edits
        } - {word} & counts.keys()
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= min_ratio * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sort_rows(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def test_variants_match_brute_force_reference(spark, splitting_spark, shuffling_spark):
    def check_case(case):
        session, vocabulary = case
        rng = random.Random(len(vocabulary))
        counts = {
            word: rng.choice([1, 9, 10, 100, 1000, 10_000])
            for word in sorted(vocabulary)
        }
        assert collect_sorted(
            group_variants(session.createDataFrame(list(counts.items()), COUNTS_SCHEMA))
        ) == reference_variants(counts)

    rng = random.Random(0)
    # A two-letter alphabet covers every pattern of repeated bigrams, including ties between them.
    binary_words = {
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    }
    unicode_words = {
        "".join(rng.choices("aé 😀", [8, 4, 2, 1], k=rng.randint(1, 9)))
        for _ in range(500)
    }
    session_cases = [
        (splitting_spark, {word for word in binary_words if len(word) < 7}),
        (shuffling_spark, sorted(unicode_words)[:60]),
    ]
    run_in_parallel(
        check_case,
        [
            (spark, binary_words),
            (spark, set(words(rng, 3000))),
            (spark, unicode_words),
            *session_cases,
        ],
    )


def test_pivots_are_min_cost_disjoint_bigrams():
    rng = np.random.default_rng(2)
    for n_bigrams, n_pivots in ((3, 2), (7, 3)):
        positions = np.cumsum(rng.integers(1, 4, (300, n_bigrams)), axis=1)
        costs = rng.integers(1, 50, positions.shape)
        for row_positions, row_costs, selected in zip(
            positions,
            costs,
            pivots.select_min_cost_disjoint_bigrams(positions, costs, n_pivots),
        ):
            disjoint_subsets = [
                subset
                for subset in combinations(row_positions, n_pivots)
                if min(np.diff(subset)) > 1
            ]
            total_costs = {
                subset: row_costs[np.isin(row_positions, subset)].sum()
                for subset in disjoint_subsets
            }
            assert total_costs[tuple(selected)] == min(total_costs.values())


def test_shared_affixes_do_not_cause_key_skew_or_all_pairs_comparison(
    pruning_spark, monkeypatch
):
    rng = random.Random(3)
    comparison_counts = []
    original_common_ends = pivots.WordBatch.common_ends
    vocabulary = {
        "inter" + "".join(rng.choices("aeiklnrst", k=6)) + "ation" for _ in range(4000)
    }
    table = store(
        pruning_spark.createDataFrame(list(enumerate(vocabulary)), ["id", "word"])
    )
    original_map_in_arrow = type(table.frame).mapInArrow
    monkeypatch.setattr(
        type(table.frame),
        "mapInArrow",
        lambda df, kernel, schema: (
            df
            if kernel is spelling.match_lists
            else original_map_in_arrow(df, kernel, schema)
        ),
    )
    posting_lists = find_one_edit_pairs(table).toArrow()
    assert (
        np.unique(posting_lists["key"], return_counts=True)[1].max()
        < len(vocabulary) / 10
    )

    def spy_common_ends(self, first, second):
        comparison_counts.append(len(first))
        return original_common_ends(self, first, second)

    monkeypatch.setattr(pivots.WordBatch, "common_ends", spy_common_ends)
    pairs = pa.Table.from_batches(
        pivots.match_lists(iter(posting_lists.to_batches(100)))
    )
    assert 2 * len(pairs) == sum(
        row[4] for row in reference_variants(dict.fromkeys(vocabulary, 1))
    )
    assert sum(comparison_counts) < 10 * len(vocabulary)


def test_resolves_variant_chains_to_root_and_handles_edge_case_rows(spark):
    chain = [("x" * (7 + step), 10**step) for step in range(7)]
    long_word = "ab" * 50_000
    edge_case_rows = [
        (None, 5),
        ("", 5),
        ("nothing", None),
        ("nothing", 0),
        ("twice", 5),
        ("twice", 5),
        ("twine", 1),
    ]
    df = spark.createDataFrame(
        [*chain, *edge_case_rows, (long_word, 10), (long_word[1:], 1)], COUNTS_SCHEMA
    )
    df = df.withColumns({name: F.lit(name) for name in ("id", "form", "root", "key")})
    result, empty_result = run_in_parallel(
        lambda counts: collect_sorted(group_variants(counts)), [df, df.limit(0)]
    )
    expected = reference_variants({**dict(chain), "twice": 10, "twine": 1})
    assert result == sort_rows(
        [
            *expected,
            (long_word, None, long_word, 10, 1, None),
            (long_word[1:], long_word, long_word, 1, 1, 10),
        ]
    )
    assert empty_result == []
    with pytest.raises(ValueError):
        group_variants(df, min_ratio=1)


def test_extracts_whole_words_without_truncating_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE2École-it's"),
        (3, "Łódź " * 200_000 + "Finally"),
        (3, "finally"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn(
        "word", F.lit("other")
    )
    occurrences = extract_word_occurrences(docs, min_length=2)
    assert collect_sorted(count_words(occurrences, 1, 1)) == [
        ("finally", 2),
        ("it", 1),
        ("École", 2),
        ("ód", 200_000),
    ]
    assert collect_sorted(count_words(occurrences)) == [("finally", 2)]
