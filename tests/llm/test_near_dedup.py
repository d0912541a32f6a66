import random
import tracemalloc
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate.llm.kernels.minhash import (
    ShingleBags,
    compute_signatures,
    similarities,
    compute_text_signatures,
    texts_overlap,
)
from shelfmate.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    reference_connected_components,
    apply_random_edits,
    collect_sorted,
    sort_rows,
    words,
)
from tests.support import run_in_parallel


def bag(text):
    tokens = text.lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def make_skewed_corpus():
    """Build texts where a third are near-duplicates of one text; the rest share a passage, are borderline matches or are unique."""
    rng = random.Random(0)
    base_text = words(rng, 150)
    passage = words(rng, 100)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)]
    texts += [passage + words(rng, rng.randint(8, 30)) for _ in range(60)]
    for _ in range(60):
        texts += [
            original := words(rng, 120),
            apply_random_edits(rng, original, rng.randint(1, 4)),
            words(rng, 30),
        ]
    return texts


def make_chained_corpus():
    """Build a chain of sliding-window texts that overlap only their neighbours, with reduced overlap at two points."""
    tokens = words(random.Random(1), 8000)
    return [
        tokens[start : start + 100]
        for start in (9 * step + 3 * (step // 300) for step in range(800))
    ]


def test_components_match_brute_force_comparison(spark):
    def check_case(case):
        session, corpus, block_docs = case
        texts = [
            " ".join(tokens) for tokens in random.Random(2).sample(corpus, len(corpus))
        ]
        bags = list(map(bag, texts))
        edges = [
            (a, b)
            for a, b in combinations(range(len(texts)), 2)
            if similarity(bags[a], bags[b]) >= 0.8
        ]
        components = reference_connected_components(range(len(texts)), edges)
        sizes = Counter(components.values())
        docs = session.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
        result = near_duplicates(docs, MinHashSettings(block_docs=block_docs))
        assert collect_sorted(result) == sort_rows(
            (doc_id, root_id, sizes[root_id], doc_id == root_id)
            for doc_id, root_id in components.items()
        )

    run_in_parallel(
        check_case,
        [
            (spark, make_skewed_corpus(), 256),
            (spark, make_skewed_corpus(), 8),
            (spark, make_chained_corpus(), 4),
        ],
    )


def test_handles_edge_case_rows(spark):
    tokens = words(random.Random(3), 100_000)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, "Two words"),
        (5, "Two words"),
        (None, "two  WORDS"),
        (5, "words two"),
    ]
    rows += [
        (None, "alone"),
        (7, " ".join(tokens)),
        (6, " ".join(tokens[5000:])),
        (8, " ".join(tokens[:50_000])),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in ("key", "row", "kept")}
    )
    cases = product([near_duplicates, drop_near_duplicates], [docs, docs.limit(0)])
    flagged_df, empty_flagged_df, deduped_df, empty_deduped_df = run_in_parallel(
        lambda case: case[0](case[1]), cases
    )

    expected = [
        (3, 2, 3, False),
        (2, 2, 3, True),
        (4, 2, 3, False),
        (5, 5, 3, True),
        (5, 5, 3, True),
    ]
    expected += [
        (None, 5, 3, False),
        (5, 5, 1, True),
        (None, None, 1, True),
        (7, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert collect_sorted(flagged_df) == sort_rows([*expected, (8, 8, 1, True)])
    assert collect_sorted(deduped_df.drop("text")) == sort_rows(
        (doc_id, "key", "row", "kept") for doc_id in (2, 5, 5, None, 6, 8)
    )
    assert empty_flagged_df.count() == empty_deduped_df.count() == 0


@pytest.mark.parametrize("heaviest", [1, 3, 40, 100_000])
def test_signature_match_rate_estimates_weighted_jaccard(heaviest):
    rng = np.random.default_rng(heaviest)
    weights = rng.integers(0, heaviest + 1, (2, 30))
    shingles = rng.integers(0, 2**63, 30).astype(np.uint64)
    doc_indices, shingle_indices = np.nonzero(weights)
    bags = ShingleBags(
        doc_indices, shingles[shingle_indices], weights[doc_indices, shingle_indices]
    )
    signatures = compute_signatures([bags], weights.sum(axis=1), 2000).view(np.uint8)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        expected + (1 - expected) / 256, abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", "a b", "a " * 500, " ".join(words(random.Random(4), 4000))])
    individual_signatures = [
        compute_text_signatures(texts[i : i + 1], 5, 40)[0] for i in range(len(texts))
    ]
    assert np.array_equal(compute_text_signatures(texts, 5, 40), individual_signatures)


@pytest.mark.parametrize("part_size", [3, 100, 10_000])
def test_chunking_does_not_change_signatures_or_similarities(part_size):
    rng = random.Random(5)
    passage = words(rng, 150)
    texts = [
        "",
        "a b",
        "a " * 500,
        "a " * 90,
        *map(" ".join, (passage * 3, apply_random_edits(rng, passage * 2, 4), passage)),
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in (4, 5, 6, 200, 300)]
    text_array = pa.array(texts)
    indices = np.arange(len(texts))
    expected = [
        [similarity(bag(left), bag(right)) for right in texts] for left in texts
    ]
    assert similarities(text_array, indices, indices, 5, part_size).tolist() == expected
    assert np.array_equal(
        compute_text_signatures(text_array, 5, 4, part_size),
        compute_text_signatures(text_array, 5, 4),
    )


@pytest.mark.parametrize("vocabulary", [1, 5000])
def test_peak_memory_for_long_texts_is_under_16_bytes_per_word(vocabulary):
    rng = random.Random(6)
    n_words = 1_000_000
    indices = np.arange(2)
    texts = pa.array([" ".join(rng.choices(words(rng, vocabulary), k=n_words))] * 2)
    tracemalloc.start()
    try:
        compute_text_signatures(texts[:1], 5, 40, part_size=1 << 14)
        assert similarities(texts, indices[:1], indices[1:], 5, part_size=1 << 14) == 1
        assert tracemalloc.get_traced_memory()[1] < 16 * 2 * n_words
    finally:
        tracemalloc.stop()


def test_repeated_shingles_are_counted_and_threshold_is_inclusive():
    # These texts contain the same shingle 10, 8 and 7 times.
    texts = pa.array(["a " * 14, "a " * 12, "a " * 11])
    indices = np.arange(3)
    assert texts_overlap(texts, indices[:1], indices[1:], 5, 0.8).tolist() == [
        [True, False]
    ]
