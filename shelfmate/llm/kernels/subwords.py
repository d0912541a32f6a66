"""Hashed word and character n-gram features for the toxicity network (Bojanowski et al., 2017)."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmate.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
)
from shelfmate.llm.kernels.texts import (
    to_strings,
    code_points,
    rebatch_by_size,
    split_words,
)

FEATURE_BITS = 22
NO_FEATURE = 1 << FEATURE_BITS

_GRAM_SIZES = (3, 5, 7)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"

# Cap on the total word weight of one text, so that a single long text cannot dominate the counts.
_MAX_TEXT_WEIGHT = 400


def word_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature ids of all words and each word's offset into them.

    After surrounding punctuation is stripped, a word has one whole-word feature and one feature per character n-gram,
    including word boundaries. N-grams that would extend into the next word are set to ``NO_FEATURE``.
    """
    trimmed = pc.utf8_trim(spellings, _PUNCTUATION)
    words = to_strings(trimmed)
    padded_lengths = pc.utf8_length(trimmed).to_numpy() + 1
    offsets = counts_to_offsets(padded_lengths)
    codepoints = code_points(" " + " ".join(words) + " " * max(_GRAM_SIZES))
    remaining_chars = np.repeat(offsets[1:] + 1, padded_lengths) - np.arange(
        offsets[-1]
    )

    features = np.empty((offsets[-1], len(_GRAM_SIZES)), np.int32)
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for n in range(1, max(_GRAM_SIZES) + 1):
        ngram_hashes += codepoints[n - 1 : n - 1 + offsets[-1]]
        ngram_hashes *= GOLDEN_RATIO_64
        if n in _GRAM_SIZES:
            features[:, _GRAM_SIZES.index(n)] = np.where(
                remaining_chars >= n, ngram_hashes >> (64 - FEATURE_BITS), NO_FEATURE
            )
    # No n-gram starts at a word's last character, so that slot stores the whole-word hash.
    features[offsets[1:] - 1, 0] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64
    ) >> (64 - FEATURE_BITS)
    return features.ravel(), offsets * len(_GRAM_SIZES)


def feature_counts(texts: pa.Array) -> tuple[np.ndarray, float]:
    """Return the weighted word count for each feature and the total weighted word count.

    Words are deduplicated within each text, and words from long texts are down-weighted.
    """
    counts = np.zeros(NO_FEATURE + 1, np.float32)
    total_weight = 0
    for words in map(split_words, rebatch_by_size([texts])):
        features, offsets = word_features(words.spellings)
        for word_ids in map(
            np.unique, np.split(words.codes, counts_to_offsets(words.counts)[1:-1])
        ):
            text_weight = min(len(word_ids), _MAX_TEXT_WEIGHT)
            text_features = features[
                concat_ranges(
                    offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids]
                )
            ]
            np.add.at(counts, text_features, np.float32(text_weight / len(word_ids)))
            total_weight += text_weight
    return counts[:NO_FEATURE], total_weight


def choose_vocabulary(
    texts: pa.Array, labels: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed and return them with their toxic-to-clean log-count ratios, clipped at zero.

    Most are selected by highest ratio; an eighth are the most frequent features, which give the network context.
    Counts are per word, so a stem can rank highly even if only a few toxic texts use it, provided it has many forms.
    """
    (clean_counts, clean_total), (toxic_counts, toxic_total) = (
        feature_counts(texts.filter(labels == label)) for label in (0, 1)
    )
    features = np.flatnonzero(clean_counts + toxic_counts > 1)
    clean_counts = clean_counts[features]
    toxic_counts = toxic_counts[features]
    # The square root of a count has a standard deviation of about 0.5. For a conservative ratio, lower the toxic
    # rate by three standard deviations and raise the clean rate by one.
    toxic_lower = np.maximum(np.sqrt(toxic_counts) - 1.5, 1e-3) ** 2
    clean_upper = (np.sqrt(clean_counts + 0.5) + 0.5) ** 2
    log_ratios = np.log(toxic_lower / toxic_total) - np.log(clean_upper / clean_total)
    top_by_count = np.argsort(-clean_counts - toxic_counts)[: vocab_size // 8]
    top_by_ratio = np.argsort(-log_ratios)[: vocab_size - vocab_size // 8]
    selected = np.union1d(top_by_count, top_by_ratio[log_ratios[top_by_ratio] > 0])
    return features[selected], np.maximum(log_ratios[selected], 0)
