"""Toxicity classifier that scores a text by its most toxic sliding window and trains on document-level labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmate.llm.kernels.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)
from shelfmate.llm.kernels.recurrent import (
    Adam,
    ForwardTrace,
    Weights,
    backward,
    forward,
    init_weights,
)
from shelfmate.llm.kernels.subwords import NO_FEATURE, choose_vocabulary, word_features
from shelfmate.llm.kernels.texts import rebatch_by_size, split_words

# Maximum number of windows per forward pass when scoring.
_WINDOW_BATCH_SIZE = 256

# Maximum amount that a feature's log-count ratio adds to its first embedding dimension at initialisation.
_PRIOR_WEIGHT = 0.3


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters of the toxicity network.

    A text's score is the maximum over its windows. Any passage no longer than the window overlap is fully contained
    in at least one window.
    """

    window_words: int = 120
    stride_words: int = 96
    vocabulary: int = 8192
    embedding: int = 8
    hidden: int = 12
    steps: int = 120
    docs_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, or words would go unread"
            )


class _EncodedTexts(NamedTuple):
    """A batch of texts encoded as network input.

    ``codes`` holds dictionary-encoded word ids, and word id i uses the embedding rows ``rows[starts[i]:starts[i + 1]]``.
    Text i has ``windows[i]`` windows; ``first_words`` and ``lengths`` give each window's start offset and word count.
    """

    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    first_words: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Network:
    settings: NetworkSettings
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self._judge(self._read(texts), np.arange(len(texts)))[0]

    def train(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train in place on class-balanced mini-batches, backpropagating through each text's top-scoring window."""
        encoded = self._read(texts)
        optimiser = Adam(self.weights)
        settings = self.settings
        indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(settings.steps):
            text_idx = np.concatenate(
                [
                    rng.choice(indices, settings.docs_per_step // 2)
                    for indices in indices_by_class
                ]
            )
            scores, top_windows = self._judge(encoded, text_idx)
            trace, positions, rows = self._forward(encoded, top_windows)
            d_logits = (scores - labels[text_idx]) / len(text_idx)
            gradients, d_inputs = backward(
                self.weights, trace, d_logits.astype(np.float32)
            )

            lr_scale = min(1.0, 2 * (1 - step / settings.steps))
            optimiser.step(gradients, lr_scale * settings.learning_rate)
            # Use plain SGD for the embeddings: rare features get only small updates, which limits overfitting.
            for column, d_input in zip(self.embeddings.T, d_inputs.swapaxes(0, 1)):
                column -= (
                    lr_scale
                    * settings.embedding_rate
                    * np.bincount(rows, d_input.ravel()[positions], len(column))
                )

    def _read(self, texts: pa.Array) -> _EncodedTexts:
        words = split_words(texts)
        row_lookup = np.zeros(NO_FEATURE + 1, np.min_scalar_type(len(self.vocabulary)))
        row_lookup[self.vocabulary] = np.arange(len(self.vocabulary)) + 1
        rows, counts = [], []
        for features, offsets in map(word_features, rebatch_by_size([words.spellings])):
            feature_rows = row_lookup[features]
            in_vocab_idx = np.flatnonzero(feature_rows)
            rows.append(feature_rows[in_vocab_idx] - 1)
            counts.append(np.diff(np.searchsorted(in_vocab_idx, offsets)))

        # The last window is aligned to the end of the text, so only texts shorter than one window need padding.
        window_size = self.settings.window_words
        stride = self.settings.stride_words
        last_starts = np.maximum(words.counts - window_size, 0)
        window_counts = -(-last_starts // stride) + 1
        text_idx = parent_indices(window_counts)
        window_starts = counts_to_offsets(words.counts)[text_idx] + np.minimum(
            stride * concat_ranges(0, window_counts), last_starts[text_idx]
        )
        offsets = counts_to_offsets(np.concatenate(counts))
        window_lengths = np.minimum(words.counts, window_size)[text_idx]
        return _EncodedTexts(
            words.codes,
            np.concatenate(rows),
            offsets,
            window_counts,
            window_starts,
            window_lengths,
        )

    def _judge(
        self, encoded: _EncodedTexts, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows of the selected texts and return each text's maximum score and that window's index."""
        window_counts = encoded.windows[text_idx]
        window_idx = concat_ranges(
            counts_to_offsets(encoded.windows)[text_idx], window_counts
        )
        parent_idx = parent_indices(window_counts)
        batches = np.array_split(window_idx, -(-len(window_idx) // _WINDOW_BATCH_SIZE))
        logits = np.concatenate(
            [self._forward(encoded, batch)[0].logits for batch in batches]
        )
        top_idx = np.lexsort([-logits, parent_idx])[
            counts_to_offsets(window_counts)[:-1]
        ]
        return sigmoid(logits[top_idx].astype(float)), window_idx[top_idx]

    def _forward(
        self, encoded: _EncodedTexts, window_idx: np.ndarray
    ) -> tuple[ForwardTrace, np.ndarray, np.ndarray]:
        """Run the forward pass; return the trace and each embedding lookup's time-major input position and row."""
        steps = np.arange(self.settings.window_words)[:, None]
        mask = steps < encoded.lengths[window_idx]
        word_ids = encoded.codes[encoded.first_words[window_idx] + steps * mask].ravel()
        counts = encoded.starts[word_ids + 1] - encoded.starts[word_ids]
        positions = parent_indices(counts)
        rows = encoded.rows[concat_ranges(encoded.starts[word_ids], counts)].astype(
            np.intp
        )
        embedding_sums = [
            np.bincount(positions, column[rows], mask.size).reshape(mask.shape)
            for column in self.embeddings.T
        ]
        return (
            forward(
                self.weights, np.stack(embedding_sums, axis=1, dtype=np.float32), mask
            ),
            positions,
            rows,
        )


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> Network:
    """Train a network. If a class is missing, it predicts a constant, above 0.5 only if all training texts are toxic."""
    rng = np.random.default_rng(settings.seed)
    weights = init_weights(settings.embedding, settings.hidden, rng)
    if len(np.unique(labels)) < 2:
        weights["output_bias"] += np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return Network(
            settings, np.zeros(0, int), np.zeros((0, settings.embedding)), weights
        )

    vocabulary, log_ratios = choose_vocabulary(texts, labels, settings.vocabulary)
    embeddings = rng.normal(0, 0.01, (len(vocabulary), settings.embedding))
    # Initialise from the log-count ratios (Wang and Manning, 2012) so that early steps select the right windows.
    embeddings[:, 0] += _PRIOR_WEIGHT * log_ratios / log_ratios.max(initial=1)
    network = Network(settings, vocabulary, embeddings, weights)
    network.train(texts, labels, rng)
    return network
