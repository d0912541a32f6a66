"""Histogram-based gradient boosting for binary classification (Friedman, 2001; Ke et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfmate.llm.kernels.arrays import sigmoid

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree samples ``feature_share`` of the features, so no single one dominates."""

    trees: int = 150
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored one per row, with the children of node i at 2i + 1 and 2i + 2.

    Values above a node's threshold go to the right child. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Traversal is vectorised over rows and trees, level by level."""
        row_idx, tree_idx = np.ogrid[: len(values), : len(self.leaves)]
        nodes = np.zeros((len(values), len(self.leaves)), np.int64)
        num_internal_nodes = self.features.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[row_idx, self.features[tree_idx, nodes]]
                    > self.thresholds[tree_idx, nodes]
                )
            )
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> Forest:
    """Minimise the weighted log loss by Newton boosting. If a class is missing, the forest predicts the smoothed prior."""
    num_trees = settings.trees if len(np.unique(labels)) == 2 else 0
    num_internal_nodes = 2**settings.depth - 1
    forest = Forest(
        base=np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)),
        features=np.zeros((num_trees, num_internal_nodes), np.int64),
        thresholds=np.full((num_trees, num_internal_nodes), np.inf),
        leaves=np.zeros((num_trees, num_internal_nodes + 1)),
    )
    if not num_trees:
        return forest

    edges = np.array([_bin_edges(column) for column in values.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values.T)])
    rng = np.random.default_rng(settings.seed)
    row_idx = np.arange(len(labels))
    margin = np.full(len(labels), forest.base)
    for tree_idx in range(num_trees):
        probabilities = sigmoid(margin)
        derivatives = weights * (probabilities - labels), weights * probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(1, int(settings.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(settings.depth):
            best_idx, split_bin = _best_splits(
                bins[sampled_features], nodes, width, derivatives, settings.l2
            )
            feature = sampled_features[best_idx]
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree_idx, level], forest.thresholds[tree_idx, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (bins[feature[nodes], row_idx] > split_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, derivative, num_internal_nodes + 1)
            for derivative in derivatives
        )
        forest.leaves[tree_idx] = (
            -settings.learning_rate * gradient / (hessian + settings.l2)
        )
        margin += forest.leaves[tree_idx, nodes]
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints that divide the distinct values evenly. The last edge is infinite."""
    distinct = np.unique(column).astype(float)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``width`` nodes in a level, return the best split feature and the last bin of its left child."""
    histogram_idx = bins + nodes * _NUM_BINS
    left_gradient, left_hessian = (
        np.stack(
            [
                np.bincount(idx, derivative, width * _NUM_BINS).reshape(
                    width, _NUM_BINS
                )
                for idx in histogram_idx
            ],
            1,
        ).cumsum(axis=2)
        for derivative in derivatives
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    split_score = left_gradient**2 / (left_hessian + l2) + right_gradient**2 / (
        right_hessian + l2
    )
    gain = (split_score - split_score[..., -1:]).reshape(width, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, _NUM_BINS - 1)
