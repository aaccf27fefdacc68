"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    l2_penalty: float = 1.0
    min_leaf_weight: float = 0.5
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, with the children of node ``n`` at ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> BoostedTrees:
        """Minimise logistic loss with Newton boosting. With no training rows, the model always predicts 0.5."""
        n_rows, n_features = rows.shape
        edges = np.array([_bin_edges(column, settings.n_bins) for column in rows.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5))
        )
        margins, trees = np.full(n_rows, base_margin), []
        rng = np.random.default_rng(settings.seed)
        for _ in range(settings.n_trees):
            subset = rng.permutation(n_features)[
                : max(1, round(n_features * settings.feature_share))
            ]
            probs = sigmoid(margins)
            features, splits, leaves, leaf_ids = _grow_tree(
                bins[subset], labels - probs, probs * (1 - probs), settings
            )
            margins += leaves[leaf_ids]
            trees.append((subset[features], edges[subset[features], splits], leaves))
        return cls(base_margin, *map(np.array, zip(*trees)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, traversing all trees together one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values. The last edge is infinite."""
    values, counts = np.unique(column, return_counts=True)
    indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(column) / n_bins)
    )
    indices = indices[indices < len(values) - 1]
    return np.pad(
        (values[indices] + values[indices + 1]) / 2,
        (0, n_bins - len(indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last bin sent left), the leaf values, and each row's leaf.
    """
    n_bins = settings.n_bins
    penalty = settings.l2_penalty
    nodes, features, split_bins = np.zeros(len(residuals), np.int64), [], []
    for n_nodes in 2 ** np.arange(settings.depth):
        node_bins = bins + nodes * n_bins
        hist = [
            [np.bincount(row, weights, n_nodes * n_bins) for row in node_bins]
            for weights in (residuals, hessians)
        ]
        left = (
            np.reshape(hist, (2, len(bins), n_nodes, n_bins))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        total = left[..., -1:]
        right = total - left
        gains = sum(
            sign * side[0] ** 2 / (side[1] + penalty)
            for sign, side in ((1, left), (1, right), (-1, total))
        )
        gains = np.where(
            np.minimum(left[1], right[1]) >= settings.min_leaf_weight, gains, 0
        ).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
        split_bin[gains.max(axis=1) <= 1e-9] = n_bins - 1
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(feature)
        split_bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(nodes, values, 2**settings.depth)
        for values in (residuals, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        settings.learning_rate * residual_sums / (hessian_sums + penalty),
        nodes,
    )
