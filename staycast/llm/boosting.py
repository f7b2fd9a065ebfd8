"""Histogram gradient-boosted trees for binary classification, stored and evaluated as flat arrays.

Features are discretised into quantile bins once. Each tree grows level by level from histograms of
the logistic loss's gradient and Hessian, with the regularised gain of Chen and Guestrin (2016).
Trees are complete and stored in heap order, so inference is vectorised over all rows and trees,
with one step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    l2: float = 1.0
    min_child_weight: float = 0.5
    min_gain: float = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as heap-ordered arrays with one row per tree.

    Node ``i`` routes a sample to ``2i + 2`` if its feature exceeds the threshold, and to
    ``2i + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, node_ids], axis=1)
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _logistic(
            self.base + self.leaves[tree_ids, node_ids - n_internal_nodes].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, options: BoostingOptions
) -> FlatTrees:
    """Train on finite ``rows`` and 0/1 ``labels``. With no training data, the model predicts 0.5."""
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((options.trees, 2**options.depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((options.trees, 2**options.depth))
    edges = np.stack([_compute_bin_edges(column, options.bins) for column in rows.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    margins = np.full(len(rows), base_margin)
    row_ids = np.arange(len(rows))
    for tree in range(options.trees):
        predictions = _logistic(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        node_ids = np.zeros(len(rows), np.intp)
        for level in range(options.depth):
            cumulative_sums = [
                _build_histograms(
                    binned, node_ids, 2**level, options.bins, weights
                ).cumsum(axis=2)
                for weights in (gradients, hessians)
            ]
            feature, split_bin = _find_best_splits(*cumulative_sums, options)
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_slice], thresholds[tree, level_slice] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], row_ids] > split_bin[node_ids]
            )
        leaf_gradients = np.bincount(node_ids, gradients, leaves.shape[1])
        leaf_hessians = np.bincount(node_ids, hessians, leaves.shape[1])
        leaves[tree] = (
            -options.learning_rate * leaf_gradients / (leaf_hessians + options.l2)
        )
        margins += leaves[tree, node_ids]
    return FlatTrees(base_margin, features, thresholds, leaves)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between a quantile and the next value. The last is infinite."""
    ordered = np.append(np.sort(values), np.inf)
    quantiles = ordered[np.arange(1, n_bins + 1) * len(values) // n_bins]
    return (
        quantiles
        + ordered.take(np.searchsorted(ordered, quantiles, "right"), mode="clip")
    ) / 2


def _build_histograms(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    n_bins: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum ``weights`` by node, feature and bin."""
    node_offsets = node_ids * n_bins
    histograms = [
        np.bincount(node_offsets + column, weights, n_nodes * n_bins)
        for column in binned
    ]
    return np.stack(
        [histogram.reshape(n_nodes, n_bins) for histogram in histograms], axis=1
    )


def _find_best_splits(
    left_grad: np.ndarray, left_hess: np.ndarray, options: BoostingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin, given cumulative histograms."""

    def leaf_score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + options.l2)

    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    right_score = leaf_score(total_grad - left_grad, total_hess - left_hess)
    gains = (
        leaf_score(left_grad, left_hess)
        + right_score
        - leaf_score(total_grad, total_hess)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < options.min_child_weight] = (
        -np.inf
    )
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), options.bins)
    return feature, np.where(
        gains.max(axis=1) > options.min_gain, split_bin, options.bins - 1
    )
