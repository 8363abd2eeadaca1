"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` regularization shrinks the values of leaves with little support toward zero."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 2
    l2: float = 1.0


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    Nodes that don't split have an infinite threshold, so all trees are traversed in the same number of steps.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized across all trees."""
        (n_trees, n_internal), row_idx = (
            self.feature.shape,
            np.arange(len(samples))[:, None],
        )
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[row_idx, self.feature[trees, nodes]]
                    > self.threshold[trees, nodes]
                )
            )
        return _logistic(
            self.base + self.leaf_value[trees, nodes - n_internal].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin, halfway to the next distinct value. Unused edges are infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best feature, the last bin of the left child and a positive-gain flag for each node in a level."""
    histograms = [
        [
            np.bincount(bin_idx, weights, n_nodes * params.bins)
            for weights in (gradient, hessian, None)
        ]
        for bin_idx in binned + nodes * params.bins
    ]
    left = (
        np.reshape(histograms, (len(binned), 3, n_nodes, params.bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.l2)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    return *np.divmod(gains.argmax(axis=1), params.bins), gains.max(axis=1) > 1e-9


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit with Newton steps on the logistic loss. If either class is missing, the model is the smoothed prior."""
    n_positive = labels.sum()
    n_internal = 2**params.depth - 1
    base_margin = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    n_trees = params.trees if 0 < n_positive < len(labels) else 0
    splits = np.zeros((n_trees, n_internal), np.intp), np.full(
        (n_trees, n_internal), np.inf
    )
    model = BoostedTrees(base_margin, *splits, np.zeros((n_trees, n_internal + 1)))
    if not n_trees:
        return model

    edges = np.array([_compute_bin_edges(values, params.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, values)
            for upper_edges, values in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(labels), base_margin)
    row_idx = np.arange(len(labels))
    for tree in range(n_trees):
        predicted = _logistic(margins)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        nodes = np.zeros_like(row_idx)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin, has_gain = _find_best_splits(
                binned, nodes, n_nodes, gradient, hessian, params
            )
            threshold = np.where(has_gain, edges[feature, split_bin], np.inf)
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[tree, level], model.threshold[tree, level] = (
                feature,
                threshold,
            )
            nodes = 2 * nodes + (samples[row_idx, feature[nodes]] > threshold[nodes])
        steps = -np.bincount(nodes, gradient, n_internal + 1) / (
            np.bincount(nodes, hessian, n_internal + 1) + params.l2
        )
        model.leaf_value[tree] = params.learning_rate * steps
        margins += model.leaf_value[tree, nodes]
    return model
