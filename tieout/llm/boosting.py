"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tieout.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    # Fraction of features sampled per tree using ``seed``, so that no prediction depends on a single threshold.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, where node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Values above the threshold go to the right child. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, node], axis=1
            )
            node = 2 * node + 1 + (values > self.thresholds[tree_indices, node])
        return sigmoid(
            self.base + self.leaves[tree_indices, node - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at the midpoint between each quantile and the next larger value, padded with infinity."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[np.arange(1, num_bins) * len(values) // num_bins]
    edges = np.unique(
        (
            quantiles
            + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
        )
        / 2
    )
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-side bin for each node in a level, using the final bin if no split has a gain."""
    histogram_indices = binned + node * params.bins
    histograms = [
        [
            np.bincount(indices, weights, num_nodes * params.bins)
            for indices in histogram_indices
        ]
        for weights in (gradient, hessian, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), num_nodes, params.bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    left_score, right_score, parent_score = (
        stats[0] ** 2 / (stats[1] + params.l2)
        for stats in (left, parent - left, parent)
    )
    meets_min_leaf_rows = (
        np.minimum(left[2], parent[2] - left[2]) >= params.min_leaf_rows
    )
    gains = ((left_score + right_score - parent_score) * meets_min_leaf_rows).reshape(
        num_nodes, -1
    )
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > 1e-9, split_bins, params.bins - 1
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, weights: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit the ensemble, growing each tree level-wise from logistic loss gradient histograms. Leaf values are Newton steps."""
    edges = np.stack([_compute_bin_edges(values, params.bins) for values in samples.T])
    binned = np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    base_score = float(
        np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    num_leaves = 2**params.depth
    internal_shape = (params.trees, num_leaves - 1)
    forest = Forest(
        base_score,
        np.zeros(internal_shape, np.int64),
        np.zeros(internal_shape),
        np.zeros((params.trees, num_leaves)),
    )
    log_odds = np.full(len(samples), base_score)
    rng = np.random.default_rng(params.seed)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probabilities = sigmoid(log_odds)
        gradient = weights * (probabilities - labels)
        hessian = weights * probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(len(binned) * params.feature_share))
        ]
        node = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            split_features, split_bins = _find_best_splits(
                binned[sampled_features], node, num_nodes, gradient, hessian, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = (
                sampled_features[split_features],
                edges[sampled_features[split_features], split_bins],
            )
            node = 2 * node + (
                binned[features[level][node], np.arange(len(samples))]
                > split_bins[node]
            )
        newton_step = np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + params.l2
        )
        leaves[:] = -params.learning_rate * newton_step
        log_odds += leaves[node]
    return forest
