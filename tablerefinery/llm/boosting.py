"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tablerefinery.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. A split needs `min_leaf_rows` in each child; `l2` regularises the leaf values."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over samples and trees, level by level."""
        n_trees, n_internal_nodes = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return sigmoid(
            self.base + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next distinct value. The last edge is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin, given gradient, Hessian and count histograms."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        stats[0] ** 2 / (stats[1] + params.l2) for stats in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        len(is_valid), -1
    )
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return split_feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    n_samples, n_features = samples.shape
    n_internal_nodes = 2**params.depth - 1
    model = GradientBoostedTrees(
        base=float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal_nodes), np.intp),
        thresholds=np.full((params.trees, n_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, n_internal_nodes + 1)),
    )
    if not n_samples:
        return model
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    feature_bin_idx = binned + params.bins * np.arange(n_features)
    logits = np.full(n_samples, model.base)
    for tree_idx in range(params.trees):
        probabilities = sigmoid(logits)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        weights = np.repeat(gradient, n_features), np.repeat(hessian, n_features), None
        node_idx = np.zeros(n_samples, np.intp)
        for level in range(params.depth):
            n_nodes = 2**level
            histogram_idx = (feature_bin_idx + (node_idx * edges.size)[:, None]).ravel()
            histograms = np.array(
                [
                    np.bincount(histogram_idx, weight, n_nodes * edges.size)
                    for weight in weights
                ]
            )
            split_feature, split_bin = _find_best_splits(
                histograms.reshape(3, n_nodes, *edges.shape), params
            )
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[np.arange(n_samples), split_feature[node_idx]]
                > split_bin[node_idx]
            )
        grad_sums, hess_sums = (
            np.bincount(node_idx, weight, n_internal_nodes + 1)
            for weight in (gradient, hessian)
        )
        model.leaves[tree_idx] = (
            -params.learning_rate * grad_sums / (hess_sums + params.l2)
        )
        logits += model.leaves[tree_idx, node_idx]
    return model
