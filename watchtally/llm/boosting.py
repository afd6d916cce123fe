"""Gradient-boosted decision trees (Friedman, 2001) over small integer features."""

from dataclasses import dataclass

import numpy as np

from watchtally.llm.svm import sigmoid

# Features are integers in [0, NUM_BINS), so each value has its own histogram bin.
NUM_BINS = 64
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored by level. Rows go right if a feature exceeds the threshold."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), np.intp)
        for level in self.levels:
            nodes = _route_to_children(features, nodes, *level)
        return self.leaves[nodes]


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum((tree.predict(features) for tree in trees), np.zeros(len(features)))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.25,
) -> list[Tree]:
    """Fit trees whose outputs sum to log odds. Each takes a Newton step on the logistic loss."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        levels, nodes = [], np.zeros(len(labels), np.intp)
        for level in range(depth):
            levels.append(
                _find_best_splits(features, nodes, 2**level, residuals, hessians)
            )
            nodes = _route_to_children(features, nodes, *levels[-1])
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        trees.append(
            Tree(
                levels, learning_rate * residual_sum / (hessian_sum + L2_REGULARIZATION)
            )
        )
        log_odds += trees[-1].leaves[nodes]
    return trees


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
):
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a level."""
    n_features = features.shape[1]
    bin_ids = (
        (nodes[:, None] * n_features + np.arange(n_features)) * NUM_BINS + features
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            bin_ids, np.repeat(values, n_features), n_nodes * n_features * NUM_BINS
        )
        .reshape(n_nodes, n_features, NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + L2_REGULARIZATION)
    gain += (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + L2_REGULARIZATION
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS)
