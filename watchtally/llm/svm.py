"""Linear support vector machines and Platt scaling of classifier margins."""

from collections.abc import Sequence

import numpy as np


def fit_svm(
    features: Sequence[np.ndarray],
    train_indices: np.ndarray,
    labels: np.ndarray,
    cost: float = 4.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit linear SVM weights to the ``features`` and boolean ``labels`` at ``train_indices``.

    Minimises the hinge loss by dual coordinate descent (Hsieh et al., 2008). Rows are read one at a
    time, so the features can stay in half precision without being copied into a training matrix.
    """
    weights = np.zeros(len(features[0]), np.float32)
    duals = np.zeros(len(features))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(epochs):
        for index in shuffle(train_indices).tolist():
            vector = features[index].astype(np.float32)
            sign = 1.0 if labels[index] else -1.0
            margin_violation = 1.0 - sign * float(vector @ weights)
            dual = min(
                max(duals[index] + margin_violation / float(vector @ vector), 0.0), cost
            )
            if dual != duals[index]:
                weights += np.float32(sign * (dual - duals[index])) * vector
                duals[index] = dual
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Find the slope that best maps held-out margins to log odds (Platt, 1999).

    Targets are smoothed to avoid overconfidence on a perfectly separated sample.
    """
    target = (len(margins) + 1) / (len(margins) + 2)
    slopes = np.geomspace(0.5, 50, 60)
    log_odds = np.outer(slopes, np.where(labels, margins, -margins))
    losses = target * np.logaddexp(0, -log_odds) + (1 - target) * np.logaddexp(
        0, log_odds
    )
    return float(slopes[losses.sum(axis=1).argmin()])
