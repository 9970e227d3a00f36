"""L2-regularized logistic regression for a training set that fits in memory."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimize the logistic loss by damped Newton steps. Empty input gives zeros.

    Args:
        targets: The probability of the positive class for each row.
        sample_weights: The multiplier for each row's loss.
        l2_penalty: The regularization strength. Adds ``l2_penalty * ||w||^2 / 2`` to the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        sample_losses = np.logaddexp(0, logits) - targets * logits
        return sample_weights @ sample_losses + l2_penalty * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
