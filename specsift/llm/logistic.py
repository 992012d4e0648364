"""Logistic regression on tables that are small by construction."""

import numpy as np

_TOLERANCE = 1e-10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    inputs: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise logistic loss plus ``ridge / 2`` times their squared L2 norm.

    Targets may be soft labels between 0 and 1, and ``counts`` gives the sample weight of each row.
    Uses Newton's method with step halving, and stops when the loss no longer improves.
    """

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        log_loss = counts * (np.logaddexp(0, margins) - targets * margins)
        return log_loss.sum() + ridge * (weights @ weights) / 2

    weights = np.zeros(inputs.shape[1])
    while True:
        current_loss = loss(weights)
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if not current_loss - loss(weights) > _TOLERANCE * (1 + current_loss):
            return weights
