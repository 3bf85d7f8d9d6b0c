"""Convert raw classifier scores into calibrated probabilities and decision thresholds."""

import numpy as np

NEWTON_STEPS = 25


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a weakly regularized logistic regression on ``margins``."""
    inputs = np.stack([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(weights @ inputs)
        hessian = inputs * probs * (1 - probs) @ inputs.T + np.eye(2)
        weights -= np.linalg.solve(hessian, inputs @ (probs - labels) + weights)
    return tuple(weights.tolist())


def threshold_for_precision(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest inclusive threshold that reaches ``precision``, or infinity if none."""
    neg_thresholds, inverse = np.unique(-scores, return_inverse=True)
    n_correct, n_predicted = (
        np.bincount(inverse, weights).cumsum() for weights in (is_correct, None)
    )
    return float(
        np.min(-neg_thresholds[n_correct >= precision * n_predicted], initial=np.inf)
    )
