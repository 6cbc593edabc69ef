"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class MLPClassifier(NamedTuple):
    """Multilayer perceptron with standardised inputs, one hidden ReLU layer and a single output logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.logits(features) / self.temperature)


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, l2_reg: float
) -> list[np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    d_logits = (sigmoid(hidden @ w2 + b2) - labels) / len(labels)
    d_hidden = np.outer(d_logits, w2) * (hidden > 0)
    return [
        inputs.T @ d_hidden + l2_reg * w1,
        d_hidden.sum(axis=0),
        d_logits @ hidden + l2_reg * w2,
        d_logits.sum(),
    ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Label smoothing keeps the fit finite on separable data."""
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def train(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int = 32,
    steps: int = 3000,
    l2_reg: float = 1e-3,
) -> MLPClassifier:
    """Train an :class:`MLPClassifier` with Adam on 80% of the rows and calibrate its temperature on the rest.

    Training is deterministic for the same rows in the same order. With no rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    n_inputs = features.shape[1]
    weights = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(()),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(n_inputs), np.ones(n_inputs), weights)

    # Features may be stored in low precision; upcast only one column or batch at a time.
    mean, std = np.array(
        [(column.mean(dtype=float), column.std(dtype=float)) for column in features.T]
    ).T
    model = MLPClassifier(mean, std + 1e-3, weights)
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_held_out)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(steps):
        batch = rng.choice(train_indices, 128)
        learning_rate = 0.005 * (1 - step / steps)
        gradients = _gradients(
            weights, (features[batch] - model.mean) / model.scale, labels[batch], l2_reg
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    if not is_held_out.any():
        return model
    return model._replace(
        temperature=fit_temperature(
            model.logits(features[is_held_out]), labels[is_held_out]
        )
    )
