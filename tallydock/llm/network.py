"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int = 0
) -> Network:
    """Train the network, holding out every fifth row to calibrate the temperature.

    If the training set lacks either class, the model always predicts the smoothed positive rate.
    """
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_INTERVAL == 0
    inputs = features[~is_holdout]
    targets = labels[~is_holdout]
    if len(set(targets.tolist())) < 2:
        return _build_constant_network(
            features.shape[1], (labels.sum() + 1) / (len(labels) + 2)
        )
    # Floor the scale so that near-constant training features are not amplified at inference.
    mean = inputs.mean(axis=0)
    scale = np.maximum(inputs.std(axis=0), 0.05)
    weights = _train(
        (inputs - mean) / scale, targets, hidden, np.random.default_rng(seed)
    )
    network = Network(mean, scale, weights)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled ``logits``.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, easy sample.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])


def _train(
    inputs: np.ndarray, targets: np.ndarray, hidden: int, rng: np.random.Generator
) -> list[np.ndarray]:
    n_features = inputs.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, hidden)),
        np.zeros(hidden),
        rng.normal(0, hidden**-0.5, hidden),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        gradients = _compute_gradients(
            weights, inputs[batch_indices], targets[batch_indices]
        )
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * bias_correction
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = weights
    activations, logits = _forward(weights, inputs)
    errors = (_sigmoid(logits) - targets) / len(targets)
    hidden_errors = np.outer(errors, output_weights) * (activations > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        activations.T @ errors + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _build_constant_network(n_features: int, probability: float) -> Network:
    logit = np.log([probability / (1 - probability)])
    weights = [np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), logit]
    return Network(np.zeros(n_features), np.ones(n_features), weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
