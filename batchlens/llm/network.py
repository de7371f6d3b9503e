"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 800
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_L2_PENALTY = 0.002
_FOLDS = 3
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = (
            features - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    seed: int,
    feature_weights: np.ndarray | float = 1.0,
) -> Network:
    """Train on all rows and calibrate the temperature on out-of-fold logits.

    Each feature is scaled to the standard deviation given in ``feature_weights``, so a low-weight
    feature needs more evidence to overcome the L2 penalty.

    If either class has fewer than two rows, return a constant model that predicts the positive
    rate, smoothed with one extra positive. With no rows, that prediction is close to 1.
    """
    features = features.astype(np.float64)
    n_pos = labels.sum()
    if min(n_pos, len(labels) - n_pos) < 2:
        n_features = features.shape[1]
        odds = (n_pos + 1) / max(len(labels) - n_pos, 1e-3)
        empty_params = np.zeros((n_features, 0)), np.zeros(0), np.zeros(0)
        return Network(
            np.zeros(n_features), np.ones(n_features), *empty_params, np.log([odds])
        )

    fold_ids = np.empty(len(labels), np.int64)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    logits = np.empty(len(labels))
    for holdout in (fold_ids == fold for fold in range(_FOLDS)):
        model = _train(
            features[~holdout], labels[~holdout], hidden_units, seed, feature_weights
        )
        logits[holdout] = model.logits(features[holdout])
    final_model = _train(features, labels, hidden_units, seed, feature_weights)
    return replace(final_model, temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Targets are smoothed as in Platt scaling, to avoid overconfidence on perfectly classified folds.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    seed: int,
    feature_weights: np.ndarray | float,
) -> Network:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    mean = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / feature_weights
    inputs = (features - mean) / scale
    params = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = params
    first_moments, second_moments = (
        [np.zeros_like(p) for p in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_idx] @ hidden_weights + hidden_bias, 0)
        error = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_idx]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_idx].T @ hidden_error + _L2_PENALTY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _L2_PENALTY * output_weights,
            error.sum(keepdims=True),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, *params)
