"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from coursetrail.llm.optimizer import Adam

_FOLDS = 3
_BATCH_ROWS = 256
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MLPTrainingConfig:
    """Hidden layer size, number of training steps, L2 penalty and random seed."""

    hidden: int = 32
    steps: int = 800
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        activations = np.maximum(
            (features - self.centre) / self.scale @ self.inner + self.inner_bias, 0
        )
        return activations @ self.outer + self.outer_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    config: MLPTrainingConfig = MLPTrainingConfig(),
) -> MLPClassifier:
    """Fit the classifier on all rows, then calibrate its temperature on out-of-fold logits.

    Each feature is scaled to the standard deviation given by ``feature_weights``. If either class
    is missing, the model always predicts the smoothed positive rate, which is 0.5 for empty input.
    """
    model = _fit_weights(features, labels, feature_weights, config)
    if len(np.unique(labels)) < 2:
        return model
    fold_ids = np.argsort(np.argsort(labels, stable=True)) % _FOLDS
    out_of_fold_logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        is_holdout = fold_ids == fold
        fold_model = _fit_weights(
            features[~is_holdout], labels[~is_holdout], feature_weights, config
        )
        out_of_fold_logits[is_holdout] = fold_model.logits(features[is_holdout])
    return replace(model, temperature=fit_temperature(out_of_fold_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature (logit divisor) that maximises the likelihood of the labels.

    Labels are smoothed by ``1 / (class size + 2)`` (Platt, 1999), so that a small sample with no
    errors doesn't make the model overconfident.
    """
    margins = np.where(labels == 1, logits, -logits)
    smoothing = 1 / (
        np.where(labels == 1, labels.sum(), len(labels) - labels.sum()) + 2
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, -margins / temperature) + smoothing * margins / temperature
        ).sum()

    return float(min(_TEMPERATURES, key=loss))


def _fit_weights(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float,
    config: MLPTrainingConfig,
) -> MLPClassifier:
    (num_rows, num_features), rng = features.shape, np.random.default_rng(config.seed)
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, config.hidden))
    hidden_bias = np.zeros(config.hidden)
    output_weights = np.zeros(config.hidden)
    output_bias = np.log([(labels.sum() + 1) / (num_rows - labels.sum() + 1)])
    params = (hidden_weights, hidden_bias, output_weights, output_bias)
    if len(np.unique(labels)) < 2:
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *params)
    mean = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / feature_weights
    inputs = (features - mean) / scale
    optimizer = Adam(*params, rate=0.005)
    l2_penalty = config.penalty + 1 / num_rows
    for _ in range(config.steps):
        batch_indices = rng.integers(num_rows, size=_BATCH_ROWS)
        activations = np.maximum(
            inputs[batch_indices] @ hidden_weights + hidden_bias, 0
        )
        logit_grads = (
            _sigmoid(activations @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, output_weights) * (activations > 0)
        optimizer.step(
            inputs[batch_indices].T @ hidden_grads + l2_penalty * hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ activations + l2_penalty * output_weights,
            logit_grads.sum(keepdims=True),
        )
    return MLPClassifier(mean, scale, *params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
