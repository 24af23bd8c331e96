"""Two-layer MLP binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 800
BATCH_SIZE = 256
LEARNING_RATE = 0.1
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-3
NUM_FOLDS = 4
TEMPERATURE_GRID = np.geomspace(0.1, 10, 93)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class MLPClassifier:
    """MLP with mean-centred inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, `einsum` rounds each row identically regardless of batch size.
        hidden = np.einsum("rf,fh->rh", features - self.centre, self.hidden_weights)
        activations = np.maximum(hidden + self.hidden_bias, 0)
        return np.einsum("rh,h->r", activations, self.output_weights) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> MLPClassifier:
    """Minimise cross-entropy using mini-batch SGD with momentum.

    If either class has no examples, return a model that predicts the smoothed positive rate.
    """
    n_features = features.shape[1]
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    bias = np.zeros(HIDDEN_UNITS)
    output_bias = np.log([(n_positive + 1) / (n_negative + 1)])
    if not (n_positive and n_negative):
        return MLPClassifier(
            np.zeros(n_features),
            np.zeros((n_features, HIDDEN_UNITS)),
            bias,
            bias,
            output_bias,
        )

    # A single global scale preserves the feature geometry; per-feature scaling would amplify noise.
    mean = features.mean(axis=0)
    scale = np.sqrt(features.var(axis=0).mean()) or 1.0
    scaled = (features - mean) / scale
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 1 / n_features, (n_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    parameters = [weights, bias, output_weights, output_bias]
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(TRAINING_STEPS):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        activations = np.maximum(scaled[batch_indices] @ weights + bias, 0)
        logit_grad = (
            sigmoid(activations @ output_weights + output_bias) - labels[batch_indices]
        ) / BATCH_SIZE
        hidden_grad = np.outer(logit_grad, output_weights) * (activations > 0)
        gradients = [
            scaled[batch_indices].T @ hidden_grad + WEIGHT_DECAY * weights,
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad + WEIGHT_DECAY * output_weights,
            logit_grad.sum(),
        ]
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity[:] = MOMENTUM * velocity + gradient
            parameter -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * velocity
    return MLPClassifier(mean, weights / scale, bias, output_weights, output_bias)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(TEMPERATURE_GRID, key=loss))


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train on all examples and calibrate the temperature on out-of-fold logits.

    The temperature stays at 1 if either class has fewer than `NUM_FOLDS` examples.
    """
    model = _train(features, labels, seed)
    if min(labels.sum(), len(labels) - labels.sum()) < NUM_FOLDS:
        return model
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % NUM_FOLDS
    out_of_fold_logits = np.empty(len(labels))
    for fold in range(NUM_FOLDS):
        is_validation = fold_ids == fold
        fold_model = _train(features[~is_validation], labels[~is_validation], seed)
        out_of_fold_logits[is_validation] = fold_model.logits(features[is_validation])
    return replace(model, temperature=fit_temperature(out_of_fold_logits, labels))
