"""Multinomial logistic regression on sparse binary features, with probability calibration."""

from dataclasses import dataclass

import numpy as np

from loglens.llm.ragged import Ragged


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sums_by_row(matrix: np.ndarray, indices: Ragged) -> np.ndarray:
    """For each row of `indices`, sum the rows of `matrix` that it selects."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    non_empty = indices.lengths > 0
    sums[non_empty] = np.add.reduceat(
        matrix.T.take(indices.values, axis=1), indices.starts[non_empty], axis=1
    ).T
    return sums


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression model with a (features, classes) weight matrix and a bias per class."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, features: Ragged) -> np.ndarray:
        """Compute per-class logits for each row of distinct feature indices."""
        return _sums_by_row(self.weights, features) + self.biases

    def calibrated(
        self, features: Ragged, labels: np.ndarray, shifted_class: int
    ) -> "SparseLogistic":
        """Calibrate on held-out rows by fitting a temperature and an offset for `shifted_class`.

        As in Platt scaling, the targets are smoothed away from 0 and 1 so that the temperature
        stays finite on separable data.
        """
        logits = self.logits(features).astype(float)
        n_rows, n_classes = logits.shape
        targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)
        one_hot = np.eye(n_classes)[shifted_class]

        def loss(candidate: tuple[float, float]) -> float:
            scale, offset = candidate
            return -(
                targets * np.log(softmax(scale * logits + offset * one_hot) + 1e-300)
            ).sum()

        grid = [
            (s, o) for s in np.geomspace(0.25, 4, 13).tolist() for o in range(-3, 4)
        ]
        scale, offset = min(grid, key=loss)
        return SparseLogistic(
            scale * self.weights, scale * self.biases + offset * one_hot
        )


def fit_sparse_logistic(
    features: Ragged,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 1e-4,
    n_steps: int = 80,
    learning_rate: float = 0.3,
) -> SparseLogistic:
    """Minimise L2-regularised cross-entropy by full-batch Adam. `shape` is (features, classes)."""
    feature_order = np.argsort(features.values, kind="stable")
    offsets = np.searchsorted(features.values[feature_order], np.arange(shape[0] + 1))
    rows_by_feature = Ragged(features.owners()[feature_order], offsets)
    targets = np.eye(shape[1], dtype=np.float32)[labels]

    parameters, first_moment, second_moment = np.zeros(
        (3, shape[0] + 1, shape[1]), np.float32
    )
    model = SparseLogistic(parameters[:-1], parameters[-1])
    for step in range(1, n_steps + 1):
        errors = (softmax(model.logits(features)) - targets) / len(labels)
        weight_gradient = (
            _sums_by_row(errors, rows_by_feature) + l2_penalty * model.weights
        )
        gradient = np.vstack([weight_gradient, errors.sum(axis=0)])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        parameters -= learning_rate * first_moment / (1 - 0.9**step) / gradient_rms
    return model
