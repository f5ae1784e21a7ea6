"""Gradient-boosted trees for binary classification with monotonic constraints, in flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree size and regularization."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    min_leaf_rows: int = 5
    l2_penalty: float = 1.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its feature exceeds the node's threshold. Nodes without a split have an
    infinite threshold, so all paths have equal length and traversal is vectorized over samples and
    trees.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row of a feature matrix."""
        n_trees, n_nodes = self.features.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                rows, self.features.take(tree_offsets + nodes), axis=1
            )
            nodes = (
                2 * nodes
                + 1
                + (feature_values > self.thresholds.take(tree_offsets + nodes))
            )
        return self.prior + self.values.take(tree_offsets + nodes).sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        return _sigmoid(self.margins(rows))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, chosen at quantiles and in the widest gaps."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) >= n_bins:
        n_gaps = n_bins // 4
        quantile_indices = np.linspace(
            0, len(midpoints) - 1, n_bins - n_gaps - 1
        ).astype(int)
        midpoints = midpoints[
            np.union1d(quantile_indices, np.argsort(np.diff(unique_values))[-n_gaps:])
        ]
    return np.concatenate([midpoints, np.full(n_bins - len(midpoints), np.inf)])


class _TreeGrower:
    """Grows trees on binned features using Newton steps.

    A split on a constrained feature is valid only if its child values satisfy the constraint. Their
    midpoint then bounds the values in both subtrees, which makes the whole tree monotonic.
    """

    def __init__(
        self,
        rows: np.ndarray,
        monotonic_constraints: np.ndarray,
        settings: BoostingSettings,
    ):
        self.settings = settings
        self.directions = monotonic_constraints
        self.cuts = np.stack(
            [_compute_bin_thresholds(values, settings.n_bins) for values in rows.T]
        )
        self.bins = np.stack(
            [np.searchsorted(edges, values) for edges, values in zip(self.cuts, rows.T)]
        )

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the clipped Newton step for gradient and Hessian sums, and twice the loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.l2_penalty
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (2 * gradient + hessian * value)

    def _best_split(
        self, row_indices, row_stats, bounds
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of the child values, or None."""
        bins = self.bins[:, row_indices]
        n_bins = self.settings.n_bins
        left = np.array(
            [[np.bincount(b, stat, n_bins) for b in bins] for stat in row_stats]
        ).cumsum(2)
        total = left[:, :, -1:]
        right = total - left
        left_value, left_gain = self._step(left, bounds)
        right_value, right_gain = self._step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._step(total, bounds)[1], -np.inf
        )
        best = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[best] <= self.settings.min_gain:
            return None
        return *best, (left_value[best] + right_value[best]) / 2

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> Forest:
        n_nodes = 2 ** (self.settings.depth + 1) - 1
        features = np.zeros(n_nodes, np.int64)
        values = np.zeros(n_nodes)
        thresholds = np.full(n_nodes, np.inf)
        row_stats = np.stack([gradients, hessians, np.ones_like(gradients)])
        stack = [(0, np.arange(len(gradients)), (-np.inf, np.inf))]
        while stack:
            node, row_indices, bounds = stack.pop()
            split = node < n_nodes // 2 and self._best_split(
                row_indices, row_stats[:, row_indices], bounds
            )
            if not split:
                while node < n_nodes // 2:
                    node = 2 * node + 1
                values[node] = self._step(
                    row_stats[:, row_indices].sum(axis=1), bounds
                )[0]
                continue
            feature, split_bin, midpoint = split
            features[node], thresholds[node] = feature, self.cuts[feature, split_bin]
            goes_right = self.bins[feature, row_indices] > split_bin
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            bounds_by_constraint = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (bounds, bounds),
            }
            left_bounds, right_bounds = bounds_by_constraint[self.directions[feature]]
            stack.append((2 * node + 1, row_indices[~goes_right], left_bounds))
            stack.append((2 * node + 2, row_indices[goes_right], right_bounds))
        values *= self.settings.learning_rate
        return Forest(features[None], thresholds[None], values[None], 0.0)


def constant_forest(margin: float) -> Forest:
    """Return a model with no trees that predicts the same log-odds for every row."""
    return Forest(
        np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 1)), margin
    )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit boosted trees by minimizing logistic loss on 0/1 labels. Both classes must be present.

    `monotonic_constraints` has one entry per feature: 1 makes the prediction non-decreasing in that
    feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    prior = float(np.log(labels.mean() / (1 - labels.mean())))
    grower = _TreeGrower(rows, np.array(monotonic_constraints), settings)
    margins, trees = np.full(len(labels), prior), []
    for _ in range(settings.n_trees):
        probabilities = _sigmoid(margins)
        trees.append(
            grower.grow(probabilities - labels, probabilities * (1 - probabilities))
        )
        margins += trees[-1].margins(rows)
    return Forest(
        np.concatenate([tree.features for tree in trees]),
        np.concatenate([tree.thresholds for tree in trees]),
        np.concatenate([tree.values for tree in trees]),
        prior,
    )
