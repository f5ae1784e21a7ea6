"""Brute-force reference implementations used to verify the library's results."""

import numpy as np

WINDOW_MICROS = 600_000_000


def compute_neighbour_features(rows, predicate=lambda row: True):
    """Return time gaps and ten-minute counts by `row_id`, given dicts with `key`, `micros` and `row_id`."""
    result = {}
    for row in rows:
        if row["micros"] is None:
            result[row["row_id"]] = (None, None, None, None)
            continue
        sort_key = (row["micros"], row["row_id"])
        group_sort_keys = [
            (other["micros"], other["row_id"])
            for other in rows
            if other["key"] == row["key"]
            and other["micros"] is not None
            and predicate(other)
        ]
        preceding_gaps = [
            sort_key[0] - other[0] for other in group_sort_keys if other < sort_key
        ]
        following_gaps = [
            other[0] - sort_key[0] for other in group_sort_keys if other > sort_key
        ]
        result[row["row_id"]] = (
            min(preceding_gaps) / 1e6 if preceding_gaps else None,
            min(following_gaps) / 1e6 if following_gaps else None,
            sum(gap <= WINDOW_MICROS for gap in preceding_gaps),
            sum(gap <= WINDOW_MICROS for gap in following_gaps),
        )
    return result


def roc_auc(labels, scores):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[labels == 0]
    concordance = [
        (negative_scores < s).mean() + (negative_scores == s).mean() / 2
        for s in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def average_precision(labels, scores):
    """Return the mean precision, using each positive row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(np.mean([labels[scores >= s].mean() for s in scores[labels == 1]]))


class ReferenceLogisticRegression:
    """L2-regularised logistic regression, solved exactly by Newton's method with step halving."""

    def __init__(self, features, labels, c=1.0, baseline=True):
        n_features = features.shape[1]
        stddevs = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))
        self.means = features.mean(axis=0) if baseline else np.zeros(n_features)
        self.scales = stddevs if baseline else np.ones(n_features)
        balanced_weights = len(labels) / (2 * np.bincount(labels)[labels])
        self._weights = c * (balanced_weights if baseline else np.ones(len(labels)))
        self._design = self._with_intercept(features)
        self._labels = labels
        self.coefficients = np.zeros(n_features + 1)
        for _ in range(100):
            step = self._newton_step()
            while self.objective(self.coefficients - step) > self.minimum + 1e-9:
                step /= 2
            self.coefficients = self.coefficients - step
            if np.abs(step).max() < 1e-9:
                break

    @property
    def minimum(self):
        return self.objective(self.coefficients)

    def objective(self, coefficients):
        """Return the regularised log loss for `coefficients`, whose last element is the intercept."""
        coefficients = np.asarray(coefficients)
        logits = self._design @ coefficients
        loss = np.logaddexp(0, logits) - self._labels * logits
        return self._weights @ loss + (coefficients[:-1] ** 2).sum() / 2

    def score(self, features):
        return np.exp(
            -np.logaddexp(0, -self._with_intercept(features) @ self.coefficients)
        )

    def _with_intercept(self, features):
        return np.column_stack(
            [(features - self.means) / self.scales, np.ones(len(features))]
        )

    def _newton_step(self):
        probs = np.exp(-np.logaddexp(0, -self._design @ self.coefficients))
        penalty = np.diag([1.0] * len(self.means) + [0.0])
        gradient = self._design.T @ (self._weights * (probs - self._labels))
        hessian = (
            self._design.T * (self._weights * probs * (1 - probs))
        ) @ self._design
        return np.linalg.solve(
            hessian + penalty, gradient + penalty @ self.coefficients
        )
