"""Fit multiple detectors on the folds of one table with Newton's method, sharing each data pass.

Each pass aggregates the loss, gradient and Hessian of every unconverged fit over all of its rows,
and each fit then takes a Newton step. Tasks stream rows block by block, so nothing is cached.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from loglens.detector.blocks import unpack_blocks

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit converges after a step whose predicted decrease is at most this fraction of the objective.
TOLERANCE = 1e-9


class FitProblem(NamedTuple):
    """The inputs that define one fit's objective: folds, feature scaling and class weights."""

    folds: tuple[int, ...]
    means: np.ndarray
    scales: np.ndarray
    label_weights: np.ndarray


@dataclass
class OptimizerState:
    """Optimizer state for one fit. `point` holds the coefficients followed by the intercept."""

    point: np.ndarray
    converged: bool = False
    _lowest: float = math.inf
    _step: np.ndarray | None = None
    _promised: float = math.inf

    def advance(self, loss_terms: np.ndarray) -> None:
        """Take a Newton step from `point`, or backtrack by half if the last step overshot."""
        n_params = len(self.point)
        l2_mask = np.append(np.ones(n_params - 1), 0)
        objective = loss_terms[0] + l2_mask @ self.point**2 / 2
        if not math.isfinite(objective):
            raise ValueError("The features are too large to be standardised")
        if objective < self._lowest:
            gradient = loss_terms[1 : n_params + 1] + l2_mask * self.point
            hessian = loss_terms[n_params + 1 :].reshape(n_params, n_params) + np.diag(
                l2_mask
            )
            self._lowest, self._step = objective, -np.linalg.solve(hessian, gradient)
            self._promised = -gradient @ self._step / 2
            self.point = self.point + self._step
        else:
            self._step, self._promised = self._step / 2, self._promised / 2
            self.point = self.point - self._step
        self.converged = bool(self._promised <= TOLERANCE * self._lowest)


def _compute_loss_terms(
    problem: FitProblem, params: np.ndarray, labels: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a block's weighted log loss, gradient and flattened Hessian as a single vector."""
    scaled = np.empty((len(params), len(labels)))
    np.subtract(values, problem.means[:, None], out=scaled[:-1])
    scaled[:-1] *= 1 / problem.scales[:, None]
    scaled[-1] = 1
    weights = problem.label_weights.take(labels)
    signs = 1.0 - 2 * labels
    neg_margins = signs * (params @ scaled)
    # The odds of the less likely class are at most 1, so they can't overflow.
    odds = np.exp(-np.abs(neg_margins))
    max_prob = 1 / (1 + odds)
    loss = weights @ (np.maximum(neg_margins, 0) - np.log(max_prob))
    gradient = scaled @ (weights * signs * max_prob * np.maximum(odds, neg_margins > 0))
    hessian = (scaled * (weights * odds * max_prob**2)) @ scaled.T
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _compute_partition_loss_terms(
    trials: Sequence[tuple[FitProblem, np.ndarray]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(1 + len(params) + len(params) ** 2) for _, params in trials]
    for fold, labels, values in unpack_blocks(batches, len(trials[0][0].means)):
        for total, (problem, params) in zip(totals, trials):
            if fold in problem.folds:
                total += _compute_loss_terms(problem, params, labels, values)
    flat_totals = np.concatenate(totals)
    yield pa.record_batch({"place": np.arange(len(flat_totals)), "value": flat_totals})


def _aggregate_loss_terms(
    blocks_df: DataFrame, trials: Sequence[tuple[FitProblem, np.ndarray]]
) -> np.ndarray:
    """Sum the output of `_compute_loss_terms` across all partitions for each trial."""
    partials_df = blocks_df.mapInArrow(
        partial(_compute_partition_loss_terms, trials), "place long, value double"
    )
    totals = sorted(partials_df.groupBy("place").sum("value").collect())
    return np.array([value for _, value in totals]).reshape(len(trials), -1)


def minimise(
    blocks_df: DataFrame, problems: Sequence[FitProblem], max_passes: int
) -> list[OptimizerState]:
    """Minimize each problem's weighted log loss plus the L2 penalty `||coefficients||^2 / 2`."""
    states = [OptimizerState(np.zeros(len(problem.means) + 1)) for problem in problems]
    for _ in range(max_passes):
        unconverged = [pair for pair in zip(problems, states) if not pair[1].converged]
        if not unconverged:
            break
        trials = [(problem, state.point) for problem, state in unconverged]
        for (_, state), loss_terms in zip(
            unconverged, _aggregate_loss_terms(blocks_df, trials)
        ):
            state.advance(loss_terms)
    return states
