"""Training-set statistics computed before fitting: scaling, class weights and principal axes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loglens.detector.examples import Examples, feature_value
from loglens.schema import column, quote_identifier

# Axes below this explained variance ratio are floating-point noise, which MLlib would amplify.
MIN_AXIS_VARIANCE_SHARE = 1e-10


class ScalingParams(NamedTuple):
    """Parameters for standardizing a feature as `(value - mean) / scale`."""

    mean: float = 0.0
    scale: float = 1.0


class Moments(NamedTuple):
    """Mergeable summary statistics for the features of a group of rows."""

    n_rows: int
    lows: np.ndarray
    highs: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of_summary(cls, n_rows: int, summary: Row, n_features: int) -> "Moments":
        """Build moments from an MLlib summary of the features and then their pairwise products."""
        mins, maxs, means, variances = (vector.toArray() for vector in summary)
        means, product_means = np.split(means, [n_features])
        covariances = np.diag(variances[:n_features] * (n_rows - 1) / n_rows)
        for (i, j), product_mean in zip(
            combinations(range(n_features), 2), product_means
        ):
            covariances[i, j] = covariances[j, i] = product_mean - means[i] * means[j]
        return cls(n_rows, mins[:n_features], maxs[:n_features], means, covariances)

    @classmethod
    def pooled(cls, groups: Sequence["Moments"], equally: bool = False) -> "Moments":
        """Merge the moments of several groups, weighted by row count unless `equally` is set."""
        counts, mins, maxs, means, covariances = map(np.array, zip(*groups))
        weights = None if equally else counts
        mean = np.average(means, axis=0, weights=weights)
        between_group_cov = (means - mean)[:, :, None] * (means - mean)[:, None, :]
        covariance = np.average(
            covariances + between_group_cov, axis=0, weights=weights
        )
        return cls(
            int(counts.sum()), mins.min(axis=0), maxs.max(axis=0), mean, covariance
        )


def moments_by_group(
    examples: Examples, group_col: Column
) -> dict[object, dict[int, Moments]]:
    """Compute moments per label and low-cardinality group, such as a fold, in a single pass."""
    names = [quote_identifier(name) for name in examples.features]
    # The trailing constant keeps the vector non-empty when there are no features.
    exprs = [*names, *(f"{a} * {b}" for a, b in combinations(names, 2)), "0D"]
    vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
    summary = Summarizer.metrics("min", "max", "mean", "variance").summary(vector)
    agg_rows = (
        examples.rows.groupBy(group_col.alias("part"), "label")
        .agg(F.count("*"), summary)
        .collect()
    )
    by_group = {}
    for group, label, n_rows, stats in sorted(agg_rows, key=lambda row: repr(row[:2])):
        if label not in (0, 1):
            raise ValueError("Every label must be 0 or 1")
        by_group.setdefault(group, {})[label] = Moments.of_summary(
            n_rows, stats, len(names)
        )
    return by_group


@dataclass(frozen=True)
class TrainingStatistics:
    """Feature moments for each class present in a training set."""

    features: tuple[str, ...]
    classes: Mapping[int, Moments]

    @classmethod
    def of(cls, examples: Examples) -> "TrainingStatistics":
        """Compute statistics for the examples in a single pass."""
        return cls.of_parts(
            examples.features, moments_by_group(examples, F.lit("all")).values()
        )

    @classmethod
    def of_parts(
        cls, features: tuple[str, ...], groups: Iterable[Mapping[int, Moments]]
    ) -> "TrainingStatistics":
        """Merge groups returned by `moments_by_group` without rescanning the data."""
        by_label = {}
        for group in groups:
            for label, moments in group.items():
                by_label.setdefault(label, []).append(moments)
        return cls(
            features,
            {label: Moments.pooled(partials) for label, partials in by_label.items()},
        )

    @classmethod
    def of_labels(cls, rows: DataFrame) -> "TrainingStatistics":
        """Compute class counts only, without reading any feature columns."""
        return cls.of(Examples(rows, ()))

    @property
    def negatives(self) -> int:
        """The number of rows with label 0."""
        return self.classes[0].n_rows if 0 in self.classes else 0

    @property
    def positives(self) -> int:
        """The number of rows with label 1."""
        return self.classes[1].n_rows if 1 in self.classes else 0

    @property
    def n_rows(self) -> int:
        """The size of the training set."""
        return self.negatives + self.positives

    @property
    def scales(self) -> dict[str, ScalingParams]:
        """Each feature's mean and population standard deviation; constant features get scale 1."""
        if not self.classes:
            return dict.fromkeys(self.features, ScalingParams(None, None))
        overall = Moments.pooled(list(self.classes.values()))
        is_constant = overall.lows == overall.highs
        means = np.where(is_constant, overall.lows, overall.means).tolist()
        stddevs = np.where(
            is_constant, 1, np.sqrt(overall.covariances.diagonal())
        ).tolist()
        return dict(zip(self.features, map(ScalingParams, means, stddevs)))

    def principal_axes(self) -> np.ndarray:
        """Return the PCA rotation that decorrelates the standardized features, one axis per row.

        Per-address totals are nearly collinear, which slows L-BFGS convergence. The L2 penalty is
        rotation-invariant, so fitting along these axes reaches the same minimum in far fewer
        passes. Zero-variance axes are returned as all zeros.
        """
        balanced = Moments.pooled(list(self.classes.values()), equally=True)
        stddevs = np.array([scale for _, scale in self.scales.values()])
        non_constant_idx = np.ix_(*[balanced.lows < balanced.highs] * 2)
        correlations = balanced.covariances / np.outer(stddevs, stddevs)
        eigvals, eigvecs = np.linalg.eigh(np.nan_to_num(correlations[non_constant_idx]))
        axes = np.zeros_like(correlations)
        axes[non_constant_idx] = (
            eigvecs * (eigvals > MIN_AXIS_VARIANCE_SHARE * eigvals.sum())
        ).T
        return axes

    def require_rows_per_class(self, min_rows: int) -> None:
        """Raise a `ValueError` unless both classes have at least `min_rows` rows."""
        if min(self.negatives, self.positives) < min_rows:
            raise ValueError(
                f"Both classes must occur in at least {min_rows} row(s), but there are "
                f"{self.negatives} with label 0 and {self.positives} with label 1"
            )

    @property
    def class_weights(self) -> tuple[float, float]:
        """The class weights for labels 0 and 1, as used by `balanced_weight`."""
        counts = (self.negatives, self.positives)
        n_classes = sum(count > 0 for count in counts)
        return tuple(
            self.n_rows / (n_classes * count) if count else 0.0 for count in counts
        )

    def balanced_weight(self) -> Column:
        """Return a sample weight column with mean 1 that gives each class equal total weight."""
        negative_weight, positive_weight = self.class_weights
        return F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight)


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """Add a `weight` column that balances the two `label` classes for training."""
    return rows.withColumn(
        "weight", TrainingStatistics.of_labels(rows).balanced_weight()
    )


def standardize(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardize the features of all rows using statistics from the labelled rows only."""
    filled_df = rows.withColumns({name: feature_value(name) for name in features})
    train_examples = Examples(
        filled_df.where(F.col("label").isin(0, 1)), tuple(features)
    )
    scales = TrainingStatistics.of(train_examples).scales
    scaled_cols = {
        name: (column(name) - mean) / scale for name, (mean, scale) in scales.items()
    }
    return filled_df.withColumns(scaled_cols)
