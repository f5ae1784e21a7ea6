"""Fit, save and load L2-regularised logistic regression models as MLlib pipelines."""

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.detector import blocks, newton
from loglens.detector.examples import Examples, feature_value
from loglens.detector.scaling import ScalingParams, TrainingStatistics
from loglens.detector.scoring import Detector, Term
from loglens.functions.numbers import sigmoid
from loglens.schema import column
from loglens.sources import files
from loglens.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

DEFAULT_C = 1.0
MAX_ITERATIONS = 1000

# MLlib checks convergence in standardised units. When outliers inflate a standard deviation, the
# penalty on raw coefficients nearly vanishes in those units, so unscaled fits need a tighter tolerance.
STANDARDIZED_TOLERANCE = 1e-6
UNSCALED_TOLERANCE = 1e-12

# Each iteration runs a Spark job, and scheduling overhead dominates for tasks with far fewer rows.
ROWS_PER_TASK = 200_000


class FeatureScaler(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage that imputes, centres, scales and rotates columns into a `features` vector."""

    means = Param(
        Params._dummy(), "means", "value to subtract", TypeConverters.toListFloat
    )
    scales = Param(
        Params._dummy(), "scales", "value to divide by", TypeConverters.toListFloat
    )
    axes = Param(
        Params._dummy(), "axes", "rows of the rotation", TypeConverters.toListListFloat
    )

    def __init__(
        self,
        scales: Mapping[str, ScalingParams] | None = None,
        axes: np.ndarray | None = None,
    ):
        super().__init__()
        if scales:
            means, divisors = zip(*scales.values())
            self._set(inputCols=list(scales), means=means, scales=divisors)
        if axes is not None:
            self._set(axes=axes.tolist())

    def steps(self) -> list[tuple[str, float, float]]:
        """Return the name, mean and scale of each input column."""
        means = self.getOrDefault(self.means)
        scales = self.getOrDefault(self.scales)
        return list(zip(self.getInputCols(), means, scales))

    def rotation(self) -> np.ndarray:
        """Return the rotation matrix, with one row of scaled-column weights per output feature."""
        if self.isSet(self.axes):
            return np.array(self.getOrDefault(self.axes))
        return np.eye(len(self.getInputCols()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Multiply by the reciprocal: division is nullable, and its null checks would make the
        # generated code too large to compile.
        scaled_cols = {
            f"_scaled_{index}": (feature_value(name) - mean) * (1 / scale)
            for index, (name, mean, scale) in enumerate(self.steps())
        }
        component_exprs = (
            " + ".join(
                ["0D", *(f"{w!r}D * {name}" for w, name in zip(axis, scaled_cols) if w)]
            )
            for axis in self.rotation().tolist()
        )
        vector = array_to_vector(F.expr(f"array({', '.join(component_exprs)})"))
        return (
            dataset.withColumns(scaled_cols)
            .withColumn("features", vector)
            .drop(*scaled_cols)
        )


class LogisticClassifier(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that applies pre-fitted coefficients and adds MLlib's prediction columns."""

    weights = Param(
        Params._dummy(), "weights", "one per feature", TypeConverters.toListFloat
    )
    offset = Param(
        Params._dummy(), "offset", "log odds at zero", TypeConverters.toFloat
    )

    def __init__(self, weights: Sequence[float] = (), offset: float = 0.0):
        super().__init__()
        self._set(weights=list(weights), offset=offset)

    @property
    def coefficients(self) -> DenseVector:
        """The weight of each element of `features`."""
        return DenseVector(self.getOrDefault(self.weights))

    @property
    def intercept(self) -> float:
        """The log odds of a row whose `features` are all 0."""
        return self.getOrDefault(self.offset)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.lit(self.getOrDefault(self.weights))
        terms = F.zip_with(
            vector_to_array(F.col("features")), weights, lambda x, w: x * w
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(F.array(-log_odds, log_odds)),
                "probability": array_to_vector(
                    F.array(sigmoid(-log_odds), sigmoid(log_odds))
                ),
                "prediction": (log_odds > 0).cast("double"),
            }
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted scaler and classifier pipeline, with its training row count and convergence status."""

    model: PipelineModel
    n_rows: int
    converged: bool

    @property
    def detector(self) -> Detector:
        """The fitted model parameters as a `Detector`."""
        return as_detector(self.model)


def _repartition_evenly(examples: Examples, n_rows: int) -> DataFrame:
    """Select the label and features, repartitioned to about `ROWS_PER_TASK` rows per partition."""
    df = examples.rows.select("label", *map(column, examples.features))
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return df.repartition(n_partitions) if n_partitions > 1 else df.coalesce(1)


def fit_logistic(
    examples: Examples,
    c: float = DEFAULT_C,
    *,
    standardized: bool = True,
    balanced: bool = True,
    statistics: TrainingStatistics | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Minimise `c` times the summed log loss plus half the squared L2 norm of the coefficients.

    The defaults give the baseline detector: standardised features and balanced class weights, both
    computed from these examples only. The intercept is not penalised. Pass precomputed
    `statistics` to save a pass over the data.
    """
    statistics = statistics or TrainingStatistics.of(examples)
    statistics.require_rows_per_class(1)
    if standardized:
        scaler = FeatureScaler(statistics.scales, statistics.principal_axes())
    else:
        scaler = FeatureScaler(dict.fromkeys(examples.features, ScalingParams()))
    weight = statistics.balanced_weight() if balanced else F.lit(1.0)
    scaled_df = scaler.transform(_repartition_evenly(examples, statistics.n_rows))
    train_df = scaled_df.select("label", "features", weight.alias("weight"))
    # MLlib divides the loss by the total weight, which equals the row count with or without balancing.
    classifier = LogisticRegression(
        regParam=1 / (c * statistics.n_rows),
        standardization=False,
        family="binomial",
        weightCol="weight",
        maxIter=max_iterations,
        tol=STANDARDIZED_TOLERANCE if standardized else UNSCALED_TOLERANCE,
    ).fit(train_df)

    converged = classifier.summary.totalIterations < max_iterations
    return _build_fit_result(
        [scaler, classifier], statistics.n_rows, converged, max_iterations
    )


def _build_fit_result(
    stages: list[Transformer], n_rows: int, converged: bool, max_iterations: int
) -> FitResult:
    if not converged:
        logger.warning("The fit did not converge within %d iterations", max_iterations)
    return FitResult(PipelineModel(stages), n_rows, converged)


def fit_jointly(
    examples: Examples,
    tasks: Sequence[tuple[Collection[int], float]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[FitResult]:
    """Fit one baseline detector per `(folds, c)` task, sharing each pass over the data.

    The objective is the same as in `fit_logistic`. Each model trains only on its own folds.
    """

    def build_problem(
        stats: TrainingStatistics, folds: Collection[int], c: float
    ) -> newton.FitProblem:
        stats.require_rows_per_class(1)
        means, scales = np.array(list(stats.scales.values())).T
        return newton.FitProblem(
            tuple(folds), means, scales, c * np.array(stats.class_weights)
        )

    def build_result(
        stats: TrainingStatistics, state: newton.OptimizerState
    ) -> FitResult:
        *weights, intercept = state.point.tolist()
        stages = [FeatureScaler(stats.scales), LogisticClassifier(weights, intercept)]
        return _build_fit_result(stages, stats.n_rows, state.converged, max_iterations)

    if any(c <= 0 for _, c in tasks):
        raise ValueError("Every c must be positive")
    with scratch_scope(examples.rows.sparkSession):
        packed = blocks.pack_examples(examples)
        fold_moments = blocks.moments_by_fold(packed, len(examples.features))
        statistics = [
            TrainingStatistics.of_parts(
                examples.features, (fold_moments.get(fold, {}) for fold in folds)
            )
            for folds, _ in tasks
        ]
        problems = [
            build_problem(stats, *task) for stats, task in zip(statistics, tasks)
        ]
        return list(
            map(
                build_result,
                statistics,
                newton.minimise(packed, problems, max_iterations),
            )
        )


def exceeds_one_task(examples: Examples) -> bool:
    """Check whether there are enough rows for scans, not job overhead, to dominate training time."""
    return examples.rows.count() > ROWS_PER_TASK


def fit_baseline(examples: Examples, c: float = DEFAULT_C) -> FitResult:
    """Fit the baseline detector, with standardised features and balanced class weights."""
    if not exceeds_one_task(examples):
        return fit_logistic(examples, c)
    single_fold_examples = examples.with_rows(
        examples.rows.withColumn("fold", F.lit(0))
    )
    return fit_jointly(single_fold_examples, [([0], c)])[0]


def fit_unscaled(examples: Examples, c: float = DEFAULT_C) -> FitResult:
    """Run `fit_logistic` without feature scaling or class weighting."""
    return fit_logistic(examples, c, standardized=False, balanced=False)


def as_detector(model: PipelineModel) -> Detector:
    """Extract a fitted or loaded pipeline's parameters so scoring can stay in Spark codegen."""
    scaler, classifier = model.stages
    weights = classifier.coefficients.toArray() @ scaler.rotation()
    terms = tuple(
        Term(*step, weight) for step, weight in zip(scaler.steps(), weights.tolist())
    )
    return Detector(classifier.intercept, terms)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the scaler and classifier as one pipeline, overwriting any existing model."""
    files.require_safe_to_overwrite(spark, path, also=("metadata", "stages"))
    model.write().session(spark).overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline written by `save_model`."""
    if not files.exists(spark, files.join(path, "stages")):
        raise FileNotFoundError(f"There is no saved model at {path}")
    return PipelineModel.read().session(spark).load(path)
