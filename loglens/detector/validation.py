"""Out-of-sample scoring: cross-validation, hyperparameter tuning and backtesting."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.concurrency import run_concurrently
from loglens.detector.examples import Examples, make_examples
from loglens.detector.scaling import TrainingStatistics, moments_by_group
from loglens.detector.scoring import build_score_column
from loglens.detector.training import (
    DEFAULT_C,
    FitResult,
    exceeds_one_task,
    fit_baseline,
    fit_logistic,
    fit_unscaled,
    fit_jointly,
)
from loglens.functions.labels import DEFAULT_THRESHOLD
from loglens.functions.numbers import flag
from loglens.operators import metrics, splits
from loglens.operators.features import (
    LOOKBACK_FEATURES,
    with_row_features,
    with_time_parts,
    with_ipv4_validity,
)
from loglens.operators.timeline import Timelines
from loglens.schema import IP_COLUMN, ROW_ID, TIMESTAMP_COLUMN
from loglens.sources.scratch import materialize
from loglens.sources.tables import constant_table

logger = logging.getLogger(__name__)

# MLlib caches the training data of each running fit. This caps the combined size, in bytes per core.
FIT_CACHE_SETTING = "spark.loglens.fitCacheBytesPerCore"
DEFAULT_FIT_CACHE_BYTES_PER_CORE = 256 * 2**20
MAX_PARALLEL_FITS = 8

REGULARISATION_SETTINGS = {"strong": 0.01, "default": DEFAULT_C, "weak": 100.0}


def parallel_fits(examples: Examples, n_rows: int) -> int:
    """Return how many concurrent fits the cache limit allows, with a minimum of one."""
    spark = examples.rows.sparkSession
    bytes_per_core = int(
        spark.conf.get(FIT_CACHE_SETTING, str(DEFAULT_FIT_CACHE_BYTES_PER_CORE))
    )
    bytes_per_fit = 8 * (len(examples.features) + 2) * max(n_rows, 1)
    max_cached_fits = (
        bytes_per_core * spark.sparkContext.defaultParallelism // bytes_per_fit
    )
    return max(1, min(max_cached_fits, MAX_PARALLEL_FITS))


def fit_fold_models(
    examples: Examples, tasks: Sequence[tuple[Collection[int], float]]
) -> list[FitResult]:
    """Fit one detector per `(folds, c)` task.

    Per-fold statistics are computed in one pass, and each fit uses only those of its own folds.
    A fit leaves the cluster idle between iterations, so small fits run concurrently. Large fits
    share every pass over the data, so fitting more models does not add table scans.
    """
    if exceeds_one_task(examples):
        return fit_jointly(examples, tasks)
    fold_moments = moments_by_group(examples, F.col("fold"))

    def fit_on_folds(folds: Collection[int], c: float) -> FitResult:
        stats = TrainingStatistics.of_parts(
            examples.features, (fold_moments.get(fold, {}) for fold in folds)
        )
        return fit_logistic(
            examples.where(F.col("fold").isin(*folds)), c, statistics=stats
        )

    n_rows = TrainingStatistics.of_parts(
        examples.features, fold_moments.values()
    ).n_rows
    fit_fns = [partial(fit_on_folds, *task) for task in tasks]
    return run_concurrently(
        examples.rows.sparkSession, *fit_fns, at_most=parallel_fits(examples, n_rows)
    )


def _build_cv_tasks(folds: int, c: float) -> list[tuple[Collection[int], float]]:
    return [
        ([fold for fold in range(folds) if fold != held_out], c)
        for held_out in range(folds)
    ]


def _score(fits: Sequence[FitResult], model_index: Column) -> Column:
    return build_score_column([fit.detector for fit in fits], model_index).alias(
        "score"
    )


def _add_fold_column(
    examples: Examples, assign_folds: Callable[[DataFrame], DataFrame]
) -> Examples:
    """Materialize the examples and add `fold` lazily, so one stored copy works for any seed."""
    materialized = examples.materialized()
    # The explode stops Spark from inlining the fold expression into every term of a filter on fold or score.
    return materialized.with_rows(
        assign_folds(materialized.rows).withColumn("fold", F.explode(F.array("fold")))
    )


def _assign_kfold(examples: Examples, folds: int, seed: int) -> Examples:
    def assign_folds(df: DataFrame) -> DataFrame:
        TrainingStatistics.of_labels(df).require_rows_per_class(2)
        return splits.with_stratified_folds(df, folds, seed)

    return _add_fold_column(examples, assign_folds)


def score_out_of_fold(
    examples: Examples,
    folds: int = splits.DEFAULT_FOLDS,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Return each row's `fold` and its `score` from a detector trained only on the other folds."""
    cv_examples = _assign_kfold(examples, folds, seed)
    fits = fit_fold_models(cv_examples, _build_cv_tasks(folds, DEFAULT_C))
    return cv_examples.rows.select(ROW_ID, "label", "fold", _score(fits, F.col("fold")))


def hold_out_and_cross_validate(
    examples: Examples, test_share: float, folds: int, seed: int
) -> tuple[FitResult, DataFrame]:
    """Fit a detector on the training set and compute an out-of-sample score for every row.

    Test rows (null `fold`) are scored by that detector; training rows get out-of-fold scores.
    """
    cv_examples = _add_fold_column(
        examples, lambda df: splits.with_holdout_and_folds(df, test_share, folds, seed)
    )
    full_train_task = (range(folds), DEFAULT_C)
    fits = fit_fold_models(
        cv_examples, [*_build_cv_tasks(folds, DEFAULT_C), full_train_task]
    )
    score = _score(fits, F.coalesce("fold", F.lit(folds)))
    return fits[-1], cv_examples.rows.select(ROW_ID, "label", "fold", score)


def tune(
    examples: Examples,
    settings: Mapping[str, float] = REGULARISATION_SETTINGS,
    folds: int = splits.DEFAULT_FOLDS,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate named values of `c` on the same folds and flag the best by average precision."""
    cv_examples = _assign_kfold(examples, folds, seed)
    fits = fit_fold_models(
        cv_examples, [t for c in settings.values() for t in _build_cv_tasks(folds, c)]
    )
    per_setting_df = cv_examples.rows.withColumn(
        "index", F.explode(F.lit(list(range(len(settings)))))
    )
    score = _score(fits, F.col("index") * folds + F.col("fold"))
    scored_df = materialize(per_setting_df.select("index", "label", score))
    results = sorted(metrics.evaluate(scored_df, ["index"]).collect())
    best_setting, _ = max(
        zip(settings, results), key=lambda pair: (pair[1].pr_auc, -settings[pair[0]])
    )
    return constant_table(
        scored_df.sparkSession,
        [
            (
                name,
                c,
                r.positives + r.negatives,
                r.positives,
                r.roc_auc,
                r.pr_auc,
                name == best_setting,
            )
            for (name, c), r in zip(settings.items(), results)
        ],
        "setting string, c double, n_rows bigint, positives bigint, "
        "cv_roc_auc double, cv_pr_auc double, is_best boolean",
    )


def score_unscaled_holdout(
    examples: Examples,
    test_share: float = splits.DEFAULT_TEST_SHARE,
    seed: int = splits.DEFAULT_SEED,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Fit an unscaled, unweighted classifier on a random training split and score both splits.

    Adds `split`, `score`, `prediction` (the more likely class, 0 on a tie) and `test_accuracy`.
    """
    split_df = splits.with_random_split(examples.rows, test_share, seed, id_column)
    fit = fit_unscaled(
        examples.with_rows(split_df.where(F.col("split") == splits.TRAIN))
    )
    scored_df = split_df.withColumn("score", fit.detector.score()).withColumn(
        "prediction", flag(F.col("score") > DEFAULT_THRESHOLD)
    )
    is_correct = flag(F.col("prediction") == F.col("label"))
    (accuracy,) = (
        scored_df.where(F.col("split") == splits.TEST).agg(F.avg(is_correct)).first()
    )
    return scored_df.withColumn("test_accuracy", F.lit(accuracy))


def backtest(
    logs: DataFrame,
    label_column: str | None,
    test_share: float = splits.DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Train on earlier timestamped rows and score later ones, without look-ahead leakage."""
    activity_df = (
        Timelines.of(with_row_features(logs), IP_COLUMN).with_neighbours().rows()
    )
    # Recomputing these columns afterwards lets Spark prune them before the shuffle and sorts.
    features_df = with_ipv4_validity(with_time_parts(activity_df))
    examples = (
        make_examples(
            features_df,
            label_column,
            LOOKBACK_FEATURES,
            keep=(ROW_ID, TIMESTAMP_COLUMN),
        )
        .where(F.col(TIMESTAMP_COLUMN).isNotNull())
        .materialized()
    )
    split_df = splits.with_chronological_split(examples.rows, test_share)
    fit = fit_baseline(
        examples.with_rows(split_df.where(F.col("split") == splits.TRAIN))
    )
    predictions_df = fit.detector.apply(split_df.where(F.col("split") == splits.TEST))
    scored_df = materialize(
        predictions_df.select(ROW_ID, "label", "score", "prediction", "split")
    )
    metrics_df = metrics.evaluate(scored_df, ["split"]).select(
        "roc_auc", "pr_auc", *metrics.CONFUSION_CELLS
    )
    logger.info("Backtest on the later rows: %s", metrics_df.first().asDict())
    return scored_df.drop("split")
