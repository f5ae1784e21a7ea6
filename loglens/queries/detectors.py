"""Queries that train, validate and apply detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.detector import monitoring, training, validation
from loglens.detector.anomaly import anomaly_scores
from loglens.detector.examples import Examples, make_examples
from loglens.detector.scoring import score_with_all_models
from loglens.functions.labels import as_label
from loglens.operators.splits import with_stratified_split
from loglens.plans import experiments
from loglens.plans.end_to_end import run_files_to_detector
from loglens.queries.examples import attack_examples, raw_features
from loglens.schema import POINT_FEATURES, ROW_ID
from loglens.sources import files
from loglens.sources.parquet import write_parquet
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import constant_table, read_table, table_path

SWEEP_SEEDS = (42, 1337)

_SIZE_FIELDS_DDL = (
    "n_train bigint, n_test bigint, test_negatives bigint, test_positives bigint"
)
_METRIC_FIELDS_DDL = (
    "accuracy double, roc_auc_test double, pr_auc_test double, "
    "cv_roc_auc_train double, cv_pr_auc_train double"
)


def _point_examples(spark: SparkSession, data_dir: str) -> Examples:
    points = read_table(spark, data_dir, "labelled_points").where(
        F.col("label").isin(0, 1)
    )
    return make_examples(points, "label", POINT_FEATURES, keep=["point_id"])


def _save_feature_table(spark: SparkSession, data_dir: str) -> str:
    path = files.join(new_scratch_path(spark), "features")
    write_parquet(raw_features(spark, data_dir), path)
    return path


def _flatten_metrics(metrics: dict) -> dict:
    """Return the metrics with confusion counts, class balance and accuracy added as top-level keys."""
    (tn, fp), (fn, tp) = metrics["confusion_matrix_test"]
    return {
        **metrics,
        **{"tn": tn, "fp": fp, "fn": fn, "tp": tp},
        "test_negatives": metrics["class_balance_test"]["negatives"],
        "test_positives": metrics["class_balance_test"]["positives"],
        "accuracy": metrics["classification_report_test"]["accuracy"],
    }


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline detector on the raw log; return one row of test and pooled CV metrics."""
    metrics = experiments.train_and_save(
        attack_examples(spark, data_dir), new_scratch_path(spark)
    )
    confusion_ddl = "tn bigint, fp bigint, fn bigint, tp bigint"
    schema = f"features_used array<string>, {_SIZE_FIELDS_DDL}, {confusion_ddl}, {_METRIC_FIELDS_DDL}"
    return constant_table(spark, [_flatten_metrics(metrics)], schema)


def seed_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the proxy label with two seeds to measure run-to-run variance."""
    examples = make_examples(raw_features(spark, data_dir)).materialized()
    rows = [
        {
            "seed": run.seed,
            "status": run.status,
            **(_flatten_metrics(run.metrics) if run.metrics else {}),
        }
        for run in experiments.sweep_seeds(
            examples, new_scratch_path(spark), SWEEP_SEEDS
        )
    ]
    return constant_table(
        spark,
        rows,
        f"seed int, status string, {_SIZE_FIELDS_DDL}, {_METRIC_FIELDS_DDL}",
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sweep on the analyst label and one on a missing label column; return the run history."""
    features_path = _save_feature_table(spark, data_dir)
    runs_dir = new_scratch_path(spark)
    for seed, label_column in zip(SWEEP_SEEDS, ("is_attack", "verdict")):
        experiments.run_seed_sweep(
            spark, features_path, runs_dir, [seed], label_column=label_column
        )
    return experiments.run_history(spark, runs_dir)


def files_to_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from file ingestion to training; return one row of per-stage counts and metrics."""
    summary = run_files_to_detector(
        spark, table_path(data_dir, "log_files"), new_scratch_path(spark)
    )
    schema = (
        "n_read bigint, n_complete bigint, n_clean bigint, n_addresses bigint, "
        "sum_prev_10min bigint, n_positive bigint, n_train bigint, n_test bigint, "
        "roc_auc_test double, pr_auc_test double"
    )
    return constant_table(spark, [summary], schema)


def fit_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the detector on the full log, save and reload it, and return the model's terms."""
    model_path = new_scratch_path(spark)
    fit_result = training.fit_baseline(attack_examples(spark, data_dir).materialized())
    training.save_model(spark, fit_result.model, model_path)
    detector = training.as_detector(training.load_model(spark, model_path))
    rows = [*detector.terms, ("intercept", None, None, detector.intercept)]
    return constant_table(
        spark, rows, "term string, mean double, scale double, coefficient double"
    )


def fit_plain_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an unscaled, unweighted logistic regression on all labelled points."""
    fit_result = training.fit_unscaled(_point_examples(spark, data_dir))
    rows = [
        (term.feature, term.weight, fit_result.n_rows)
        for term in fit_result.detector.terms
    ]
    rows.append(("intercept", fit_result.detector.intercept, fit_result.n_rows))
    return constant_table(spark, rows, "term string, coefficient double, n_rows bigint")


def train_plain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unscaled classifier on a 75% split of the labelled points and score all of them."""
    scored_df = validation.score_unscaled_holdout(
        _point_examples(spark, data_dir), id_column="point_id"
    )
    return scored_df.select(
        "point_id", "label", "split", "score", "prediction", "test_accuracy"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold score for each log row."""
    return validation.score_out_of_fold(attack_examples(spark, data_dir))


def tune_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default regularization strength against a stronger and a weaker setting."""
    return validation.tune(attack_examples(spark, data_dir))


def backtest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the most recent 25% of the log with a detector trained only on earlier data."""
    return validation.backtest(read_table(spark, data_dir, "raw_logs"), "is_attack")


def score_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every log row with each saved detector."""
    models = read_table(spark, data_dir, "saved_models")
    return score_with_all_models(raw_features(spark, data_dir), models)


def score_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on a saved feature table, then score every row with the saved model."""
    features_path = _save_feature_table(spark, data_dir)
    training_dir = new_scratch_path(spark)
    experiments.run_training(spark, features_path, training_dir, "is_attack")
    model_path = files.join(training_dir, experiments.MODEL_FOLDER)
    scores = experiments.run_scoring(
        spark, features_path, new_scratch_path(spark), model_path, ["is_attack"]
    )
    labelled_df = scores.withColumn("label", as_label(F.col("is_attack")))
    return with_stratified_split(labelled_df).select(
        ROW_ID, "label", "split", "score", "prediction"
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature contributions, largest first, for each row flagged by a saved detector."""
    models = read_table(spark, data_dir, "saved_models")
    return monitoring.alert_reasons(raw_features(spark, data_dir), models)


def detector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per load date against each saved detector's training data."""
    models = read_table(spark, data_dir, "saved_models")
    return monitoring.drift_report(raw_features(spark, data_dir), models)


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all log rows by unsupervised anomaly score."""
    return anomaly_scores(raw_features(spark, data_dir))
