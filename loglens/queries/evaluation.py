"""Queries that compute evaluation metrics from the scores of detector runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import metrics, runs
from loglens.plans.experiments import run_evaluation
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table, table_path


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix at the default threshold."""
    return metrics.confusion_matrix(_read_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-class precision, recall and F1, their averages, and overall accuracy."""
    return metrics.classification_report(_read_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact ROC AUC and average precision."""
    evaluation = metrics.evaluate(_read_scores(spark, data_dir))
    return evaluation.select("run_id", "positives", "negatives", "roc_auc", "pr_auc")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC, for runs with too many distinct scores to sort."""
    return runs.approx_auc_metrics(_read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC curve, for choosing a false positive rate."""
    return metrics.roc_curve(metrics.curve_points(_read_scores(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's precision-recall curve."""
    return metrics.pr_curve(metrics.curve_points(_read_scores(spark, data_dir)))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each run, along with F1 at the default threshold."""
    return metrics.best_f1_threshold(_read_scores(spark, data_dir))


def cross_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC AUC and PR AUC, both per fold and over pooled out-of-fold scores."""
    return runs.cross_validation_report(_read_scores(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each test metric varies across runs and identify the best run."""
    return runs.run_comparison(_read_scores(spark, data_dir))


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's key metrics, read back from its JSON evaluation report."""
    metrics_df = run_evaluation(
        spark, table_path(data_dir, "detector_scores"), new_scratch_path(spark)
    )
    class_balance = F.col("class_balance_test")
    report = F.col("classification_report_test")
    return metrics_df.select(
        "run_id",
        "n_train",
        "n_test",
        class_balance["negatives"].alias("test_negatives"),
        class_balance["positives"].alias("test_positives"),
        "confusion_matrix_test",
        report["accuracy"].alias("accuracy_test"),
        report["macro avg"]["f1-score"].alias("macro_f1_test"),
        report["weighted avg"]["f1-score"].alias("weighted_f1_test"),
        "roc_auc_test",
        "pr_auc_test",
        "cv_roc_auc_train",
        "cv_pr_auc_train",
    )


def errors_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's false positives and false negatives by event type."""
    return runs.confusion_counts_per_event(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "raw_logs")
    )


def daily_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 IP addresses by flagged row count for each run and day, for triage."""
    return runs.daily_top_flagged_addresses(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "raw_logs")
    )
