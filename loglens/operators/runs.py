"""Evaluation reports for detector runs.

Each score row has a `run_id`, the `row_id` of a log row, and a `fold` that is null on test rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.labels import DEFAULT_THRESHOLD
from loglens.functions.missing import is_finite, present_text
from loglens.functions.numbers import flag, null_to_zero
from loglens.operators import metrics
from loglens.operators.features import (
    filter_timestamped_rows,
    with_address,
    with_time_parts,
)
from loglens.operators.running import cumulative_frame
from loglens.operators.skew import broadcast_if_small
from loglens.schema import IP_COLUMN, ROW_ID, require_columns
from loglens.sources.scratch import materialize

POOLED = "pooled"
UNKNOWN_EVENT = "nan"
ALERTS_PER_DAY = 10

# With about 0.1% of the positives in each bin, the error is below 0.001 for ROC AUC and at most
# (1 + ln 1000) / 1000 for average precision, regardless of the score distribution.
ESTIMATE_BINS = 1024
ESTIMATE_RANK_ACCURACY = 20_000

# Bin edges take 8 KB per run. Above this limit they are shuffled instead, with the same result.
MAX_BROADCAST_RUNS = 10_000


def cross_validation_report(scores: DataFrame) -> DataFrame:
    """Compute each run's ROC and PR AUC per fold and over pooled folds (not the fold mean)."""
    scope = F.explode(F.array(F.col("fold").cast("string"), F.lit(POOLED)))
    scoped_df = scores.where(F.col("fold").isNotNull()).withColumn("scope", scope)
    return metrics.evaluate(scoped_df, ["run_id", "scope"]).select(
        "run_id",
        "scope",
        (F.col("positives") + F.col("negatives")).alias("n_rows"),
        "positives",
        "roc_auc",
        "pr_auc",
    )


def run_comparison(scores: DataFrame) -> DataFrame:
    """Return summary statistics across runs and the best run for each test-set metric."""
    metric_cols = {
        "accuracy": metrics.accuracy(),
        "roc_auc": F.col("roc_auc"),
        "pr_auc": F.col("pr_auc"),
    }

    def summarize_metric(metric: str, value: Column) -> Column:
        # Round so that nondeterministic floating-point summation error cannot break a tie.
        rank_key = F.struct(-F.round(value, 12), "run_id")
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(value).alias("n_runs"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.min(F.when(value.isNotNull(), rank_key))["run_id"].alias("best_run"),
        )

    summaries = F.array(
        *[summarize_metric(metric, value) for metric, value in metric_cols.items()]
    )
    per_run_df = metrics.evaluate(scores.where(F.col("fold").isNull()))
    return per_run_df.agg(summaries.alias("spreads")).select(F.inline("spreads"))


def evaluation_documents(scores: DataFrame) -> DataFrame:
    """Build one nested record per run with its test-set metrics and out-of-fold AUCs."""
    is_test = F.col("is_test")

    def get_test_value(value: Column) -> Column:
        return F.max(F.when(is_test, value))

    def get_train_value(value: Column) -> Column:
        return F.max(F.when(~is_test, value))

    n_rows = F.col("positives") + F.col("negatives")
    split_df = scores.withColumn("is_test", F.col("fold").isNull())
    per_run_df = (
        metrics.evaluate(split_df, ["run_id", "is_test"])
        .groupBy("run_id")
        .agg(
            null_to_zero(get_train_value(n_rows)).alias("n_train"),
            null_to_zero(get_test_value(n_rows)).alias("n_test"),
            *[
                null_to_zero(get_test_value(F.col(cell))).alias(cell)
                for cell in metrics.CONFUSION_CELLS
            ],
            get_test_value(F.col("roc_auc")).alias("roc_auc_test"),
            get_test_value(F.col("pr_auc")).alias("pr_auc_test"),
            get_train_value(F.col("roc_auc")).alias("cv_roc_auc_train"),
            get_train_value(F.col("pr_auc")).alias("cv_pr_auc_train"),
        )
    )
    tn, fp, fn, tp = map(F.col, metrics.CONFUSION_CELLS)
    class_balance = F.struct((tn + fp).alias("negatives"), (fn + tp).alias("positives"))
    return per_run_df.select(
        "run_id",
        "n_train",
        "n_test",
        class_balance.alias("class_balance_test"),
        "roc_auc_test",
        "pr_auc_test",
        F.when(F.col("n_test") > 0, _classification_report_struct()).alias(
            "classification_report_test"
        ),
        F.array(F.array(tn, fp), F.array(fn, tp)).alias("confusion_matrix_test"),
        "cv_roc_auc_train",
        "cv_pr_auc_train",
    )


def _classification_report_struct() -> Column:
    benign, attack, *averages = [
        F.struct(
            entry_metrics["precision"].alias("precision"),
            entry_metrics["recall"].alias("recall"),
            entry_metrics["f1"].alias("f1-score"),
            entry_metrics["support"].alias("support"),
        ).alias(entry)
        for entry, entry_metrics in metrics.report_entries().items()
    ]
    return F.struct(benign, attack, metrics.accuracy().alias("accuracy"), *averages)


def confusion_counts_per_event(scores: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute confusion counts and the mean score per run and lowercased event."""
    # Pre-aggregate by run and log row so that a repeatedly scored row can't skew the join.
    per_row_df = (
        scores.where(metrics.has_valid_label_and_score())
        .groupBy("run_id", ROW_ID)
        .agg(
            *metrics.confusion_count_aggs(),
            F.sum("score").alias("total"),
            F.count("*").alias("n"),
        )
    )
    event = F.coalesce(F.lower(present_text(F.col("event"))), F.lit(UNKNOWN_EVENT))
    return (
        per_row_df.join(logs.select(ROW_ID, event.alias("event")), ROW_ID)
        .groupBy("run_id", "event")
        .agg(
            *[F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS],
            (F.sum("total") / F.sum("n")).alias("mean_score"),
        )
    )


def daily_top_flagged_addresses(
    scores: DataFrame, logs: DataFrame, top_k: int = ALERTS_PER_DAY
) -> DataFrame:
    """Return the `top_k` IP addresses with the most flagged log rows per run and UTC date."""
    score = F.col("score")
    flagged_df = (
        scores.where(is_finite(score) & (score >= DEFAULT_THRESHOLD))
        .groupBy("run_id", ROW_ID)
        .agg(F.max(score).alias("score"))
    )
    log_fields_df = require_columns(logs, ["user"]).select(
        ROW_ID, "timestamp", "user", "ip"
    )
    alerts_df = with_address(
        with_time_parts(filter_timestamped_rows(flagged_df.join(log_fields_df, ROW_ID)))
    )
    rank_window = Window.partitionBy("run_id", "date").orderBy(
        F.desc("n_flagged"), F.desc("max_score"), IP_COLUMN
    )
    return (
        alerts_df.groupBy("run_id", "date", IP_COLUMN)
        .agg(
            F.count("*").alias("n_flagged"),
            F.count_distinct(present_text(F.col("user"))).alias("n_users"),
            F.max(score).alias("max_score"),
        )
        # Spark applies this limit within each task before the shuffle, avoiding a full sort per day.
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_k)
        .select(
            "run_id", "date", "position", IP_COLUMN, "n_flagged", "n_users", "max_score"
        )
    )


def approx_auc_metrics(scores: DataFrame) -> DataFrame:
    """Estimate each run's ROC AUC and average precision from binned scores, shuffling only bins.

    Bin edges are quantiles of a run's positive-class scores. Each edge also gets its own bin,
    which keeps heavily tied scores exact. A run's estimate depends only on its own rows.
    """
    valid_df = scores.where(metrics.has_valid_label_and_score())
    score = F.col("score")
    n_edges_passed = F.col("passed")
    probabilities = [step / ESTIMATE_BINS for step in range(ESTIMATE_BINS + 1)]
    quantiles = F.percentile_approx(
        score,
        F.from_json(F.lit(str(probabilities)), "array<double>"),
        ESTIMATE_RANK_ACCURACY,
    )
    positives_df = valid_df.where(F.col("label") == 1)
    bin_edges_df = positives_df.groupBy("run_id").agg(
        F.array_distinct(quantiles).alias("cuts")
    )
    bin_edges_df = broadcast_if_small(materialize(bin_edges_df), MAX_BROADCAST_RUNS)

    # Binary search over the run's bin edges, unrolled so that it stays in whole-stage codegen.
    df = valid_df.join(bin_edges_df, "run_id", "left").withColumn("passed", F.lit(0))
    for level in reversed(range(len(probabilities).bit_length())):
        candidate = n_edges_passed + 2**level
        reaches_edge = F.get("cuts", candidate - 1) <= score
        df = df.withColumn(
            "passed", F.when(reaches_edge, candidate).otherwise(n_edges_passed)
        )
    binned_df = df.withColumn(
        "bin", 2 * n_edges_passed - flag(F.get("cuts", n_edges_passed - 1) == score)
    )

    cumulative_window = cumulative_frame(
        Window.partitionBy("run_id").orderBy(score.desc())
    )
    thresholds_df = metrics.score_counts(
        binned_df, metrics.RUN_KEYS, level="bin"
    ).withColumns(
        {
            "tp": F.sum("positives").over(cumulative_window),
            "fp": F.sum("negatives").over(cumulative_window),
        }
    )
    return metrics.evaluate_thresholds(thresholds_df, metrics.RUN_KEYS).select(
        "run_id",
        "positives",
        "negatives",
        F.col("roc_auc").alias("approx_roc_auc"),
        F.col("pr_auc").alias("approx_pr_auc"),
    )


def running_quality(scores: DataFrame) -> DataFrame:
    """Compute each run's skipped-row count, confusion counts and rates. Supports streaming input."""
    attack_metrics = metrics.report_entries()["1"]
    return (
        scores.groupBy("run_id")
        .agg(
            F.sum(1 - flag(metrics.has_valid_label_and_score())).alias("n_skipped"),
            *metrics.confusion_count_aggs(),
        )
        .withColumns(
            {
                "accuracy": metrics.accuracy(),
                "precision": attack_metrics["precision"],
                "recall": attack_metrics["recall"],
            }
        )
    )
