"""Exact binary classification metrics, computed for any number of runs at once.

Inputs have a `label`, a `score` and the key columns that identify a run. A row is valid if its
label is 0 or 1 and its score is finite. Scores are never binned, and `pr_auc` is the average
precision, which differs from the interpolated area that MLlib's evaluator reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.labels import DEFAULT_THRESHOLD
from loglens.functions.missing import is_finite
from loglens.functions.numbers import flag, null_to_zero, ratio_or_zero
from loglens.operators import running
from loglens.sources.scratch import materialize

RUN_KEYS = ("run_id",)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# The number of positive-negative pairs overflows a 64-bit integer at a few billion rows.
_PAIR_COUNT_TYPE = "decimal(18,0)"


def has_valid_label_and_score() -> Column:
    """Return whether a row has a 0/1 label and a finite score."""
    return F.col("label").isin(0, 1) & is_finite(F.col("score"))


def confusion_count_aggs(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Build the `tn`, `fp`, `fn` and `tp` aggregates over valid rows."""
    label_indicators = [
        flag(has_valid_label_and_score() & (F.col("label") == label))
        for label in (0, 1)
    ]
    return _weighted_confusion_aggs(label_indicators, threshold)


def _weighted_confusion_aggs(
    weights_by_label: Sequence[Column], threshold: float
) -> list[Column]:
    predicted_positive = F.col("score") >= threshold
    return [
        F.sum(
            F.when(
                predicted_positive == bool(prediction), weights_by_label[label]
            ).otherwise(0)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_counts(
    scores: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per group with its `tn`, `fp`, `fn` and `tp`."""
    return (
        scores.where(has_valid_label_and_score())
        .groupBy(*keys)
        .agg(*confusion_count_aggs(threshold))
    )


def confusion_matrix(
    scores: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return four rows per group: the `count` of each (`label`, `prediction`), including zeros."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(name).alias("count"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return confusion_counts(scores, keys, threshold).select(
        *keys, F.inline(F.array(*cells))
    )


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the confusion count columns."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return ratio_or_zero(tn + tp, tn + fp + fn + tp)


def report_entries() -> dict[str, dict[str, Column]]:
    """Build precision, recall, F1 and support expressions from the confusion count columns.

    Returns one entry per class, plus the macro and weighted averages.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1": ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    benign_metrics = compute_class_metrics(tn, fn, fp)
    attack_metrics = compute_class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives
    macro_avg = {
        name: (benign_metrics[name] + attack_metrics[name]) / 2
        for name in attack_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            benign_metrics[name] * negatives + attack_metrics[name] * positives, total
        )
        for name in attack_metrics
    }
    return {
        "0": {**benign_metrics, "support": negatives},
        "1": {**attack_metrics, "support": positives},
        "macro avg": {**macro_avg, "support": total},
        "weighted avg": {**weighted_avg, "support": total},
    }


def classification_report(
    scores: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return four rows per group, one per `entry` of `report_entries`, with the group's accuracy."""
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *[value.alias(name) for name, value in metrics.items()],
        )
        for entry, metrics in report_entries().items()
    ]
    return confusion_counts(scores, keys, threshold).select(
        *keys, F.inline(F.array(*entries)), accuracy().alias("accuracy")
    )


def score_counts(
    scores: DataFrame, keys: Sequence[str], level: str = "score"
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score` (or coarser `level`)."""
    return (
        scores.where(has_valid_label_and_score())
        .groupBy(*keys, F.col(level).alias("score"))
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )


def _cumulative_threshold_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative `tp` and `fp`, using each distinct score as a threshold, highest first."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    return running.with_running(
        materialize(counts),
        keys,
        [-F.col("score")],
        {
            "point_no": running.position(),
            "tp": running.running_sum(positives),
            "fp": running.running_sum(negatives),
            "all_positives": running.group_sum(positives),
            "all_negatives": running.group_sum(negatives),
        },
    )


def evaluate_thresholds(
    cumulative_counts: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the `evaluate` metrics from `score_counts` output with cumulative `tp` and `fp`."""
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    n_pairs = n_positive.cast(_PAIR_COUNT_TYPE) * n_negative.cast(_PAIR_COUNT_TYPE)
    # Mann-Whitney U, doubled to stay an integer: a pair adds 2 if the positive scores higher
    # and 1 if the scores tie.
    doubled_u = F.sum(
        negatives.cast(_PAIR_COUNT_TYPE) * (2 * tp - positives).cast(_PAIR_COUNT_TYPE)
    )

    def to_pair_fraction(doubled_count: Column) -> Column:
        return F.when(
            has_both_classes, doubled_count.cast("double") / n_pairs.cast("double") / 2
        )

    return cumulative_counts.groupBy(*keys).agg(
        n_positive.alias("positives"),
        n_negative.alias("negatives"),
        *_weighted_confusion_aggs([negatives, positives], threshold),
        to_pair_fraction(doubled_u).alias("roc_auc"),
        F.when(has_both_classes, F.sum(tp / (tp + fp) * positives) / n_positive).alias(
            "pr_auc"
        ),
        to_pair_fraction(F.abs(doubled_u - n_pairs)).alias("separation"),
    )


def evaluate_counts(
    counts: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the `evaluate` metrics from a DataFrame with the `score_counts` schema."""
    return evaluate_thresholds(
        _cumulative_threshold_counts(counts, keys), keys, threshold
    )


def evaluate(
    scores: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute `positives`, `negatives`, the confusion counts, `roc_auc` and `pr_auc` per group.

    The AUCs are null unless both classes are present. `separation` is `abs(roc_auc - 0.5)`,
    derived with integer arithmetic so that a ranking and its reverse get exactly the same value.
    """
    return evaluate_counts(score_counts(scores, keys), keys, threshold)


def curve_points(scores: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return one curve point per group and threshold, plus a start point for each group.

    The start point (point 0) has a null threshold and no predicted positives.
    """
    start_flags = F.when(F.col("point_no") == 1, F.lit([True, False])).otherwise(
        F.lit([False])
    )
    has_threshold = ~F.col("is_start")
    return (
        _cumulative_threshold_counts(score_counts(scores, keys), keys)
        .withColumn("is_start", F.explode(start_flags))
        .withColumn("threshold", F.when(has_threshold, F.col("score")))
        .withColumns(
            {
                name: F.when(has_threshold, F.col(name)).otherwise(0)
                for name in ("point_no", "tp", "fp")
            }
        )
    )


def roc_curve(points: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Convert `curve_points` output to ROC curves starting at the origin."""
    return points.select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("fp", "all_negatives").alias("fpr"),
        F.try_divide("tp", "all_positives").alias("tpr"),
    )


def pr_curve(points: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Convert `curve_points` output to precision-recall curves starting at precision 1, recall 0."""
    is_start = F.col("is_start")
    n_flagged = F.col("tp") + F.col("fp")
    return points.select(
        *keys,
        "point_no",
        "threshold",
        n_flagged.alias("n_flagged"),
        F.when(is_start, 1.0)
        .otherwise(F.try_divide("tp", n_flagged))
        .alias("precision"),
        F.when(is_start, 0.0)
        .otherwise(F.try_divide("tp", "all_positives"))
        .alias("recall"),
    )


def best_f1_threshold(scores: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Find the threshold that maximizes F1 for each group with positives.

    Ties go to the highest threshold. `default_f1` is the F1 at the default threshold.
    """
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("all_positives") - tp
    f1 = (2 * tp / (2 * tp + fp + fn)).alias("f1")
    best_point = F.max(
        F.struct(f1, F.col("score").alias("threshold"), tp, fp, fn.alias("fn"))
    )
    default_point = F.min(
        F.when(F.col("score") >= DEFAULT_THRESHOLD, F.struct("score", f1))
    )
    return (
        _cumulative_threshold_counts(score_counts(scores, keys), keys)
        .where(F.col("all_positives") > 0)
        .groupBy(*keys)
        .agg(
            *[
                best_point[name].alias(name)
                for name in ("threshold", "tp", "fp", "fn", "f1")
            ],
            null_to_zero(default_point["f1"]).alias("default_f1"),
        )
    )
