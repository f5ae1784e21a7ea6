"""Test evaluation metrics against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import metrics

TIED_SCORE_ROWS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.5, 1),
    (0.5, 0),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
    (0.1, 0),
]


def make_scores_df(spark, rows):
    return spark.createDataFrame(rows, "score double, label int").withColumn(
        "run_id", F.lit("r")
    )


def test_ties_get_half_credit_and_threshold_is_inclusive(spark, either_route):
    row = metrics.evaluate(make_scores_df(spark, TIED_SCORE_ROWS)).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (3, 2, 1, 3)
    assert (row.roc_auc, row.pr_auc) == pytest.approx((0.75, 0.709524), abs=1e-6)


def test_average_precision_uses_stepwise_sum(spark):
    row = metrics.evaluate(
        make_scores_df(spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)])
    ).first()
    assert row.pr_auc == pytest.approx(5 / 6)


def test_auc_depends_only_on_score_order(spark):
    rescaled_df = make_scores_df(spark, TIED_SCORE_ROWS).withColumn(
        "score", F.log("score") * 1e9
    )
    row = metrics.evaluate(rescaled_df).first()
    assert (row.roc_auc, row.pr_auc) == pytest.approx((0.75, 0.709524), abs=1e-6)


def test_positive_and_negative_zero_scores_are_tied(spark):
    assert (
        metrics.evaluate(make_scores_df(spark, [(0.0, 1), (-0.0, 0)])).first().roc_auc
        == 0.5
    )


def test_trillions_of_rows_do_not_overflow(spark):
    trillion = 10**12
    counts_df = spark.createDataFrame(
        [("r", 0.9, 3 * trillion, trillion), ("r", 0.1, trillion, 3 * trillion)],
        "run_id string, score double, positives long, negatives long",
    )
    row = metrics.evaluate_counts(counts_df, ["run_id"]).first()
    assert (row.roc_auc, row.separation, row.pr_auc) == pytest.approx(
        (0.75, 0.25, 0.6875)
    )


def test_classification_report_with_imbalanced_classes(spark):
    rows = [(0.0, 0)] * 2554 + [(1.0, 0)] * 2204 + [(0.0, 1)] * 124 + [(1.0, 1)] * 118
    report_rows = metrics.classification_report(make_scores_df(spark, rows)).collect()
    report = {row.entry: row for row in report_rows}
    assert report["0"][2:] == pytest.approx(
        (0.953697, 0.536780, 0.686928, 4758, 0.5344), abs=1e-6
    )
    assert report["1"][2:] == pytest.approx(
        (0.050818, 0.487603, 0.092044, 242, 0.5344), abs=1e-6
    )
    assert report["macro avg"].f1 == pytest.approx(0.389486, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.658136, abs=1e-6)
