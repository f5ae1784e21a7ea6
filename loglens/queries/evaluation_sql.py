"""DuckDB reference SQL for the exact queries in `evaluation`."""

from loglens.queries.shared_sql import RAW_EVENTS, RAW_ROWS, auc_metrics_sql

VALID_SCORES = """(
    SELECT *, (score >= 0.5)::INTEGER AS prediction
    FROM detector_scores WHERE label IN (0, 1) AND isfinite(score)
)"""
_TEST_ROWS = f"(SELECT * FROM {VALID_SCORES} WHERE fold IS NULL)"
_TRAINING_ROWS = f"(SELECT * FROM {VALID_SCORES} WHERE fold IS NOT NULL)"

CONFUSION_COUNT_AGGS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

_THRESHOLDS = f"""(
    SELECT DISTINCT
        run_id, dense_rank() OVER downwards AS point_no, score AS threshold,
        (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp,
        (sum(label) OVER whole)::BIGINT AS p, (sum(1 - label) OVER whole)::BIGINT AS n
    FROM {VALID_SCORES}
    WINDOW whole AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY score DESC)
)"""


def _classification_report_sql(scores: str) -> str:
    return f"""(
    WITH classes AS (
        SELECT
            run_id, class::VARCHAR AS entry,
            coalesce(avg((label = class)::INTEGER) FILTER (prediction = class), 0) AS p,
            coalesce(avg((prediction = class)::INTEGER) FILTER (label = class), 0) AS r,
            CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
            count(*) FILTER (label = class) AS support,
            avg((label = prediction)::INTEGER) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM {scores}) GROUP BY run_id, class
    )
    SELECT run_id, entry, p AS "precision", r AS recall, f1, support, accuracy FROM classes
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, min(accuracy)
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT
        run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f1, support), sum(support)::BIGINT, min(accuracy)
    FROM classes GROUP BY run_id
)"""


CONFUSION_MATRIX = f"""
SELECT
    run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
    unnest([tn, fp, fn, tp]) AS "count"
FROM (SELECT run_id, {CONFUSION_COUNT_AGGS} FROM {VALID_SCORES} GROUP BY run_id)
"""

CLASSIFICATION_REPORT = f"SELECT * FROM {_classification_report_sql(VALID_SCORES)}"

AUC_METRICS = f"SELECT * FROM {auc_metrics_sql(VALID_SCORES, 'run_id')}"

ROC_POINTS = f"""
SELECT run_id, point_no, threshold, tp, fp, fp / nullif(n, 0) AS fpr, tp / nullif(p, 0) AS tpr
FROM (
    SELECT * FROM {_THRESHOLDS}
    UNION SELECT run_id, 0, NULL, 0, 0, p, n FROM {_THRESHOLDS}
)
"""

PRECISION_RECALL_POINTS = f"""
SELECT
    run_id, point_no, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS "precision",
    tp / nullif(p, 0) AS recall
FROM {_THRESHOLDS}
UNION SELECT run_id, 0, NULL, 0, 1, 0 FROM {VALID_SCORES}
"""

BEST_THRESHOLDS = f"""
SELECT run_id, threshold, tp, fp, p - tp AS fn, 2 * tp / (tp + fp + p) AS f1, default_f1
FROM {_THRESHOLDS}
JOIN (
    SELECT run_id, 2 * tp / (2 * tp + fp + fn) AS default_f1
    FROM (SELECT run_id, {CONFUSION_COUNT_AGGS} FROM {VALID_SCORES} GROUP BY run_id)
) USING (run_id)
WHERE p > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
"""

_FOLD_AND_POOLED_ROWS = (
    f"(SELECT *, unnest([fold::VARCHAR, 'pooled']) AS scope FROM {_TRAINING_ROWS})"
)

FOLD_AUC_METRICS = f"""
SELECT run_id, scope, positives + negatives AS n_rows, positives, roc_auc, pr_auc
FROM {auc_metrics_sql(_FOLD_AND_POOLED_ROWS, "run_id, scope")}
"""

RUN_COMPARISON = f"""
SELECT
    metric, count(value) AS n_runs, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS "min", max(value) AS "max",
    first(run_id ORDER BY round(value, 12) DESC, run_id) FILTER (value IS NOT NULL) AS best_run
FROM (SELECT unnest(['accuracy', 'roc_auc', 'pr_auc']) AS metric)
LEFT JOIN (
    SELECT
        run_id, unnest(['accuracy', 'roc_auc', 'pr_auc']) AS metric,
        unnest([accuracy, roc_auc, pr_auc]) AS value
    FROM {auc_metrics_sql(_TEST_ROWS, "run_id")} JOIN {_classification_report_sql(_TEST_ROWS)} USING (run_id)
    WHERE entry = '0'
) USING (metric)
GROUP BY metric
"""

EVALUATION_METRICS = f"""
SELECT
    run_id, coalesce(cv.positives + cv.negatives, 0) AS n_train, tn + fp + fn + tp AS n_test,
    tn + fp AS test_negatives, fn + tp AS test_positives,
    [[tn, fp], [fn, tp]] AS confusion_matrix_test, accuracy_test, macro_f1_test, weighted_f1_test,
    test.roc_auc AS roc_auc_test, test.pr_auc AS pr_auc_test,
    cv.roc_auc AS cv_roc_auc_train, cv.pr_auc AS cv_pr_auc_train
FROM (
    SELECT run_id, {CONFUSION_COUNT_AGGS}
    FROM (SELECT DISTINCT run_id FROM {VALID_SCORES}) LEFT JOIN {_TEST_ROWS} USING (run_id)
    GROUP BY run_id
)
LEFT JOIN (
    SELECT
        run_id, min(accuracy) AS accuracy_test,
        min(f1) FILTER (entry = 'macro avg') AS macro_f1_test,
        min(f1) FILTER (entry = 'weighted avg') AS weighted_f1_test
    FROM {_classification_report_sql(_TEST_ROWS)} GROUP BY run_id
) USING (run_id)
LEFT JOIN {auc_metrics_sql(_TEST_ROWS, "run_id")} AS test USING (run_id)
LEFT JOIN {auc_metrics_sql(_TRAINING_ROWS, "run_id")} AS cv USING (run_id)
"""

CONFUSION_COUNTS_PER_EVENT = f"""
SELECT run_id, coalesce(lower(event), 'nan') AS event, {CONFUSION_COUNT_AGGS}, avg(score) AS mean_score
FROM {VALID_SCORES} JOIN {RAW_ROWS} USING (row_id) GROUP BY 1, 2
"""

DAILY_TOP_FLAGGED_ADDRESSES = f"""
SELECT
    run_id, "date", row_number() OVER (
        PARTITION BY run_id, "date" ORDER BY n_flagged DESC, max_score DESC, ip_clean
    )::INTEGER AS "position",
    ip_clean, n_flagged, n_users, max_score
FROM (
    SELECT
        run_id, ts::DATE AS "date", ip_clean, count(DISTINCT row_id) AS n_flagged,
        count(DISTINCT "user") AS n_users, max(score) AS max_score
    FROM detector_scores JOIN {RAW_EVENTS} USING (row_id)
    WHERE isfinite(score) AND score >= 0.5 AND ts IS NOT NULL
    GROUP BY ALL
)
QUALIFY "position" <= 10
"""
