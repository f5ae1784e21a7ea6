"""DuckDB reference SQL for the `detectors` queries that do not train a model."""

from loglens.queries.shared_sql import UNPIVOTED_FEATURES

MODEL_TERMS = (
    "(SELECT model_id, intercept, unnest(terms, recursive := true) FROM saved_models)"
)

# Logistic score, aggregated over one model's terms. Each term must be joined to its feature's `value`.
SCORE = "1 / (1 + exp(least(-(min(intercept) + sum(weight * (value - mean) / scale)), 700)))"

SAVED_MODEL_SCORES = f"""
SELECT model_id, row_id, {SCORE} AS score, (score >= 0.5)::INTEGER AS prediction
FROM {UNPIVOTED_FEATURES} JOIN {MODEL_TERMS} USING (feature)
GROUP BY model_id, row_id
"""

ALERT_REASONS = f"""
SELECT model_id, row_id, feature,
    row_number() OVER (
        PARTITION BY model_id, row_id ORDER BY weight * (value - mean) / scale DESC, feature
    )::INTEGER AS "position",
    value, weight * (value - mean) / scale AS contribution, score
FROM {UNPIVOTED_FEATURES} JOIN {MODEL_TERMS} USING (feature)
    JOIN ({SAVED_MODEL_SCORES}) USING (model_id, row_id)
WHERE prediction = 1
"""

DRIFT_PER_LOAD = f"""
SELECT model_id, load_date, feature, count(*) AS n_rows,
    (avg(value) - mean) / scale AS mean_shift, stddev_pop(value) / scale AS spread_ratio,
    avg(prediction) AS flagged_share
FROM {UNPIVOTED_FEATURES} JOIN {MODEL_TERMS} USING (feature)
    JOIN ({SAVED_MODEL_SCORES}) USING (model_id, row_id) JOIN raw_logs USING (row_id)
GROUP BY model_id, load_date, feature, mean, scale
"""
