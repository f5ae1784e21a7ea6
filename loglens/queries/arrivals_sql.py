"""DuckDB reference SQL for the final results of the `arrivals` queries, computed over full tables.

Jobs whose final result matches a batch query are tested against that query's reference SQL.
"""

from loglens.operators.features import LOOKBACK_FEATURES
from loglens.queries.detectors_sql import MODEL_TERMS, SCORE
from loglens.queries.evaluation_sql import CONFUSION_COUNT_AGGS
from loglens.queries.files_sql import DELIVERED_RECORDS, PARSED_FILES
from loglens.queries.shared_sql import (
    COMPLETE_ROWS,
    ENTRY_COLUMNS,
    RAW_EVENTS,
    RAW_FEATURES,
    STATUS_EVENTS,
)

FIRST_LOADED_COPIES = f"""
SELECT * FROM {COMPLETE_ROWS}
QUALIFY row_number() OVER (PARTITION BY {ENTRY_COLUMNS} ORDER BY load_date, row_id) = 1
"""

DISTINCT_ENTRIES = f"SELECT DISTINCT {ENTRY_COLUMNS} FROM {COMPLETE_ROWS}"

DERIVED_FEATURES = f"SELECT * EXCLUDE ({ENTRY_COLUMNS}, load_date) FROM {RAW_FEATURES}"

LOOKBACK_FEATURE_TABLE = f"""
SELECT row_id, ip_clean, timestamp_parsed, secs_since_prev_event, events_prev_10min
FROM {RAW_FEATURES} WHERE timestamp_parsed IS NOT NULL
"""

LATEST_DELIVERY_RECORDS = f"""
SELECT file_name, record_no, file_id, "timestamp", event, "user", ip, status
FROM ({DELIVERED_RECORDS})
WHERE file_id IN (
    SELECT first(file_id ORDER BY delivered_at DESC, file_id DESC)
    FROM {PARSED_FILES} WHERE absent = [] GROUP BY file_name
)
"""

STATUS_ALERTS = f"""
SELECT
    row_id, CASE status WHEN 'error' THEN 'error' ELSE 'critical' END AS kind,
    ts AS timestamp_parsed, ip_clean, "user", event
FROM {STATUS_EVENTS} WHERE status = 'error' OR (status = 'warning' AND "user" = 'root')
"""

ADDRESS_TOTALS = f"""
SELECT
    ip_clean, is_valid_ipv4, count(*) AS count_per_ip,
    count(DISTINCT "user") AS unique_users_per_ip, max(ts) AS last_time
FROM {RAW_EVENTS} GROUP BY ALL
"""

ADDRESS_SESSIONS = f"""
SELECT
    ip_clean, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_rows,
    count(*) FILTER (is_attack = 1) AS n_attacks
FROM (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY ip_clean ORDER BY us) AS number
    FROM (
        SELECT *, us - lag(us) OVER (PARTITION BY ip_clean ORDER BY us) AS gap
        FROM {RAW_EVENTS} WHERE ts IS NOT NULL
    )
)
GROUP BY ip_clean, number
"""

DETECTOR_QUALITY = f"""
SELECT
    run_id, count(*) - count(prediction) AS n_skipped, {CONFUSION_COUNT_AGGS},
    coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
    SELECT *, CASE
        WHEN label IN (0, 1) AND isfinite(score) THEN (score >= 0.5)::INTEGER
    END AS prediction
    FROM detector_scores
)
GROUP BY run_id
"""

_LOOKBACK_VALUES = ", ".join(f"coalesce({name}, 0)" for name in LOOKBACK_FEATURES)

ARRIVAL_SCORES = f"""
WITH logs AS {RAW_EVENTS},
known AS (
    SELECT
        a.row_id, a.load_date, a.is_valid_ipv4, hour(a.ts) AS "hour", isodow(a.ts) - 1 AS weekday,
        (isodow(a.ts) >= 6)::INTEGER AS is_weekend, min(a.us - b.us) / 1e6 AS secs_since_prev_event,
        count(*) FILTER (a.us - b.us <= 600000000) AS events_prev_10min
    FROM logs a LEFT JOIN logs b
        ON b.ip_clean = a.ip_clean AND b.load_date <= a.load_date
        AND (b.us < a.us OR (b.us = a.us AND b.row_id < a.row_id))
    GROUP BY ALL
),
cells AS (
    SELECT
        row_id, load_date, unnest({list(LOOKBACK_FEATURES)}) AS feature,
        unnest([{_LOOKBACK_VALUES}]::DOUBLE[]) AS value
    FROM known
)
SELECT row_id, load_date, {SCORE} AS score, (score >= 0.5)::INTEGER AS prediction
FROM cells JOIN {MODEL_TERMS} USING (feature) WHERE model_id = 'online'
GROUP BY row_id, load_date
"""
