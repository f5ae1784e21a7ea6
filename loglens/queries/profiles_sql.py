"""DuckDB reference SQL for the exact queries in `profiles`."""

from loglens.queries.shared_sql import (
    MINIMAL_EVENTS,
    NUMBER_SUMMARY,
    RAW_EVENTS,
    RAW_ROWS,
    READINGS,
    STATUS_ROWS,
    histogram_sql,
)
from loglens.schema import POINT_FEATURES


def _unpivot_sql(relation: str, *columns: str) -> str:
    quoted_columns = ", ".join(f'"{name}"' for name in columns)
    return f"(SELECT unnest({list(columns)}) AS column_name, unnest([{quoted_columns}]) AS value FROM {relation})"


def _value_counts_sql(relation: str, *columns: str) -> str:
    return f"""(
    SELECT column_name, value, count(*) AS "count", row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, value) AS "position"
    FROM {_unpivot_sql(relation, *columns)} WHERE value IS NOT NULL GROUP BY column_name, value
)"""


def _text_profile_sql(relation: str, *columns: str) -> str:
    return f"""(
    SELECT
        column_name, coalesce(sum("count"), 0)::BIGINT AS n_present, count(value) AS n_unique,
        arg_min(value, "position") AS top, max("count") AS freq
    FROM (SELECT unnest({list(columns)}) AS column_name)
    LEFT JOIN {_value_counts_sql(relation, *columns)} USING (column_name)
    GROUP BY column_name
)"""


def _text_statistics_sql(relation: str, column: str) -> str:
    return f"""(
    SELECT
        unnest(['count', 'unique', 'top', 'freq']) AS statistic,
        unnest([n_present::VARCHAR, n_unique::VARCHAR, top, freq::VARCHAR]) AS "{column}"
    FROM {_text_profile_sql(relation, column)}
)"""


def _numeric_statistics_sql(relation: str, column: str) -> str:
    return f"""(
    SELECT
        unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
        unnest(["count", mean, std, "min", q1, median, q3, "max"]::DOUBLE[]) AS "{column}"
    FROM (SELECT {NUMBER_SUMMARY} FROM (SELECT "{column}"::DOUBLE AS value FROM {relation}))
)"""


RAW_EVENT_COUNTS = """
SELECT coalesce(event, '') AS event, count(*) AS "count" FROM minimal_logs GROUP BY 1
"""

EVENTS_PER_MINUTE = f"""
SELECT date_trunc('minute', ts) AS minute_start, count(event) AS "count"
FROM {MINIMAL_EVENTS} WHERE ts IS NOT NULL GROUP BY 1
"""

ACTIVITY = f"""
SELECT 'event' AS report, event AS bucket, count(*) AS "count"
FROM {RAW_ROWS} WHERE event IS NOT NULL GROUP BY event
UNION ALL
SELECT 'minute', strftime(ts, '%Y-%m-%d %H:%M'), count(event)
FROM {RAW_EVENTS} WHERE ts IS NOT NULL GROUP BY 2
"""

PEAK_HOURS = f"""
SELECT
    row_number() OVER (ORDER BY "count" DESC, "hour")::INTEGER AS "position", "hour", "count",
    "count" / sum("count") OVER () AS "share"
FROM (
    SELECT hour(ts)::INTEGER AS "hour", count(*) AS "count"
    FROM {RAW_EVENTS} WHERE ts IS NOT NULL GROUP BY 1
)
QUALIFY "position" <= 3
"""

WEEKLY_ACTIVITY_HEATMAP = f"""
SELECT
    (cell // 24)::INTEGER AS weekday, (cell % 24)::INTEGER AS "hour", count(row_id) AS n_rows,
    count(DISTINCT ip_clean) AS n_addresses, count(DISTINCT "user") AS n_users,
    count(*) FILTER (is_attack = 1) AS n_attacks, n_attacks / nullif(n_rows, 0) AS attack_share
FROM range(168) AS week(cell) LEFT JOIN {RAW_EVENTS} ON cell = (isodow(ts) - 1) * 24 + hour(ts)
GROUP BY cell
"""

RANKED_VALUES = (
    f"SELECT * FROM {_value_counts_sql(STATUS_ROWS, 'event', 'user', 'status', 'ip')}"
)

FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS "position", *
FROM {STATUS_ROWS} QUALIFY "position" <= 5
"""

STATUS_LOG_SHAPE = "SELECT count(*) AS n_rows, 5 AS n_columns FROM status_logs"

RAW_LOG_COLUMNS = f"""
SELECT * EXCLUDE (n_rows), n_rows - n_present AS n_missing
FROM (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS "position",
        unnest(['timestamp', 'event', 'user', 'ip', 'is_attack']) AS column_name,
        unnest(['string', 'string', 'string', 'string', 'int']) AS data_type,
        unnest([count("timestamp"), count(event), count("user"), count(ip), count(is_attack)])
            AS n_present,
        count(*) AS n_rows
    FROM {RAW_ROWS}
)
"""

STATUS_LOG_PROFILE = f"""
SELECT
    column_name, 'string' AS data_type, (SELECT count(*) FROM status_logs) AS n_rows, n_present,
    (SELECT count(*) FROM status_logs) - n_present AS n_missing, n_unique, top, freq
FROM {_text_profile_sql(STATUS_ROWS, "timestamp", "user", "event", "status", "ip")}
"""

RAW_LOG_TRANSPOSED_PROFILE = f"""
SELECT * FROM {_text_statistics_sql(RAW_ROWS, "timestamp")}
JOIN {_text_statistics_sql(RAW_ROWS, "event")} USING (statistic)
JOIN {_text_statistics_sql(RAW_ROWS, "user")} USING (statistic)
JOIN {_text_statistics_sql(RAW_ROWS, "ip")} USING (statistic)
FULL JOIN {_numeric_statistics_sql(RAW_ROWS, "is_attack")} USING (statistic)
"""

POINT_FEATURE_SUMMARY = f"""
SELECT column_name, 'double' AS data_type, {NUMBER_SUMMARY}
FROM (SELECT unnest({list(POINT_FEATURES)}) AS column_name)
LEFT JOIN (SELECT * FROM {_unpivot_sql("labelled_points", *POINT_FEATURES)} WHERE isfinite(value))
    USING (column_name)
GROUP BY column_name
"""

READINGS_PROFILE = f"""
SELECT column_name, 'string' AS data_type, n_present AS "count", n_unique, top, freq
FROM {_text_profile_sql(READINGS, "category")}
UNION ALL BY NAME
SELECT 'value' AS column_name, 'double' AS data_type, {NUMBER_SUMMARY} FROM {READINGS}
"""

CATEGORY_MEANS = f"""
SELECT category, avg(value) AS mean_value FROM {READINGS} WHERE category IS NOT NULL GROUP BY 1
"""

READINGS_SUMMARY = f"""
SELECT statistic AS label, value AS value_stat, category AS category_stat, mean_value
FROM {_numeric_statistics_sql(READINGS, "value")}
FULL JOIN {_text_statistics_sql(READINGS, "category")} USING (statistic)
FULL JOIN (SELECT category AS statistic, mean_value FROM ({CATEGORY_MEANS})) USING (statistic)
"""

_FINITE_READINGS = """(
    SELECT 'value' AS feature, value, 0 AS is_attack FROM measurements WHERE isfinite(value)
)"""

READINGS_HISTOGRAM = f"""
SELECT bin, lower_edge, upper_edge, n_rows AS "count" FROM {histogram_sql(_FINITE_READINGS)}
"""
