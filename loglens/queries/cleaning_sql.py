"""DuckDB reference SQL for the `cleaning` queries."""

from loglens.queries.shared_sql import (
    CLEAN_ROWS,
    COMPLETE_ROWS,
    ENTRY_COLUMNS,
    RAW_EVENTS,
    RAW_ROWS,
    READINGS,
    STATUS_ROWS,
)

CLEANED_LOG = f"SELECT row_id, {ENTRY_COLUMNS} FROM {CLEAN_ROWS}"

COMPLETE_STATUS_ROWS = f"SELECT * FROM {STATUS_ROWS} WHERE COLUMNS(*) IS NOT NULL"

DISTINCT_STATUS_ROWS = f"""
SELECT * FROM {STATUS_ROWS}
QUALIFY row_number() OVER (PARTITION BY "timestamp", "user", event, status, ip ORDER BY row_id) = 1
"""

DUPLICATE_COUNT = f"""
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM ({DISTINCT_STATUS_ROWS})) AS n_repeats
FROM status_logs
"""

FILLED_READINGS = (
    f"SELECT row_id, coalesce(value, 0) AS value, category FROM {READINGS}"
)

DUPLICATE_ENTRIES = f"""
SELECT
    min(row_id) AS first_row_id, max(row_id) AS last_row_id, {ENTRY_COLUMNS},
    count(*) - 1 AS n_repeats, count(DISTINCT load_date) AS n_load_dates
FROM {COMPLETE_ROWS} GROUP BY {ENTRY_COLUMNS} HAVING count(*) > 1
"""

DATA_QUALITY_BY_LOAD = f"""
SELECT
    load_date, count(*) AS n_rows,
    count(*) - count("timestamp") AS missing_timestamp,
    count(*) - count(event) AS missing_event,
    count(*) - count("user") AS missing_user,
    count(*) - count(ip) AS missing_ip,
    count(*) - count(is_attack) AS missing_label,
    count(*) FILTER (NOT complete) AS n_incomplete,
    count(*) FILTER (complete AND NOT kept) AS n_repeats,
    count(*) FILTER (kept) AS n_clean,
    count(*) FILTER (kept AND ts IS NULL) AS n_untimed,
    count(*) FILTER (kept AND is_valid_ipv4 = 0) AS n_invalid_ip,
    count(*) FILTER (kept AND ts::DATE < load_date) AS n_late
FROM (
    SELECT
        *, row_id IN (SELECT row_id FROM {COMPLETE_ROWS}) AS complete,
        row_id IN (SELECT row_id FROM {CLEAN_ROWS}) AS kept
    FROM {RAW_EVENTS}
)
GROUP BY load_date
"""

PARSED_TIMESTAMPS = f"""
SELECT
    row_id, ts AS timestamp_parsed, date_trunc('minute', ts) AS minute_start, ts::DATE AS "date",
    hour(ts)::INTEGER AS "hour", minute(ts)::INTEGER AS "minute",
    (isodow(ts) - 1)::INTEGER AS weekday, (isodow(ts) >= 6)::INTEGER AS is_weekend
FROM {RAW_EVENTS} WHERE ts IS NOT NULL
"""

ADDRESS_INVENTORY = f"""
SELECT ip_clean, is_valid_ipv4, count(*) AS n_rows, count(*) FILTER (ip <> ip_clean) AS n_trimmed
FROM {RAW_EVENTS} GROUP BY ALL
"""

REPAIRED_EVENTS = rf"""
WITH spelt AS (
    SELECT row_id, event,
        lower(regexp_replace(event, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS spelling
    FROM {RAW_ROWS}
), counts AS (
    SELECT spelling, count(*) AS n FROM spelt GROUP BY spelling
), repairs AS (
    SELECT rare.spelling, first(common.spelling ORDER BY common.n DESC, common.spelling) AS better
    FROM counts rare, counts common
    WHERE common.n >= 20 * rare.n AND abs(length(rare.spelling) - length(common.spelling)) <= 1
        AND list_bool_or(list_transform(range(length(rare.spelling) + 1), lambda i:
            left(rare.spelling, i) = left(common.spelling, i) AND list_has_any(
                [substr(rare.spelling, i + 1), substr(rare.spelling, i + 2)],
                [substr(common.spelling, i + 1), substr(common.spelling, i + 2)])))
    GROUP BY rare.spelling
)
SELECT row_id, coalesce(better, spelling) AS event_clean,
    CASE
        WHEN spelling IS NULL THEN 'missing'
        WHEN better IS NOT NULL THEN 'respelt'
        WHEN spelling <> event THEN 'normalised'
        ELSE 'kept'
    END AS repair
FROM spelt LEFT JOIN repairs USING (spelling)
"""
