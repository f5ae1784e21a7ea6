"""DuckDB reference SQL for the `behaviour` queries."""

from loglens.queries.shared_sql import (
    CLEAN_EVENTS,
    RAW_EVENTS,
    RAW_FEATURES,
    STATUS_EVENTS,
    STATUS_ROWS,
    feature_table_sql,
    window_count_sql,
    neighbour_columns_sql,
)

FEATURE_TABLE = f"SELECT * FROM {RAW_FEATURES}"

CLEANED_FEATURE_TABLE = (
    f"SELECT * EXCLUDE (load_date) FROM {feature_table_sql(CLEAN_EVENTS)}"
)

USER_FEATURE_TABLE = f"""
SELECT
    row_id, "user", count(*) OVER (PARTITION BY "user") AS count_per_user,
    count(DISTINCT ip_clean) OVER (PARTITION BY "user") AS unique_ips_per_user,
    {neighbour_columns_sql('"user"')}
FROM {RAW_EVENTS} WHERE "user" IS NOT NULL
"""

ERROR_ROWS = f"SELECT * FROM {STATUS_ROWS} WHERE status = 'error'"

CRITICAL_ROWS = (
    f"""SELECT * FROM {STATUS_ROWS} WHERE status = 'warning' AND "user" = 'root'"""
)

CRITICAL_EVENT_CONTEXT = f"""
SELECT
    row_id, ip_clean, ts AS timestamp_parsed,
    {window_count_sql("ip_clean", "prev")} AS events_prev_10min,
    {window_count_sql("ip_clean", "next")} AS events_next_10min,
    {window_count_sql("ip_clean", "prev", "status = 'error'")} AS errors_prev_10min,
    {window_count_sql("ip_clean", "next", "status = 'error'")} AS errors_next_10min,
    (us - max(CASE WHEN status = 'error' THEN us END) OVER (
        PARTITION BY ip_clean ORDER BY us, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) / 1e6 AS secs_since_error
FROM {STATUS_EVENTS} WHERE ts IS NOT NULL
QUALIFY status = 'warning' AND "user" = 'root'
"""

ADDRESS_TIMELINE = f"""
SELECT
    row_number() OVER (ORDER BY ip_clean, us NULLS LAST, row_id) AS "position",
    row_id, ip_clean, ts AS timestamp_parsed,
    (us - lag(us) OVER in_order) / 1e6 AS secs_since_prev_event,
    (lead(us) OVER in_order - us) / 1e6 AS secs_to_next_event
FROM {RAW_EVENTS}
WINDOW in_order AS (PARTITION BY ip_clean ORDER BY us NULLS LAST, row_id)
"""

ADDRESS_PROFILES = f"""
SELECT
    ip_clean, count(*) AS n_rows, count(DISTINCT "user") AS n_users,
    count(*) FILTER (is_attack = 1) AS n_attacks, min(ts) AS first_time, max(ts) AS last_time,
    first(hour(ts) ORDER BY hour_rows DESC, hour(ts))::INTEGER AS busiest_hour,
    nullif(max(hour_rows), 0) AS busiest_hour_rows, quantile_cont(gap, 0.5) AS median_gap_secs
FROM (
    SELECT
        *, count(ts) OVER (PARTITION BY ip_clean, hour(ts)) AS hour_rows,
        (us - lag(us) OVER (PARTITION BY ip_clean ORDER BY us)) / 1e6 AS gap
    FROM {RAW_EVENTS}
)
GROUP BY ip_clean
"""

TOP_BURSTS_BY_ADDRESS = f"""
WITH timed AS (SELECT * FROM {RAW_EVENTS} WHERE ts IS NOT NULL),
spans AS (
    SELECT ip_clean, ts, count(*) OVER (
        PARTITION BY ip_clean ORDER BY us RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS n
    FROM timed
),
bursts AS (
    SELECT
        ip_clean, first(ts ORDER BY n DESC, ts) AS burst_end,
        row_number() OVER (ORDER BY max(n) DESC, ip_clean)::INTEGER AS "position"
    FROM spans GROUP BY ip_clean
)
SELECT
    "position", ip_clean, min(ts) AS burst_start, burst_end, count(*) AS n_rows,
    count(DISTINCT "user") AS n_users
FROM bursts JOIN timed USING (ip_clean)
WHERE "position" <= 100 AND ts BETWEEN burst_end - INTERVAL 600 SECOND AND burst_end
GROUP BY "position", ip_clean, burst_end
"""
