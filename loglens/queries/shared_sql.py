"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

The SQL deliberately uses the simplest formulation, such as sliding frames and unpartitioned
windows, so that it stays independent of the Spark implementation it verifies.
"""

from loglens.functions.missing import MISSING_MARKERS
from loglens.schema import MODEL_FEATURES

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing_sql(expr: str) -> str:
    """Build SQL that converts missing-value markers in a string expression to null."""
    return f"CASE WHEN {expr} NOT IN ({_MISSING_MARKERS_SQL}) THEN {expr} END"


def _null_if_missing_columns_sql(*columns: str) -> str:
    return ", ".join(
        f'{null_if_missing_sql(f"t.{name}")} AS "{name}"' for name in columns
    )


_PARSED_TIMESTAMP = r"""
    CASE
        WHEN starts_with("timestamp", '0000') THEN NULL
        WHEN regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
        THEN try_cast(regexp_extract("timestamp", '^.{19}(\.\d+)?') AS TIMESTAMP) - coalesce(
            try_cast(
                ltrim(regexp_extract("timestamp", '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL
            ),
            INTERVAL 0 SECOND)
        WHEN regexp_full_match("timestamp", '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):[0-5]\d')
        THEN try_strptime(regexp_replace("timestamp", '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
    END"""

_CLEAN_ADDRESS = r"""
    coalesce(regexp_replace(ip, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'nan')"""

_IS_VALID_IPV4 = r"""
    regexp_full_match(ip_clean || '.', '((\d\d?|1\d\d|2[0-4]\d|25[0-5])\.){4}')::INTEGER"""


def _with_time_and_address_sql(relation: str) -> str:
    return f"""(
    SELECT *, {_IS_VALID_IPV4} AS is_valid_ipv4, epoch_us(ts) AS us
    FROM (SELECT *, {_PARSED_TIMESTAMP} AS ts, {_CLEAN_ADDRESS} AS ip_clean FROM {relation})
)"""


# Source tables with missing-value markers normalized to null.
RAW_ROWS = f"""(
    SELECT row_id, {_null_if_missing_columns_sql("timestamp", "event", "user", "ip")}, is_attack, load_date
    FROM raw_logs t
)"""
STATUS_ROWS = f"""(
    SELECT row_id, {_null_if_missing_columns_sql("timestamp", "user", "event", "status", "ip")}
    FROM status_logs t
)"""
READINGS = f"""(
    SELECT row_id, CASE WHEN isfinite(value) THEN value END AS value, {_null_if_missing_columns_sql("category")}
    FROM measurements t
)"""

ENTRY_COLUMNS = '"timestamp", event, "user", ip, is_attack'
COMPLETE_ROWS = f"(SELECT * FROM {RAW_ROWS} WHERE COLUMNS(*) IS NOT NULL)"
CLEAN_ROWS = f"""(
    SELECT * FROM {COMPLETE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY {ENTRY_COLUMNS} ORDER BY row_id) = 1
)"""

# The logs above plus `ts` (parsed timestamp), `us` (epoch micros), `ip_clean` and `is_valid_ipv4`.
RAW_EVENTS = _with_time_and_address_sql(RAW_ROWS)
CLEAN_EVENTS = _with_time_and_address_sql(CLEAN_ROWS)
STATUS_EVENTS = _with_time_and_address_sql(STATUS_ROWS)
MINIMAL_EVENTS = f"(SELECT {_PARSED_TIMESTAMP} AS ts, {_null_if_missing_columns_sql('event')} FROM minimal_logs t)"

PROXY_LABEL = "coalesce(lower(event) IN ('error', 'admin'), false)::INTEGER"


def window_count_sql(
    partition_key: str, direction: str, condition: str = "true"
) -> str:
    """Build SQL that counts rows meeting `condition` in the `prev` or `next` 10 minutes per key."""
    if direction == "prev":
        range_frame = "600000000 PRECEDING AND 1 PRECEDING"
        tie_frame = "UNBOUNDED PRECEDING AND 1 PRECEDING"
    else:
        range_frame = "1 FOLLOWING AND 600000000 FOLLOWING"
        tie_frame = "1 FOLLOWING AND UNBOUNDED FOLLOWING"
    count_expr = f"count(CASE WHEN {condition} THEN us END)"
    return f"""
        {count_expr} OVER (PARTITION BY {partition_key} ORDER BY us RANGE BETWEEN {range_frame})
        + {count_expr} OVER (PARTITION BY {partition_key}, us ORDER BY row_id ROWS BETWEEN {tie_frame})"""


def neighbour_columns_sql(partition_key: str) -> str:
    """Build SQL for the lag and lead time gaps and the previous and next 10-minute counts per key."""
    window_spec = f"(PARTITION BY {partition_key} ORDER BY us, row_id)"
    return f"""
        coalesce((us - lag(us) OVER {window_spec}) / 1e6, 0) AS secs_since_prev_event,
        coalesce((lead(us) OVER {window_spec} - us) / 1e6, 0) AS secs_to_next_event,
        {window_count_sql(partition_key, "prev")} AS events_prev_10min,
        {window_count_sql(partition_key, "next")} AS events_next_10min"""


def feature_table_sql(events: str) -> str:
    """Build SQL for the feature table of `RAW_EVENTS` or a subset of it."""
    return f"""(
    WITH logs AS {events}
    SELECT
        row_id, ts AS timestamp_parsed, "timestamp", event, "user", ip,
        coalesce(is_attack, 0) AS is_attack, load_date, ts::DATE AS "date",
        coalesce(hour(ts), 0)::INTEGER AS "hour",
        coalesce(minute(ts), 0)::INTEGER AS "minute",
        coalesce(isodow(ts) - 1, 0)::INTEGER AS weekday,
        coalesce(isodow(ts) >= 6, false)::INTEGER AS is_weekend,
        ip_clean, is_valid_ipv4,
        count(*) OVER (PARTITION BY ip_clean) AS count_per_ip,
        count(DISTINCT "user") OVER (PARTITION BY ip_clean) AS unique_users_per_ip,
        count(ts) OVER (PARTITION BY ip_clean, hour(ts)) AS events_per_ip_hour,
        {neighbour_columns_sql("ip_clean")},
        coalesce(hour(ts) IN (
            SELECT hour(ts) FROM logs WHERE ts IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3
        ), false)::INTEGER AS is_peak_hour
    FROM logs
)"""


RAW_FEATURES = feature_table_sql(RAW_EVENTS)

# One row per log row and model feature, with the true and proxy labels.
UNPIVOTED_FEATURES = f"""(
    SELECT
        row_id, is_attack, {PROXY_LABEL} AS label_proxy,
        unnest({list(MODEL_FEATURES)}) AS feature,
        unnest([{", ".join(MODEL_FEATURES)}]::DOUBLE[]) AS value
    FROM {RAW_FEATURES}
)"""

NUMBER_SUMMARY = """
    count(value) AS "count", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS "min",
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS "max"
"""


def histogram_sql(relation: str) -> str:
    """Build SQL for a 20-bin histogram per `feature` from rows with `value` and `is_attack`."""
    return f"""(
    WITH cells AS {relation},
    ranges AS (
        SELECT
            feature,
            min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
            max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi
        FROM cells GROUP BY feature
    ),
    placed AS (
        SELECT feature, is_attack, least(floor((20 * (value - lo)) / (hi - lo)), 19) AS bin
        FROM cells JOIN ranges USING (feature)
    )
    SELECT
        feature, bin::INTEGER AS bin,
        lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
        count(is_attack) AS n_rows, count(*) FILTER (is_attack = 1) AS n_attacks
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN placed USING (feature, bin)
    GROUP BY ALL
)"""


def auc_metrics_sql(scores: str, group_keys: str) -> str:
    """Build SQL for class counts, ROC AUC and PR AUC per group, computed from row-level ranks."""
    return f"""(
    SELECT
        {group_keys}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        CASE WHEN negatives > 0 THEN avg(beaten) FILTER (label = 1) / negatives END AS roc_auc,
        CASE WHEN negatives > 0 THEN avg(purity) FILTER (label = 1) END AS pr_auc
    FROM (
        SELECT
            *,
            sum(1 - label) OVER (PARTITION BY {group_keys} ORDER BY score)
                - sum(1 - label) OVER (PARTITION BY {group_keys}, score) / 2 AS beaten,
            avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS purity
        FROM {scores}
    )
    GROUP BY {group_keys}
)"""
