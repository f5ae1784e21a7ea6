"""DuckDB reference SQL for the queries in `files`."""

from loglens.queries.shared_sql import RAW_EVENTS, STATUS_ROWS, null_if_missing_sql
from loglens.schema import TEXT_COLUMNS

# One row per delivered file, with its `header` and data `records` as lists of unquoted fields.
PARSED_FILES = r"""(
    SELECT
        * EXCLUDE (lines), coalesce(lines[1], []) AS header, coalesce(lines[2:], []) AS records,
        list_filter(['event', 'ip', 'timestamp', 'user'],
            lambda name: NOT list_contains(coalesce(lines[1], []), name)) AS absent
    FROM (
        SELECT file_id, file_name, delivered_at, content, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+'
        ) AS written, list_transform(
            written,
            lambda line: list_transform(
                regexp_extract_all(',' || line, ',(("[^"]*"|[^",])*)', 1),
                lambda field: CASE
                    WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field
                END)) AS lines
        FROM log_files
    )
)"""


def _field_sql(name: str) -> str:
    return (
        null_if_missing_sql(f"fields[list_position(header, '{name}')]")
        + f' AS "{name}"'
    )


DELIVERED_RECORDS = f"""
SELECT file_id, record_no, file_name, {", ".join(map(_field_sql, TEXT_COLUMNS))}
FROM (
    SELECT *, unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
    FROM {PARSED_FILES} WHERE absent = []
)
WHERE len(fields) <= len(header)
"""

LOG_FILE_RECORDS = f"SELECT * EXCLUDE (file_name) FROM ({DELIVERED_RECORDS})"

QUARANTINE = f"""
SELECT file_id, 0::BIGINT AS record_no, file_name,
    if(header = [], 'no_header', 'absent_columns') AS reason,
    absent AS absent_columns, content AS raw_text
FROM {PARSED_FILES} WHERE absent <> []
UNION ALL
SELECT file_id, record_no, file_name, 'surplus_fields', absent, written[record_no + 1]
FROM (SELECT *, generate_subscripts(records, 1) AS record_no FROM {PARSED_FILES} WHERE absent = [])
WHERE len(records[record_no]) > len(header)
"""

FILE_VALIDATION = f"""
SELECT
    file_id, file_name, header AS header_columns, absent AS absent_columns, absent = [] AS accepted,
    len(records) AS n_records,
    len(list_filter(records, lambda fields: len(fields) < len(header))) AS n_short,
    len(list_filter(records, lambda fields: len(fields) > len(header))) AS n_surplus
FROM {PARSED_FILES}
"""


def _all_match_sql(pattern: str) -> str:
    return f"list_bool_and(list_transform(filled, lambda v: regexp_full_match(v, '{pattern}')))"


FILE_SCHEMAS = f"""
SELECT
    file_id, place::INTEGER AS "position", header[place] AS column_name,
    CASE
        WHEN filled = [] THEN 'empty'
        WHEN {_all_match_sql("[+-]?[0-9]{1,18}")} THEN 'bigint'
        WHEN {_all_match_sql("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")} THEN 'double'
        WHEN {_all_match_sql("(?i)true|false")} THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    len(filled) AS n_present, len(fitting) - len(filled) AS n_missing
FROM (
    SELECT *, list_filter(
        list_transform(fitting, lambda fields: {null_if_missing_sql("fields[place]")}), lambda v: v IS NOT NULL
    ) AS filled
    FROM (
        SELECT
            file_id, header, generate_subscripts(header, 1) AS place,
            list_filter(records, lambda fields: len(fields) <= len(header)) AS fitting
        FROM {PARSED_FILES}
    )
)
"""

EXPORTED_LOG = f"SELECT * FROM {STATUS_ROWS}"

DATE_PARTITION_SUMMARY = f"""
SELECT
    ts::DATE AS "date", count(*) AS n_rows, count(DISTINCT ip_clean) AS n_addresses,
    min(ts) AS first_time, max(ts) AS last_time, count(*) FILTER (load_date > ts::DATE) AS n_late
FROM {RAW_EVENTS} WHERE ts IS NOT NULL GROUP BY 1
"""
