"""Feature engineering: calendar fields and per-IP behavioural features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from loglens.functions import times
from loglens.functions.addresses import clean_address, is_valid_ipv4
from loglens.functions.numbers import null_to_zero
from loglens.operators.cleaning import (
    drop_missing,
    fill_numeric,
    normalize_missing_values,
)
from loglens.operators.timeline import NEIGHBOUR_COLUMNS, Timelines
from loglens.schema import (
    IP_COLUMN,
    LOG_COLUMNS,
    ROW_ID,
    TIMESTAMP_COLUMN,
    column,
    require_columns,
)
from loglens.sources.scratch import materialize

PEAK_HOURS = 3

# Prefix for input columns that would otherwise be overwritten by a derived column.
INPUT_PREFIX = "input_"

TIME_PARTS = ("date", "hour", "minute", "weekday", "is_weekend")

# Columns appended after the input columns in a feature table.
DERIVED_COLUMNS = (
    *TIME_PARTS,
    IP_COLUMN,
    "is_valid_ipv4",
    "count_per_ip",
    "unique_users_per_ip",
    "events_per_ip_hour",
    *NEIGHBOUR_COLUMNS,
    "is_peak_hour",
)

# Model features that depend only on the current and earlier rows (no lookahead).
LOOKBACK_FEATURES = (
    "is_valid_ipv4",
    "hour",
    "weekday",
    "is_weekend",
    "secs_since_prev_event",
    "events_prev_10min",
)


def _parse_log_timestamp(logs: DataFrame, time_forms: Sequence[str] = ()) -> Column:
    require_columns(logs, ["timestamp"])
    if isinstance(logs.schema["timestamp"].dataType, TimestampType):
        return F.col("timestamp")
    return times.parse_time(F.col("timestamp").cast("string"), time_forms)


def with_time(logs: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Add `timestamp_parsed`, null unless `timestamp` matches a default format or `time_forms`."""
    return logs.withColumn(TIMESTAMP_COLUMN, _parse_log_timestamp(logs, time_forms))


def filter_timestamped_rows(logs: DataFrame) -> DataFrame:
    """Add `timestamp_parsed` and drop rows where it is null."""
    # The explode blocks predicate pushdown, which would otherwise parse every timestamp twice.
    return logs.withColumn(
        TIMESTAMP_COLUMN, F.explode(F.array(_parse_log_timestamp(logs)))
    ).where(F.col(TIMESTAMP_COLUMN).isNotNull())


def with_time_parts(logs: DataFrame) -> DataFrame:
    """Add the UTC `date`, `hour`, `minute`, `weekday` and `is_weekend` of `timestamp_parsed`."""
    timestamp = F.col(TIMESTAMP_COLUMN)
    return require_columns(logs, [TIMESTAMP_COLUMN]).withColumns(
        {
            "date": times.utc_date(timestamp),
            "hour": times.utc_hour(timestamp),
            "minute": times.utc_minute(timestamp),
            "weekday": times.utc_weekday(timestamp),
            "is_weekend": times.is_weekend(timestamp),
        }
    )


def with_ipv4_validity(logs: DataFrame) -> DataFrame:
    """Add `is_valid_ipv4` for `ip_clean`."""
    return logs.withColumn("is_valid_ipv4", is_valid_ipv4(F.col(IP_COLUMN)))


def with_address(logs: DataFrame) -> DataFrame:
    """Add `ip_clean` and `is_valid_ipv4`. Invalid addresses are flagged, never dropped."""
    require_columns(logs, ["ip"])
    return with_ipv4_validity(logs.withColumn(IP_COLUMN, clean_address(F.col("ip"))))


def with_address_activity(logs: DataFrame) -> DataFrame:
    """Add per-IP totals, time between events and ten-minute window counts.

    Rows without a timestamp count towards `count_per_ip` and `unique_users_per_ip`, and are null
    in the other added columns. If there is no `user` column, `unique_users_per_ip` is 1.
    """
    require_columns(logs, [ROW_ID, TIMESTAMP_COLUMN, "hour", IP_COLUMN])
    has_user_column = "user" in logs.columns
    timelines = Timelines.of(logs, IP_COLUMN).with_neighbours()
    if has_user_column:
        timelines = timelines.with_distinct_count("unique_users_per_ip", "user")
    timelines = timelines.with_count("count_per_ip")
    df = timelines.with_count_per(
        "events_per_ip_hour", "hour", times.HOURS_PER_DAY
    ).rows()
    return (
        df
        if has_user_column
        else df.withColumn("unique_users_per_ip", F.lit(1).cast("long"))
    )


def hour_counts(logs: DataFrame) -> DataFrame:
    """Count timestamped rows per `hour` of day, omitting hours with no rows."""
    return with_time_parts(filter_timestamped_rows(logs)).groupBy("hour").count()


def top_hours_by_count(counts: DataFrame, top_k: int = PEAK_HOURS) -> DataFrame:
    """Return the `top_k` busiest hours from `hour_counts`, breaking ties by earliest hour."""
    return counts.orderBy(F.desc("count"), "hour").limit(top_k)


def with_peak_hour_flag(
    logs: DataFrame, counts: DataFrame, top_k: int = PEAK_HOURS
) -> DataFrame:
    """Add `is_peak_hour`: 1 for rows in one of the busiest hours according to `counts`."""
    peak_hours_df = top_hours_by_count(counts, top_k).select(
        "hour", F.lit(1).alias("_peak")
    )
    return (
        logs.join(F.broadcast(peak_hours_df), "hour", "left")
        .withColumn("is_peak_hour", null_to_zero("_peak"))
        .drop("_peak")
    )


def with_row_features(logs: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Add the row-level features: parsed timestamp, calendar fields and IP address columns."""
    return with_address(with_time_parts(with_time(logs, time_forms)))


def _resolve_derived_name_conflicts(logs: DataFrame) -> DataFrame:
    """Drop the derived columns if all are present; otherwise prefix conflicting input columns."""
    derived_names = {TIMESTAMP_COLUMN, *DERIVED_COLUMNS}
    if derived_names <= set(logs.columns):
        return logs.drop(*derived_names)
    reserved_names = derived_names | {name.lower() for name in logs.columns}

    def make_unique(name: str) -> str:
        return (
            make_unique(INPUT_PREFIX + name) if name.lower() in reserved_names else name
        )

    return logs.toDF(
        *[
            make_unique(name) if name.lower() in derived_names else name
            for name in logs.columns
        ]
    )


def build_features(
    logs: DataFrame,
    n_peak_hours: int = PEAK_HOURS,
    time_forms: Sequence[str] = (),
    materialized: bool = False,
) -> DataFrame:
    """Build one feature row per log row, passing extra columns through.

    Numeric nulls are filled with 0. `row_id` breaks timestamp ties, so it must be unique. Totals
    and lookahead columns use the entire log, so scores based on them are retrospective. An extra
    column whose name matches a derived column (case-insensitively) is prefixed with
    `INPUT_PREFIX`. If `materialized` is true, the activity features are computed once, eagerly,
    and reused to find peak hours without parsing the timestamps again.
    """
    logs = _resolve_derived_name_conflicts(require_columns(logs, LOG_COLUMNS))
    base_df = with_row_features(normalize_missing_values(logs), time_forms)
    # Recomputing these columns later lets Spark prune them before the shuffle and sorts.
    activity_df = with_address_activity(base_df).drop(*TIME_PARTS, "is_valid_ipv4")
    if materialized:
        base_df = activity_df = materialize(activity_df)
    hourly_counts = (
        with_time_parts(base_df)
        .groupBy("hour")
        .agg(F.count(TIMESTAMP_COLUMN).alias("count"))
    )
    features = with_ipv4_validity(with_time_parts(activity_df))
    features = with_peak_hour_flag(
        features, hourly_counts.where(F.col("count") > 0), n_peak_hours
    )
    passthrough_columns = [column(name) for name in logs.columns if name != ROW_ID]
    return fill_numeric(
        features.select(
            ROW_ID, TIMESTAMP_COLUMN, *passthrough_columns, *DERIVED_COLUMNS
        )
    )


def build_user_features(logs: DataFrame) -> DataFrame:
    """Build behavioural features per user instead of per IP, dropping rows with a missing user."""
    require_columns(logs, [ROW_ID, "timestamp", "user", "ip"])
    user_logs = (
        drop_missing(logs, ["user"]).transform(with_time).transform(with_address)
    )
    features = (
        Timelines.of(
            user_logs.select(ROW_ID, "user", IP_COLUMN, TIMESTAMP_COLUMN), "user"
        )
        .with_neighbours()
        .with_distinct_count("unique_ips_per_user", IP_COLUMN)
        .with_count("count_per_user")
        .rows()
    )
    return fill_numeric(
        features.select(
            ROW_ID, "user", "count_per_user", "unique_ips_per_user", *NEIGHBOUR_COLUMNS
        )
    )
