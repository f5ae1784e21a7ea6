"""Log triage views for analysts: alerts, IP address summaries, timelines and bursts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import is_valid_ipv4
from loglens.functions.missing import present_text
from loglens.functions.times import seconds_between, utc_hour
from loglens.operators import running
from loglens.operators.cleaning import normalize_missing_values
from loglens.operators.distributions import summarize_values
from loglens.operators.features import with_address, with_time
from loglens.operators.ranking import top_n_rows
from loglens.operators.skew import broadcast_if_small
from loglens.operators.timeline import SPAN_MICROS, Timelines
from loglens.schema import IP_COLUMN, ROW_ID, TIMESTAMP_COLUMN, require_columns
from loglens.sources.scratch import materialize

ERROR_STATUS = "error"
CRITICAL_STATUS = "warning"
CRITICAL_USER = "root"

TOP_BURSTS = 100


def is_error() -> Column:
    """Return whether a row's status is exactly `error`."""
    return F.col("status") == ERROR_STATUS


def is_critical() -> Column:
    """Return whether a row is a warning raised by the root account."""
    return (F.col("status") == CRITICAL_STATUS) & (F.col("user") == CRITICAL_USER)


def filter_error_rows(logs: DataFrame) -> DataFrame:
    """Return the rows with status `error`."""
    return normalize_missing_values(require_columns(logs, ["status"]).where(is_error()))


def filter_critical_rows(logs: DataFrame) -> DataFrame:
    """Return the warnings raised by the root account."""
    return normalize_missing_values(
        require_columns(logs, ["status", "user"]).where(is_critical())
    )


def status_alerts(logs: DataFrame) -> DataFrame:
    """Return one alert per error or critical row, labelled by `kind`. Supports streaming input."""
    require_columns(logs, [ROW_ID, "timestamp", "event", "user", "status", "ip"])
    kind = F.when(is_error(), "error").otherwise("critical")
    alerts_df = _with_time_and_address(
        normalize_missing_values(logs.where(is_error() | is_critical()))
    )
    return alerts_df.select(
        ROW_ID, kind.alias("kind"), TIMESTAMP_COLUMN, IP_COLUMN, "user", "event"
    )


def _with_time_and_address(logs: DataFrame) -> DataFrame:
    return with_address(with_time(logs))


def critical_event_context(logs: DataFrame) -> DataFrame:
    """Count same-IP events and errors before and after each critical row that has a timestamp."""
    df = _with_time_and_address(
        require_columns(logs, [ROW_ID, "status", "user"])
    ).select(
        ROW_ID,
        IP_COLUMN,
        TIMESTAMP_COLUMN,
        is_error().alias("is_error"),
        is_critical().alias("is_critical"),
    )
    # Hashing keeps the broadcast small regardless of address length; a collision only adds work.
    hashes_df = df.where("is_critical").select(F.xxhash64(IP_COLUMN).alias("hash"))
    distinct_hashes_df = materialize(hashes_df.distinct())
    matched_df = df.join(
        broadcast_if_small(distinct_hashes_df),
        F.xxhash64(IP_COLUMN) == F.col("hash"),
        "semi",
    )
    return (
        Timelines.of(materialize(matched_df), IP_COLUMN)
        .with_neighbours({"error": F.col("is_error")})
        .rows()
        .where(F.col("is_critical") & F.col(TIMESTAMP_COLUMN).isNotNull())
        .select(
            ROW_ID,
            IP_COLUMN,
            TIMESTAMP_COLUMN,
            "events_prev_10min",
            "events_next_10min",
            "errors_prev_10min",
            "errors_next_10min",
            F.col("secs_since_prev_error").alias("secs_since_error"),
        )
    )


def address_inventory(logs: DataFrame) -> DataFrame:
    """Return each IP address with its validity, row count and number of rows that needed trimming."""
    was_trimmed = present_text(F.col("ip")) != F.col(IP_COLUMN)
    return (
        with_address(logs)
        .groupBy(IP_COLUMN)
        .agg(
            is_valid_ipv4(F.col(IP_COLUMN)).alias("is_valid_ipv4"),
            F.count("*").alias("n_rows"),
            F.count_if(was_trimmed).alias("n_trimmed"),
        )
    )


def sorted_timeline(logs: DataFrame) -> DataFrame:
    """Number all rows by IP string, timestamp and `row_id`, and add the gaps to adjacent rows.

    Null timestamps sort last within each IP. A gap is null if there is no adjacent row and 0 between
    rows with the same timestamp; the feature table does not distinguish these two cases.
    """
    df = _with_time_and_address(logs).select(ROW_ID, IP_COLUMN, TIMESTAMP_COLUMN)
    micros = F.unix_micros(TIMESTAMP_COLUMN)
    ip_and_time = F.when(
        micros.isNotNull(), F.struct(IP_COLUMN, micros.alias("micros"))
    )
    numbered_df = running.with_running(
        df,
        keys=[],
        order=[F.col(IP_COLUMN), micros.isNull(), micros, F.col(ROW_ID)],
        columns={
            "position": running.position(),
            "previous": running.previous_non_null(ip_and_time),
            "next": running.next_non_null(ip_and_time),
        },
    )

    def time_if_same_ip(neighbour_col: str) -> Column:
        return F.when(
            F.col(neighbour_col)[IP_COLUMN] == F.col(IP_COLUMN),
            F.col(neighbour_col)["micros"],
        )

    return numbered_df.select(
        "position",
        *df.columns,
        seconds_between(time_if_same_ip("previous"), micros).alias(
            "secs_since_prev_event"
        ),
        seconds_between(micros, time_if_same_ip("next")).alias("secs_to_next_event"),
    )


def address_profiles(logs: DataFrame) -> DataFrame:
    """Summarise each IP: row, user and attack counts, time range, busiest hour and median gap."""
    df = _with_time_and_address(
        normalize_missing_values(require_columns(logs, [ROW_ID, "user", "is_attack"]))
    )
    hour, n_rows = F.col("hour"), F.col("n_rows")
    peak_hour = F.min(F.when(hour.isNotNull(), F.struct((-n_rows).alias("rank"), hour)))
    activity_df = (
        df.groupBy(IP_COLUMN, utc_hour(F.col(TIMESTAMP_COLUMN)).alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("is_attack") == 1).alias("n_attacks"),
            F.min(TIMESTAMP_COLUMN).alias("first_time"),
            F.max(TIMESTAMP_COLUMN).alias("last_time"),
        )
        .groupBy(IP_COLUMN)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum("n_attacks").alias("n_attacks"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            peak_hour["hour"].alias("busiest_hour"),
            (-peak_hour["rank"]).alias("busiest_hour_rows"),
        )
    )
    user_counts_df = df.groupBy(IP_COLUMN).agg(
        F.count_distinct("user").alias("n_users")
    )
    return (
        activity_df.join(user_counts_df, IP_COLUMN)
        .join(_median_gaps(df), IP_COLUMN, "left")
        .select(
            IP_COLUMN, "n_rows", "n_users", *activity_df.columns[2:], "median_gap_secs"
        )
    )


def _median_gaps(df: DataFrame) -> DataFrame:
    micros = F.col("micros")
    gaps_df = running.with_running(
        df.select(ROW_ID, IP_COLUMN, F.unix_micros(TIMESTAMP_COLUMN).alias("micros")),
        [IP_COLUMN],
        [micros, F.col(ROW_ID)],
        {"previous": running.previous_non_null(micros)},
    ).select(IP_COLUMN, seconds_between(F.col("previous"), micros).alias("gap"))
    summary_df = summarize_values(gaps_df, [IP_COLUMN], "gap")
    return summary_df.select(IP_COLUMN, F.col("median").alias("median_gap_secs"))


def find_top_bursts(logs: DataFrame, top_k: int = TOP_BURSTS) -> DataFrame:
    """Return the `top_k` IPs by peak ten-minute row count, with each burst's distinct user count.

    If several windows tie for an IP's peak, the earliest is used.
    """
    df = _with_time_and_address(
        normalize_missing_values(require_columns(logs, [ROW_ID, "user"]))
    )
    n_rows = F.col("events_prev_10min") + 1
    peak_window = F.min(F.struct((-n_rows).alias("rank"), TIMESTAMP_COLUMN))
    bursts_df = (
        Timelines.of(df.select(ROW_ID, IP_COLUMN, TIMESTAMP_COLUMN), IP_COLUMN)
        .with_neighbours()
        .rows()
        .where(n_rows.isNotNull())
        .groupBy(IP_COLUMN)
        .agg(
            peak_window[TIMESTAMP_COLUMN].alias("burst_end"),
            (-peak_window["rank"]).alias("n_rows"),
        )
    )
    top_bursts_df = top_n_rows(bursts_df, [-F.col("n_rows"), F.col(IP_COLUMN)], top_k)
    micros_to_burst_end = F.unix_micros("burst_end") - F.unix_micros(TIMESTAMP_COLUMN)
    in_burst = micros_to_burst_end.between(0, SPAN_MICROS)
    return (
        df.join(F.broadcast(top_bursts_df), IP_COLUMN)
        .groupBy(*top_bursts_df.columns)
        .agg(
            F.min(F.when(in_burst, F.col(TIMESTAMP_COLUMN))).alias("burst_start"),
            F.count_distinct(F.when(in_burst, F.col("user"))).alias("n_users"),
        )
        .select("position", IP_COLUMN, "burst_start", "burst_end", "n_rows", "n_users")
    )
