"""Event counts, value frequencies and activity over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.missing import present_text
from loglens.functions.times import HOURS_PER_DAY, floor_minute
from loglens.operators import running
from loglens.operators.cleaning import fill_numeric, normalize_missing_values
from loglens.operators.features import (
    PEAK_HOURS,
    hour_counts,
    filter_timestamped_rows,
    with_address,
    with_time,
    with_time_parts,
)
from loglens.operators.ranking import top_n_rows
from loglens.schema import TIMESTAMP_COLUMN, column, require_columns
from loglens.sources.scratch import materialize

DAYS_PER_WEEK = 7


def raw_event_counts(logs: DataFrame) -> DataFrame:
    """Count rows per raw event value, including missing-value markers.

    Nulls are counted as the empty string. Supports streaming DataFrames.
    """
    event = F.coalesce("event", F.lit("")).alias("event")
    return require_columns(logs, ["event"]).groupBy(event).count()


def event_counts(logs: DataFrame) -> DataFrame:
    """Count rows per event, excluding missing events."""
    counts = require_columns(logs, ["event"]).groupBy("event").count()
    return counts.where(present_text(F.col("event")).isNotNull())


def events_per_minute(logs: DataFrame) -> DataFrame:
    """Count non-missing events in each UTC minute that has rows. Supports streaming DataFrames."""
    return (
        filter_timestamped_rows(require_columns(logs, ["event"]))
        .groupBy(floor_minute(F.col(TIMESTAMP_COLUMN)).alias("minute_start"))
        .agg(F.count(present_text(F.col("event"))).alias("count"))
    )


def count_rows_per_minute(
    logs: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Count non-missing events (`count`) and all rows (`n_rows`) per UTC minute.

    Unlike `events_per_minute`, rows without a valid timestamp are grouped under a null minute.
    """
    return (
        with_time(require_columns(logs, ["event"]), time_formats)
        .groupBy(floor_minute(F.col(TIMESTAMP_COLUMN)).alias("minute_start"))
        .agg(
            F.count(present_text(F.col("event"))).alias("count"),
            F.count("*").alias("n_rows"),
        )
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `value` (as a string) and `count` for several columns in one pass.

    Missing values are counted under a null `value`.
    """
    normalized_df = normalize_missing_values(
        require_columns(df, columns).select(*map(column, columns))
    )
    return (
        unpivot_columns(normalized_df, columns, "string")
        .groupBy("column_name", "value")
        .count()
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, retaining the `keep` columns."""
    value_columns = [column(name).cast(value_type).alias(name) for name in columns]
    return df.select(*keep, *value_columns).unpivot(
        list(keep), None, "column_name", "value"
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-missing values with `count` and `position` by descending count."""
    counts = materialize(
        value_frequencies(df, columns).where(F.col("value").isNotNull())
    )
    return running.with_running(
        counts,
        ["column_name"],
        [-F.col("count"), F.col("value")],
        {"position": running.position()},
    )


def peak_hour_shares(logs: DataFrame, top_k: int = PEAK_HOURS) -> DataFrame:
    """Return the busiest hours of the day with their `count` and `share` of timestamped rows."""
    counts = hour_counts(logs)
    # There are at most 24 hours, so it is safe to collect them into one row with the total.
    hours = F.collect_list(F.struct("hour", "count"))
    shares = (
        counts.agg(hours.alias("hours"), F.sum("count").alias("n"))
        .select(F.inline("hours"), "n")
        .select("hour", "count", (F.col("count") / F.col("n")).alias("share"))
    )
    return top_n_rows(shares, [-F.col("count"), F.col("hour")], top_k)


def weekly_activity_heatmap(logs: DataFrame) -> DataFrame:
    """Count rows, distinct IPs, distinct users and attacks for all 168 hours of the week."""
    require_columns(logs, ["timestamp", "user", "ip", "is_attack"])
    hour_of_week = F.col("weekday") * HOURS_PER_DAY + F.col("hour")
    hourly_stats = (
        with_address(
            with_time_parts(filter_timestamped_rows(normalize_missing_values(logs)))
        )
        .groupBy(hour_of_week.alias("id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ip_clean").alias("n_addresses"),
            F.count_distinct("user").alias("n_users"),
            F.count_if(F.col("is_attack") == 1).alias("n_attacks"),
        )
    )
    all_hours = logs.sparkSession.range(
        0, DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    )
    return fill_numeric(all_hours.join(F.broadcast(hourly_stats), "id", "left")).select(
        (F.col("id") / HOURS_PER_DAY).cast("int").alias("weekday"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("hour"),
        *hourly_stats.columns[1:],
        F.try_divide("n_attacks", "n_rows").alias("attack_share"),
    )
