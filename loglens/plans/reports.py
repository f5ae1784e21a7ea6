"""Jobs that compute summary reports for a table and write them as CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.concurrency import run_concurrently
from loglens.functions.times import format_minute
from loglens.operators import activity, profiling
from loglens.operators.distributions import histogram
from loglens.operators.time_forms import count_timestamp_formats
from loglens.schema import LOAD_DATE, ROW_ID, data_columns, require_columns
from loglens.sources import files
from loglens.sources.csv import write_csv
from loglens.sources.inputs import read_input, read_raw_column
from loglens.sources.scratch import materialize

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ActivityChartData:
    """Data for the two activity charts. `minutes` is None if the log has no timestamp column."""

    events: DataFrame
    minutes: DataFrame | None


def log_shape(title: str, df: DataFrame, n_rows: int) -> None:
    """Log a DataFrame's row count, column count and column names."""
    column_names = data_columns(df)
    logger.info(
        "%s: %d rows, %d columns (%s)",
        title,
        n_rows,
        len(column_names),
        ", ".join(column_names),
    )


def log_missing_timestamps(n_rows: int) -> None:
    """Log the number of rows with no parsed timestamp; nonzero may indicate an unconfigured format."""
    logger.log(
        logging.WARNING if n_rows else logging.INFO, "%d row(s) have no time", n_rows
    )


def _log_first_rows(df: DataFrame) -> None:
    for row in df.orderBy(ROW_ID).take(PREVIEW_ROWS):
        logger.info("%s", row.asDict())


def _save_sorted(df: DataFrame, path: str, *sort_cols: Column | str) -> DataFrame:
    """Materialize a DataFrame, write it as sorted CSV and return the materialized result."""
    materialized_df = materialize(df)
    write_csv(materialized_df.orderBy(*sort_cols), path)
    logger.info("Saved %s", path)
    return materialized_df


def _save_event_counts(logs: DataFrame, output_dir: str) -> DataFrame:
    path = files.join(output_dir, "event_counts")
    counts = _save_sorted(activity.event_counts(logs), path, F.desc("count"), "event")
    top_events = counts.orderBy(F.desc("count"), "event").take(PREVIEW_ROWS)
    logger.info("Most frequent events: %s", dict(top_events))
    return counts


def _save_minute_counts(
    logs: DataFrame, output_dir: str, time_forms: Sequence[str]
) -> DataFrame | None:
    if "timestamp" not in logs.columns:
        logger.warning(
            "The log has no timestamp column, so the per-minute report is skipped"
        )
        return None
    counts = materialize(activity.count_rows_per_minute(logs, time_forms))
    start = F.col("minute_start")
    log_missing_timestamps(
        sum(row.n_rows for row in counts.where(start.isNull()).collect())
    )
    minute_counts = counts.where(start.isNotNull()).select(
        format_minute(start).alias("minute"), "count"
    )
    write_csv(
        minute_counts.orderBy("minute"), files.join(output_dir, "events_per_minute")
    )
    return minute_counts


def run_event_summary(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Count rows per raw event value and write the counts to `event_summary`, sorted by event."""
    counts = activity.raw_event_counts(read_raw_column(spark, input_path, "event"))
    return _save_sorted(counts, files.join(output_dir, "event_summary"), "event")


def save_activity(
    logs: DataFrame, output_dir: str, time_forms: Sequence[str] = ()
) -> ActivityChartData:
    """Write `event_counts` sorted by descending count and `events_per_minute` sorted by time."""
    event_counts, minute_counts = run_concurrently(
        logs.sparkSession,
        lambda: _save_event_counts(logs, output_dir),
        lambda: _save_minute_counts(logs, output_dir, time_forms),
    )
    return ActivityChartData(event_counts, minute_counts)


def run_activity_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    time_forms: Sequence[str] = (),
) -> ActivityChartData:
    """Read a log and write its per-event and per-minute counts."""
    logs = read_input(spark, input_path, infer_types=False)
    log_shape("Loaded", logs, logs.count())
    return save_activity(logs, output_dir, time_forms)


def run_time_form_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    time_forms: Sequence[str] = (),
) -> DataFrame:
    """Write row counts per load date and timestamp format, including rows with no parsed timestamp."""
    counts = count_timestamp_formats(
        read_input(spark, input_path, number_rows=False), time_forms
    )
    report = _save_sorted(
        counts, files.join(output_dir, "time_forms"), LOAD_DATE, "form"
    )
    log_missing_timestamps(
        report.where(F.col("first_time").isNull()).agg(F.sum("n_rows")).first()[0] or 0
    )
    return report


def save_profile(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame's profile with one row per statistic; return it with one row per column."""
    profile = materialize(profiling.describe_all(df))
    write_csv(profiling.transpose_profile(profile, df), path)
    return profile


def run_profile(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Profile a new log: log its shape and first rows, and write its profile and event counts.

    Returns the output of `describe_all` with the total row count added as `n_rows`.
    """
    logs = read_input(spark, input_path)
    n_rows = logs.count()
    log_shape("Loaded", logs, n_rows)
    _log_first_rows(logs)
    profile, _ = run_concurrently(
        spark,
        lambda: save_profile(logs, files.join(output_dir, "profile")),
        lambda: (
            _save_event_counts(logs, output_dir) if "event" in logs.columns else None
        ),
    )
    for name, data_type, n_non_null in profile.select(
        "column_name", "data_type", "count"
    ).collect():
        logger.info("%s: %s, %d missing", name, data_type, n_rows - n_non_null)
    return profile.withColumn("n_rows", F.lit(n_rows).cast("long"))


def run_value_summary(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write `summary` statistics and a value `histogram` for a measurements table."""
    measurements = require_columns(read_input(spark, input_path), ["value", "category"])
    _log_first_rows(measurements)

    def save_summary() -> DataFrame:
        stats_df = profiling.summary_with_group_means(measurements)
        path = files.join(output_dir, "summary")
        return _save_sorted(stats_df, path, *profiling.statistic_sort_order("label"))

    def save_histogram() -> None:
        write_csv(histogram(measurements, "value"), files.join(output_dir, "histogram"))

    summary, _ = run_concurrently(spark, save_summary, save_histogram)
    return summary
