"""Queries for counts, data profiling and summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import activity, distributions, estimates, profiling
from loglens.operators.cleaning import normalize_missing_values
from loglens.operators.ranking import head
from loglens.plans import reports
from loglens.schema import LOG_COLUMNS, POINT_FEATURES
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table, table_path


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw event value in the two-column log."""
    source_path = table_path(data_dir, "minimal_logs")
    return reports.run_event_summary(spark, source_path, new_scratch_path(spark))


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute in the two-column log."""
    return activity.events_per_minute(read_table(spark, data_dir, "minimal_logs"))


def activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-event and per-minute counts, with `report` as the discriminator column."""
    source_path = table_path(data_dir, "raw_logs")
    result = reports.run_activity_report(spark, source_path, new_scratch_path(spark))

    def to_report_rows(counts_df: DataFrame, name: str) -> DataFrame:
        return counts_df.select(
            F.lit(name).alias("report"), F.col(name).alias("bucket"), "count"
        )

    events = to_report_rows(result.events, "event")
    return (
        events
        if result.minutes is None
        else events.union(to_report_rows(result.minutes, "minute"))
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the day."""
    return activity.peak_hour_shares(read_table(spark, data_dir, "raw_logs"))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and attacks by weekday and hour, as a baseline for nights and weekends."""
    return activity.weekly_activity_heatmap(read_table(spark, data_dir, "raw_logs"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the event, user, status and IP values in the status log by frequency."""
    logs = read_table(spark, data_dir, "status_logs")
    return activity.ranked_value_counts(logs, ["event", "user", "status", "ip"])


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the status log."""
    return normalize_missing_values(head(read_table(spark, data_dir, "status_logs")))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and data columns in the status log."""
    return profiling.table_shape(read_table(spark, data_dir, "status_logs"))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the present and missing counts for each data column of the raw log."""
    return profiling.column_info(read_table(spark, data_dir, "raw_logs"))


def profile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each status log column: missing count, distinct count and most frequent value."""
    profile = reports.run_profile(
        spark, table_path(data_dir, "status_logs"), new_scratch_path(spark)
    )
    return profile.select(
        "column_name",
        "data_type",
        "n_rows",
        F.col("count").alias("n_present"),
        (F.col("n_rows") - F.col("count")).alias("n_missing"),
        "n_unique",
        "top",
        "freq",
    )


def profile_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's string and numeric columns, transposed to one row per statistic."""
    logs = read_table(spark, data_dir, "raw_logs")
    return profiling.transpose_profile(
        reports.save_profile(logs, new_scratch_path(spark)), logs
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each point feature."""
    points = read_table(spark, data_dir, "labelled_points")
    return profiling.describe_numeric(points, POINT_FEATURES)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column of the readings, with the statistics that apply to its type."""
    return profiling.describe_all(read_table(spark, data_dir, "measurements"))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reading per category."""
    readings = read_table(spark, data_dir, "measurements")
    return distributions.group_means(readings, "category", "value")


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of the readings joined with the mean value per category."""
    source_path = table_path(data_dir, "measurements")
    return reports.run_value_summary(spark, source_path, new_scratch_path(spark))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the readings with 20 equal-width bins."""
    return distributions.histogram(read_table(spark, data_dir, "measurements"), "value")


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast profile of the raw log using approximate distinct counts."""
    return estimates.approx_profile(
        read_table(spark, data_dir, "raw_logs"), LOG_COLUMNS
    )


def approx_users_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per IP address."""
    return estimates.approx_users(read_table(spark, data_dir, "raw_logs"))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the readings per category."""
    readings = read_table(spark, data_dir, "measurements")
    return estimates.approx_quartiles(readings, "category", "value")


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses that each account for at least 0.5% of all traffic."""
    return estimates.find_heavy_hitter_addresses(
        read_table(spark, data_dir, "raw_logs")
    )
