"""Queries on IP address and user behaviour: features, alerts, timelines and bursts."""

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import features, triage
from loglens.plans import preparation
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table, table_path


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw log, with one output row per input row."""
    return preparation.run_features(
        spark, table_path(data_dir, "raw_logs"), new_scratch_path(spark)
    )


def cleaned_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table after cleaning, so dropped rows do not inflate the counts."""
    input_path = table_path(data_dir, "raw_logs")
    return preparation.run_cleaned_features(spark, input_path, new_scratch_path(spark))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features for detecting accounts used from many IP addresses or in bursts."""
    return features.build_user_features(read_table(spark, data_dir, "raw_logs"))


def filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status log rows with an error status."""
    return triage.filter_error_rows(read_table(spark, data_dir, "status_logs"))


def filter_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings raised by the root user."""
    return triage.filter_critical_rows(read_table(spark, data_dir, "status_logs"))


def critical_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity from the same IP in the ten minutes before and after each root warning."""
    return triage.critical_event_context(read_table(spark, data_dir, "status_logs"))


def address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rows in IP and timestamp order, with the time between consecutive events per IP."""
    return triage.sorted_timeline(read_table(spark, data_dir, "raw_logs"))


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per IP address for triage."""
    return triage.address_profiles(read_table(spark, data_dir, "raw_logs"))


def top_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 IP addresses by peak event count in a ten-minute sliding window."""
    return triage.find_top_bursts(read_table(spark, data_dir, "raw_logs"))
