"""Queries that clean the raw log or run data quality checks on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import floor_minute
from loglens.operators import cleaning, features, triage
from loglens.plans.preparation import run_clean, run_repair_events
from loglens.schema import ROW_ID, TIMESTAMP_COLUMN
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table, table_path


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the raw log without incomplete or duplicate rows."""
    return run_clean(spark, table_path(data_dir, "raw_logs"), new_scratch_path(spark))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop status log rows with a missing value in any column."""
    return cleaning.drop_missing(read_table(spark, data_dir, "status_logs"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status log, keeping the first occurrence. Missing values compare as equal."""
    logs = read_table(spark, data_dir, "status_logs")
    return cleaning.drop_duplicates(cleaning.normalize_missing_values(logs))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status log rows that duplicate an earlier row."""
    logs = read_table(spark, data_dir, "status_logs")
    return cleaning.duplicate_count(cleaning.normalize_missing_values(logs))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric measurements with 0 and normalize missing strings to null."""
    return cleaning.fill_numeric(
        cleaning.normalize_missing_values(read_table(spark, data_dir, "measurements"))
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete entries that have duplicates, with the number of rows deduplication drops."""
    return cleaning.find_duplicate_entries(read_table(spark, data_dir, "raw_logs"))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, rows dropped by cleaning and remaining quality issues per load date."""
    report = cleaning.data_quality_by_load(read_table(spark, data_dir, "raw_logs"))
    return report.withColumnRenamed("missing_is_attack", "missing_label")


def repair_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's event name, corrected to its common spelling in the log, and the repair type."""
    repaired_df = run_repair_events(
        spark, table_path(data_dir, "raw_logs"), new_scratch_path(spark)
    )
    return repaired_df.select(ROW_ID, "event_clean", "repair")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC timestamp and calendar fields for each row with a parseable timestamp."""
    parsed_df = features.with_time_parts(
        features.filter_timestamped_rows(read_table(spark, data_dir, "raw_logs"))
    )
    minute_start = floor_minute(F.col(TIMESTAMP_COLUMN)).alias("minute_start")
    return parsed_df.select(
        ROW_ID, TIMESTAMP_COLUMN, minute_start, *features.TIME_PARTS
    )


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed source IP with its validity flag and the number of rows that needed trimming."""
    return triage.address_inventory(read_table(spark, data_dir, "raw_logs"))
