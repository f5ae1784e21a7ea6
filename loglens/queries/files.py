"""Queries that read and write log files."""

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import preparation
from loglens.sources import deliveries
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table, table_path


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into a single log, excluding quarantined records."""
    source_path = table_path(data_dir, "log_files")
    return preparation.run_load_files(spark, source_path, new_scratch_path(spark)).drop(
        "file_name"
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected files and records with extra fields, with reasons and raw text for repair."""
    return preparation.run_quarantine(
        spark, table_path(data_dir, "log_files"), new_scratch_path(spark)
    )


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for required columns and count records with too few or too many fields."""
    return deliveries.build_validation_report(read_table(spark, data_dir, "log_files"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's inferred type and completeness per file, to detect schema drift."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "log_files"))


def export_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status log to CSV and return it as a downstream job would read it."""
    return preparation.run_export(
        spark, table_path(data_dir, "status_logs"), new_scratch_path(spark)
    )


def store_logs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log partitioned by event date and summarize each partition."""
    source_path = table_path(data_dir, "raw_logs")
    stored_df = preparation.run_store_by_date(
        spark, source_path, new_scratch_path(spark)
    )
    return preparation.summarize_date_partitions(stored_df)
