"""Jobs that load, clean, store and enrich logs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.functions.addresses import clean_address
from loglens.functions.times import utc_date
from loglens.operators.cleaning import clean, normalize_missing_values
from loglens.operators.features import (
    build_features,
    filter_timestamped_rows,
    with_time,
)
from loglens.operators.spelling import summarize_event_repairs, with_repaired_events
from loglens.plans.reports import log_shape, log_missing_timestamps
from loglens.schema import (
    IP_COLUMN,
    LOAD_DATE,
    LOG_COLUMNS,
    ROW_ID,
    TEXT_COLUMNS,
    TIMESTAMP_COLUMN,
    require_columns,
)
from loglens.sources import deliveries, files
from loglens.sources.csv import read_written_csv, write_csv
from loglens.sources.inputs import read_input
from loglens.sources.parquet import rebalance_by, write_parquet
from loglens.sources.scratch import materialize


def run_load_files(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Load raw CSV files into one table, quarantining invalid files and records.

    Writes the `outcome=loaded` and `outcome=quarantined` partitions in one pass; returns the former.
    """
    files.require_input_outside_output(spark, input_path, output_dir)
    parsed_df = deliveries.validate_deliveries(
        deliveries.read_deliveries(spark, input_path)
    ).parse()
    return deliveries.get_valid_records(
        write_parquet(parsed_df, output_dir, deliveries.OUTCOME)
    )


def run_quarantine(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Save only the files and records that loading would quarantine, with the rejection reasons."""
    files.require_input_outside_output(spark, input_path, output_path)
    parsed_df = deliveries.validate_deliveries(
        deliveries.read_deliveries(spark, input_path)
    ).parse()
    # Materialize first, or Spark would inline the parsing expressions into every filter predicate.
    outcomes_df = materialize(parsed_df.drop(*TEXT_COLUMNS))
    return write_parquet(deliveries.get_quarantined_records(outcomes_df), output_path)


def run_clean(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Drop incomplete and duplicate rows from a log and save the result as CSV."""
    files.require_input_outside_output(spark, input_path, output_path)
    logs = read_input(spark, input_path, infer_types=False)
    log_shape("Before cleaning", logs, logs.count())
    cleaned_df = clean(logs).sortWithinPartitions(ROW_ID)
    observation = Observation()
    write_csv(
        cleaned_df.observe(observation, F.count("*").alias("n_rows")), output_path
    )
    log_shape("After cleaning", cleaned_df, observation.get["n_rows"])
    return read_written_csv(spark, output_path, cleaned_df.schema)


def run_export(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export a log as CSV, with missing values as empty fields, then read back and return it."""
    files.require_input_outside_output(spark, input_path, output_path)
    logs = normalize_missing_values(read_input(spark, input_path, infer_types=False))
    write_csv(logs, output_path)
    return read_written_csv(spark, output_path, logs.schema)


def run_repair_events(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write a log with corrected event names to `logs` and a summary of the changes to `repairs`."""
    logs_path = files.join(output_dir, "logs")
    repairs_path = files.join(output_dir, "repairs")
    for path in (logs_path, repairs_path):
        files.require_input_outside_output(spark, input_path, path)
    repaired_df = write_parquet(
        with_repaired_events(read_input(spark, input_path)), logs_path
    )
    write_csv(
        materialize(summarize_event_repairs(repaired_df)).orderBy(
            F.desc("n_rows"), "event"
        ),
        repairs_path,
    )
    return repaired_df


def run_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    time_forms: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table for a log and save it as CSV, sorted by IP address and timestamp."""
    files.require_input_outside_output(spark, input_path, output_path)
    logs = read_input(spark, input_path)
    # Materialize because a global sort samples its input, which would evaluate every window twice.
    features = build_features(logs, time_forms=time_forms, materialized=True)
    with _observe_missing_timestamps(
        features.orderBy(IP_COLUMN, F.asc_nulls_last(TIMESTAMP_COLUMN), ROW_ID)
    ) as sorted_df:
        write_csv(sorted_df, output_path)
    return features


def run_cleaned_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    time_forms: Sequence[str] = (),
) -> DataFrame:
    """Clean a log, build features for the remaining rows and save them as Parquet."""
    files.require_input_outside_output(spark, input_path, output_path)
    logs = materialize(
        clean(require_columns(read_input(spark, input_path), LOG_COLUMNS))
    )
    with _observe_missing_timestamps(
        build_features(logs, time_forms=time_forms)
    ) as features:
        return write_parquet(features, output_path)


@contextmanager
def _observe_missing_timestamps(features: DataFrame) -> Iterator[DataFrame]:
    """Count null timestamps while the `with` block writes the DataFrame, then log the count."""
    observation = Observation()
    yield features.observe(
        observation, F.count_if(F.col(TIMESTAMP_COLUMN).isNull()).alias("n_untimed")
    )
    log_missing_timestamps(observation.get["n_untimed"])


def run_store_by_date(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write a log to `logs`, partitioned by event date; rows with no timestamp go to `quarantine`."""
    logs_path = files.join(output_dir, "logs")
    quarantine_path = files.join(output_dir, "quarantine")
    for path in (logs_path, quarantine_path):
        files.require_input_outside_output(spark, input_path, path)
    logs = read_input(spark, input_path)
    write_parquet(
        with_time(logs).where(F.col(TIMESTAMP_COLUMN).isNull()).drop(TIMESTAMP_COLUMN),
        quarantine_path,
    )
    dated_df = filter_timestamped_rows(logs).withColumn(
        "date", utc_date(F.col(TIMESTAMP_COLUMN))
    )
    return write_parquet(rebalance_by(dated_df, "date"), logs_path, "date")


def summarize_date_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Summarise `run_store_by_date` output per date: rows, IPs, time range and late-arriving rows."""
    return partitioned_df.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(clean_address(F.col("ip"))).alias("n_addresses"),
        F.min(TIMESTAMP_COLUMN).alias("first_time"),
        F.max(TIMESTAMP_COLUMN).alias("last_time"),
        F.count_if(F.col(LOAD_DATE) > F.col("date")).alias("n_late"),
    )
