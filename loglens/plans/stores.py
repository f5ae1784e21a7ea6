"""Jobs that load data into a store, export snapshots and run compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loglens.detector.training import as_detector, load_model
from loglens.incremental import clean_log, feature_table, log_files, scores
from loglens.sources.deliveries import read_deliveries
from loglens.sources.inputs import is_parquet, read_input
from loglens.sources.parquet import write_parquet
from loglens.sources.store import Store
from loglens.streaming import feeds, jobs
from loglens.streaming.runner import AVAILABLE_NOW, Trigger

logger = logging.getLogger(__name__)

STREAMING_JOBS = {
    "log-files": jobs.LOG_FILES,
    "clean-log": jobs.CLEAN_LOG,
    "event-summary": jobs.EVENT_SUMMARY,
    "events-per-minute": jobs.EVENTS_PER_MINUTE,
    "status-alerts": jobs.STATUS_ALERTS,
    "address-totals": jobs.IP_TOTALS,
    "address-sessions": jobs.IP_SESSIONS,
    "backward-features": jobs.BACKWARD_FEATURES,
    "detector-quality": jobs.DETECTOR_QUALITY,
}

RESULT_READERS = {
    **{name: job.read for name, job in STREAMING_JOBS.items()},
    "current-files": lambda store: store.read(log_files.CURRENT_RECORDS),
    "features": feature_table.read_features,
    "scores": lambda store: store.read(scores.SCORES),
}


def run_merge_clean(
    spark: SparkSession, input_path: str, store_path: str
) -> clean_log.LoadReport:
    """Merge one batch into the stored cleaned log, skipping incomplete and duplicate entries."""
    with Store(spark, store_path).commit() as commit:
        batch_df = read_input(spark, input_path, infer_types=False, number_rows=False)
        return clean_log.merge_entries(commit, batch_df)


def run_refresh_features(spark: SparkSession, input_path: str, store_path: str) -> None:
    """Incrementally update the stored feature table from one batch, which must include `row_id`."""
    with Store(spark, store_path).commit() as commit:
        feature_table.merge_features(
            commit, read_input(spark, input_path, number_rows=False)
        )


def run_upsert_files(spark: SparkSession, input_path: str, store_path: str) -> None:
    """Upsert delivered files by file name, replacing the records of older deliveries."""
    with Store(spark, store_path).commit() as commit:
        log_files.merge_deliveries(commit, read_deliveries(spark, input_path))


def _trigger(every: str | None) -> Trigger:
    return {"processingTime": every} if every else AVAILABLE_NOW


def run_stream(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    job: str,
    every: str | None = None,
) -> None:
    """Run a streaming job on an input directory with a processing-time or available-now trigger."""
    streaming_job = STREAMING_JOBS[job]
    if streaming_job is jobs.LOG_FILES and not is_parquet(spark, input_path):
        stream = feeds.read_delivery_stream(spark, input_path)
    else:
        stream = feeds.read_parquet_stream(spark, input_path)
    streaming_job.start(
        stream, Store(spark, store_path), _trigger(every)
    ).awaitTermination()


def run_stream_scoring(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    model_path: str,
    every: str | None = None,
) -> None:
    """Score a Parquet file stream with a saved model. Each load date must arrive in full."""
    job = jobs.make_online_scoring_job(as_detector(load_model(spark, model_path)))
    stream = feeds.read_inbox_stream(
        spark, input_path, spark.read.parquet(input_path).schema
    )
    job.start(stream, Store(spark, store_path), _trigger(every)).awaitTermination()


def run_snapshot(
    spark: SparkSession, store_path: str, output_path: str, result: str
) -> DataFrame:
    """Export a snapshot of a store's current result as a plain Parquet table."""
    return write_parquet(RESULT_READERS[result](Store(spark, store_path)), output_path)


def run_compact(spark: SparkSession, store_path: str) -> list[str]:
    """Compact a store and return its unreferenced directories. The store must have no active writers."""
    store = Store(spark, store_path)
    store.compact()
    unused_dirs = store.unused_folders()
    for directory in unused_dirs:
        logger.info("No longer needed: %s", directory)
    return unused_dirs
