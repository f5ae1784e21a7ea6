"""Queries that replay a table through an incremental or streaming job and return the final result."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.detector.scoring import read_detectors
from loglens.incremental import clean_log, feature_table, log_files
from loglens.schema import METADATA_COLUMNS, LOAD_DATE, TEXT_COLUMNS
from loglens.sources.scratch import new_scratch_path
from loglens.sources.store import Commit, Store
from loglens.sources.tables import constant_table, read_table, table_path
from loglens.streaming import feeds, jobs

ONLINE_MODEL = "online"


def _daily_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return feeds.split_loads_by_date(
        read_table(spark, data_dir, "raw_logs"), F.col(LOAD_DATE)
    )


def _merge_loads(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    merge_fn: Callable[[Commit, DataFrame], object],
) -> Store:
    store = Store(spark, new_scratch_path(spark))
    for batch_df in batches:
        with store.commit() as commit:
            merge_fn(commit, batch_df)
    return store


def _run_streaming_job(
    spark: SparkSession, data_dir: str, table_name: str, job: jobs.StreamingJob
) -> DataFrame:
    stream = feeds.read_table_as_stream(spark, table_path(data_dir, table_name))
    return job.catch_up(stream, Store(spark, new_scratch_path(spark)))


def merge_clean_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log in daily batches and return the cleaned log."""
    store = _merge_loads(spark, _daily_loads(spark, data_dir), clean_log.merge_entries)
    return clean_log.read_entries(store)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from daily batches of the raw log."""
    store = _merge_loads(
        spark, _daily_loads(spark, data_dir), feature_table.merge_features
    )
    return feature_table.read_features(store)


def upsert_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two out-of-order batches and return the records of each file's latest valid delivery."""
    deliveries = read_table(spark, data_dir, "log_files")
    in_first_batch = F.xxhash64("file_id") < 0
    batches = [deliveries.where(in_first_batch), deliveries.where(~in_first_batch)]
    records = _merge_loads(spark, batches, log_files.merge_deliveries).read(
        log_files.CURRENT_RECORDS
    )
    return records.select("file_name", "record_no", "file_id", *TEXT_COLUMNS)


def stream_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file exactly once and return all records."""
    return _run_streaming_job(spark, data_dir, "log_files", jobs.LOG_FILES)


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count per raw event value over the log stream."""
    return _run_streaming_job(spark, data_dir, "minimal_logs", jobs.EVENT_SUMMARY)


def stream_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute, updating earlier windows when late data arrives."""
    return _run_streaming_job(spark, data_dir, "minimal_logs", jobs.EVENTS_PER_MINUTE)


def stream_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete entries from the log stream and deduplicate the rest."""
    return _run_streaming_job(spark, data_dir, "raw_logs", jobs.CLEAN_LOG).drop(
        *METADATA_COLUMNS
    )


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each error and for each warning from the root user."""
    return _run_streaming_job(spark, data_dir, "status_logs", jobs.STATUS_ALERTS)


def stream_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the row count, distinct user count and latest event time per IP address."""
    return _run_streaming_job(spark, data_dir, "raw_logs", jobs.IP_TOTALS)


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by IP address, starting a new session after a gap over ten minutes."""
    return _run_streaming_job(spark, data_dir, "raw_logs", jobs.IP_SESSIONS)


def stream_backward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's time since the previous event and 10-minute lookback count, updated on late data."""
    return _run_streaming_job(spark, data_dir, "raw_logs", jobs.BACKWARD_FEATURES)


def stream_detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's confusion counts, accuracy, precision and recall as labelled scores arrive."""
    return _run_streaming_job(spark, data_dir, "detector_scores", jobs.DETECTOR_QUALITY)


def stream_score_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row once on arrival with the saved online model; return no rows if it is missing."""
    models = read_table(spark, data_dir, "saved_models").where(
        F.col("model_id") == ONLINE_MODEL
    )
    detector = dict(read_detectors(models)).get(ONLINE_MODEL)
    if detector is None:
        schema = "row_id bigint, load_date date, score double, prediction int"
        return constant_table(spark, [], schema)
    job = jobs.make_online_scoring_job(detector)
    store = Store(spark, new_scratch_path(spark))
    feeds.replay_loads(
        _daily_loads(spark, data_dir), lambda stream: job.start(stream, store)
    )
    return job.read(store)
