"""Streaming job definitions. Each job starts a streaming query and reads its result from the store.

Counts use Spark's streaming aggregation, with no watermark and state in RocksDB, and upsert the
changed rows. Jobs whose state is as large as the log, or would be skewed by a gateway IP's hot key,
keep their state in the store's tables instead and use the merge functions in `loglens.incremental`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglens.detector.scoring import Detector
from loglens.incremental import (
    clean_log,
    log_files,
    neighbours,
    scores,
    sessions,
    totals,
)
from loglens.incremental.pruning import Reach
from loglens.operators import activity, runs, triage
from loglens.operators.features import (
    filter_timestamped_rows,
    with_address,
    with_row_features,
    with_time_parts,
)
from loglens.schema import IP_COLUMN, ROW_ID, TIMESTAMP_COLUMN, require_columns
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Store, Table
from loglens.streaming.runner import AVAILABLE_NOW, Trigger, start_stream


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job, defined by its stream transformation, micro-batch merge and result reader."""

    merge: Callable[[Commit, DataFrame], object]
    read: Callable[[Store], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream_df: stream_df
    output_mode: str = "append"

    def start(
        self, stream_df: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the job, resuming from the store's checkpoint if one exists."""
        return start_stream(
            self.prepare(stream_df), store, self.merge, trigger, self.output_mode
        )

    def catch_up(self, stream_df: DataFrame, store: Store) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(stream_df, store).awaitTermination()
        return self.read(store)


def _make_table_reader(table: Table) -> Callable[[Store], DataFrame]:
    return lambda store: store.read(table)


def _make_table_job(
    table: Table, transform: Callable[[DataFrame], DataFrame]
) -> StreamingJob:
    """Build a job from a native streaming transform. Upsert its output if the table has a key, else append."""
    return StreamingJob(
        merge=lambda commit, batch: commit.write(table, batch),
        read=_make_table_reader(table),
        prepare=transform,
        output_mode="update" if table.key else "append",
    )


def _merge_ip_totals(commit: Commit, batch: DataFrame) -> None:
    events_df = with_row_features(require_columns(batch, ["user"])).select(
        IP_COLUMN, TIMESTAMP_COLUMN, "user"
    )
    events_df = materialize(events_df)
    totals.merge_totals(commit, events_df, Reach.of(events_df))


def _merge_backward_features(commit: Commit, batch: DataFrame) -> None:
    events_df = with_address(with_time_parts(filter_timestamped_rows(batch))).select(
        ROW_ID, IP_COLUMN, TIMESTAMP_COLUMN, "date"
    )
    events_df = materialize(events_df)
    neighbours.merge_neighbours(
        commit, events_df, neighbours.compute_load_bounds(events_df)
    )


def _read_backward_features(store: Store) -> DataFrame:
    return neighbours.read_neighbours(store).drop(
        "secs_to_next_event", "events_next_10min"
    )


EVENT_SUMMARY = _make_table_job(
    Table("event_summary", key=("event",)), activity.raw_event_counts
)
EVENTS_PER_MINUTE = _make_table_job(
    Table("minutes", key=("minute_start",)), activity.events_per_minute
)
DETECTOR_QUALITY = _make_table_job(
    Table("quality", key=("run_id",)), runs.running_quality
)
STATUS_ALERTS = _make_table_job(Table("alerts"), triage.status_alerts)

LOG_FILES = StreamingJob(
    log_files.append_deliveries, _make_table_reader(log_files.ALL_RECORDS)
)
CLEAN_LOG = StreamingJob(clean_log.merge_entries, clean_log.read_entries)
IP_TOTALS = StreamingJob(_merge_ip_totals, totals.read_totals)
IP_SESSIONS = StreamingJob(sessions.merge_sessions, sessions.read_sessions)
BACKWARD_FEATURES = StreamingJob(_merge_backward_features, _read_backward_features)


def make_online_scoring_job(detector: Detector) -> StreamingJob:
    """Build a job that scores each row once. Input must be complete load dates in ascending order."""
    return StreamingJob(
        partial(scores.merge_scores, detector=detector),
        _make_table_reader(scores.SCORES),
    )
