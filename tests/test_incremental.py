"""Merges and streams match the batch result regardless of batching, order or restarts."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loglens import cli
from loglens.detector import training
from loglens.detector.examples import make_examples
from loglens.detector.scoring import Detector, Term, read_detectors
from loglens.incremental import (
    clean_log,
    feature_table,
    log_files,
    neighbours,
    scores,
    sessions,
)
from loglens.operators.features import LOOKBACK_FEATURES, build_features
from loglens.queries import arrivals_sql, files_sql, profiles_sql
from loglens.schema import METADATA_COLUMNS
from loglens.sources.scratch import materialize
from loglens.sources.store import Store
from loglens.sources.tables import read_table
from loglens.streaming import feeds, jobs
from tests.support import assert_matches_sql, assert_same_rows, records, run_sql

STREAMING_CASES = {
    "log files": (jobs.LOG_FILES, "log_files", files_sql.DELIVERED_RECORDS),
    "event summary": (
        jobs.EVENT_SUMMARY,
        "minimal_logs",
        profiles_sql.RAW_EVENT_COUNTS,
    ),
    "minutes": (jobs.EVENTS_PER_MINUTE, "minimal_logs", profiles_sql.EVENTS_PER_MINUTE),
    "clean log": (jobs.CLEAN_LOG, "raw_logs", arrivals_sql.DISTINCT_ENTRIES),
    "alerts": (jobs.STATUS_ALERTS, "status_logs", arrivals_sql.STATUS_ALERTS),
    "totals": (jobs.IP_TOTALS, "raw_logs", arrivals_sql.ADDRESS_TOTALS),
    "sessions": (jobs.IP_SESSIONS, "raw_logs", arrivals_sql.ADDRESS_SESSIONS),
    "backward": (
        jobs.BACKWARD_FEATURES,
        "raw_logs",
        arrivals_sql.LOOKBACK_FEATURE_TABLE,
    ),
    "quality": (
        jobs.DETECTOR_QUALITY,
        "detector_scores",
        arrivals_sql.DETECTOR_QUALITY,
    ),
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def logs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_logs")


def merge(store, merge_fn, load_df, *args):
    with store.commit() as commit:
        return merge_fn(commit, load_df, *args)


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, store, tmp_path, name
):
    job, table_name, expected_sql = STREAMING_CASES[name]
    source_df = read_table(spark, awkward_dir, table_name)
    first_df, second_df, third_df = source_df.randomSplit([1.0, 1.0, 1.0], seed=5)
    input_dir = str(tmp_path / "inbox")

    def run_stream(job):
        return job.catch_up(feeds.read_parquet_stream(spark, input_dir), store)

    def merge_then_fail(commit, batch_df):
        job.merge(commit, batch_df)
        raise RuntimeError("stopped before the commit")

    first_df.write.parquet(input_dir)
    run_stream(job)
    second_df.write.parquet(input_dir, mode="append")
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        run_stream(replace(job, merge=merge_then_fail))
    run_stream(job)
    # Simulate a crash right after the store commits: the batch is missing from Spark's commit log.
    for file_name in ("1", ".1.crc"):
        (tmp_path / "store" / "checkpoint" / "commits" / file_name).unlink()
    third_df.write.parquet(input_dir, mode="append")
    result_df = run_stream(job)

    assert store.last_batch_id == 2
    if job is jobs.CLEAN_LOG:
        result_df = result_df.drop(*METADATA_COLUMNS)
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_merge_entries_is_idempotent(logs, awkward_dir, store):
    early, late = feeds.split_loads_by_date(logs, F.col("load_date"), 2)
    reports = [
        merge(store, clean_log.merge_entries, load_df)
        for load_df in (early, late, late)
    ]
    assert_matches_sql(
        clean_log.read_entries(store), arrivals_sql.FIRST_LOADED_COPIES, awkward_dir
    )
    assert reports[0].received + reports[1].received == logs.count()
    assert reports[0].added + reports[1].added == clean_log.read_entries(store).count()
    n_complete = reports[1].received - reports[1].incomplete
    assert reports[2] == replace(reports[1], repeated=n_complete, added=0)


def test_feature_table_matches_full_recompute_after_each_load(logs, store):
    early, late = feeds.split_loads_by_date(logs, F.col("load_date"), 2)
    for load_df, cumulative_df in ((early, early), (late, logs), (late, logs)):
        merge(store, feature_table.merge_features, load_df)
        stored_df = feature_table.read_features(store)
        assert_same_rows(
            records(stored_df),
            records(build_features(cumulative_df).select(stored_df.columns)),
        )


def make_log_df(spark, timestamps):
    rows = [
        (row_id, ts, "login", "ann", "192.0.2.1", 0)
        for row_id, ts in timestamps.items()
    ]
    return spark.createDataFrame(
        rows,
        "row_id long, timestamp string, event string, user string, ip string, is_attack int",
    )


def test_late_row_rewrites_only_adjacent_rows(spark, store):
    days, hours = (1, 2, 8, 9), (6, 7, 8)
    timestamps = {
        100 * day + hour: f"3/{day}/25 {hour}:00" for day in days for hour in hours
    }
    merge(store, feature_table.merge_features, make_log_df(spark, timestamps))
    files_before = set(store.read(neighbours.ROWS).inputFiles())
    merge(store, feature_table.merge_features, make_log_df(spark, {1: "3/5/25 12:00"}))
    written_df = spark.read.parquet(
        *set(store.read(neighbours.ROWS).inputFiles()) - files_before
    )
    assert sorted(row.row_id for row in written_df.collect()) == [1, 208, 806]


def test_row_ids_are_deduplicated_only_against_stored_rows_on_same_dates(spark, store):
    duplicate_df = make_log_df(spark, {3: None}).withColumn(
        "ip", F.lit(None).cast("string")
    )
    loads = [
        make_log_df(spark, {1: "3/7/25 23:55", 2: None}),
        make_log_df(spark, {}),
        make_log_df(spark, {1: "3/8/25 0:01", 2: None})
        .union(duplicate_df)
        .union(duplicate_df),
        make_log_df(spark, {1: "3/7/25 9:00", None: "3/7/25 23:54"}),
    ]
    for load_df in loads:
        merge(store, feature_table.merge_features, load_df.coalesce(1))
    columns = (
        "row_id",
        "ip_clean",
        "count_per_ip",
        "secs_since_prev_event",
        "events_prev_10min",
    )
    assert sorted(
        map(tuple, feature_table.read_features(store).select(*columns).collect())
    ) == [
        (0, "192.0.2.1", 4, 0.0, 0),
        (1, "192.0.2.1", 4, 60.0, 1),
        (1, "192.0.2.1", 4, 360.0, 2),
        (2, "192.0.2.1", 4, 0.0, 0),
        (3, "nan", 2, 0.0, 0),
        (3, "nan", 2, 0.0, 0),
    ]


def test_lookback_features_handle_skewed_ip_with_interleaved_and_empty_batches(
    spark, store, either_route
):
    timestamps = {n: f"3/7/25 9:{n * 7 % 60:02d}" if n % 9 else None for n in range(90)}
    row_id = F.col("row_id")
    logs = make_log_df(spark, timestamps).withColumn(
        "ip", F.when(row_id % 5 == 0, F.hex(row_id % 4))
    )
    logs = materialize(logs.coalesce(1))
    for batch_df in (
        logs.where(row_id % 2 == 0),
        logs.limit(0),
        logs.where(row_id % 2 == 1),
    ):
        merge(store, jobs.BACKWARD_FEATURES.merge, batch_df)
    stored_df = jobs.BACKWARD_FEATURES.read(store)
    expected_df = (
        build_features(logs).dropna(subset="timestamp_parsed").select(stored_df.columns)
    )
    assert_same_rows(records(stored_df), records(expected_df))


def test_late_row_merges_two_sessions(spark, store):
    timestamps = {1: "3/7/25 23:50", 2: "3/8/25 0:10", 3: "2025-03-08 00:20:00.000001"}
    merge(store, sessions.merge_sessions, make_log_df(spark, timestamps))
    assert store.read(sessions.SESSIONS).count() == 3
    merge(store, sessions.merge_sessions, make_log_df(spark, {4: "3/8/25 0:00"}))
    assert sorted(row.n_rows for row in store.read(sessions.SESSIONS).collect()) == [
        1,
        3,
    ]


def test_late_row_is_merged_into_multi_day_session(spark, store):
    start = datetime(2025, 3, 1)
    timestamps = {n: f"{start + timedelta(minutes=10 * n)}" for n in range(5 * 144)}
    merge(store, sessions.merge_sessions, make_log_df(spark, timestamps))
    merge(store, sessions.merge_sessions, make_log_df(spark, {-1: "3/2/25 12:05"}))
    assert [row.n_rows for row in sessions.read_sessions(store).collect()] == [
        5 * 144 + 1
    ]


def test_adjacent_rows_are_found_across_large_time_gaps(spark, store):
    rng = random.Random(0)
    detector = Detector(0.0, (Term("secs_since_prev_event", 0.0, 1e9, 1.0),))
    offsets = [rng.choice([-1, 1]) * 4 ** rng.uniform(0, 8) for _ in range(120)]
    timestamps = {
        n: f"{datetime(2025, 3, 1) + timedelta(days)}" for n, days in enumerate(offsets)
    }
    load_date = F.date_add(F.lit(date(2025, 3, 1)), (F.col("row_id") % 4).cast("int"))
    logs = make_log_df(spark, timestamps).withColumns(
        {"load_date": load_date, "ip": F.hex(F.col("row_id") % 5)}
    )
    logs = materialize(logs.coalesce(1))
    expected_scores = []
    for day in range(1, 5):
        in_current_load = F.day("load_date") == day
        merge(store, feature_table.merge_features, logs.where(in_current_load))
        merge(store, scores.merge_scores, logs.where(in_current_load), detector)
        as_of_df = detector.apply(build_features(logs.where(F.day("load_date") <= day)))
        expected_scores += records(
            as_of_df.where(in_current_load).select("row_id", "score")
        )
    stored_df = feature_table.read_features(store)
    assert_same_rows(
        records(stored_df), records(build_features(logs).select(stored_df.columns))
    )
    assert_same_rows(
        records(store.read(scores.SCORES).select("row_id", "score")), expected_scores
    )


def test_upsert_keeps_latest_delivery_regardless_of_load_order(
    spark, awkward_dir, store
):
    loads = read_table(spark, awkward_dir, "log_files").randomSplit(
        [1.0, 1.0, 1.0], seed=3
    )
    for load_df in (*loads, loads[0]):
        merge(store, log_files.merge_deliveries, load_df)
    expected = records(run_sql(arrivals_sql.LATEST_DELIVERY_RECORDS, awkward_dir))
    assert_same_rows(records(store.read(log_files.CURRENT_RECORDS)), expected)
    rejected_df = store.read(log_files.QUARANTINE).where("record_no = 0")
    expected_sql = f"""
        SELECT file_id, absent_columns FROM ({files_sql.FILE_VALIDATION}) WHERE NOT accepted"""
    assert_matches_sql(
        rejected_df.select("file_id", "absent_columns"), expected_sql, awkward_dir
    )


def load_saved_detector(spark, data_dir, model_id):
    return dict(read_detectors(read_table(spark, data_dir, "saved_models")))[model_id]


@pytest.mark.parametrize("n_loads", [1, 8])
def test_scores_are_independent_of_load_batching(
    spark, logs, awkward_dir, store, n_loads
):
    detector = load_saved_detector(spark, awkward_dir, "online")
    for load_df in feeds.split_loads_by_date(logs, F.col("load_date"), n_loads):
        merge(store, scores.merge_scores, load_df, detector)
    assert_matches_sql(
        store.read(scores.SCORES), arrivals_sql.ARRIVAL_SCORES, awkward_dir
    )


def test_scoring_uses_totals_as_of_load_date(spark, logs, awkward_dir, store):
    detector = load_saved_detector(spark, awkward_dir, "baseline")
    days = [date(2025, 3, day) for day in (7, 8, 9)]
    load_date = F.col("load_date")
    for load_df in feeds.split_loads_by_date(
        logs.where(load_date.isin(days)), load_date, 2
    ):
        merge(store, scores.merge_scores, load_df, detector)
    actual_df = store.read(scores.SCORES)
    for day in days:
        as_of_df = detector.apply(build_features(logs.where(load_date <= day))).select(
            actual_df.columns
        )
        assert_same_rows(
            *(records(df.where(load_date == day)) for df in (actual_df, as_of_df))
        )


def test_stream_ingests_each_csv_file_exactly_once(spark, tmp_path):
    input_dir, store_dir, snapshot_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "snapshot")
    )
    (tmp_path / "inbox").mkdir()
    for user in ("ann", "ben"):
        # Synthetic single-record file.
        content = f"timestamp,event,user,ip\nt,login,{user},x\n"
        (tmp_path / "inbox" / f"{user}.csv").write_text(content)
        cli.run(spark, ["stream", input_dir, store_dir, "log-files"])
    assert len(cli.run(spark, ["compact", store_dir])) == 4
    snapshot_df = cli.run(spark, ["snapshot", store_dir, snapshot_dir, "log-files"])
    assert sorted(row.user for row in snapshot_df.collect()) == ["ann", "ben"]


def test_cli_merges_csv_loads(spark, tmp_path):
    # Synthetic loads: the second duplicates an entry from the first and adds one a minute earlier.
    header = "row_id,timestamp,event,user,ip\n"
    entry = "3/7/25 9:01,login,ann,192.0.2.1\n"
    loads = [
        f"{header}1,{entry}",
        f"{header}2,{entry}3,{entry.replace('9:01', '9:00')}",
    ]
    commands = {
        "merge-clean": ("clean-log", "row_id", [1, 3]),
        "refresh-features": ("features", "events_prev_10min", [0, 1, 2]),
        "upsert-files": ("current-files", "timestamp", ["3/7/25 9:00", "3/7/25 9:01"]),
    }
    for csv_text in loads:
        (tmp_path / "load.csv").write_text(csv_text)
        for command in commands:
            cli.run(
                spark, [command, str(tmp_path / "load.csv"), str(tmp_path / command)]
            )
    for command, (result_name, column, expected) in commands.items():
        snapshot_df = cli.run(
            spark,
            ["snapshot", str(tmp_path / command), str(tmp_path / "out"), result_name],
        )
        assert sorted(row[column] for row in snapshot_df.collect()) == expected


def test_stream_scoring_matches_batch_scoring(spark, logs, tmp_path):
    input_dir, store_dir, model_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "model")
    )
    logs.where("load_date = DATE '2025-03-07'").write.parquet(input_dir)
    features_df = build_features(spark.read.parquet(input_dir))
    fit = training.fit_logistic(
        make_examples(features_df, "is_attack", LOOKBACK_FEATURES)
    )
    training.save_model(spark, fit.model, model_dir)
    cli.run(spark, ["stream-score", input_dir, store_dir, model_dir])
    actual_df = cli.run(spark, ["snapshot", store_dir, str(tmp_path / "out"), "scores"])
    assert_same_rows(
        records(actual_df),
        records(fit.detector.apply(features_df).select(actual_df.columns)),
    )
