"""Tests for the batch jobs, run through the CLI on small synthetic CSV logs."""

import csv
import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loglens import cli
from loglens.plans import end_to_end, experiments
from loglens.queries import behaviour_sql, detectors, files_sql
from loglens.sources import deliveries
from loglens.sources.tables import read_table, table_path
from tests.brute_force import roc_auc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder_text,
    measure_max_tasks_per_stage,
    records,
    run_query,
    run_sql,
    settings,
)

DIRTY_LOG = (
    "timestamp,event,user,ip,is_attack\r\n"
    "3/7/25 10:10,login,ann,192.0.2.9,0\r\n"
    "3/7/25 10:05,download,ben,printer,1\r\n"
    "3/7/25 10:10,login,ann,192.0.2.9,0\r\n"
    ",login,cy,192.0.2.9,0\r\n"
    "3/7/25 10:00,logn,dee,192.0.2.9,\r\n"
    "3/7/25 8:10,NA,ann,192.0.2.10,0\r\n"
    "3/7/25 10:05,logout,ben,192.0.2.10,0"
)


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(spark, [str(arg) for arg in args])


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "log.csv"
    path.write_bytes(DIRTY_LOG.encode())
    return path


@pytest.fixture
def feature_file(tmp_path):
    lines = ["event,hour,count_per_ip,weekday,one_attack"]
    for n in range(200):
        event, count = ("error", n % 7 + 3) if n % 5 == 0 else ("login", n % 7 or "")
        lines.append(f"{event},{n % 24},{count},x,{int(n == 0)}")
    path = tmp_path / "features.csv"
    path.write_text("\n".join(lines))
    return path


def read_csv_as_dicts(folder):
    return list(csv.DictReader(io.StringIO(read_csv_folder_text(folder))))


def test_event_summary_preserves_raw_values(run, tmp_path):
    (tmp_path / "in.csv").write_text("event,timestamp\nb,1\nNA,2\n,3\nb,4\né,5\nB,6\n")
    for _ in range(2):
        run("event-summary", tmp_path / "in.csv", tmp_path)
    assert (
        read_csv_folder_text(tmp_path / "event_summary")
        == 'event,count\n"",1\nB,1\nNA,1\nb,2\né,1\n'
    )


def test_clean_keeps_first_occurrence_and_is_idempotent(run, log, tmp_path, caplog):
    run("clean", log, tmp_path / "once")
    run("clean", tmp_path / "once", tmp_path / "twice")
    assert (
        read_csv_folder_text(tmp_path / "once")
        == read_csv_folder_text(tmp_path / "twice")
        == (
            "row_id,timestamp,event,user,ip,is_attack\n"
            "1,3/7/25 10:10,login,ann,192.0.2.9,0\n"
            "2,3/7/25 10:05,download,ben,printer,1\n"
            "7,3/7/25 10:05,logout,ben,192.0.2.10,0\n"
        )
    )
    assert "Before cleaning: 7 rows, 5 columns" in caplog.text
    assert "After cleaning: 3 rows, 5 columns" in caplog.text


def test_job_does_not_overwrite_its_input(run, log, tmp_path):
    run("export", log, tmp_path / "exported")
    original_text = read_csv_folder_text(tmp_path / "exported")
    with pytest.raises(ValueError, match="its own input"):
        run("clean", tmp_path / "exported", tmp_path / "exported")
    assert read_csv_folder_text(tmp_path / "exported") == original_text


def test_profile_reports_four_statistics_for_string_columns(run, tmp_path, caplog):
    (tmp_path / "in.csv").write_text("user,event\nroot,b\nann,b\nroot,a\nann,null\n")
    run("profile", tmp_path / "in.csv", tmp_path)
    assert read_csv_folder_text(tmp_path / "profile") == (
        "statistic,user,event\ncount,4,3\nunique,2,2\ntop,ann,b\nfreq,2,2\n"
    )
    assert read_csv_folder_text(tmp_path / "event_counts") == "event,count\nb,2\na,1\n"
    assert "4 rows, 2 columns (user, event)" in caplog.text
    assert "event: string, 1 missing" in caplog.text
    assert "{'b': 2, 'a': 1}" in caplog.text
    assert "{'row_id': 1, 'user': 'root', 'event': 'b'}" in caplog.text


def test_activity_sorts_events_by_count_and_minutes_by_time(run, log, tmp_path):
    run("activity", log, tmp_path)
    assert read_csv_folder_text(tmp_path / "event_counts") == (
        "event,count\nlogin,3\ndownload,1\nlogn,1\nlogout,1\n"
    )
    assert read_csv_folder_text(tmp_path / "events_per_minute") == (
        "minute,count\n2025-03-07 08:10,0\n2025-03-07 10:00,1\n"
        "2025-03-07 10:05,2\n2025-03-07 10:10,2\n"
    )


def test_activity_skips_per_minute_counts_without_timestamp_column(
    run, tmp_path, caplog
):
    (tmp_path / "in.csv").write_text("event\nlogin\n")
    run("activity", tmp_path / "in.csv", tmp_path)
    assert not (tmp_path / "events_per_minute").exists()
    assert "no timestamp column" in caplog.text


def test_value_summary_lists_statistics_before_categories(run, tmp_path):
    (tmp_path / "in.csv").write_text("value,category\n1,B\n2,A\n3,B\n4,A\n")
    run("value-summary", tmp_path / "in.csv", tmp_path)
    rows_by_label = {
        row["label"]: row for row in read_csv_as_dicts(tmp_path / "summary")
    }
    assert (
        " ".join(rows_by_label)
        == "count unique top freq mean std min 25% 50% 75% max A B"
    )
    assert (rows_by_label["25%"]["value_stat"], rows_by_label["A"]["mean_value"]) == (
        "1.75",
        "3.0",
    )
    counts = [int(row["count"]) for row in read_csv_as_dicts(tmp_path / "histogram")]
    assert [index for index, count in enumerate(counts) if count] == [0, 6, 13, 19]


def test_features_are_sorted_by_ip_string_and_timestamp(run, log, tmp_path):
    run("features", log, tmp_path / "out")
    rows = read_csv_as_dicts(tmp_path / "out")
    assert [int(row["row_id"]) for row in rows] == [6, 7, 5, 1, 3, 4, 2]
    assert rows[2]["timestamp_parsed"] == "2025-03-07 10:00:00.000000Z"
    assert (rows[2]["is_attack"], rows[2]["events_next_10min"]) == ("0", "2")


@pytest.mark.parametrize("command", ["features", "cleaned-features"])
def test_features_raise_on_missing_required_columns(run, tmp_path, command):
    (tmp_path / "in.csv").write_text("timestamp,event\n")
    with pytest.raises(ValueError, match="ip, user$"):
        run(command, tmp_path / "in.csv", tmp_path / "out")


def test_stored_and_quarantined_rows_reconcile_with_input(
    spark, run, awkward_dir, tmp_path
):
    for _ in range(2):
        run("store-by-date", table_path(awkward_dir, "raw_logs"), tmp_path)
    logs = read_table(spark, awkward_dir, "raw_logs")
    stored_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("logs", "quarantine")
    )
    assert (tmp_path / "logs" / "date=2025-03-08").is_dir()
    assert_same_rows(
        records(stored_df.select(logs.columns).union(quarantined_df)), records(logs)
    )


def test_load_files_quarantines_invalid_files_and_records(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a 1+é.csv").write_text(
        "ip,user,event,timestamp\n1,ann,x,t,surplus\n\n2,NA\n"
    )
    (input_dir / "b.csv").write_text("Timestamp,event,ip\nt,x,3\n")
    run("load-files", input_dir, tmp_path / "out")
    parsed_df = spark.read.parquet(str(tmp_path / "out"))
    assert [row[1:] for row in deliveries.get_valid_records(parsed_df).collect()] == [
        (2, "a 1+é.csv", None, None, None, "2", None)
    ]
    assert sorted(
        row[1:] for row in deliveries.get_quarantined_records(parsed_df).collect()
    ) == [
        (
            0,
            "b.csv",
            "absent_columns",
            ["timestamp", "user"],
            "Timestamp,event,ip\nt,x,3\n",
        ),
        (1, "a 1+é.csv", "surplus_fields", [], "1,ann,x,t,surplus"),
    ]


def test_every_input_file_is_loaded_or_quarantined(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    valid_csv = "timestamp,event,user,ip\nt,login,ann,x\n"
    contents = {
        "hostA/auth.csv": valid_csv,
        "hostB/auth.csv": valid_csv,
        "large [1].csv": valid_csv + 't,"two\nlines",ann,x\n' * 9999,
        "_b.csv": valid_csv,
        "empty.csv": "",
        "open.csv": valid_csv + 't,"never closed\nt,login,ann,x\n',
    }
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert (
            measure_max_tasks_per_stage(
                spark, lambda: run("upsert-files", input_dir, tmp_path / "store")
            )
            > 15
        )
    loaded_df = run("snapshot", tmp_path / "store", tmp_path / "out", "current-files")
    max_record_nos = dict(loaded_df.groupBy("file_name").max("record_no").collect())
    assert max_record_nos == {
        "hostA/auth.csv": 1,
        "hostB/auth.csv": 1,
        "large [1].csv": 10_000,
    }
    assert loaded_df.count() == 10_002
    rejected_df = run("quarantine", input_dir, tmp_path / "out").select(
        "file_name", "reason", "raw_text"
    )
    assert sorted(rejected_df.collect()) == [
        ("_b.csv", "hidden_name", None),
        ("empty.csv", "no_header", ""),
        ("open.csv", "unclosed_quote", contents["open.csv"]),
    ]
    single_file_df = run("quarantine", input_dir / "empty.csv", tmp_path / "out")
    assert [row.file_name for row in single_file_df.collect()] == ["empty.csv"]


def test_extra_timestamp_formats_are_opt_in(run, tmp_path, caplog):
    timestamps = [
        "3/7/25 9:00",
        "10/21/2025 10:00",
        "2025-03-07 09:00",
        "2/30/2025 1:00",
        "NA",
    ]
    log_path = tmp_path / "in.csv"
    log_path.write_text(
        "\n".join(["timestamp,event,user,ip", *(f"{ts},e,u,i" for ts in timestamps)])
    )
    format_args = ["--time-forms", "d/M/yy H:mm", "M/d/yyyy H:mm"]
    assert (
        run("features", log_path, tmp_path / "plain").where("date IS NOT NULL").count()
        == 1
    )
    assert "4 row(s) have no time" in caplog.text
    first_rows = (
        run("features", log_path, tmp_path / "more", *format_args)
        .orderBy("row_id")
        .take(2)
    )
    assert [str(row.date) for row in first_rows] == ["2025-03-07", "2025-10-21"]
    assert run("activity", log_path, tmp_path, *format_args).minutes.count() == 2
    report_df = run("time-forms", log_path, tmp_path, *format_args).select(
        "form", "n_rows"
    )
    assert dict(report_df.collect()) == {
        "slash": 1,
        "slash_full_year": 1,
        "unreadable": 2,
        "missing": 1,
    }
    assert caplog.text.count("3 row(s) have no time") == 3


def test_event_name_repairs_are_non_transitive_and_reported(run, tmp_path):
    long_event = "trace " * 2000 + "end"
    counts = {
        "login": 420,
        "logon": 420,
        "logn": 21,
        "lgn": 1,
        " LOGIN": 1,
        "logon🔒": 1,
        "logan": 22,
    }
    counts |= {long_event: 20, long_event.replace("end", "and"): 1}
    (tmp_path / "in.csv").write_text(
        "event\n" + "".join(f"{e}\n" * n for e, n in counts.items())
    )
    run("repair-events", tmp_path / "in.csv", tmp_path / "out")
    assert [
        tuple(row.values()) for row in read_csv_as_dicts(tmp_path / "out" / "repairs")
    ] == [
        ("logn", "login", "respelt", "21"),
        (" LOGIN", "login", "normalised", "1"),
        ("lgn", "logn", "respelt", "1"),
        ("logon🔒", "logon", "respelt", "1"),
        (long_event.replace("end", "and"), long_event, "respelt", "1"),
    ]


def test_train_saves_usable_model_with_metrics_and_curves(
    spark, run, feature_file, tmp_path
):
    run("train", feature_file, tmp_path, "--test-share", 0.3, "--folds", 2, "--seed", 7)
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert (
        metrics["input_path"],
        metrics["label_used"],
    ) == (f"file:{feature_file}", "label_proxy")
    assert metrics["features_used"] == ["count_per_ip", "hour"]
    assert (metrics["n_train"], metrics["n_test"]) == (140, 60)
    assert metrics["class_balance_test"] == {"negatives": 48, "positives": 12}
    assert [sum(row) for row in metrics["confusion_matrix_test"]] == [48, 12]
    report = metrics["classification_report_test"]
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert list(report["1"]) == ["precision", "recall", "f1-score", "support"]

    curve = [
        (float(row["fpr"]), float(row["tpr"]))
        for row in read_csv_as_dicts(tmp_path / "roc_curve")
    ]
    auc = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:]))
    assert auc == pytest.approx(metrics["roc_auc_test"])
    assert read_csv_as_dicts(tmp_path / "pr_curve")[-1]["recall"] == "1.0"

    run("score", feature_file, tmp_path / "scores", tmp_path / "model")
    scored = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert len(scored) == 200
    assert (
        roc_auc([row.row_id % 5 == 1 for row in scored], [row.score for row in scored])
        > 0.8
    )


def test_sweep_continues_after_failed_seed(run, feature_file, tmp_path, monkeypatch):
    train_and_save = experiments.train_and_save

    def fail_on_seed_13(examples, folder, seed, **kwargs):
        if seed == 13:
            raise RuntimeError("lost the cluster")
        return train_and_save(examples, folder, seed=seed, **kwargs)

    monkeypatch.setattr(experiments, "train_and_save", fail_on_seed_13)
    runs_dir = tmp_path / "runs"
    failed_run, ok_run = run(
        "sweep", feature_file, runs_dir, "--seeds", 13, 7, "--folds", 2
    )
    (rerun,) = run(
        "sweep",
        feature_file,
        runs_dir,
        "--seeds",
        7,
        "--folds",
        2,
        "--label-column",
        "x",
    )

    status = json.loads(Path(failed_run.folder, "status.json").read_text())
    assert (status["status"], status["error"]) == ("failed", "lost the cluster")
    assert [row[:8] for row in run("history", runs_dir).collect()] == [
        (1, 13, "features", 2, None, "label_proxy", "failed", None),
        (1, 7, "features", 2, None, "label_proxy", "ok", 150),
        (2, 7, "features", 2, "x", "label_proxy", "ok", 150),
    ]
    assert len(list(runs_dir.glob("*/seed_7/metrics.json"))) == 2
    assert (
        rerun.metrics["confusion_matrix_test"]
        == ok_run.metrics["confusion_matrix_test"]
    )
    assert rerun.metrics["cv_roc_auc_train"] == pytest.approx(
        ok_run.metrics["cv_roc_auc_train"]
    )


def test_sweep_marks_seed_failed_for_single_row_class(run, feature_file, tmp_path):
    (result,) = run(
        "sweep", feature_file, tmp_path / "runs", "--label-column", "one_attack"
    )
    assert result.status == "failed"
    assert "only one row" in result.error


def test_sweep_with_missing_input_creates_no_run(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("sweep", tmp_path / "absent.csv", tmp_path / "runs")
    assert not (tmp_path / "runs").exists()


def test_evaluate_overwrites_only_matching_run_partitions(run, tmp_path):
    header = "run_id,fold,label,score\n"
    (tmp_path / "first.csv").write_text(header + "a,,1,0.9\na,,0,0.1\nb,0,1,0.5\n")
    (tmp_path / "second.csv").write_text(header + "a,,1,0.2\n")
    run("evaluate", tmp_path / "first.csv", tmp_path / "out")
    metrics_df = run("evaluate", tmp_path / "second.csv", tmp_path / "out")
    assert sorted(row[:3] for row in metrics_df.collect()) == [("a", 0, 1), ("b", 1, 0)]
    (path,) = (tmp_path / "out" / "run=a").glob("*.json")
    metrics = json.loads(path.read_text())
    assert (metrics["confusion_matrix_test"], metrics["roc_auc_test"]) == (
        [[0, 0], [1, 0]],
        None,
    )


def test_pipeline_reports_stage_counts_and_resumes_after_interrupt(
    spark, run, small_data_dir, tmp_path, monkeypatch
):
    uninterrupted_df = run_query(detectors.files_to_detector, spark, small_data_dir)
    raw_logs_sql = f"""
        SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_id,
            "timestamp", event, "user", ip, 0 AS is_attack, DATE '2025-01-01' AS load_date
        FROM ({files_sql.LOG_FILE_RECORDS})"""
    pq.write_table(run_sql(raw_logs_sql, small_data_dir), tmp_path / "raw_logs.parquet")
    counts_sql = f"""
        SELECT (SELECT count(*) FROM raw_logs) AS n_read,
            (SELECT count(*) FROM raw_logs WHERE COLUMNS(*) IS NOT NULL) AS n_complete,
            count(*) AS n_clean, count(DISTINCT ip_clean) AS n_addresses,
            sum(events_prev_10min)::BIGINT AS sum_prev_10min,
            count(*) FILTER (lower(event) IN ('error', 'admin')) AS n_positive,
            n_clean - (n_clean + 3) // 4 AS n_train, n_clean - n_train AS n_test
        FROM ({behaviour_sql.CLEANED_FEATURE_TABLE})"""
    assert_matches_sql(
        uninterrupted_df.drop("roc_auc_test", "pr_auc_test"), counts_sql, tmp_path
    )

    input_path = table_path(small_data_dir, "log_files")
    output_dir = tmp_path / "out"
    write_parquet = end_to_end.write_parquet

    def interrupt_features_write(df, path):
        if path.endswith("features"):
            write_parquet(df.limit(5), path)
            raise KeyboardInterrupt
        return write_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "write_parquet", interrupt_features_write)
        run("files-to-detector", input_path, output_dir)
    cleaned_files = sorted(output_dir.glob("cleaned/part-*"))
    assert run("files-to-detector", input_path, output_dir) == pytest.approx(
        uninterrupted_df.first().asDict()
    )
    assert sorted(output_dir.glob("cleaned/part-*")) == cleaned_files
    assert (output_dir / "detector" / "metrics.json").exists()
    with pytest.raises(ValueError, match="differs in seed"):
        run("files-to-detector", input_path, output_dir, "--seed", 7)
    with pytest.raises(ValueError, match="differs in input_path, input_files"):
        run("files-to-detector", tmp_path / "raw_logs.parquet", output_dir)


def test_score_raises_on_missing_model(run, feature_file, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        run("score", feature_file, tmp_path / "scores", tmp_path / "absent")


def test_cli_exits_with_error_message_on_missing_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="There is no input"):
        cli.main(["clean", str(tmp_path / "absent.csv"), str(tmp_path / "out")])
