"""The data scanned per incremental load stays bounded as the store's history grows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loglens.detector.scoring import Detector, Term
from loglens.incremental import feature_table, neighbours, scores, sessions, totals
from loglens.incremental.pruning import Reach, date_in_days
from loglens.operators.features import with_address
from loglens.sources.store import Store
from loglens.streaming import jobs
from tests.support import settings

START_EPOCH_DAY = (date(2025, 3, 1) - date(1970, 1, 1)).days


def make_daily_load(spark, day_offset):
    """Build one day of synthetic logs with three rows for each of 20 IP addresses."""
    epoch_day = START_EPOCH_DAY + day_offset
    row_id = F.col("id")
    load_date = F.date_from_unix_date(F.lit(epoch_day))
    return spark.range(60 * day_offset, 60 * day_offset + 60, numPartitions=1).select(
        row_id.alias("row_id"),
        F.format_string("%s 1%d:00:00", load_date.cast("string"), row_id % 3).alias(
            "timestamp"
        ),
        F.lit("login").alias("event"),
        F.hex(row_id % 3).alias("user"),
        F.concat(F.lit("192.0.2."), row_id % 20).alias("ip"),
        F.lit(0).alias("is_attack"),
        load_date.alias("load_date"),
    )


def merge_scores(commit, load):
    scores.merge_scores(
        commit, load, Detector(0.0, (Term("secs_since_prev_event", 0.0, 1.0, 1.0),))
    )


@pytest.mark.parametrize(
    "merge, tables",
    [
        (
            feature_table.merge_features,
            {"rows", "day_edges", "address_users", "address_totals"},
        ),
        (sessions.merge_sessions, {"sessions"}),
        (merge_scores, {"history", "last_seen"}),
    ],
    ids=["features", "sessions", "scores"],
)
def test_scans_of_previous_loads_use_partition_filters(
    spark, tmp_path, monkeypatch, merge, tables
):
    store = Store(spark, str(tmp_path))
    plans = []
    original_init = DataFrameWriter.__init__
    with store.commit() as commit:
        merge(commit, make_daily_load(spark, 0))

    def capture_plan_and_init(writer, table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        original_init(writer, table)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ), store.commit() as commit:
        merge(commit, make_daily_load(spark, 1))
    scans = re.findall(r"/(\w+)/_commit=0+1-.*PartitionFilters: \[(.)", "".join(plans))
    assert {table for table, _ in scans} == tables
    assert all(first_char != "]" for _, first_char in scans)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every DataFrame collected, counted or written in a test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def capture_plan_and_call(*args):
            plans.append(args[-1]._jdf.queryExecution().sparkPlan().toString())
            return original_method(*args)

        monkeypatch.setattr(cls, method_name, capture_plan_and_call)

    spy_on(dataframe_cls, "collect")
    spy_on(dataframe_cls, "count")
    spy_on(DataFrameWriter, "__init__")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans


def test_load_is_read_and_parsed_once(spark, tmp_path, plans_run):
    store = Store(spark, str(tmp_path / "store"))
    path = str(tmp_path / "second_load")
    make_daily_load(spark, 1).write.parquet(path)
    for load in (make_daily_load(spark, 0), spark.read.parquet(path)):
        with store.commit() as commit:
            feature_table.merge_features(commit, load)
    assert "".join(plans_run).count(path) == 1


def test_filtering_by_load_ips_does_not_rescan_load(spark, tmp_path):
    path = str(tmp_path / "load")
    stored_df = with_address(make_daily_load(spark, 0))
    stored_df.where("ip = '192.0.2.1'").write.parquet(path)
    filtered_df = Reach.of(spark.read.parquet(path)).of_addresses(stored_df)
    assert not any(path in input_file for input_file in filtered_df.inputFiles())
    assert filtered_df.count() == 3


def test_batch_resolves_latest_row_versions_once(spark, tmp_path, plans_run):
    store = Store(spark, str(tmp_path))
    for day_offset in range(3):
        plans_run.clear()
        with store.commit() as commit:
            jobs.BACKWARD_FEATURES.merge(commit, make_daily_load(spark, day_offset))
    assert sum("rank(_commit" in plan for plan in plans_run) == 1
    assert "PushedFilters: [IsNull(_removed), IsNotNull(old_cell)]" in plans_run[-1]


def test_files_and_rows_scanned_per_load_stay_bounded(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    scan_costs = {}
    load_scope = Reach.of(with_address(make_daily_load(spark, 0)))
    for day_offset in range(30):
        if day_offset in (13, 29):
            days = {START_EPOCH_DAY + day_offset}
            scanned_dfs = [
                store.read(neighbours.ROWS).where(date_in_days(F.col("date"), days)),
                store.read(neighbours.DAY_EDGES).where(load_scope.in_cells_near(days)),
                store.read(totals.TOTALS),
                store.read(totals.ADDRESS_USERS),
            ]
            scan_costs[day_offset] = [
                sum(counts) for counts in zip(*map(files_and_rows_scanned, scanned_dfs))
            ]
        with store.commit() as commit:
            feature_table.merge_features(commit, make_daily_load(spark, day_offset))
    assert all(
        0 < late <= 1.3 * early for early, late in zip(scan_costs[13], scan_costs[29])
    )
    assert {
        row.count_per_ip for row in feature_table.read_features(store).collect()
    } == {90}


def files_and_rows_scanned(table):
    with settings(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        table.collect()
    metrics = (
        table._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    return [metrics.apply(name).value() for name in ("numFiles", "numOutputRows")]
