"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loglens.detector.examples import make_examples
from loglens.incremental import feature_table, neighbours
from loglens.operators import cleaning, features
from loglens.queries import behaviour, detectors, evaluation, examples, files, profiles
from loglens.sources.store import Store
from loglens.sources.tables import read_table
from loglens.streaming.feeds import split_loads_by_date
from tests.support import get_physical_plan


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)#", get_physical_plan(df))


@pytest.fixture
def logs(spark, small_data_dir):
    return read_table(spark, small_data_dir, "raw_logs")


@pytest.mark.parametrize(
    "query",
    [
        behaviour.address_profile,
        behaviour.address_timeline,
        behaviour.critical_context,
        behaviour.top_bursts,
        detectors.score_logs,
        evaluation.roc_curve,
        files.infer_file_schemas,
        profiles.value_counts,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_sliding_frame_or_global_window(
    spark, small_data_dir, either_route, query
):
    plan = get_physical_plan(query(spark, small_data_dir))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert set(re.findall(r"RangeFrame, (\w+|-)", plan)) <= {"unboundedpreceding"}


def test_build_features_shuffles_rows_once(logs):
    assert sorted(get_shuffle_keys(features.build_features(logs))) == [
        "hour",
        "ip_clean",
    ]


def test_selecting_labels_prunes_feature_computation(logs, either_route):
    labels_df = make_examples(features.build_features(logs), "is_attack").rows.select(
        "label"
    )
    assert not re.search("Window|Join", get_physical_plan(labels_df))


def test_cleaning_deduplicates_map_side_before_single_shuffle(logs):
    cleaned_df = cleaning.clean(logs)
    assert len(get_shuffle_keys(cleaned_df)) == 1
    assert "partial_min" in get_physical_plan(cleaned_df)


def test_splits_and_weights_do_not_shuffle(spark, small_data_dir):
    for query in (
        examples.stratified_split,
        examples.stratified_folds,
        examples.balanced_weights,
    ):
        assert "Exchange" not in get_physical_plan(query(spark, small_data_dir))


def test_filters_and_projections_are_pushed_down(spark, small_data_dir):
    critical_plan = get_physical_plan(behaviour.filter_critical(spark, small_data_dir))
    assert "EqualTo(status,warning), EqualTo(user,root)" in critical_plan
    peak_hours_plan = get_physical_plan(profiles.peak_hours(spark, small_data_dir))
    assert re.findall("ReadSchema: (.*)", peak_hours_plan) == [
        "struct<timestamp:string>"
    ]


def test_daily_top_alerts_applies_group_limit_before_shuffle(spark, small_data_dir):
    plan = get_physical_plan(evaluation.daily_top_alerts(spark, small_data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_date_filter_prunes_partitions_of_upserted_table(spark, logs, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_df in split_loads_by_date(logs, F.col("load_date"), 2):
        with store.commit() as commit:
            feature_table.merge_features(commit, batch_df)
    single_day_df = store.read(neighbours.ROWS).where("date = DATE '2025-03-01'")
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-03-01", get_physical_plan(single_day_df)
    )
