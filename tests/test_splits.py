"""Test train/test splits and folds for exact sizes, even distribution and reproducibility."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import running, splits
from loglens.queries import examples
from loglens.sources.tables import read_table
from tests.support import run_query, settings

class_sizes = st.fixed_dictionaries(
    {0: st.integers(1, 10**13), 1: st.integers(1, 10**13)}
)


def make_labelled_df(spark, n_negatives, n_positives):
    return spark.range(n_negatives + n_positives).select(
        F.col("id").alias("row_id"),
        (F.col("id") >= n_negatives).cast("int").alias("label"),
    )


def collect_assignments(df):
    return {row[0]: row[-1] for row in df.collect()}


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 19_031, 1: 969}, 0.25, {0: 4758, 1: 242}),
        ({0: 2, 1: 2}, 0.25, {0: 1, 1: 0}),
        ({0: 3, 1: 7}, 0.25, {0: 1, 1: 2}),
        ({0: 100}, 0.07, {0: 7}),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert splits.allocate_test_quotas(sizes, share) == quotas


@given(class_sizes, st.integers(2, 12))
def test_fold_sizes_differ_by_at_most_one_row(sizes, n_folds):
    fold_sizes_by_label = splits.fold_sizes(sizes, n_folds)
    assert {
        label: sum(counts) for label, counts in fold_sizes_by_label.items()
    } == sizes
    for counts in (
        *fold_sizes_by_label.values(),
        [sum(pair) for pair in zip(*fold_sizes_by_label.values())],
    ):
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize(
    "deal",
    [
        splits.with_random_split,
        splits.with_stratified_split,
        splits.with_stratified_folds,
    ],
)
def test_assignments_depend_on_seed_not_partitioning(spark, deal):
    df = make_labelled_df(spark, 900, 101)
    baseline = collect_assignments(deal(df, seed=42))
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert (
            collect_assignments(deal(df.repartition(7, "label", "row_id"), seed=42))
            == baseline
        )
    assert collect_assignments(deal(df, seed=43)) != baseline


@pytest.mark.parametrize(
    ("query", "shares"),
    [
        (examples.stratified_split, {"test": 0.25, "train": 0.75}),
        (examples.stratified_folds, dict.fromkeys(range(5), 0.2)),
    ],
)
def test_splits_preserve_class_and_load_date_proportions(
    spark, data_dir, query, shares
):
    logs = read_table(spark, data_dir, "raw_logs").collect()
    assignments = collect_assignments(query(spark, data_dir))
    assert assignments.keys() == {row.row_id for row in logs}
    for label in (0, 1):
        counts = Counter(
            assignments[row.row_id] for row in logs if (row.is_attack or 0) == label
        )
        assert all(
            abs(counts[split] - share * counts.total()) <= 1
            for split, share in shares.items()
        )
    for load_date in {row.load_date for row in logs}:
        counts = Counter(
            assignments[row.row_id] for row in logs if row.load_date == load_date
        )
        tolerance = 3 / math.sqrt(counts.total())
        assert all(
            abs(counts[split] / counts.total() - share) <= tolerance
            for split, share in shares.items()
        )


def test_random_split_has_exact_test_size(spark, awkward_dir):
    assert (
        Counter(
            collect_assignments(
                run_query(examples.random_split, spark, awkward_dir)
            ).values()
        )["test"]
        == 50
    )


def test_folds_cover_only_training_rows_of_stratified_split(spark):
    df = make_labelled_df(spark, 83, 19)
    assignments = collect_assignments(splits.with_stratified_split(df))
    folds = collect_assignments(splits.with_holdout_and_folds(df, folds=3))
    assert all(
        (folds[row_id] is None) == (split == "test")
        for row_id, split in assignments.items()
    )
    assert sorted(Counter(folds.values()).values()) == [25, 25, 26, 26]


def test_fewer_rows_than_folds(spark):
    folds = collect_assignments(
        splits.with_stratified_folds(make_labelled_df(spark, 2, 1))
    )
    assert sorted(folds.values()) == [0, 1, 2]


def test_chronological_split_breaks_ties_by_row_id(spark):
    df = spark.range(-50, 51).select(
        F.col("id").alias("row_id"),
        F.timestamp_seconds((F.col("id") < -40).cast("int")).alias("timestamp_parsed"),
    )
    assignments = collect_assignments(splits.with_chronological_split(df))
    test_ids = {row_id for row_id, split in assignments.items() if split == "test"}
    assert test_ids == {*range(-50, -40), *range(35, 51)}


@pytest.mark.parametrize(("n_rows", "n_test"), [(1, 1), (2, 1), (7, 2), (4001, 1001)])
def test_chronological_split_avoids_global_sort(
    spark, sliced, monkeypatch, n_rows, n_test
):
    def fail_if_called(*_):
        raise AssertionError("All rows would be shuffled and sorted")

    monkeypatch.setattr(running, "with_running", fail_if_called)
    df = spark.range(n_rows).select(
        F.col("id").alias("row_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 700)).alias("timestamp_parsed"),
    )
    assignments = collect_assignments(splits.with_chronological_split(df))
    test_ids = {row_id for row_id, split in assignments.items() if split == "test"}
    assert test_ids == set(range(n_rows - n_test, n_rows))


def test_invalid_input_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="Class 1 has only one row"):
        splits.with_stratified_split(make_labelled_df(spark, 10, 1))
    with pytest.raises(ValueError, match="must be 0 or 1"):
        splits.with_stratified_split(
            make_labelled_df(spark, 5, 5).withColumn("label", F.col("row_id"))
        )
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.with_random_split(make_labelled_df(spark, 5, 5), test_share=1)
    with pytest.raises(ValueError, match="at least two folds"):
        splits.with_stratified_folds(make_labelled_df(spark, 5, 5), folds=1)
