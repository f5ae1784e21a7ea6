"""Tests for partitioning and numerical accuracy when training data is too large for one task."""

import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from loglens.detector import blocks, newton, training, validation
from loglens.detector import examples as examples_module
from loglens.detector.examples import Examples, make_examples
from loglens.operators import splits
from loglens.plans import experiments
from tests.brute_force import ReferenceLogisticRegression, average_precision, roc_auc

FEATURES = ["count_per_ip", "hour", "secs_since_prev_event"]
N_ROWS = 600


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_TASK", 100)


@pytest.fixture
def uncached(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("MLlib would cache all training rows")

    monkeypatch.setattr(LogisticRegression, "fit", fail_if_called)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    labels = (rng.random(N_ROWS) < 0.2).astype(int)
    values = [
        rng.normal(1e6 + labels),
        rng.integers(0, 24, N_ROWS).astype(float),
        rng.lognormal(1 - labels, 2),
    ]
    return pd.DataFrame(
        {"row_id": range(N_ROWS), "label": labels, **dict(zip(FEATURES, values))}
    )


@pytest.fixture
def examples(spark, frame, tmp_path):
    frame.to_parquet(tmp_path / "features.parquet")
    return make_examples(
        spark.read.parquet(str(tmp_path / "features.parquet")), "label"
    )


def fit_reference_model(train_pdf, c=1.0):
    return ReferenceLogisticRegression(
        train_pdf[FEATURES].to_numpy(), train_pdf["label"].to_numpy(), c
    )


def reference_scores(train_pdf, test_pdf, c=1.0):
    return fit_reference_model(train_pdf, c).score(test_pdf[FEATURES].to_numpy())


def reached(reference, fit):
    return reference.objective(
        [*(term.weight for term in fit.detector.terms), fit.detector.intercept]
    )


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("row_id", ignore_index=True)


def assign_three_folds(examples):
    return examples.with_rows(examples.rows.withColumn("fold", F.col("row_id") % 3))


@contextmanager
def counted_jobs(spark):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def test_single_file_input_is_repartitioned_evenly(examples):
    train_df = training.fit_logistic(examples).model.stages[-1].summary.predictions
    partition_sizes = train_df.groupBy(F.spark_partition_id()).count().collect()
    assert [size for _, size in partition_sizes] == [100] * 6


def test_large_fit_converges_to_minimum_and_reloads(
    spark, examples, frame, uncached, tmp_path
):
    fit = training.fit_baseline(examples.with_rows(examples.rows.repartition(3)))
    reference = fit_reference_model(frame)
    assert (fit.converged, fit.n_rows) == (True, N_ROWS)
    assert [term.mean for term in fit.detector.terms] == pytest.approx(
        reference.means, rel=1e-12
    )
    assert [term.scale for term in fit.detector.terms] == pytest.approx(
        reference.scales, rel=1e-9
    )
    assert reached(reference, fit) == pytest.approx(reference.minimum, rel=1e-10)
    training.save_model(spark, fit.model, str(tmp_path / "model"))
    model = training.load_model(spark, str(tmp_path / "model"))
    assert training.as_detector(model) == fit.detector
    for row in model.transform(
        examples.rows.withColumn("score", fit.detector.score())
    ).collect():
        assert row.probability[1] == pytest.approx(row.score, abs=1e-12)
        assert row.prediction == (row.score > 0.5)


def test_large_fit_handles_constant_and_collinear_features(examples, uncached):
    degenerate_df = examples.rows.withColumns(
        {"hour": F.lit(0.1), FEATURES[2]: 3 * F.col(FEATURES[0])}
    )
    first, constant, collinear = training.fit_baseline(
        examples.with_rows(degenerate_df)
    ).detector.terms
    assert constant == ("hour", 0.1, 1.0, 0.0)
    assert first.weight == pytest.approx(collinear.weight) and first.weight > 0.3


def test_large_fit_reports_invalid_labels_and_non_convergence(
    examples, uncached, caplog
):
    with pytest.raises(ValueError, match="Both classes"):
        training.fit_baseline(examples.where(F.col("label") == 0))
    null_label_df = examples.rows.withColumn(
        "label", F.when(F.col("row_id") > 0, F.col("label"))
    )
    with pytest.raises(ValueError, match="must be 0 or 1"):
        training.fit_baseline(examples.with_rows(null_label_df))
    (unconverged_fit,) = training.fit_jointly(
        assign_three_folds(examples), [([0], 1.0)], max_iterations=1
    )
    assert not unconverged_fit.converged and "did not converge" in caplog.text


def test_optimizer_backtracks_when_newton_step_overshoots():
    optimizer = newton.OptimizerState(np.array([3.0]))
    while not optimizer.converged:
        (x,) = optimizer.point
        # Undamped Newton steps on this function diverge from its minimum at 0.
        loss = np.hypot(1, x)
        optimizer.advance(np.array([loss, x / loss, loss**-3]))
    assert optimizer.point == pytest.approx([0], abs=1e-9)


def test_spark_job_count_is_independent_of_model_count(spark, examples):
    fit_specs = [([0, 1], 1.0), ([1, 2], 0.01)]
    with counted_jobs(spark) as two_model_jobs:
        validation.fit_fold_models(assign_three_folds(examples), fit_specs)
    with counted_jobs(spark) as eight_model_jobs:
        validation.fit_fold_models(assign_three_folds(examples), fit_specs * 4)
    assert len(eight_model_jobs) == len(two_model_jobs) > 0


def test_joint_fit_tuning_metrics_match_reference(examples, frame, uncached):
    folds = to_sorted_pandas(splits.with_stratified_folds(examples.rows))["fold"]
    for row in validation.tune(examples).collect():
        scores = np.zeros(N_ROWS)
        for is_holdout in (folds == fold for fold in range(5)):
            scores[is_holdout] = reference_scores(
                frame[~is_holdout], frame[is_holdout], row.c
            )
        assert row.cv_roc_auc == pytest.approx(
            roc_auc(frame["label"], scores), abs=1e-9
        )
        assert row.cv_pr_auc == pytest.approx(
            average_precision(frame["label"], scores), abs=1e-9
        )


def test_training_splits_large_partition_across_tasks(examples, frame, monkeypatch):
    monkeypatch.setattr(examples_module, "ROWS_PER_FILE", 100)
    fit, scored_df = validation.hold_out_and_cross_validate(examples, 0.25, 5, seed=42)
    assert len(scored_df.inputFiles()) == 6
    reference = fit_reference_model(frame[to_sorted_pandas(scored_df)["fold"].notna()])
    assert fit.n_rows == 450
    assert reached(reference, fit) == pytest.approx(reference.minimum, rel=1e-10)


def test_large_sweep_matches_reference_for_every_seed(
    examples, frame, uncached, tmp_path
):
    for run in experiments.sweep_seeds(
        examples, str(tmp_path / "runs"), [42, 1337], folds=2
    ):
        split_df = splits.with_stratified_split(examples.rows, seed=run.seed)
        is_holdout = to_sorted_pandas(split_df)["split"] == "test"
        expected_auc = roc_auc(
            frame["label"][is_holdout],
            reference_scores(frame[~is_holdout], frame[is_holdout]),
        )
        assert run.status == "ok"
        assert run.metrics["roc_auc_test"] == pytest.approx(expected_auc, abs=1e-9)


def test_joint_fit_excludes_holdout_fold_from_training(examples, frame, uncached):
    actual = to_sorted_pandas(validation.score_out_of_fold(examples))
    for is_holdout in (actual["fold"] == fold for fold in range(5)):
        assert (
            np.abs(
                actual["score"][is_holdout]
                - reference_scores(frame[~is_holdout], frame[is_holdout])
            ).max()
            < 1e-6
        )


def test_single_seed_sweep_materializes_examples_once(
    spark, examples, tmp_path, monkeypatch
):
    calls, materialized = [], Examples.materialized
    monkeypatch.setattr(
        Examples, "materialized", lambda self: calls.append(1) or materialized(self)
    )
    features_path = str(tmp_path / "features.parquet")
    runs_dir = str(tmp_path / "runs")
    experiments.run_seed_sweep(
        spark, features_path, runs_dir, [42], folds=2, label_column="label"
    )
    (run,) = experiments.run_history(spark, runs_dir).collect()
    assert (run.status, run.n_train, len(calls)) == ("ok", 450, 1)


def test_scoring_large_saved_table_matches_reference(
    spark, examples, frame, uncached, tmp_path
):
    features_path = str(tmp_path / "features.parquet")
    training_dir = tmp_path / "trained"
    experiments.run_training(spark, features_path, str(training_dir), "label", folds=2)
    model_dir = str(training_dir / experiments.MODEL_FOLDER)
    actual = to_sorted_pandas(
        experiments.run_scoring(
            spark, features_path, str(tmp_path / "scores"), model_dir
        )
    )
    split = to_sorted_pandas(splits.with_stratified_split(examples.rows))["split"]
    assert (
        np.abs(actual["score"] - reference_scores(frame[split == "train"], frame)).max()
        < 1e-6
    )


def test_large_backtest_trains_only_on_past_rows(spark, uncached):
    # Synthetic log with one row per minute. Rows with a malformed IP are attacks before row 300.
    row_id = F.col("id")
    logs = spark.range(0, 400, numPartitions=2).select(
        row_id.alias("row_id"),
        F.timestamp_seconds(60 * row_id).alias("timestamp"),
        F.when(row_id % 4 == 0, "nowhere").otherwise("192.0.2.1").alias("ip"),
        ((row_id % 4 == 0) & (row_id < 300)).cast("int").alias("is_attack"),
    )
    actual = to_sorted_pandas(validation.backtest(logs, "is_attack"))
    assert actual["row_id"].tolist() == list(range(300, 400))
    assert actual["prediction"].tolist() == [1, 0, 0, 0] * 25


def test_out_of_fold_scoring_computes_each_example_once(spark, examples):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    instrumented = examples.with_rows(
        examples.rows.mapInArrow(count_rows, examples.rows.schema)
    )
    assert (
        validation.score_out_of_fold(instrumented, folds=2).where("score >= 0").count()
        == N_ROWS
    )
    assert rows_computed.value == N_ROWS


def test_seeds_reuse_materialized_examples(examples):
    materialized = examples.materialized()
    _, scored_df = validation.hold_out_and_cross_validate(
        materialized, 0.25, 2, seed=1337
    )
    assert set(scored_df.inputFiles()) == set(materialized.rows.inputFiles())


def test_block_packing_is_compact_and_lossless(spark):
    edge_values = [255.0, 256.0, 65_535.0, 65_536.0, -1.0, 0.5, 2.0**24 + 1, 0.1, 1e300]
    names = tuple(f"f{n}" for n in range(len(edge_values)))
    feature_cols = [
        (F.col("id") % 2 * value).alias(name) for name, value in zip(names, edge_values)
    ]
    df = spark.range(0, 100, numPartitions=1).select(
        F.lit(0).alias("fold"), (F.col("id") % 2).alias("label"), *feature_cols
    )
    packed = blocks.pack_examples(Examples(df, names)).toArrow()
    ((_, labels, unpacked),) = blocks.unpack_blocks(packed.to_batches(), len(names))
    assert labels.tolist() == [0, 1] * 50
    assert unpacked.tolist() == [[0, value] * 50 for value in edge_values]
    assert len(packed["block"][0].as_py()) < 100 * 43


def test_saved_table_is_scored_without_materializing_or_joining(
    spark, examples, frame, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("The saved table would be copied")

    monkeypatch.setattr(examples_module, "materialize", fail_if_called)
    features_path = str(tmp_path / "features.parquet")
    training_dir = tmp_path / "trained"
    experiments.run_training(spark, features_path, str(training_dir), "label", folds=2)
    model_dir = str(training_dir / experiments.MODEL_FOLDER)
    keep_cols = ["label", "hour"]
    actual = to_sorted_pandas(
        experiments.run_scoring(
            spark, features_path, str(tmp_path / "out"), model_dir, keep_cols
        )
    )
    assert list(actual) == ["row_id", *keep_cols, "score", "prediction"]
    assert actual[keep_cols].equals(frame[keep_cols])
