"""Compare fitted detectors with an exact reference solution on features computed by DuckDB."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.detector import scoring, training, validation
from loglens.detector.anomaly import anomaly_scores
from loglens.detector.examples import ensure_label, make_examples, select_features
from loglens.detector.scaling import (
    TrainingStatistics,
    standardize,
    with_balanced_weights,
)
from loglens.operators import splits
from loglens.operators.features import LOOKBACK_FEATURES
from loglens.queries import behaviour_sql, detectors
from loglens.queries.examples import attack_examples
from loglens.schema import MODEL_FEATURES, POINT_FEATURES
from tests.brute_force import ReferenceLogisticRegression, average_precision, roc_auc
from tests.support import collect_by_key, run_query, run_sql, settings
from tests.synthetic import generate_labelled, generate_values

NON_FINITE_VALUES = [np.nan, np.inf, -np.inf]


@pytest.fixture(scope="module")
def table(data_dir):
    features = run_sql(behaviour_sql.FEATURE_TABLE, data_dir)
    return features.to_pandas().set_index("row_id").sort_index()


@pytest.fixture(params=["data_dir", "awkward_dir"])
def points_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(points_dir):
    labelled = run_sql(
        "SELECT * FROM labelled_points WHERE label IN (0, 1)", points_dir
    )
    return (
        labelled.to_pandas()
        .set_index("point_id")
        .replace(NON_FINITE_VALUES, 0)
        .sort_index()
    )


@pytest.fixture
def clusters(spark):
    df = generate_labelled(spark).withColumnRenamed("point_id", "row_id")
    return make_examples(df, "label", POINT_FEATURES)


def to_feature_matrix(pdf, features=MODEL_FEATURES):
    return pdf[list(features)].to_numpy(float)


def fit_reference_detector(pdf, features=MODEL_FEATURES, c=1.0):
    return ReferenceLogisticRegression(
        to_feature_matrix(pdf, features), pdf["is_attack"].to_numpy(), c
    )


def reference_out_of_fold_scores(pdf, folds, c=1.0):
    scores = np.zeros(len(pdf))
    for fold in set(folds):
        is_held_out = np.asarray(folds) == fold
        scores[is_held_out] = fit_reference_detector(pdf[~is_held_out], c=c).score(
            to_feature_matrix(pdf[is_held_out])
        )
    return scores


def to_indexed_pandas(df, key="row_id"):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def get_fold_assignments(spark, pdf, assign_folds):
    labels_df = spark.createDataFrame(pdf["is_attack"].rename("label").reset_index())
    return to_indexed_pandas(assign_folds(labels_df))["fold"]


def test_detector_converges_to_reference_minimum(spark, data_dir, table):
    terms = collect_by_key(run_query(detectors.fit_detector, spark, data_dir), "term")
    reference = fit_reference_detector(table)
    assert list(terms) == [*MODEL_FEATURES, "intercept"]
    assert [term["mean"] for term in terms.values()] == pytest.approx(
        [*reference.means, None]
    )
    assert [term["scale"] for term in terms.values()] == pytest.approx(
        [*reference.scales, None]
    )
    loss = reference.objective([term["coefficient"] for term in terms.values()])
    assert loss == pytest.approx(reference.minimum, rel=1e-5)


def test_plain_coefficients_converge_to_reference_minimum(spark, points_dir, points):
    terms = collect_by_key(
        run_query(detectors.fit_plain_coefficients, spark, points_dir), "term"
    )
    feature_matrix = to_feature_matrix(points, POINT_FEATURES)
    reference = ReferenceLogisticRegression(
        feature_matrix, points["label"].to_numpy(), baseline=False
    )
    assert list(terms) == [*POINT_FEATURES, "intercept"]
    assert {term["n_rows"] for term in terms.values()} == {len(points)}
    loss = reference.objective([term["coefficient"] for term in terms.values()])
    assert loss == pytest.approx(reference.minimum, rel=1e-6)


def test_plain_classifier_is_fitted_on_train_split(spark, points_dir, points):
    actual = to_indexed_pandas(
        run_query(detectors.train_plain_classifier, spark, points_dir), "point_id"
    )
    is_test = actual["split"] == "test"
    assert actual["label"].equals(points["label"])
    assert is_test.sum() == math.ceil(len(points) / 4)
    feature_matrix = to_feature_matrix(points, POINT_FEATURES)
    reference = ReferenceLogisticRegression(
        feature_matrix[~is_test], points["label"][~is_test].to_numpy(), baseline=False
    )
    assert np.abs(actual["score"] - reference.score(feature_matrix)).max() < 1e-3
    assert (actual["prediction"] == (actual["score"] > 0.5)).all()
    accuracy = (actual["prediction"] == actual["label"])[is_test].mean()
    assert accuracy > 0.75
    assert np.allclose(actual["test_accuracy"], accuracy)


def test_out_of_fold_scores_match_reference(spark, data_dir, table):
    actual = to_indexed_pandas(run_query(detectors.out_of_fold_scores, spark, data_dir))
    assert actual["fold"].equals(
        get_fold_assignments(spark, table, splits.with_stratified_folds)
    )
    errors = (
        actual["score"] - reference_out_of_fold_scores(table, actual["fold"])
    ).abs()
    assert errors.groupby(actual["fold"]).mean().max() < 1e-3


def test_evaluation_metrics_match_reference(spark, data_dir, table):
    row = run_query(detectors.train_and_evaluate, spark, data_dir).first()
    folds = get_fold_assignments(spark, table, splits.with_holdout_and_folds)
    train = table[folds.notna()]
    test = table[folds.isna()]
    test_scores = fit_reference_detector(train).score(to_feature_matrix(test))
    cv_scores = reference_out_of_fold_scores(train, folds.dropna())
    assert row.features_used == list(MODEL_FEATURES)
    assert (row.n_train, row.n_test) == (len(train), math.ceil(len(table) / 4))
    assert row.test_positives == row.fn + row.tp == test["is_attack"].sum()
    assert row.test_negatives == row.tn + row.fp == row.n_test - row.test_positives
    assert row[-5:] == pytest.approx(
        (
            ((test_scores >= 0.5) == test["is_attack"]).mean(),
            roc_auc(test["is_attack"], test_scores),
            average_precision(test["is_attack"], test_scores),
            roc_auc(train["is_attack"], cv_scores),
            average_precision(train["is_attack"], cv_scores),
        ),
        abs=1e-3,
    )


def test_seeds_produce_different_splits_of_the_same_size(spark, small_data_dir):
    first, second = run_query(detectors.seed_sweep, spark, small_data_dir).collect()
    assert (first[:2], second[:2]) == ((42, "ok"), (1337, "ok"))
    assert first[2:6] == second[2:6]
    assert first.roc_auc_test != second.roc_auc_test


def test_empty_log_fails_every_seed_and_has_no_anomalies(spark, empty_dir):
    results = run_query(detectors.seed_sweep, spark, empty_dir).collect()
    assert [row[1:] for row in results] == [("failed", *[None] * 9)] * 2
    assert (
        run_query(detectors.unlabelled_anomaly_scores, spark, empty_dir).collect() == []
    )


def test_tuning_uses_pooled_out_of_fold_scores_with_fixed_folds(spark, data_dir, table):
    rows = run_query(detectors.tune_detector, spark, data_dir).collect()
    folds = get_fold_assignments(spark, table, splits.with_stratified_folds)
    labels = table["is_attack"]
    assert [row[:2] for row in rows] == [
        ("strong", 0.01),
        ("default", 1),
        ("weak", 100),
    ]
    for row in rows:
        scores = reference_out_of_fold_scores(table, folds, row.c)
        assert (row.n_rows, row.positives) == (len(table), labels.sum())
        assert row.cv_roc_auc == pytest.approx(roc_auc(labels, scores), abs=1e-3)
        assert row.cv_pr_auc == pytest.approx(
            average_precision(labels, scores), abs=1e-3
        )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.cv_pr_auc)
    ]


def test_backtest_uses_chronological_train_test_split(spark, data_dir, table, caplog):
    with caplog.at_level(logging.INFO, "loglens"):
        actual = to_indexed_pandas(
            run_query(detectors.backtest_detector, spark, data_dir)
        )
    sorted_pdf = table.dropna(subset="timestamp_parsed").sort_values(
        "timestamp_parsed", kind="stable"
    )
    n_test = math.ceil(len(sorted_pdf) / 4)
    train = sorted_pdf.iloc[:-n_test]
    test = sorted_pdf.iloc[-n_test:].sort_index()
    expected_scores = fit_reference_detector(train, LOOKBACK_FEATURES).score(
        to_feature_matrix(test, LOOKBACK_FEATURES)
    )
    assert actual["label"].equals(test["is_attack"])
    assert np.abs(actual["score"] - expected_scores).mean() < 1e-3
    assert (actual["prediction"] == (actual["score"] >= 0.5)).all()
    assert all(name in caplog.text for name in ("roc_auc", "pr_auc", "tp"))


def test_unsupervised_anomaly_scores_rank_attacks_highly(spark, data_dir, table):
    actual = to_indexed_pandas(
        run_query(detectors.unlabelled_anomaly_scores, spark, data_dir)
    )
    ranked = actual.sort_values("position")
    assert ranked["position"].tolist() == list(range(1, len(table) + 1))
    assert ranked["anomaly_score"].is_monotonic_decreasing
    assert roc_auc(table["is_attack"], actual["anomaly_score"]) > 0.85


def test_injected_outlier_ranks_first_and_reports_top_feature(clusters):
    outlier_col = F.when(F.col("row_id") == 7, 1e6).otherwise(1.0)
    df = clusters.rows.withColumns({"f3": outlier_col, "f4": F.col("row_id") % 2})
    top_row = anomaly_scores(df, ["f3", "f4"]).where("position = 1").first()
    assert (top_row.row_id, top_row.top_feature) == (7, "f3")


def test_rarer_hours_get_higher_anomaly_scores(spark):
    def scores_by_hour(hours):
        df = spark.createDataFrame(enumerate(hours), "row_id long, hour int")
        return {
            hours[row.row_id]: row.anomaly_score for row in anomaly_scores(df).collect()
        }

    assert set(scores_by_hour([*range(24)] * 5).values()) == {0}
    skewed_scores = scores_by_hour([9] * 20 + [20, 21, 22] * 50 + [23])
    assert skewed_scores[23] > skewed_scores[9] > skewed_scores[22]


def test_saved_features_are_scored_by_model_fitted_on_train_split(
    spark, data_dir, table
):
    actual = to_indexed_pandas(
        run_query(detectors.score_saved_features, spark, data_dir)
    )
    expected_scores = fit_reference_detector(table[actual["split"] == "train"]).score(
        to_feature_matrix(table)
    )
    assert actual["label"].equals(table["is_attack"])
    assert np.abs(actual["score"] - expected_scores).mean() < 1e-4
    assert (actual["prediction"] == (actual["score"] >= 0.5)).all()


def test_run_history_records_label_used_by_each_sweep(spark, small_data_dir):
    first, second = run_query(detectors.run_history, spark, small_data_dir).collect()
    assert first[:9] == (
        1,
        42,
        "features",
        5,
        "is_attack",
        "is_attack",
        "ok",
        1500,
        500,
    )
    assert second[:9] == (
        2,
        1337,
        "features",
        5,
        "verdict",
        "label_proxy",
        "ok",
        1500,
        500,
    )
    assert first.test_positives != second.test_positives


def test_saved_model_overwrites_previous_and_reloads_with_same_scores(
    spark, clusters, tmp_path
):
    path = str(tmp_path / "model")
    training.save_model(spark, training.fit_unscaled(clusters).model, path)
    fit = training.fit_baseline(clusters)
    training.save_model(spark, fit.model, path)
    model = training.load_model(spark, path)
    assert training.as_detector(model) == fit.detector
    for row in model.transform(
        clusters.rows.withColumn("score", fit.detector.score())
    ).collect():
        assert row.probability[1] == pytest.approx(row.score, abs=1e-12)


def test_constant_feature_has_unit_scale_and_zero_weight(clusters):
    examples = clusters.with_rows(clusters.rows.withColumn("f4", F.lit(0.1)))
    assert training.fit_baseline(examples).detector.terms[-1] == ("f4", 0.1, 1.0, 0.0)


def test_principal_axis_rotation_converges_in_fewer_iterations(
    spark, data_dir, table, monkeypatch
):
    examples = attack_examples(spark, data_dir).materialized()
    rotated_fit = training.fit_logistic(examples)
    monkeypatch.setattr(TrainingStatistics, "principal_axes", lambda statistics: None)
    unrotated_fit = training.fit_logistic(examples)
    reference = fit_reference_detector(table)
    detector = rotated_fit.detector
    loss = reference.objective(
        [*(term.weight for term in detector.terms), detector.intercept]
    )
    assert loss == pytest.approx(reference.minimum, rel=1e-8)
    iterations = [
        fit.model.stages[-1].summary.totalIterations
        for fit in (rotated_fit, unrotated_fit)
    ]
    assert iterations[0] < iterations[1]


def test_collinear_features_get_equal_weights(clusters):
    collinear_df = clusters.rows.withColumn("f4", 3 * F.col("f0"))
    first, *_, last = training.fit_baseline(
        clusters.with_rows(collinear_df)
    ).detector.terms
    assert first.weight == pytest.approx(last.weight) and first.weight > 0.5


def test_holdout_rows_do_not_leak_into_training(clusters):
    def fit_and_score(df):
        # Use a single partition so the floating-point summation order is deterministic.
        examples = clusters.with_rows(df.coalesce(1))
        return validation.hold_out_and_cross_validate(examples, 0.25, 2, seed=1)

    fit, scored_df = fit_and_score(clusters.rows)
    is_test = F.col("row_id").isin(
        [row.row_id for row in scored_df.where("fold IS NULL").collect()]
    )
    perturbed_df = clusters.rows.withColumn(
        "f0", F.when(is_test, 1e6 * F.col("f1")).otherwise(F.col("f0"))
    )
    assert fit_and_score(perturbed_df)[0].detector == fit.detector


def test_fit_parallelism_is_limited_by_cache_budget(spark, clusters):
    assert validation.parallel_fits(clusters, 400) == validation.MAX_PARALLEL_FITS
    assert validation.parallel_fits(clusters, 10**12) == 1
    with settings(spark, {validation.FIT_CACHE_SETTING: "1"}):
        assert validation.parallel_fits(clusters, 400) == 1


def test_reports_non_convergence_at_max_iterations(clusters, caplog):
    assert not training.fit_logistic(clusters, max_iterations=1).converged
    assert "did not converge" in caplog.text


def test_training_requires_both_classes(clusters):
    with pytest.raises(ValueError, match="Both classes"):
        training.fit_logistic(clusters.where(F.col("label") == 1))
    single_positive_df = clusters.rows.withColumn(
        "label", (F.col("row_id") == 1).cast("int")
    )
    with pytest.raises(ValueError, match="at least 2"):
        validation.score_out_of_fold(clusters.with_rows(single_positive_df))


def test_standardize_computes_statistics_from_labelled_rows_only(clusters):
    unlabelled_df = clusters.rows.withColumns(
        {"label": F.lit(None).cast("int"), "f0": F.lit(1e9)}
    )
    expected = standardize(clusters.rows, ["f0"]).collect()
    actual = standardize(clusters.rows.union(unlabelled_df), ["f0"]).take(400)
    assert [row.f0 for row in actual] == pytest.approx([row.f0 for row in expected])
    assert {row.f0 for row in standardize(unlabelled_df, ["f0"]).collect()} == {None}


def test_balanced_weight_is_one_for_single_class(clusters):
    weighted_df = with_balanced_weights(clusters.rows.where("label = 1"))
    assert {row.weight for row in weighted_df.collect()} == {1.0}


def test_ensure_label_uses_named_column_or_falls_back_to_proxy(spark, caplog):
    df = spark.createDataFrame([("Admin", 0)], "event string, is_attack int")
    assert ensure_label(df, "is_attack") == (df, "is_attack")
    labelled_df, label_col = ensure_label(df, "is_atack")
    assert labelled_df.first()[label_col] == 1
    assert "is_atack" in caplog.text
    with pytest.raises(ValueError, match="neither a label column nor an event"):
        ensure_label(df.drop("event"))


def test_features_must_exist_and_be_numeric(spark):
    df = spark.createDataFrame(
        [], "is_weekend boolean, weekday string, minute int, hour int"
    )
    assert select_features(df) == ("hour", "is_weekend")
    with pytest.raises(ValueError, match="none of the numeric features"):
        select_features(df.select("weekday", "minute"))


def test_scoring_handles_floating_point_overflow(spark):
    terms = (
        scoring.Term("a", 0.0, 1e-320, 1e300),
        scoring.Term("b", 0.0, 1e-320, -1e300),
    )
    df = spark.createDataFrame([(1, 0), (0, 1), (1, 1)], "a long, b long")
    assert [row.score for row in scoring.Detector(0.0, terms).apply(df).collect()] == [
        1,
        0,
        0.5,
    ]


@pytest.mark.parametrize("n_models", [0, scoring.MODELS_PER_PASS + 1])
def test_scores_with_all_models_for_any_registry_size(spark, clusters, n_models):
    models_df = spark.createDataFrame(
        [
            (f"m{index}", float(index), [("f0", 0.0, 1.0, 0.0)])
            for index in range(n_models)
        ],
        "model_id string, intercept double, "
        "terms array<struct<feature string, mean double, scale double, weight double>>",
    )
    counts_df = (
        scoring.score_with_all_models(clusters.rows, models_df)
        .groupBy("model_id")
        .count()
    )
    assert dict(counts_df.collect()) == {f"m{index}": 400 for index in range(n_models)}


def test_synthetic_data_has_expected_distributions(spark):
    values = generate_values(spark, 30_000, seed=1).toPandas()
    assert (values["value"].mean(), values["value"].std()) == pytest.approx(
        (0, 1), abs=0.02
    )
    proportions = values["category"].value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(dict.fromkeys("ABC", 1 / 3), abs=0.02)
    assert values.equals(generate_values(spark, 30_000, seed=1).toPandas())
    labelled = generate_labelled(spark, 30_000).toPandas()
    means = labelled.groupby("label")[list(POINT_FEATURES)].mean()
    assert (means.loc[1] - means.loc[0]).tolist() == pytest.approx(
        [2, 2, 2, 0, 0], abs=0.05
    )
