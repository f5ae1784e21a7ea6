"""Check that approximate aggregates stay within their stated error bounds of the exact results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import estimates, metrics, runs
from loglens.queries import (
    arrivals_sql,
    evaluation,
    evaluation_sql,
    profiles,
    shared_sql,
)
from tests.support import collect_by_key, records, run_query, run_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_dir):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return large_dir if request.param == "large" else awkward_dir


def test_approx_distinct_count_per_column(spark, folder):
    rows = records(run_sql(f"SELECT * FROM {shared_sql.RAW_ROWS}", folder))
    profile = collect_by_key(
        run_query(profiles.approx_log_profile, spark, folder), "column_name"
    )
    assert list(profile) == ["timestamp", "event", "user", "ip"]
    for name, stats in profile.items():
        values = [row[name] for row in rows if row[name] is not None]
        assert (stats["n_present"], stats["n_missing"]) == (
            len(values),
            len(rows) - len(values),
        )
        assert stats["approx_unique"] == pytest.approx(len(set(values)), rel=0.03)


def test_approx_distinct_users_per_ip(spark, folder):
    exact = collect_by_key(run_sql(arrivals_sql.ADDRESS_TOTALS, folder), "ip_clean")
    approx = collect_by_key(
        run_query(profiles.approx_users_per_address, spark, folder), "ip_clean"
    )
    assert approx.keys() == exact.keys()
    for ip, row in exact.items():
        assert approx[ip]["count_per_ip"] == row["count_per_ip"]
        assert approx[ip]["approx_users"] == pytest.approx(
            row["unique_users_per_ip"], rel=0.03
        )


def test_heavy_hitter_ips_match_exact_counts(spark, folder):
    totals = records(run_sql(arrivals_sql.ADDRESS_TOTALS, folder))
    n_rows = sum(row["count_per_ip"] for row in totals)
    expected = {
        r["ip_clean"]: r["count_per_ip"]
        for r in totals
        if 200 * r["count_per_ip"] >= n_rows
    }
    assert (
        dict(run_query(profiles.approx_heavy_addresses, spark, folder).collect())
        == expected
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    ip = F.when(F.col("id") % 200 == 0, "edge").otherwise(F.col("id").cast("string"))
    logs_df = spark.range(140_000, numPartitions=7).select(ip.alias("ip"))
    assert dict(estimates.find_heavy_hitter_addresses(logs_df).collect()) == {
        "edge": 700
    }


def test_approx_quartiles_are_within_rank_error_bound(spark, folder):
    sql = f"""
        SELECT category, list(value) AS readings FROM {shared_sql.READINGS}
        WHERE COLUMNS(*) IS NOT NULL GROUP BY category"""
    exact = collect_by_key(run_sql(sql, folder), "category")
    approx = collect_by_key(
        run_query(profiles.approx_value_quartiles, spark, folder), "category"
    )
    assert approx.keys() == exact.keys()
    for category, row in approx.items():
        values = np.array(exact[category]["readings"])
        assert (row["count"], row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def assert_auc_metrics_close(approx, exact):
    assert approx.keys() == exact.keys()
    for run_id, row in exact.items():
        assert all(
            approx[run_id][name] == row[name] for name in ("positives", "negatives")
        )
        assert approx[run_id]["approx_roc_auc"] == pytest.approx(
            row["roc_auc"], abs=0.001
        )
        assert approx[run_id]["approx_pr_auc"] == pytest.approx(
            row["pr_auc"], abs=0.008
        )


def test_approx_auc_metrics(spark, folder):
    exact = collect_by_key(run_sql(evaluation_sql.AUC_METRICS, folder), "run_id")
    assert_auc_metrics_close(
        collect_by_key(
            run_query(evaluation.approx_ranking_metrics, spark, folder), "run_id"
        ),
        exact,
    )


def test_approx_auc_metrics_with_narrow_score_range_and_many_runs(spark):
    label = (F.rand(1) < 0.1).cast("int")
    run_id = (
        F.when(F.col("id") < 150_000, 0).otherwise(F.col("id") % 100).cast("string")
    )
    scores_df = (
        spark.range(200_000, numPartitions=4)
        .select(run_id.alias("run_id"), label.alias("label"))
        .withColumn("score", 0.999 + 1e-9 * (F.randn(2) + F.col("label")))
    )
    exact = collect_by_key(metrics.evaluate(scores_df), "run_id")
    assert len(exact) == 100
    assert_auc_metrics_close(
        collect_by_key(runs.approx_auc_metrics(scores_df), "run_id"), exact
    )


def test_score_binning_is_independent_of_other_runs(spark):
    index_in_run = F.floor(F.col("id") / 100)
    scores_df = spark.range(900_000, numPartitions=1).select(
        (F.col("id") % 100).cast("string").alias("run_id"),
        F.pmod(F.xxhash64(index_in_run), F.lit(2)).cast("int").alias("label"),
        index_in_run.cast("double").alias("score"),
    )
    single_run_df = scores_df.where("run_id = '99'")
    single_run_auc = runs.approx_auc_metrics(single_run_df).first().approx_roc_auc
    assert single_run_auc != metrics.evaluate(single_run_df).first().roc_auc
    assert [
        row.approx_roc_auc for row in runs.approx_auc_metrics(scores_df).collect()
    ] == [single_run_auc] * 100


def test_empty_tables_return_empty_estimates(spark, empty_dir):
    profile_df = run_query(profiles.approx_log_profile, spark, empty_dir)
    assert [row[1:] for row in profile_df.collect()] == [(0, 0, 0)] * 4
    for query in (
        profiles.approx_users_per_address,
        profiles.approx_value_quartiles,
        profiles.approx_heavy_addresses,
        evaluation.approx_ranking_metrics,
    ):
        assert query(spark, empty_dir).collect() == []
