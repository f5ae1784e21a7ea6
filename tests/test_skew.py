"""Test that slicing skewed groups preserves results and spreads each group across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators import running, skew
from loglens.operators.search import with_bucket_index
from loglens.operators.timeline import NEIGHBOUR_COLUMNS, Timelines
from loglens.schema import TIMESTAMP_COLUMN
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, records, settings

MICROS_PER_MINUTE = 60_000_000


def make_timeline_df(spark, rows):
    df = spark.createDataFrame(
        rows, "row_id long, key string, micros long, user string"
    )
    return df.withColumn(TIMESTAMP_COLUMN, F.timestamp_micros("micros"))


def generate_skewed_rows(seed, sample_timestamp):
    rng = random.Random(seed)
    return [
        {
            "row_id": row_id,
            "key": rng.choice(["gateway"] * 10 + ["proxy"] * 5 + list("abcde")),
            "micros": sample_timestamp(rng),
            "user": rng.choice([None, "ann", "ben", str(rng.randrange(50))]),
        }
        for row_id in rng.sample(range(10**9), 500)
    ]


TIME_DISTRIBUTIONS = {
    "span edges": lambda rng: rng.randint(-9, 9) * 5 * MICROS_PER_MINUTE
    + rng.choice([-1, 0, 0, 1]),
    "burst": lambda rng: rng.randrange(10 * MICROS_PER_MINUTE)
    * rng.choice([1, 1, 1000]),
    "one instant": lambda rng: rng.choice([0] * 9 + [10 * MICROS_PER_MINUTE]),
    "mostly untimed": lambda rng: rng.choice(
        [None, None, rng.randrange(60) * MICROS_PER_MINUTE]
    ),
}


@pytest.mark.parametrize("pattern", TIME_DISTRIBUTIONS)
def test_timelines_match_brute_force(spark, either_route, pattern):
    rows = generate_skewed_rows(1, TIME_DISTRIBUTIONS[pattern])
    actual_by_id = collect_by_key(
        Timelines.of(make_timeline_df(spark, rows), "key")
        .with_neighbours({"login": F.col("user") == "ann"})
        .with_distinct_count("n_users", "user")
        .with_count("n_rows")
        .rows(),
        "row_id",
    )
    expected_all = brute_force.compute_neighbour_features(rows)
    expected_logins = brute_force.compute_neighbour_features(
        rows, lambda row: row["user"] == "ann"
    )
    assert len(actual_by_id) == len(rows)
    for row in rows:
        actual, group_rows = actual_by_id[row["row_id"]], [
            r for r in rows if r["key"] == row["key"]
        ]
        assert (
            tuple(actual[name] for name in NEIGHBOUR_COLUMNS)
            == expected_all[row["row_id"]]
        )
        secs_since_prev, _, n_prev, n_next = expected_logins[row["row_id"]]
        assert actual["secs_since_prev_login"] == secs_since_prev
        assert (actual["logins_prev_10min"], actual["logins_next_10min"]) == (
            n_prev,
            n_next,
        )
        assert actual["n_rows"] == len(group_rows)
        assert actual["n_users"] == len({r["user"] for r in group_rows} - {None})


def test_window_duration_is_configurable(spark):
    rows = [(index, "a", index * 30 * MICROS_PER_MINUTE, None) for index in range(4)]
    timelines = Timelines.of(make_timeline_df(spark, rows), "key")
    result_df = timelines.with_neighbours(span_minutes=60).rows()
    assert [row.events_prev_60min for row in result_df.orderBy("row_id").collect()] == [
        0,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("keys", [[], ["user"]])
def test_running_columns_match_native_window_functions(spark, sliced, keys):
    df = make_timeline_df(
        spark, generate_skewed_rows(2, TIME_DISTRIBUTIONS["burst"])
    ).drop(TIMESTAMP_COLUMN)
    sparse_col = F.when(F.col("key") == "a", F.col("row_id"))
    result_df = running.with_running(
        df,
        keys,
        [F.col("row_id")],
        {
            "position": running.position(),
            "so_far": running.running_sum(F.col("micros")),
            "total": running.group_sum(F.col("micros")),
            "before": running.previous_non_null(sparse_col),
            "after": running.next_non_null(sparse_col),
        },
    )
    window = Window.partitionBy(*keys).orderBy("row_id")
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window),
            "so_far": F.sum("micros").over(window),
            "total": F.sum("micros").over(Window.partitionBy(*keys)),
            "before": F.max(sparse_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.min(sparse_col).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(records(result_df), records(expected_df))


@pytest.mark.parametrize("n_boundaries", [0, 1, 2, 7, 8, 9, 65_536])
def test_binary_search_returns_bucket_index(spark, n_boundaries):
    boundaries = [f'{{"k0": {2 * index}}}' for index in range(n_boundaries)]
    values_df = spark.range(-1, 2 * n_boundaries + 3)
    sort_key = skew.sort_key([F.col("id")])
    for value, bucket_index in with_bucket_index(
        values_df, "passed", sort_key, boundaries
    ).collect():
        assert bucket_index == min(value // 2 + 1, n_boundaries)


def test_long_string_boundaries_are_truncated_and_preserve_order(spark, sliced):
    text = F.concat(F.col("id") % 40, F.lit("x" * 5000), F.col("id") % 7)
    df = spark.range(400).withColumn("text", F.when(F.col("id") > 20, text))
    order_by = [F.col("text"), -F.col("id")]
    assert (
        max(map(len, skew.plan_slices(df, [], order_by).cuts))
        < 2 * skew.MAX_BOUNDARY_CHARS
    )
    ranked_df = running.with_running(df, [], order_by, {"position": running.position()})
    assert [row.position for row in ranked_df.orderBy(*order_by).collect()] == list(
        range(1, 401)
    )


def test_small_tables_and_uniform_keys_are_not_sliced(spark):
    order_by = [F.col("id")]
    single_key_df = spark.range(10_000).withColumn("key", F.lit("a"))
    assert skew.plan_slices(single_key_df, ["key"], order_by) is None
    uniform_keys_df = spark.range(1_000_000).withColumn("key", F.col("id") % 1000)
    assert skew.plan_slices(uniform_keys_df, ["key"], order_by) is None


@pytest.mark.parametrize("time_step", [0, 1000])
def test_hot_key_is_spread_across_tasks(spark, sliced, time_step):
    n_rows = 120_000
    df = spark.range(n_rows).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key"),
        F.timestamp_micros(F.col("id") * time_step).alias(TIMESTAMP_COLUMN),
    )
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        result_df = (
            Timelines.of(df, "key").with_neighbours().with_count("n_rows").rows()
        )
        task_stats = (
            result_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(
                F.count("*").alias("size"), F.max("events_prev_10min").alias("densest")
            )
            .collect()
        )
    assert max(task.densest for task in task_stats) == n_rows // 3 - 1
    assert max(task.size for task in task_stats) < n_rows / 12


@pytest.mark.parametrize("busy_rows", [0, 8000])
def test_large_table_uses_more_tasks_than_configured_shuffle_partitions(
    spark, sliced, busy_rows
):
    row_id = F.col("id")
    df = spark.range(24_000).select(
        row_id.alias("row_id"),
        F.when(row_id < busy_rows, 0).otherwise(row_id - row_id % 10).alias("key"),
        F.timestamp_micros(row_id).alias(TIMESTAMP_COLUMN),
    )
    few_partitions_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
        skew.MAX_TASK_ROWS_SETTING: "1000",
    }
    with settings(spark, few_partitions_conf):
        features_df = Timelines.of(df, "key").with_neighbours().rows()
        ranked_df = running.with_running(
            df, ["key"], [F.col(TIMESTAMP_COLUMN)], {"n": running.position()}
        )
        for result_df, n_preceding in (
            (features_df, F.col("events_prev_10min")),
            (ranked_df, F.col("n") - 1),
        ):
            is_correct = n_preceding == F.col("row_id") - F.col("key")
            task_counts = (
                result_df.groupBy(F.spark_partition_id())
                .agg(F.count_if(is_correct))
                .collect()
            )
            assert sum(size for _, size in task_counts) == 24_000
            assert max(size for _, size in task_counts) < 3000


def test_only_hot_key_is_sliced_with_precomputed_group_sizes(spark, sliced):
    df = spark.range(30_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"),
        F.timestamp_micros("id").alias(TIMESTAMP_COLUMN),
    )
    group_sizes_df = df.groupBy(F.xxhash64("key").alias("hash")).count()
    timelines = Timelines.of(df, "key", sizes=group_sizes_df)
    assert dict(timelines.oversized.groupBy("key").count().collect()) == {-1: 10_000}
    slice_sizes_df = (
        timelines.slicing.with_slice_number(timelines.oversized, "n")
        .groupBy("n")
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) <= skew.skew_threshold(
        spark, 30_000
    )


def test_salted_join_matches_unsalted_join(spark, sliced):
    df = make_timeline_df(spark, generate_skewed_rows(3, TIME_DISTRIBUTIONS["burst"]))
    totals_df = df.groupBy("key").count()
    joined_df = skew.join_group_totals(
        df, totals_df, "key", "count", spread_by="row_id"
    )
    assert_same_rows(records(joined_df), records(df.join(totals_df, "key")))


def test_only_small_tables_are_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(skew.MAX_BROADCAST_ROWS + 1)
    assert skew.broadcast_if_small(small_df) is not small_df
    assert skew.broadcast_if_small(large_df) is large_df
