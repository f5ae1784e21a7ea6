"""Data skew handling: spreading a hot key, such as a gateway address, across multiple tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.search import with_bucket_index

# Groups up to this size are never split: one task sorts them faster than extra stages could.
MIN_TASK_ROWS_SETTING = "spark.loglens.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 250_000

# Use more tasks than the session's shuffle partitions if they would average more rows than this.
MAX_TASK_ROWS_SETTING = "spark.loglens.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 500_000

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 1_000_000

# Together these cap the sample at about a million rows and the slice boundaries at 65,536,
# regardless of data size.
MAX_TASKS = 16_384
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16

# Strings in slice boundaries are truncated to this length. Strings sharing that prefix go to the
# same slice.
MAX_BOUNDARY_CHARS = 256


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a table's rows across."""
    return min(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), MAX_TASKS
    )


def min_required_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum task count for `n_rows`, regardless of the shuffle partition setting."""
    max_task_rows = int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    return min(math.ceil(n_rows / max_task_rows), MAX_TASKS)


def repartition_if_needed(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys` ahead of a window if there are too few shuffle partitions for `n_rows`."""
    n_tasks = min_required_tasks(df.sparkSession, n_rows)
    if not keys or n_tasks <= shuffle_partitions(df.sparkSession):
        return df
    return df.repartition(n_tasks, *keys)


def skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the largest group size that one task should handle in a table of `n_rows` rows."""
    min_task_rows = int(
        spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS))
    )
    n_tasks = max(target_parallelism(spark), min_required_tasks(spark, n_rows))
    return max(min_task_rows, math.ceil(n_rows / n_tasks))


def sort_key(order: Sequence[Column]) -> Column:
    """Combine the columns into one struct that sorts by them in ascending, nulls-first order."""
    return F.struct(*[value.alias(f"k{index}") for index, value in enumerate(order)])


@dataclass(frozen=True)
class SlicePlan:
    """A range partitioning of a table's oversized groups into consecutive slices.

    A row's slice depends only on its values, so the assignment is deterministic across scans and
    task retries. `n_rows` is the row count of the whole table.
    """

    is_oversized: Column
    place: Column
    cuts: Sequence[str]
    n_rows: int

    def with_slice_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice number that follows the sort order in oversized groups and is 0 elsewhere."""
        return with_bucket_index(
            df, output_col, F.when(self.is_oversized, self.place), self.cuts
        )


def _truncate_sort_columns(df: DataFrame, order: Sequence[Column]) -> list[Column]:
    """Bound the sort key size by truncating long strings and nulling the columns after them."""
    truncated_cols, is_untruncated = [], F.lit(True)
    for value, (_, dtype) in zip(order, df.select(*order).dtypes):
        is_string = dtype == "string"
        truncated = F.substring(value, 1, MAX_BOUNDARY_CHARS) if is_string else value
        truncated_cols.append(F.when(is_untruncated, truncated))
        if is_string:
            is_untruncated &= value.isNull() | (F.length(value) < MAX_BOUNDARY_CHARS)
    return truncated_cols


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n_rows: int | None = None,
) -> SlicePlan | None:
    """Find the groups that exceed the skew threshold and range-partition them by `order`.

    Returns None if there are none. Without keys nothing else would distribute the rows, so even a
    small table is sliced. The boundaries come from a sample, which affects only load balancing and
    never the result. `order` may contain numbers, strings and structs of them. Pass `n_rows`, if
    already known, to avoid a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    rows_per_task = skew_threshold(df.sparkSession, n_rows)
    if n_rows <= (rows_per_task if keys else 0):
        return None
    if not keys:
        rows_per_task = min(rows_per_task, math.ceil(n_rows / 2))

    samples_per_task = min(rows_per_task, SLICES_PER_TASK * SAMPLES_PER_SLICE)
    samples_per_slice = max(1, samples_per_task // SLICES_PER_TASK)
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    range_key = sort_key([group_hash, *_truncate_sort_columns(df, order)])
    sample_df = df.sample(samples_per_task / rows_per_task, seed=0).select(
        group_hash.alias("group"), range_key.alias("place")
    )
    group_window = Window.partitionBy("group")
    is_oversized = F.count("*").over(group_window) > (samples_per_task if keys else 0)
    is_boundary = (
        F.row_number().over(group_window.orderBy("place")) % samples_per_slice == 0
    )
    sorted_boundaries = F.sort_array(F.collect_set("place"))
    oversized_groups, boundaries = (
        sample_df.withColumn("is_cut", is_oversized & is_boundary)
        .where("is_cut")
        .agg(
            F.collect_set("group"),
            F.transform(sorted_boundaries, lambda boundary: F.to_json(boundary)),
        )
        .first()
    )
    return (
        SlicePlan(group_hash.isin(oversized_groups), range_key, boundaries, n_rows)
        if oversized_groups
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most `max_rows` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_group_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, count_col: str, spread_by: str
) -> DataFrame:
    """Join `df` to `totals_df` on `join_key`, salting hot keys.

    The `count_col` column of `totals_df` holds each key's row count. There are always fewer keys
    above the skew threshold than there are tasks, which bounds the size of the broadcast.
    """
    rows_per_task = skew_threshold(
        df.sparkSession, totals_df.agg(F.sum(count_col)).first()[0] or 0
    )
    is_hot_key = F.col(count_col) > rows_per_task
    n_salts = F.when(
        is_hot_key, F.ceil(F.col(count_col) * SLICES_PER_TASK / rows_per_task)
    ).otherwise(1)
    hot_keys_df = totals_df.where(is_hot_key).select(
        join_key, n_salts.alias("_n_salts")
    )
    salted_df = df.join(F.broadcast(hot_keys_df), join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.coalesce("_n_salts", F.lit(1)))
    )
    salted_totals_df = totals_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_totals_df, [join_key, "_salt"]).drop(
        "_salt", "_n_salts"
    )
