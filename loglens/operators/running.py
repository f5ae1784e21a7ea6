"""Ranks, running sums and lag/lead values that scale to skewed groups.

A plain window sorts each group in one task. Here an oversized group is range-partitioned into
consecutive slices. The window is evaluated per slice and then adjusted by an offset from the other
slices, computed by running the same window over one aggregated row per slice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from loglens.functions.numbers import null_to_zero
from loglens.operators.skew import SlicePlan, repartition_if_needed, plan_slices

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    carried_over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the whole partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value within its group, including the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(cumulative_frame(window)),
        slice_summary=F.sum(value),
        carried_over=lambda slice_sums, window: null_to_zero(
            F.sum(slice_sums).over(preceding_rows_frame(window))
        ),
        combine=operator.add,
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of a value over the whole group."""

    def sum_over_partition(col: Column, window: WindowSpec) -> Column:
        return F.sum(col).over(full_partition_frame(window))

    return SlicedWindowFunction(
        within_slice=lambda window: sum_over_partition(value, window),
        slice_summary=F.sum(value),
        carried_over=sum_over_partition,
        combine=lambda _, group_total: group_total,
    )


def previous_non_null(monotonic_col: Column) -> SlicedWindowFunction:
    """Return the previous non-null value of a column that is non-decreasing in window order."""

    def lag_non_null(value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(preceding_rows_frame(window))

    return SlicedWindowFunction(
        lambda window: lag_non_null(monotonic_col, window),
        F.max(monotonic_col),
        lag_non_null,
        F.coalesce,
    )


def next_non_null(monotonic_col: Column) -> SlicedWindowFunction:
    """Return the next non-null value of a column that is non-decreasing in window order."""

    def lead_non_null(value: Column, window: WindowSpec) -> Column:
        # `lead` with ignore-nulls runs in linear time; an unbounded following frame is quadratic.
        return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True)).over(
            window
        )

    return SlicedWindowFunction(
        lambda window: lead_non_null(monotonic_col, window),
        F.min(monotonic_col),
        lead_non_null,
        F.coalesce,
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Mapping[str, SlicedWindowFunction],
    slice_plan: SlicePlan | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted by `order`, ascending with nulls first.

    The input is shuffled once. It is also scanned to aggregate the slices and, unless `slice_plan`
    is given, to plan them, so an input that is expensive to compute should be materialized first.
    """

    def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window_cols = {
            name: spec.within_slice(window) for name, spec in columns.items()
        }
        return repartition_if_needed(df, partition_cols, n_rows).withColumns(
            window_cols
        )

    n_rows = slice_plan.n_rows if slice_plan else rows.count()
    slice_plan = slice_plan or plan_slices(rows, keys, order, n_rows)
    if slice_plan is None:
        return apply_window(rows, *keys)

    sliced_df = slice_plan.with_slice_number(rows, _SLICE)
    offset = F.col("_carry")
    adjusted_cols = {
        name: F.when(offset.isNull(), F.col(name)).otherwise(
            spec.combine(F.col(name), offset[name])
        )
        for name, spec in columns.items()
    }
    # Safe to broadcast: there is one row per slice, and `plan_slices` bounds the number of slices.
    offsets_df = F.broadcast(
        _compute_slice_offsets(sliced_df.where(slice_plan.is_oversized), keys, columns)
    )
    return (
        apply_window(sliced_df, *keys, _SLICE)
        .join(offsets_df, _slice_id(keys) == F.col("_slice_id"), "left")
        .withColumns(adjusted_cols)
        .drop(_SLICE, "_slice_id", "_carry")
    )


def order_values_at_offset(
    rows: DataFrame, order: Sequence[Column], offset: int
) -> Row:
    """Return the `order` values of the row at the 0-based `offset` in that sort order.

    Only the slice containing the row is shuffled and sorted; the others are just counted.
    """
    sort_keys_df = rows.select(
        *[value.alias(f"k{index}") for index, value in enumerate(order)]
    )
    sort_cols = sort_keys_df.columns
    slice_plan = plan_slices(sort_keys_df, [], [F.col(name) for name in sort_cols])
    if slice_plan is None:
        sliced_df = sort_keys_df.withColumn(_SLICE, F.lit(0))
    else:
        sliced_df = slice_plan.with_slice_number(sort_keys_df, _SLICE)
    for slice_number, size in sorted(sliced_df.groupBy(_SLICE).count().collect()):
        if offset < size:
            break
        offset -= size
    else:
        raise ValueError("The table has too few rows")
    # `explode` blocks predicate pushdown, which would inline the whole binary search in the filter.
    return (
        sliced_df.withColumn(_SLICE, F.explode(F.array(_SLICE)))
        .where(F.col(_SLICE) == slice_number)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(_SLICE).orderBy(*sort_cols))
        )
        .where(F.col("rank") == offset + 1)
        .select(*sort_cols)
        .collect()[0]
    )


def _slice_id(keys: Sequence[str]) -> Column:
    # Wrapping the join keys in a struct makes the join null-safe.
    return F.struct(*keys, _SLICE)


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute each slice's offset from per-slice aggregates of the other slices in its group."""
    # Partitioning by a constant avoids Spark's single-partition warning when there are no keys.
    slice_aggs = [F.first(F.lit(0)).alias("_constant")]
    slice_aggs += [spec.slice_summary.alias(name) for name, spec in columns.items()]
    cross_slice_window = Window.partitionBy(*keys, "_constant").orderBy(_SLICE)
    offset_cols = [
        spec.carried_over(F.col(name), cross_slice_window).alias(name)
        for name, spec in columns.items()
    ]
    return (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(*slice_aggs)
        .select(
            _slice_id(keys).alias("_slice_id"), F.struct(*offset_cols).alias("_carry")
        )
    )
