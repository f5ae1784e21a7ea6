"""Per-key totals and rolling time-window features, keyed by IP address or account.

Non-skewed keys use window functions that all share one shuffle. The few skewed keys that are too
large for one task use a separate path, in which no step processes all rows of a key together:

* totals are aggregated in a single pass and broadcast-joined back;
* rows are pre-aggregated to one count per timestamp, a cumulative sum is computed over time slice
  by slice, and each timestamp looks up that sum at both bounds of its time window.

A timestamp with too many rows is split further by `row_id`. On both paths, a rolling count is the
difference of two cumulative sums, so a burst costs no more than the same rows spread over a month.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numbers import flag, null_to_zero
from loglens.functions.times import MICROS_PER_MINUTE, seconds_between
from loglens.operators import running
from loglens.operators.skew import (
    SlicePlan,
    skew_threshold,
    repartition_if_needed,
    plan_slices,
    shuffle_partitions,
    sort_key,
    min_required_tasks,
)
from loglens.schema import ROW_ID, TIMESTAMP_COLUMN
from loglens.sources.scratch import materialize

SPAN_MINUTES = 10
SPAN_MICROS = SPAN_MINUTES * MICROS_PER_MINUTE

# Columns that `Timelines.with_neighbours` adds by default.
NEIGHBOUR_COLUMNS = (
    "secs_since_prev_event",
    "secs_to_next_event",
    "events_prev_10min",
    "events_next_10min",
)

_MICROS = "_micros"
_SLICE = "_timeline_slice"
_FOLLOWING = "_following"

# Marker types, in the order they sort when their times are equal.
_SPAN_START, _INSTANT, _SPAN_END = 0, 1, 2


class _CounterColumns:
    """Intermediate column names for one counter, such as events or errors."""

    def __init__(self, name: str):
        self.noun = name
        self.weight = (
            f"_{name}_weight"  # matching rows represented by this row or timestamp
        )
        self.so_far = f"_{name}_so_far"  # cumulative count, including the current row
        self.expired = f"_{name}_expired"  # cumulative count before the window start
        self.reached = f"_{name}_reached"  # cumulative count at the window end
        self.previous = f"_{name}_previous"  # timestamp of the previous matching row
        self.columns = (
            self.weight,
            self.so_far,
            self.expired,
            self.reached,
            self.previous,
        )

    def time_if_counted(self) -> Column:
        return F.when(F.col(self.weight) > 0, F.col(_MICROS))


class _KeyAggregate(NamedTuple):
    """An aggregate over a skewed key; `reading` derives each row's `name` column from it."""

    name: str
    aggregate: Column
    reading: Column


@dataclass(frozen=True)
class Timelines:
    """Log rows partitioned by key and ordered by (`timestamp_parsed`, `row_id`) within each key.

    Create with `Timelines.of`, chain the `with_` methods and call `rows` to get the result.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    oversized_input: DataFrame | None = None
    slicing: SlicePlan | None = None
    totals: tuple[_KeyAggregate, ...] = ()

    @classmethod
    def of(
        cls, logs: DataFrame, *keys: str, sizes: DataFrame | None = None
    ) -> "Timelines":
        """Partition a log that has `row_id` and `timestamp_parsed` by non-null key columns.

        `sizes` holds each key's `xxhash64` as `hash` and an upper bound on its rows as `count`.
        If provided, the log is not counted and only keys above the skew threshold are sampled.
        """
        logs = logs.withColumn(_MICROS, F.unix_micros(TIMESTAMP_COLUMN))
        n_rows, candidates_df = (
            (logs.count(), logs)
            if sizes is None
            else _find_skewed_keys(logs, keys, sizes)
        )
        slice_plan = plan_slices(
            candidates_df, keys, [F.col(_MICROS), F.col(ROW_ID)], n_rows
        )
        if slice_plan is None:
            return cls(keys, repartition_if_needed(logs, keys, n_rows))
        non_skewed_df = repartition_if_needed(
            logs.where(~slice_plan.is_oversized), keys, n_rows
        )
        skewed_df = materialize(
            slice_plan.with_slice_number(logs.where(slice_plan.is_oversized), _SLICE)
        )
        return cls(keys, non_skewed_df, skewed_df, skewed_df, slice_plan)

    def rows(self) -> DataFrame:
        """Return all input rows with the added columns."""
        if self.oversized is None:
            return self.ordinary.drop(_MICROS)
        skewed_df = self.oversized
        if self.totals:
            agg_exprs = [total.aggregate.alias(total.name) for total in self.totals]
            output_exprs = {total.name: total.reading for total in self.totals}
            # Safe to broadcast: skewed keys never outnumber the tasks, regardless of log size.
            totals_df = F.broadcast(
                self.oversized_input.groupBy(*self.keys).agg(*agg_exprs)
            )
            joined_df = skewed_df.drop(*output_exprs).join(
                totals_df, list(self.keys), "left"
            )
            skewed_df = joined_df.withColumns(output_exprs)
        return self.ordinary.unionByName(skewed_df.drop(_SLICE)).drop(_MICROS)

    def with_neighbours(
        self,
        subsets: Mapping[str, Column] | None = None,
        span_minutes: int = SPAN_MINUTES,
    ) -> "Timelines":
        """Add rolling counts and time gaps, all of which are null for rows without a timestamp.

        `events_prev_10min` and `events_next_10min`, named after `span_minutes`, count the key's
        preceding and following rows within that many minutes, inclusive. `secs_since_prev_event`
        and `secs_to_next_event` are the gaps to the adjacent rows, or null if there is none.

        Each entry of `subsets` does the same for rows matching its condition. For example, an entry
        named `error` adds `errors_prev_10min`, `errors_next_10min` and `secs_since_prev_error`.
        """
        span_micros = span_minutes * MICROS_PER_MINUTE
        conditions = {"event": F.lit(True), **(subsets or {})}
        counters = [_CounterColumns(name) for name in conditions]
        has_timestamp = F.col(_MICROS).isNotNull()
        weights = {
            counter.weight: flag(has_timestamp & conditions[counter.noun])
            for counter in counters
        }

        sums_df = _sum_by_window(
            self.ordinary.withColumns(weights), self.keys, counters, span_micros
        )
        result = replace(
            self, ordinary=_with_neighbour_columns(sums_df, counters, span_minutes)
        )
        if self.oversized is None:
            return result
        counts_df = _aggregate_by_timestamp(
            self.oversized_input.withColumns(weights), self.keys, counters
        )
        cumulative_df = _cumulative_counts_by_timestamp(
            counts_df, self.keys, counters, span_micros, self.slicing
        )
        weighted_df = self.oversized.withColumns(weights)
        sums_df = _sum_by_timestamp(
            weighted_df, cumulative_df, self.keys, counters, self.slicing.n_rows
        )
        return replace(
            result, oversized=_with_neighbour_columns(sums_df, counters, span_minutes)
        )

    def with_count(self, name: str) -> "Timelines":
        """Add the row count per key."""
        non_skewed_df = self.ordinary.withColumn(
            name, F.count("*").over(Window.partitionBy(*self.keys))
        )
        return self._with_total(
            non_skewed_df, _KeyAggregate(name, F.count("*"), F.col(name))
        )

    def with_count_per(self, name: str, group_col: str, n_values: int) -> "Timelines":
        """Add the row count per key and `group_col`, which must be null or in `range(n_values)`."""
        group_count = F.count("*").over(Window.partitionBy(*self.keys, group_col))
        non_skewed_df = self.ordinary.withColumn(
            name, F.when(F.col(group_col).isNotNull(), group_count)
        )
        counts = F.array(
            *[F.count_if(F.col(group_col) == value) for value in range(n_values)]
        )
        return self._with_total(
            non_skewed_df, _KeyAggregate(name, counts, F.get(name, group_col))
        )

    def with_distinct_count(self, name: str, value_col: str) -> "Timelines":
        """Add the number of distinct non-null values of `value_col` per key."""
        key_window = Window.partitionBy(*self.keys)
        rank = F.dense_rank().over(key_window.orderBy(F.asc_nulls_last(value_col)))
        non_skewed_df = self.ordinary.withColumn(
            name, F.when(F.col(value_col).isNull(), 0).otherwise(rank).cast("long")
        ).withColumn(name, F.max(name).over(key_window))
        return self._with_total(
            non_skewed_df, _KeyAggregate(name, F.count_distinct(value_col), F.col(name))
        )

    def _with_total(
        self, non_skewed_df: DataFrame, total: _KeyAggregate
    ) -> "Timelines":
        return replace(self, ordinary=non_skewed_df, totals=(*self.totals, total))


def _find_skewed_keys(
    logs: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> tuple[int, DataFrame]:
    """Return the total row count and the rows of skewed keys; such keys are fewer than the tasks."""
    n_rows = sizes.agg(F.sum("count")).first()[0] or 0
    skewed_keys = sizes.where(
        F.col("count") > skew_threshold(logs.sparkSession, n_rows)
    ).collect()
    return n_rows, logs.where(F.xxhash64(*keys).isin([key.hash for key in skewed_keys]))


def _sum_by_window(
    df: DataFrame,
    keys: Sequence[str],
    counters: Sequence[_CounterColumns],
    span_micros: int,
) -> DataFrame:
    """Add the intermediate columns for non-skewed keys. Every frame starts at the key's first row."""
    row_window = Window.partitionBy(*keys).orderBy(_MICROS, ROW_ID)
    time_window = Window.partitionBy(*keys).orderBy(_MICROS)
    before_start_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -span_micros - 1
    )
    through_end_frame = time_window.rangeBetween(Window.unboundedPreceding, span_micros)
    row_exprs = {_FOLLOWING: F.lead(_MICROS).over(row_window)}
    range_exprs = {}
    for counter in counters:
        total = F.sum(counter.weight)
        row_exprs[counter.so_far] = total.over(running.cumulative_frame(row_window))
        row_exprs[counter.previous] = F.last(counter.time_if_counted(), True).over(
            running.preceding_rows_frame(row_window)
        )
        range_exprs[counter.expired] = null_to_zero(total.over(before_start_frame))
        range_exprs[counter.reached] = total.over(through_end_frame)
    # Applying the windows in this order lets the second reuse the sort from the first.
    return df.withColumns(row_exprs).withColumns(range_exprs)


def _aggregate_by_timestamp(
    df: DataFrame, keys: Sequence[str], counters: Sequence[_CounterColumns]
) -> DataFrame:
    """Sum the weights per key and timestamp, and per slice if a timestamp spans several."""
    weight_sums = [F.sum(counter.weight).alias(counter.weight) for counter in counters]
    return (
        df.where(F.col(_MICROS).isNotNull())
        .groupBy(*keys, _SLICE, _MICROS)
        .agg(*weight_sums)
    )


def _plan_marker_slices(
    row_plan: SlicePlan, marker_sort_key: Column, span_micros: int
) -> SlicePlan:
    """Plan marker slices by shifting the row boundaries by the marker offsets, to avoid resampling."""
    row_boundaries = {
        (boundary["k0"], boundary["k1"])
        for boundary in map(json.loads, row_plan.cuts)
        if "k1" in boundary
    }
    shifted = {
        (key_hash, time + offset)
        for key_hash, time in row_boundaries
        for offset in (-span_micros, 0, span_micros)
    }
    boundaries = [
        json.dumps({"k0": key_hash, "k1": time})
        for key_hash, time in sorted(shifted)[::3]
    ]
    return SlicePlan(F.lit(True), marker_sort_key, boundaries, row_plan.n_rows)


def _cumulative_counts_by_timestamp(
    counts_df: DataFrame,
    keys: Sequence[str],
    counters: Sequence[_CounterColumns],
    span_micros: int,
    slice_plan: SlicePlan,
) -> DataFrame:
    """Compute the intermediate columns for each timestamp, as of just before its first row.

    Each timestamp is exploded into three markers: one with its weight, and two with zero weight at
    the start and end of its time window. A single cumulative sum per key in time order then yields
    all three counts, regardless of which slices the markers fall in.
    """
    marker = F.col("_mark")

    def when_marker(marker_type: int, value: Column) -> Column:
        return F.when(marker == marker_type, value)

    markers_df = counts_df.withColumn(
        "_mark", F.explode(F.lit([_SPAN_START, _INSTANT, _SPAN_END]))
    ).withColumns(
        {
            c.weight: null_to_zero(when_marker(_INSTANT, F.col(c.weight)))
            for c in counters
        }
    )
    marker_time = F.col(_MICROS) + (marker - _INSTANT).cast("long") * span_micros

    running_exprs = {
        _FOLLOWING: running.next_non_null(when_marker(_INSTANT, F.col(_MICROS)))
    }
    output_exprs = {_FOLLOWING: when_marker(_INSTANT, F.col(_FOLLOWING))}
    for counter in counters:
        weight = F.col(counter.weight)
        cumulative_count = F.col(counter.so_far)
        running_exprs[counter.so_far] = running.running_sum(weight)
        running_exprs[counter.previous] = running.previous_non_null(
            counter.time_if_counted()
        )
        output_exprs[counter.expired] = when_marker(_SPAN_START, cumulative_count)
        output_exprs[counter.so_far] = when_marker(_INSTANT, cumulative_count - weight)
        output_exprs[counter.reached] = when_marker(_SPAN_END, cumulative_count)
        output_exprs[counter.previous] = when_marker(_INSTANT, F.col(counter.previous))
    slice_plan = _plan_marker_slices(
        slice_plan, sort_key([F.xxhash64(*keys), marker_time]), span_micros
    )
    sums_df = running.with_running(
        markers_df,
        keys,
        [marker_time, marker, F.col(_SLICE)],
        running_exprs,
        slice_plan,
    )
    # Rows joined to this aggregate inherit its partitioning.
    return (
        repartition_if_needed(sums_df, [*keys, _SLICE, _MICROS], slice_plan.n_rows)
        .groupBy(*keys, _SLICE, _MICROS)
        .agg(*[F.max(expr).alias(name) for name, expr in output_exprs.items()])
    )


def _sum_by_timestamp(
    df: DataFrame,
    cumulative_df: DataFrame,
    keys: Sequence[str],
    counters: Sequence[_CounterColumns],
    n_rows: int,
) -> DataFrame:
    """Add the intermediate columns for skewed keys: per-timestamp values adjusted for tied rows."""
    join_keys = [*keys, _SLICE, _MICROS]
    tie_window = Window.partitionBy(*join_keys).orderBy(ROW_ID)
    columns = {_FOLLOWING: F.coalesce(F.lead(_MICROS).over(tie_window), _FOLLOWING)}
    for counter in counters:
        tied_count = F.sum(counter.weight).over(running.cumulative_frame(tie_window))
        prev_tied_time = F.last(counter.time_if_counted(), True).over(
            running.preceding_rows_frame(tie_window)
        )
        columns[counter.so_far] = F.col(counter.so_far) + tied_count
        columns[counter.previous] = F.coalesce(prev_tied_time, counter.previous)
    spark = df.sparkSession
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce slices.
    repartitioned_df = df.repartition(
        max(shuffle_partitions(spark), min_required_tasks(spark, n_rows)), *join_keys
    )
    return repartitioned_df.join(cumulative_df, join_keys, "left").withColumns(columns)


def _with_neighbour_columns(
    sums_df: DataFrame, counters: Sequence[_CounterColumns], minutes: int
) -> DataFrame:
    micros = F.col(_MICROS)
    has_timestamp = micros.isNotNull()
    columns = {"secs_to_next_event": seconds_between(micros, F.col(_FOLLOWING))}
    for counter in counters:
        weight, cumulative_count, count_before_start, count_at_end, prev_time = map(
            F.col, counter.columns
        )
        columns[f"secs_since_prev_{counter.noun}"] = seconds_between(prev_time, micros)
        columns[f"{counter.noun}s_prev_{minutes}min"] = F.when(
            has_timestamp, cumulative_count - weight - count_before_start
        )
        columns[f"{counter.noun}s_next_{minutes}min"] = F.when(
            has_timestamp, count_at_end - cumulative_count
        )
    intermediate_cols = [name for counter in counters for name in counter.columns]
    return sums_df.withColumns(columns).drop(_FOLLOWING, *intermediate_cols)
