"""Incrementally update each row's time gaps and ten-minute event counts as new rows arrive.

A new row affects the rows within ten minutes of it, plus its previous and next rows at any
distance. The former are in the date partitions that the load touches. The latter are either there
too, or are the first or last row for their IP on another date. Those edge rows are also stored in
a much smaller table, partitioned by the extent of their gaps, to avoid scanning the full history.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import MICROS_PER_DAY, seconds_between
from loglens.incremental import pruning
from loglens.incremental.pruning import (
    CELL,
    Day,
    Reach,
    date_at,
    distinct_days,
    date_in_days,
)
from loglens.operators.cleaning import fill_numeric
from loglens.operators.timeline import NEIGHBOUR_COLUMNS, SPAN_MICROS, Timelines
from loglens.schema import IP_COLUMN, ROW_ID, TIMESTAMP_COLUMN
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Store, Table

# `row_id` is unique on its own. The date and IP are immutable and are in the key for pruning.
_KEY = (ROW_ID, "date", IP_COLUMN)
ROWS = Table("rows", key=_KEY, partition_by="date")
DAY_EDGES = Table("day_edges", key=(*_KEY, CELL), partition_by=CELL)

# Reading a table without its key avoids a shuffle, but also returns superseded row versions.
_ROW_VERSIONS = replace(ROWS, key=())
_EDGE_VERSIONS = replace(DAY_EDGES, key=())

_COLUMNS = (*_KEY, TIMESTAMP_COLUMN, *NEIGHBOUR_COLUMNS)
_GAPS = ("secs_since_prev_event", "secs_to_next_event")


def compute_load_bounds(df: DataFrame) -> Reach:
    """Return a load's pruning bounds: its IPs, event dates, and window start and end dates."""
    event_time = F.col(TIMESTAMP_COLUMN)
    window_dates = {
        "span_start": date_at(event_time, -SPAN_MICROS),
        "span_end": date_at(event_time, SPAN_MICROS),
    }
    return Reach.of(df.withColumns(window_dates), ["date", *window_dates])


def find_existing_ids(commit: Commit, df: DataFrame, bounds: Reach) -> DataFrame | None:
    """Return the `row_id`s in `df` already stored under any of its dates, or None if there are none."""
    existing_df = commit.before(_ROW_VERSIONS)
    if existing_df is None:
        return None
    pruned_df = existing_df.where(
        date_in_days(F.col("date"), distinct_days(bounds.dates, F.col("date")))
    )
    ids_df = materialize(df.select(ROW_ID).join(pruned_df, ROW_ID, "semi"))
    return None if ids_df.isEmpty() else ids_df


def merge_neighbours(commit: Commit, df: DataFrame, bounds: Reach) -> None:
    """Insert new rows and update the stored rows that they affect.

    `df` must have the parsed timestamp, `date` and IP columns; `bounds` is `compute_load_bounds(df)`.
    """
    new_df = df.select(*_KEY, TIMESTAMP_COLUMN)
    if commit.before(ROWS) is None:
        upserts_df = (
            Timelines.of(new_df, IP_COLUMN, sizes=bounds.sizes).with_neighbours().rows()
        )
        upserts_df = upserts_df.withColumn("old_cell", F.lit(None).cast("string"))
    else:
        days = distinct_days(bounds.dates, F.col("span_start"), F.col("span_end")) - {
            None
        }
        affected_df = _read_affected_rows(commit, bounds, days, ROWS, DAY_EDGES)
        sizes_df = bounds.sizes_with(
            _read_affected_rows(commit, bounds, days, _ROW_VERSIONS, _EDGE_VERSIONS)
        )
        upserts_df = _compute_upserts(new_df, affected_df, sizes_df)
    written_df = commit.write(
        ROWS, upserts_df.select(*_COLUMNS, "old_cell", _edge_cell().alias(CELL))
    )
    old_cell = F.col("old_cell")
    stale_edges_df = written_df.where(
        old_cell.isNotNull() & ~old_cell.eqNullSafe(F.col(CELL))
    )
    commit.write(
        DAY_EDGES,
        written_df.where(F.col(CELL).isNotNull()).select(*_COLUMNS, CELL),
        remove=stale_edges_df.withColumn(CELL, old_cell),
    )


def read_neighbours(store: Store) -> DataFrame:
    """Read each row's IP, timestamp, gaps and counts, filling null gaps and counts with 0."""
    return fill_numeric(
        store.read(ROWS).select(ROW_ID, IP_COLUMN, TIMESTAMP_COLUMN, *NEIGHBOUR_COLUMNS)
    )


def _edge_cell() -> Column:
    """Return the `DAY_EDGES` partition value for an IP's first or last row of a day, otherwise null."""
    micros_of_day = F.pmod(F.unix_micros(TIMESTAMP_COLUMN), F.lit(MICROS_PER_DAY))
    has_earlier = F.col("secs_since_prev_event") <= seconds_between(
        F.lit(0), micros_of_day
    )
    has_later = F.col("secs_to_next_event") < seconds_between(
        micros_of_day, F.lit(MICROS_PER_DAY)
    )
    is_edge = F.col(TIMESTAMP_COLUMN).isNotNull() & ~F.coalesce(
        has_earlier & has_later, F.lit(False)
    )
    has_both_gaps = F.col(_GAPS[0]).isNotNull() & F.col(_GAPS[1]).isNotNull()
    max_gap_days = F.when(has_both_gaps, F.greatest(*_GAPS) / pruning.SECONDS_PER_DAY)
    return F.when(is_edge, pruning.gap_cell(F.col("date"), max_gap_days))


def _read_affected_rows(
    commit: Commit, bounds: Reach, days: set[Day], row_table: Table, edge_table: Table
) -> DataFrame:
    """Read the stored rows that the new rows may change or depend on."""
    is_affected_date = date_in_days(F.col("date"), days)
    same_dates_df = commit.before(row_table).where(is_affected_date).select(*_COLUMNS)
    edges_df = (
        commit.before(edge_table)
        .where(bounds.in_cells_near(days) & ~is_affected_date)
        .drop(CELL)
    )
    return bounds.of_addresses(same_dates_df.unionByName(edges_df))


def _compute_upserts(
    new_df: DataFrame, affected_df: DataFrame, sizes_df: DataFrame
) -> DataFrame:
    """Return the new rows plus the stored rows whose values have changed."""
    existing_df = affected_df.select(
        *_KEY,
        TIMESTAMP_COLUMN,
        F.struct(*NEIGHBOUR_COLUMNS).alias("stored"),
        _edge_cell().alias("old_cell"),
    )
    old_values = F.col("stored")
    combined_df = (
        Timelines.of(
            new_df.unionByName(existing_df, allowMissingColumns=True),
            IP_COLUMN,
            sizes=sizes_df,
        )
        .with_neighbours({"arrival": old_values.isNull()})
        .rows()
    )
    # All neighbours of a new row are present here, but some neighbours of a stored row may be pruned.
    # So increment its stored counts by the new rows in its window, and only let its gaps decrease.
    updated_cols = {name: F.least(name, old_values[name]) for name in _GAPS}
    for window_name in ("prev_10min", "next_10min"):
        updated_count = old_values[f"events_{window_name}"] + F.col(
            f"arrivals_{window_name}"
        )
        updated_cols[f"events_{window_name}"] = F.coalesce(
            updated_count, f"events_{window_name}"
        )
    return combined_df.withColumns(updated_cols).where(
        ~F.struct(*NEIGHBOUR_COLUMNS).eqNullSafe(old_values)
    )
