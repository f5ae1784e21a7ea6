"""Incremental scoring: each row is scored once, on arrival, as of the end of its `load_date`.

Loads must contain complete load dates and arrive in ascending order. A load with several dates
produces the same scores as loading those dates one at a time.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.detector.scoring import Detector
from loglens.incremental import pruning
from loglens.incremental.pruning import CELL, Reach
from loglens.operators import features
from loglens.operators.cleaning import fill_numeric, normalize_missing_values
from loglens.operators.timeline import SPAN_MICROS, Timelines
from loglens.schema import (
    IP_COLUMN,
    LOAD_DATE,
    ROW_ID,
    TIMESTAMP_COLUMN,
    require_columns,
)
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Table

SCORES = Table("scores")
HISTORY = Table("history", partition_by="date")

# The latest timestamp per address and date, which is enough to compute long gaps. A row's partition
# is derived from `gap_days`, an upper bound on the days to the address's next date (null if unknown).
LAST_SEEN = Table("last_seen", key=(IP_COLUMN, "date", CELL), partition_by=CELL)

# Each load date in a pass adds a few window columns, but no rows to the shuffle.
LOAD_DATES_PER_PASS = 12


def merge_scores(commit: Commit, load: DataFrame, detector: Detector) -> None:
    """Append the `score` and `prediction` of every row in the load to the scores table."""
    require_columns(load, [ROW_ID, LOAD_DATE, "timestamp", "user", "ip"])
    prepared_df = features.with_row_features(normalize_missing_values(load))
    events_df = prepared_df.select(
        ROW_ID, LOAD_DATE, TIMESTAMP_COLUMN, "date", IP_COLUMN, "user"
    )
    new_df, history_df = _append_and_mark_new(commit, HISTORY, events_df)
    load_scope = Reach.of(new_df)
    history_df = load_scope.of_addresses(history_df)
    last_seen_df = _merge_last_seen(commit, new_df, load_scope)

    is_lookback_only = set(detector.features) <= set(features.LOOKBACK_FEATURES)
    load_dates = sorted(pruning.distinct_days(new_df, F.col(LOAD_DATE))) or [None]
    for date_batch in batched(
        load_dates, LOAD_DATES_PER_PASS if is_lookback_only else 1
    ):
        should_score = F.col("is_new") & pruning.date_in_days(
            F.col(LOAD_DATE), date_batch
        )
        if is_lookback_only:
            features_df = _compute_lookback_features(
                new_df.where(should_score), history_df, last_seen_df, date_batch
            )
        else:
            features_df = _compute_full_history_features(history_df, *date_batch)
        to_score_df = fill_numeric(
            features.with_ipv4_validity(
                features.with_time_parts(features_df.where(should_score))
            )
        )
        commit.write(
            SCORES,
            detector.apply(to_score_df).select(
                ROW_ID, LOAD_DATE, "score", "prediction"
            ),
        )


def _append_and_mark_new(
    commit: Commit, table: Table, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append `df` and return the new rows and the full updated table, both with an `is_new` flag."""
    stored_df = commit.before(table)
    written_df = commit.write(table, df)
    new_df = written_df.withColumn("is_new", F.lit(True))
    if stored_df is None:
        return new_df, new_df
    return new_df, new_df.unionByName(stored_df.withColumn("is_new", F.lit(False)))


def _merge_last_seen(commit: Commit, new_df: DataFrame, load_scope: Reach) -> DataFrame:
    """Upsert the new rows' latest timestamps; return them per load date, plus nearby stored rows."""
    last_seen_df = (
        new_df.dropna(subset=TIMESTAMP_COLUMN)
        .groupBy(IP_COLUMN, "date", LOAD_DATE)
        .agg(F.max(TIMESTAMP_COLUMN).alias(TIMESTAMP_COLUMN))
    )
    last_seen_df = last_seen_df.withColumns(
        {"gap_days": F.lit(None).cast("int"), CELL: F.lit(None).cast("string")}
    )
    stored_df = commit.before(LAST_SEEN)
    if stored_df is not None:
        nearby_df = stored_df.where(
            load_scope.in_cells_near(pruning.distinct_days(new_df, F.col("date")))
        )
        last_seen_df = last_seen_df.unionByName(load_scope.of_addresses(nearby_df))
    last_seen_df = materialize(last_seen_df)

    next_date = F.lead("date").over(Window.partitionBy(IP_COLUMN).orderBy("date"))
    changed_df = (
        last_seen_df.groupBy(IP_COLUMN, "date")
        .agg(
            *[F.max(name).alias(name) for name in (LOAD_DATE, TIMESTAMP_COLUMN, CELL)],
            F.max("gap_days").alias("old_gap"),
            F.bool_or(F.col(CELL).isNull()).alias("has_news"),
        )
        .withColumn("gap_days", F.least("old_gap", F.datediff(next_date, "date")))
        .where(F.col("has_news") | ~F.col("gap_days").eqNullSafe(F.col("old_gap")))
        .select(last_seen_df.columns)
    )
    upserts_df = changed_df.withColumn(
        CELL, pruning.gap_cell(F.col("date"), F.col("gap_days"))
    )
    commit.write(
        LAST_SEEN, upserts_df, remove=changed_df.where(F.col(CELL).isNotNull())
    )
    return last_seen_df.drop("gap_days", CELL)


def _compute_lookback_features(
    to_score_df: DataFrame,
    history_df: DataFrame,
    last_seen_df: DataFrame,
    load_dates: Sequence[pruning.Day],
) -> DataFrame:
    """Compute time since the previous event and the ten-minute count, as of each row's load date.

    Only event dates that overlap a lookback window are read in full. Other dates are represented
    by their last-seen rows, which can be the previous event but never fall inside a window.
    """
    days = pruning.distinct_days(
        to_score_df,
        F.col("date"),
        pruning.date_at(F.col(TIMESTAMP_COLUMN), -SPAN_MICROS),
    )
    is_lookback_date = pruning.date_in_days(F.col("date"), days)
    other_dates_df = last_seen_df.where(~is_lookback_date).withColumn(
        "is_new", F.lit(False)
    )
    events_df = (
        history_df.where(is_lookback_date)
        .drop("user")
        .unionByName(other_dates_df, allowMissingColumns=True)
    )

    load_date_col = F.col(LOAD_DATE)
    as_of_dates = {
        f"load{index}_row": pruning.as_date(day) for index, day in enumerate(load_dates)
    }

    def select_for_load_date(column_template: str) -> Column:
        return F.coalesce(
            *[
                F.when(load_date_col == day, F.col(column_template.format(name)))
                for name, day in as_of_dates.items()
            ]
        )

    return (
        Timelines.of(events_df, IP_COLUMN)
        .with_neighbours(
            {name: load_date_col <= day for name, day in as_of_dates.items()}
        )
        .rows()
        .select(
            *events_df.columns,
            select_for_load_date("secs_since_prev_{}").alias("secs_since_prev_event"),
            select_for_load_date("{}s_prev_10min").alias("events_prev_10min"),
        )
    )


def _compute_full_history_features(
    history_df: DataFrame, load_date: pruning.Day
) -> DataFrame:
    """Compute all features as of `load_date`, for detectors that use totals or lookahead features."""
    snapshot_df = history_df.where(F.col(LOAD_DATE) <= pruning.as_date(load_date))
    return features.with_address_activity(features.with_time_parts(snapshot_df))
