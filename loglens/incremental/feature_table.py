"""An incremental feature table, equivalent to `build_features` over all rows loaded so far.

One new row changes the totals for every row with the same IP and may change the peak-hour flag
across the table, so a denormalised table would be rewritten on every load. Instead, gaps and
ten-minute counts are upserted per `row_id`, totals are upserted per IP, and the two are joined on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.concurrency import run_concurrently
from loglens.functions.times import HOURS_PER_DAY
from loglens.incremental import neighbours, totals
from loglens.operators import features
from loglens.operators.cleaning import fill_numeric
from loglens.operators.skew import join_group_totals
from loglens.schema import (
    IP_COLUMN,
    LOG_COLUMNS,
    ROW_ID,
    TIMESTAMP_COLUMN,
    require_columns,
)
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Store

_ROWS_BY_HOUR = tuple(f"rows_at_{hour:02d}" for hour in range(HOURS_PER_DAY))


def merge_features(commit: Commit, load: DataFrame) -> None:
    """Insert the load's rows and update the affected features, skipping rows already stored."""
    require_columns(load, [ROW_ID, *LOG_COLUMNS])
    df = features.with_row_features(load).select(
        ROW_ID, TIMESTAMP_COLUMN, "date", "hour", IP_COLUMN, "user"
    )
    df = materialize(df)
    bounds = neighbours.compute_load_bounds(df)
    existing_ids_df = neighbours.find_existing_ids(commit, df, bounds)
    if existing_ids_df is not None:
        df = materialize(df.join(existing_ids_df, ROW_ID, "anti"))
        bounds = neighbours.compute_load_bounds(df)
    hour_conditions = {
        name: F.col("hour") == hour for hour, name in enumerate(_ROWS_BY_HOUR)
    }
    run_concurrently(
        df.sparkSession,
        lambda: neighbours.merge_neighbours(commit, df, bounds),
        lambda: totals.merge_totals(commit, df, bounds, also=hour_conditions),
    )


def read_features(store: Store) -> DataFrame:
    """Read the feature table: `row_id`, `timestamp_parsed` and the derived columns."""
    ip_totals_df = materialize(
        store.read(totals.TOTALS).select(
            IP_COLUMN,
            "count_per_ip",
            "unique_users_per_ip",
            F.array(*_ROWS_BY_HOUR).alias("rows_by_hour"),
        )
    )
    hour_counts_df = (
        ip_totals_df.select(F.posexplode("rows_by_hour").alias("hour", "n_rows"))
        .groupBy("hour")
        .agg(F.sum("n_rows").alias("count"))
    )
    joined_df = join_group_totals(
        neighbours.read_neighbours(store),
        ip_totals_df,
        IP_COLUMN,
        "count_per_ip",
        spread_by=ROW_ID,
    )
    features_df = (
        features.with_ipv4_validity(features.with_time_parts(joined_df))
        .withColumn("events_per_ip_hour", F.get("rows_by_hour", "hour"))
        .transform(features.with_peak_hour_flag, hour_counts_df)
    )
    return fill_numeric(
        features_df.select(ROW_ID, TIMESTAMP_COLUMN, *features.DERIVED_COLUMNS)
    )
