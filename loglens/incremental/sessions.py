"""Incremental sessionization by IP address. Late-arriving rows may extend or merge sessions.

Spark's `session_window` is not used: it needs a watermark to evict state, which drops late rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numbers import flag
from loglens.functions.times import MICROS_PER_MINUTE, period_number, utc_date
from loglens.incremental.pruning import Reach, date_at, distinct_days, date_in_days
from loglens.operators.features import filter_timestamped_rows, with_address
from loglens.operators.running import preceding_rows_frame, cumulative_frame
from loglens.schema import IP_COLUMN, TIMESTAMP_COLUMN, require_columns
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Store, Table

SESSION_GAP_MICROS = 10 * MICROS_PER_MINUTE

_START, _END = "session_start", "session_end"

# Sessions are partitioned by end date. The few that span three or more dates use the null partition.
_END_DATE = "end_date"
SESSIONS = Table(
    "sessions", key=(IP_COLUMN, _START, _END, _END_DATE), partition_by=_END_DATE
)


def merge_sessions(commit: Commit, load: DataFrame) -> None:
    """Upsert the sessions of the load's timestamped rows and delete the sessions they supersede."""
    fragments_df = _build_session_fragments(load)
    stored_df = commit.before(SESSIONS)
    if stored_df is None:
        commit.write(
            SESSIONS,
            _with_end_date(_merge_fragments(_assign_session_numbers(fragments_df))),
        )
        return

    fragments_df = materialize(fragments_df)
    combined_df = fragments_df.withColumn("is_new", F.lit(True)).unionByName(
        _filter_candidate_sessions(stored_df, fragments_df).withColumn(
            "is_new", F.lit(False)
        )
    )
    has_new_rows = F.max("is_new").over(Window.partitionBy(IP_COLUMN, "number"))
    changed_df = materialize(
        _assign_session_numbers(combined_df)
        .withColumn("changed", has_new_rows)
        .where("changed")
    )
    commit.write(
        SESSIONS,
        _with_end_date(_merge_fragments(changed_df)),
        remove=_with_end_date(changed_df.where(~F.col("is_new"))),
    )


def read_sessions(store: Store) -> DataFrame:
    """Return every session with its IP address, start, end, row count and attack count."""
    return store.read(SESSIONS).drop(_END_DATE)


def _with_end_date(sessions_df: DataFrame) -> DataFrame:
    start_date = utc_date(F.col(_START))
    end_date = utc_date(F.col(_END))
    return sessions_df.withColumn(
        _END_DATE, F.when(F.datediff(end_date, start_date) <= 1, end_date)
    )


def _build_session_fragments(load: DataFrame) -> DataFrame:
    """Pre-aggregate rows into one fragment per address and tumbling window of the session gap.

    Rows in a window always share a session. This leaves at most 144 fragments per address and day
    to sort, regardless of row count.
    """
    events_df = with_address(
        filter_timestamped_rows(require_columns(load, ["is_attack"]))
    )
    fragments_df = events_df.select(
        IP_COLUMN,
        period_number(F.col(TIMESTAMP_COLUMN), SESSION_GAP_MICROS).alias("number"),
        F.col(TIMESTAMP_COLUMN).alias(_START),
        F.col(TIMESTAMP_COLUMN).alias(_END),
        F.lit(1).alias("n_rows"),
        flag(F.col("is_attack") == 1).alias("n_attacks"),
    )
    return _merge_fragments(fragments_df)


def _filter_candidate_sessions(
    stored_df: DataFrame, fragments_df: DataFrame
) -> DataFrame:
    """Return the stored sessions that may overlap a date on which a fragment could merge with them."""
    earliest_date = date_at(F.col(_START), -SESSION_GAP_MICROS)
    days = distinct_days(
        fragments_df, earliest_date, date_at(F.col(_END), SESSION_GAP_MICROS)
    )
    candidates_df = stored_df.where(
        date_in_days(F.col(_END_DATE), {None, *days, *(day + 1 for day in days)})
    )
    return Reach.of(fragments_df).of_addresses(candidates_df.drop(_END_DATE))


def _assign_session_numbers(fragments_df: DataFrame) -> DataFrame:
    """Assign the same `number` to all fragments of a session."""
    address_window = Window.partitionBy(IP_COLUMN).orderBy(_START, _END)
    gap_micros = F.unix_micros(_START) - F.unix_micros(
        F.max(_END).over(preceding_rows_frame(address_window))
    )
    return fragments_df.withColumn(
        "opens", flag(gap_micros > SESSION_GAP_MICROS)
    ).withColumn("number", F.sum("opens").over(cumulative_frame(address_window)))


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    sessions_df = fragments_df.groupBy(IP_COLUMN, "number").agg(
        F.min(_START).alias(_START),
        F.max(_END).alias(_END),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_attacks").alias("n_attacks"),
    )
    return sessions_df.drop("number")
