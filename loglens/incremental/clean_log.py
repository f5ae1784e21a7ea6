"""Maintain a cleaned log of complete entries, deduplicated however late the duplicates arrive."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import parse_time, utc_date
from loglens.incremental.pruning import distinct_days, date_in_days
from loglens.operators.cleaning import drop_duplicates, drop_missing, is_complete
from loglens.schema import LOAD_DATE, ROW_ID, column, data_columns, require_columns
from loglens.sources.store import Commit, Store, Table

logger = logging.getLogger(__name__)

# Duplicates share a timestamp string, so a load is only compared with its own event date partitions.
_EVENT_DATE = "event_date"
ENTRIES = Table("entries", partition_by=_EVENT_DATE)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load, where `received = incomplete + repeated + added`."""

    received: int
    incomplete: int
    repeated: int
    added: int


def merge_entries(commit: Commit, load: DataFrame) -> LoadReport:
    """Deduplicate the load's complete entries and append those that are not already stored.

    Among duplicates, keep the earliest `load_date`, then the lowest `row_id`, if those columns exist.
    """
    require_columns(load, ["timestamp"])
    event_date = utc_date(parse_time(F.col("timestamp")))
    order_cols = [name for name in (LOAD_DATE, ROW_ID) if name in load.columns]
    entries_df = drop_duplicates(drop_missing(load), first_by=order_cols)
    existing_df = commit.before(ENTRIES)
    if existing_df is not None:
        pruned_df = existing_df.where(
            date_in_days(F.col(_EVENT_DATE), distinct_days(load, event_date))
        )
        entries_df = entries_df.join(pruned_df, data_columns(load), "anti")
    output_df = entries_df.select(
        *map(column, load.columns), event_date.alias(_EVENT_DATE)
    )
    n_added = commit.write(ENTRIES, output_df).count()

    n_received, n_complete = load.agg(
        F.count("*"), F.count_if(is_complete(load))
    ).first()
    report = LoadReport(
        n_received, n_received - n_complete, n_complete - n_added, n_added
    )
    logger.info("Merged a load into the cleaned log: %s", report)
    return report


def read_entries(store: Store) -> DataFrame:
    """Read the cleaned log."""
    return store.read(ENTRIES).drop(_EVENT_DATE)
