"""Missing values, repeated rows and the audit of both."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import clean_address, is_valid_ipv4
from loglens.functions.missing import is_present, missing_to_null
from loglens.functions.numbers import null_to_zero
from loglens.functions.times import parse_time, utc_date
from loglens.schema import LOAD_DATE, ROW_ID, column, data_columns, require_columns


def normalize_missing_values(table: DataFrame) -> DataFrame:
    """Turn every missing value into null: markers such as `NA`, NaN and infinities."""
    return table.select(
        *[
            missing_to_null(column(field.name), field.dataType).alias(field.name)
            for field in table.schema
        ]
    )


def fill_numeric(table: DataFrame) -> DataFrame:
    """Set the nulls of numeric columns to 0, leaving other columns alone."""
    return table.na.fill(0)


def is_complete(table: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Whether a row has a value in all of `columns`, by default in all data columns."""
    schema = table.schema
    checks = [
        is_present(column(name), schema[name].dataType)
        for name in columns or data_columns(table)
    ]
    return reduce(operator.and_, checks)


def drop_missing(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows that lack a value in any of `columns`, by default in any data column."""
    return table.where(is_complete(table, columns))


def _dedup_columns(logs: DataFrame) -> list[Column]:
    return [column(name) for name in data_columns(logs)]


def drop_duplicates(logs: DataFrame, first_by: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Of rows that are equal in all data columns, keep the first in the order of `first_by`.

    The result holds the data columns and `first_by`. Being an aggregate and not a window, this
    collapses a large group of copies before the shuffle.
    """
    if not first_by:
        return logs.select(*_dedup_columns(logs)).distinct()
    entries = logs.groupBy(*_dedup_columns(logs))
    if len(first_by) == 1:
        firsts = entries.agg(F.min(first_by[0]).alias(first_by[0]))
    else:
        firsts = entries.agg(F.min(F.struct(*first_by)).alias("_first")).select(
            "*", "_first.*"
        )
    kept = {*data_columns(logs), *first_by}
    return firsts.select(*[column(name) for name in logs.columns if name in kept])


def clean(logs: DataFrame) -> DataFrame:
    """Drop incomplete rows and then repeated ones. Values are neither checked nor repaired."""
    return drop_duplicates(drop_missing(logs))


def duplicate_count(logs: DataFrame) -> DataFrame:
    """One row: `n_rows`, and how many of them (`n_repeats`) repeat an earlier row."""
    copies = logs.groupBy(*_dedup_columns(logs)).agg(F.count("*").alias("_copies"))
    n_rows = null_to_zero(F.sum("_copies"))
    return copies.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_repeats")
    )


def find_duplicate_entries(logs: DataFrame) -> DataFrame:
    """The complete entries that occur more than once, with where and how often."""
    entry = _dedup_columns(require_columns(logs, [ROW_ID, LOAD_DATE]))
    return (
        drop_missing(logs)
        .groupBy(*entry)
        .agg(
            F.min(ROW_ID).alias("first_row_id"),
            F.max(ROW_ID).alias("last_row_id"),
            (F.count("*") - 1).alias("n_repeats"),
            # The calendar bounds this set, and it spares the second shuffle of a distinct count.
            F.size(F.collect_set(LOAD_DATE)).cast("long").alias("n_load_dates"),
        )
        .where(F.col("n_repeats") > 0)
        .select("first_row_id", "last_row_id", *entry, "n_repeats", "n_load_dates")
    )


def data_quality_by_load(logs: DataFrame) -> DataFrame:
    """Per `load_date`: missing values, what cleaning removes and the flaws of the rows it keeps.

    An entry is credited to the load of its smallest `row_id`; all its other rows are repeats.
    """
    require_columns(logs, [ROW_ID, LOAD_DATE, "timestamp", "ip"])
    missing = {
        f"missing_{name}": ~is_complete(logs, [name]) for name in data_columns(logs)
    }
    received = logs.groupBy(LOAD_DATE).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(condition).alias(name) for name, condition in missing.items()],
        F.count_if(~is_complete(logs)).alias("n_incomplete"),
    )
    kept = (
        drop_missing(logs)
        .groupBy(*_dedup_columns(logs))
        .agg(F.min_by(LOAD_DATE, ROW_ID).alias(LOAD_DATE))
        .withColumn("_time", parse_time(F.col("timestamp")))
        .groupBy(LOAD_DATE)
        .agg(
            F.count("*").alias("n_clean"),
            F.count_if(F.col("_time").isNull()).alias("n_untimed"),
            F.count_if(is_valid_ipv4(clean_address(F.col("ip"))) == 0).alias(
                "n_invalid_ip"
            ),
            F.count_if(utc_date(F.col("_time")) < F.col(LOAD_DATE)).alias("n_late"),
        )
    )
    n_repeats = F.col("n_rows") - F.col("n_incomplete") - F.col("n_clean")
    return fill_numeric(received.join(kept, LOAD_DATE, "left")).select(
        *received.columns, n_repeats.alias("n_repeats"), *kept.columns[1:]
    )
