"""Profiling the timestamp formats used in a log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.missing import present_text
from loglens.functions.times import parse_time_as
from loglens.operators.features import with_time
from loglens.schema import LOAD_DATE, TIMESTAMP_COLUMN

ISO_MINUTES = "yyyy-MM-dd HH:mm"
SLASH_FULL_YEAR = "M/d/yyyy H:mm"

# Display names for common additional formats. Any other format is reported by its pattern.
FORM_NAMES = {ISO_MINUTES: "iso_minutes", SLASH_FULL_YEAR: "slash_full_year"}


def count_timestamp_formats(
    logs: DataFrame, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `first_time` and `last_time` per `load_date` and timestamp format (`form`).

    A row's format is the first that parses it: `iso`, `slash`, then each of `extra_formats`. If
    none does, it is `missing` or `unreadable`. A log without load dates is treated as a single load
    with a null date.
    """
    raw_timestamp = F.col("timestamp").cast("string")
    parse_attempts = [
        (
            F.when(raw_timestamp.contains("/"), "slash").otherwise("iso"),
            F.col(TIMESTAMP_COLUMN),
        )
    ]
    for pattern in extra_formats:
        parse_attempts.append(
            (
                F.lit(FORM_NAMES.get(pattern, pattern)),
                parse_time_as(raw_timestamp, pattern),
            )
        )
    matched_formats = [
        F.when(parsed.isNotNull(), name) for name, parsed in parse_attempts
    ]
    fallback = F.when(present_text(raw_timestamp).isNull(), "missing").otherwise(
        "unreadable"
    )
    load_date = (
        F.col(LOAD_DATE) if LOAD_DATE in logs.columns else F.lit(None).cast("date")
    )
    parsed_df = with_time(logs).select(
        load_date.alias(LOAD_DATE),
        F.coalesce(*matched_formats, fallback).alias("form"),
        F.coalesce(*[parsed for _, parsed in parse_attempts]).alias(TIMESTAMP_COLUMN),
    )
    return parsed_df.groupBy(LOAD_DATE, "form").agg(
        F.count("*").alias("n_rows"),
        F.min(TIMESTAMP_COLUMN).alias("first_time"),
        F.max(TIMESTAMP_COLUMN).alias("last_time"),
    )
