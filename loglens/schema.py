"""Shared column names and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ROW_ID = "row_id"
LOAD_DATE = "load_date"
TIMESTAMP_COLUMN = "timestamp_parsed"
IP_COLUMN = "ip_clean"

# Log columns required to derive features.
LOG_COLUMNS = ("timestamp", "event", "user", "ip")

# Log columns that stay strings even when every value looks numeric.
TEXT_COLUMNS = (*LOG_COLUMNS, "status")

# Lineage columns, which are not part of the log entry itself.
METADATA_COLUMNS = (ROW_ID, LOAD_DATE)

# The detector's input features, in the order it expects them.
MODEL_FEATURES = (
    "count_per_ip",
    "unique_users_per_ip",
    "events_per_ip_hour",
    "is_valid_ipv4",
    "hour",
    "weekday",
    "is_weekend",
    "secs_since_prev_event",
    "secs_to_next_event",
    "events_prev_10min",
    "events_next_10min",
)

# Feature columns of a labelled points table.
POINT_FEATURES = ("f0", "f1", "f2", "f3", "f4")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a `ValueError` listing the missing columns in sorted order.

    Call this before reading `user`: if that column is missing, Spark silently resolves the name
    to the current user running the job.
    """
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
    return df


def data_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-metadata columns."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
