"""Detect missing values and normalise them to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Strings that CSV tools and spreadsheets write for missing values. Only exact matches count.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return (number > float("-inf")) & (number < float("inf"))


def present_text(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def present_number(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def missing_to_null(value: Column, data_type: DataType) -> Column:
    """Replace missing values with null, according to the column's data type."""
    if isinstance(data_type, StringType):
        return present_text(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return present_number(value)
    return value


def is_present(value: Column, data_type: DataType) -> Column:
    """Check that a value is not missing. The result is never null and supports predicate pushdown."""
    if isinstance(data_type, StringType):
        return value.isNotNull() & ~value.isin(*MISSING_MARKERS)
    if isinstance(data_type, (FloatType, DoubleType)):
        return value.isNotNull() & is_finite(value)
    return value.isNotNull()
