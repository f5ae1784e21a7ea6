"""Read a job's CSV or Parquet input as a typed DataFrame with a `row_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.csv_text import inferred_type
from loglens.operators.cleaning import normalize_missing_values
from loglens.schema import LOAD_DATE, ROW_ID, TEXT_COLUMNS, column, require_columns
from loglens.sources import csv, files
from loglens.sources.positions import (
    FILE,
    POSITION_COLUMNS,
    file_position_columns,
    assign_row_ids_in_file_order,
)
from loglens.sources.scratch import materialize

_KNOWN_TYPES = {
    ROW_ID: "bigint",
    LOAD_DATE: "date",
    **dict.fromkeys([*TEXT_COLUMNS, "category", "run_id", FILE], "string"),
}


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the input is Parquet rather than CSV, based on its file extension."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(
        name.endswith(".parquet") for name in spark.read.text(path).inputFiles()[:1]
    )


def read_input(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = True,
    number_rows: bool = True,
) -> DataFrame:
    """Read a file or folder. With `number_rows`, a missing `row_id` is generated in file order.

    For CSV, missing-value markers become null. With `infer_types`, columns other than the log's
    text columns are cast to numeric or boolean if all their values allow it. A record with more
    fields than its header raises an error.
    """
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        if ROW_ID in df.columns or not number_rows:
            return df
        return assign_row_ids_in_file_order(
            materialize(df.select("*", *file_position_columns()))
        )

    text_df = normalize_missing_values(csv.scan_csv(spark, path))
    df = _validate_and_cast(text_df, path, infer_types).drop(csv.HAS_EXTRA_FIELDS)
    if ROW_ID in df.columns or not number_rows:
        return df.drop(*POSITION_COLUMNS)
    return assign_row_ids_in_file_order(df)


def read_raw_column(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one column as raw text, keeping missing-value markers and replacing null with ""."""
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
    else:
        df = csv.scan_csv(spark, path, only=name)
        _require_no_extra_fields(df.where(csv.HAS_EXTRA_FIELDS).count(), path)
    return require_columns(df, [name]).select(
        F.coalesce(column(name), F.lit("")).alias(name)
    )


def _require_no_extra_fields(n_records: int, path: str) -> None:
    if n_records:
        raise ValueError(
            f"{n_records} record(s) in {path} have more fields than their header"
        )


def _validate_and_cast(text_df: DataFrame, path: str, infer_types: bool) -> DataFrame:
    """Validate the records and infer column types in a single pass, then cast the columns."""
    dtypes = {
        name: _KNOWN_TYPES.get(name)
        for name, dtype in text_df.dtypes
        if dtype == "string"
    }
    columns_to_infer = (
        [name for name, dtype in dtypes.items() if dtype is None] if infer_types else []
    )
    required_types = {
        name: dtype for name, dtype in dtypes.items() if dtype not in (None, "string")
    }
    type_checks = [
        F.when(
            F.count(column(name)) > F.count(column(name).try_cast(dtype)),
            f"{name} ({dtype})",
        )
        for name, dtype in required_types.items()
    ]
    n_with_extra_fields, invalid_columns, *inferred_types = text_df.agg(
        F.count_if(csv.HAS_EXTRA_FIELDS),
        F.concat_ws(", ", *type_checks),
        *[inferred_type(column(name)) for name in columns_to_infer],
    ).first()
    _require_no_extra_fields(n_with_extra_fields, path)
    if invalid_columns:
        raise ValueError(
            f"Some values in {path} are not of their column's type: {invalid_columns}"
        )
    # Treat an all-null column as numeric so that an unused label or feature is filled with 0.
    dtypes |= {
        name: "bigint" if dtype == "empty" else dtype
        for name, dtype in zip(columns_to_infer, inferred_types)
    }
    # Use try_cast because Spark may evaluate the cast before the header rows are filtered out.
    casts = {
        name: column(name).try_cast(dtype) for name, dtype in dtypes.items() if dtype
    }
    return text_df.withColumns(casts)
