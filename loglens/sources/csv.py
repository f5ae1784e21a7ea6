"""Read and write UTF-8 CSV with a header row, doubled-quote escaping and literal backslashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions import csv_text
from loglens.operators.skew import broadcast_if_small
from loglens.sources import files
from loglens.sources.positions import FILE, POSITION_COLUMNS, drop_first_row_per_file
from loglens.sources.records import read_records
from loglens.sources.scratch import materialize

HAS_EXTRA_FIELDS = "_has_surplus_fields"

# If unset, `charToEscapeQuoteEscaping` defaults to NUL, which would then be stripped from values.
_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output.

    Nulls are written as empty fields, and all other text is preserved exactly. A sorted DataFrame
    keeps its order across the part files when they are read in file name order.
    """
    files.require_safe_to_overwrite(df.sparkSession, path)
    # With a single column, an unquoted null would be a blank line, which readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    df.write.options(
        **_DIALECT_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        lineSep="\n",
        nullValue=null_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode="overwrite")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, validating each file's header against `schema`."""
    options = {
        **_DIALECT_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
    }
    return spark.read.options(**options).schema(schema).csv(path)


def scan_csv(spark: SparkSession, path: str, only: str | None = None) -> DataFrame:
    """Read a CSV file or directory as raw strings, with file positions and `HAS_EXTRA_FIELDS`.

    Columns are resolved by name from each file's own header, and missing columns are null. The
    result is materialized to a scratch table, so the text is parsed once regardless of how often
    the job reads it. Pass a column name as `only` to keep just that data column.
    """
    records, headers = read_records(spark, [path])
    headers = headers.withColumn(
        "names",
        F.transform(
            csv_text.header_names(F.col("header")),
            lambda name, index: F.when(name != "", name).otherwise(
                F.concat(F.lit("_c"), index)
            ),
        ),
    )
    column_names = [
        name for name in _merge_header_columns(headers, path) if only in (None, name)
    ]
    # Spark column names are case-insensitive, so names differing only in case map to one column.
    lowercase_names = F.transform("names", F.lower)
    field_indices = F.array(
        *[
            F.array_position(lowercase_names, F.lower(F.lit(name))) - 1
            for name in column_names
        ]
    )
    field_indices = field_indices.cast("array<int>")
    file_layouts = headers.select(
        FILE, field_indices.alias("places"), F.size("names").alias("width")
    )
    values = [
        csv_text.unquote(F.get("fields", F.get("places", i)))
        for i in range(len(column_names))
    ]
    parsed_df = (
        records.join(broadcast_if_small(file_layouts), FILE)
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select(
            *[value.alias(name) for value, name in zip(values, column_names)],
            *POSITION_COLUMNS,
            (F.size("fields") > F.col("width")).alias(HAS_EXTRA_FIELDS),
        )
    )
    return drop_first_row_per_file(materialize(parsed_df))


def _merge_header_columns(headers: DataFrame, path: str) -> list[str]:
    """Return the distinct column names across all headers, in order of first appearance."""
    has_duplicate_names = F.size(
        F.array_distinct(F.transform("names", F.lower))
    ) < F.size("names")
    error_prefix = F.when(F.col("unclosed"), "A quote is never closed in ").when(
        has_duplicate_names, "A column name occurs twice in the header of "
    )
    column_rows = (
        headers.select(
            FILE,
            F.concat(error_prefix, FILE).alias("problem"),
            F.posexplode_outer("names"),
        )
        .groupBy(F.lower("col"))
        .agg(
            F.min(F.struct(FILE, "pos", "col")).alias("first"),
            F.min("problem").alias("problem"),
        )
        .collect()
    )
    errors = [row.problem for row in column_rows if row.problem]
    if errors or not column_rows:
        raise ValueError(min(errors, default=f"There is no CSV header in {path}"))
    return [name for _, _, name in sorted(row.first for row in column_rows)]
