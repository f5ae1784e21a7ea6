"""Validate and parse delivered CSV files with varying headers and unknown data quality.

A delivery is a row with `file_id`, `file_name` and `delivered_at`. It has either the file's text
inline in `content`, or the `path` and `size` of a stored file, which may be arbitrarily large.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import csv_text
from loglens.functions.missing import present_text
from loglens.operators.skew import broadcast_if_small
from loglens.schema import LOG_COLUMNS, TEXT_COLUMNS
from loglens.sources import files
from loglens.sources.inputs import is_parquet
from loglens.sources.positions import FILE, with_row_index
from loglens.sources.records import read_records
from loglens.sources.scratch import materialize
from loglens.sources.tables import constant_table

OUTCOME = "outcome"
LOADED, QUARANTINED = "loaded", "quarantined"

# Reasons for quarantining a delivery or a record. The last two apply to stored files only.
NO_HEADER = "no_header"
ABSENT_COLUMNS = "absent_columns"
SURPLUS_FIELDS = "surplus_fields"
UNCLOSED_QUOTE = "unclosed_quote"
HIDDEN_NAME = "hidden_name"

# Rejected files larger than this are listed in the quarantine without a copy of their content.
MAX_COPIED_BYTES = 16 * 2**20

# Matches file and subfolder names that Spark treats as hidden and will not read.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))|\._COPYING_\z"


def _decode_uri(uri: Column | str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def listing_to_deliveries(listing_df: DataFrame, folder: str) -> DataFrame:
    """Convert a batch or streaming listing of `path`, `length` and `modificationTime` to deliveries.

    `file_name` is the path relative to `folder`. `file_id` is a hash of the path and modification
    time, so it is stable across runs.
    """
    prefix = files.join(files.qualify_path(listing_df.sparkSession, folder), "")
    return listing_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        "path",
        F.col("length").alias("size"),
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of deliveries, or treat each file at or below `path` as a delivery."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    input_files = [
        file
        for file in files.list_files(spark, path)
        if not file.path.endswith("/_SUCCESS")
    ]
    listing_df = constant_table(
        spark, input_files, "path string, length long, modificationTime long"
    )
    folder = (
        files.qualify_path(spark, path).rpartition("/")[0]
        if files.is_file(spark, path)
        else path
    )
    timestamped_df = listing_df.withColumn(
        "modificationTime", F.timestamp_millis("modificationTime")
    )
    return listing_to_deliveries(timestamped_df, folder)


def _with_validation_result(headers_df: DataFrame, file_error: Column) -> DataFrame:
    """Validate `header_columns`, adding `absent_columns`, the rejection `reason` and `accepted`."""
    missing_columns = F.array_except(F.lit(sorted(LOG_COLUMNS)), "header_columns")
    header_error = F.when(F.size("header_columns") == 0, NO_HEADER).when(
        F.size("absent_columns") > 0, ABSENT_COLUMNS
    )
    return (
        headers_df.withColumn("absent_columns", missing_columns)
        .withColumn("reason", F.coalesce(file_error, header_error))
        .withColumn("accepted", F.col("reason").isNull())
    )


def _with_header_validation(deliveries_df: DataFrame) -> DataFrame:
    headers_df = deliveries_df.withColumn(
        "header_columns", csv_text.header_names(F.col("content"))
    )
    return _with_validation_result(headers_df, F.lit(None))


def _with_records(validated_df: DataFrame, content: Column) -> DataFrame:
    """Explode `content` into one row per record, with `record_no` 0 for the header.

    A delivery without records yields a single row with null record columns.
    """
    records = F.posexplode_outer(csv_text.split_records(content)).alias(
        "record_no", "record"
    )
    return validated_df.select("*", records)


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Header validation results, one row per delivery, and a function that attaches the records."""

    verdicts: DataFrame
    with_records: Callable[[DataFrame], DataFrame]

    def parse(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Parse all deliveries, or the `selected_df` subset of `verdicts`, into data records.

        A rejected delivery yields a single row. `outcome` marks each row as loaded or quarantined;
        use `get_valid_records` and `get_quarantined_records` to split the result.
        """
        field_indexes = {
            f"{name}_index": (F.array_position("header_columns", name) - 1).cast("int")
            for name in TEXT_COLUMNS
        }
        accepted = F.col("accepted")
        reason = F.col("reason")
        has_extra_fields = F.size("fields") > F.size("header_columns")
        records_df = (
            self.with_records(
                (self.verdicts if selected_df is None else selected_df).withColumns(
                    field_indexes
                )
            )
            .where(~accepted | (F.col("record_no") > 0))
            .withColumn("fields", csv_text.split_fields(F.col("record")))
            .withColumn(
                "reason", F.coalesce(reason, F.when(has_extra_fields, SURPLUS_FIELDS))
            )
            .withColumns(
                {
                    n: csv_text.unquote(F.get("fields", f"{n}_index"))
                    for n in TEXT_COLUMNS
                }
            )
        )
        raw_text = F.when(~accepted, F.col("content")).when(
            reason.isNotNull(), F.col("record")
        )
        return records_df.select(
            "file_id",
            F.coalesce("record_no", F.lit(0)).cast("long").alias("record_no"),
            "file_name",
            *[present_text(F.col(name)).alias(name) for name in TEXT_COLUMNS],
            reason,
            F.when(reason.isNotNull(), F.col("absent_columns")).alias("absent_columns"),
            raw_text.alias("raw_text"),
            F.when(reason.isNull(), LOADED).otherwise(QUARANTINED).alias(OUTCOME),
        )


def _collect_path_patterns(files_df: DataFrame) -> list[str]:
    """Collect the glob-escaped paths of readable files, since Spark's readers need a path list."""
    readable_df = files_df.where(
        (F.col("size") > 0) & ~F.col("file_name").rlike(_HIDDEN_PATH_PATTERN)
    )
    return [files.escape_glob(path) for (path,) in readable_df.select("path").collect()]


def _validate_stored_files(files_df: DataFrame) -> ValidatedDeliveries:
    spark = files_df.sparkSession
    records_df, headers_df = read_records(spark, _collect_path_patterns(files_df))
    file_headers_df = files_df.join(
        headers_df.withColumn("path", _decode_uri(FILE)), "path", "left"
    ).select(
        *files_df.columns,
        "unclosed",
        csv_text.header_names(F.col("header")).alias("header_columns"),
    )
    file_error = F.when(F.col("file_name").rlike(_HIDDEN_PATH_PATTERN), HIDDEN_NAME)
    file_error = file_error.when(F.col("unclosed"), UNCLOSED_QUOTE)
    validated_df = materialize(_with_validation_result(file_headers_df, file_error))

    def attach_records(selected_df: DataFrame) -> DataFrame:
        indexed_df = with_row_index(materialize(records_df), "record_no", per=[FILE])
        accepted_df = indexed_df.select(
            _decode_uri(FILE).alias("path"), "record_no", "record"
        ).join(broadcast_if_small(selected_df.where("accepted")), "path")
        rejected_df = selected_df.where(~F.col("accepted"))
        raw_df = spark.read.text(
            _collect_path_patterns(
                rejected_df.where(F.col("size") <= MAX_COPIED_BYTES)
            ),
            True,
        )
        raw_df = raw_df.select(
            _decode_uri("_metadata.file_path").alias("path"), "value"
        )
        content = F.when(F.col("size") == 0, "").otherwise(F.col("value"))
        quarantined_df = rejected_df.join(raw_df, "path", "left").withColumn(
            "content", content
        )
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)

    return ValidatedDeliveries(validated_df, attach_records)


def validate_deliveries(deliveries_df: DataFrame) -> ValidatedDeliveries:
    """Validate the headers of inline or stored deliveries."""
    if "content" not in deliveries_df.columns:
        return _validate_stored_files(deliveries_df)
    accepted_content = F.when(F.col("accepted"), F.col("content"))
    return ValidatedDeliveries(
        _with_header_validation(deliveries_df),
        lambda df: _with_records(df, accepted_content),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, with fields mapped by column name and missing values as null."""
    return parsed_df.where(F.col(OUTCOME) == LOADED).select(
        "file_id", "record_no", "file_name", *TEXT_COLUMNS
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files (as record 0) and records with extra fields, with `raw_text` for repair."""
    return parsed_df.where(F.col(OUTCOME) == QUARANTINED).select(
        "file_id", "record_no", "file_name", "reason", "absent_columns", "raw_text"
    )


def build_validation_report(deliveries_df: DataFrame) -> DataFrame:
    """Report each delivery's header validation result and data record counts.

    The counts cover all records, those with too few fields and those with too many.
    """
    records = F.coalesce(csv_text.split_records(F.col("content")), F.array())
    field_count_diffs = F.transform(
        records,
        lambda record: F.size(csv_text.split_fields(record)) - F.size("header_columns"),
    )
    return (
        _with_header_validation(deliveries_df)
        .withColumn("excess", field_count_diffs)
        .select(
            "file_id",
            "file_name",
            "header_columns",
            "absent_columns",
            "accepted",
            F.greatest(F.size("excess") - 1, F.lit(0)).cast("long").alias("n_records"),
            F.size(F.filter("excess", lambda n: n < 0)).cast("long").alias("n_short"),
            F.size(F.filter("excess", lambda n: n > 0)).cast("long").alias("n_surplus"),
        )
    )


def infer_schemas(deliveries_df: DataFrame) -> DataFrame:
    """Return `position`, `inferred_type`, `n_present` and `n_missing` per delivery and column."""
    # Keep the header row so that a file without data records still lists its columns.
    is_data = F.col("record_no") > 0
    fits_header = F.size("fields") <= F.size("header_columns")
    named_fields = F.when(fits_header, F.arrays_zip("header_columns", "fields"))
    cells_df = (
        _with_records(_with_header_validation(deliveries_df), F.col("content"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select("file_id", "record_no", F.posexplode(named_fields))
        .withColumn("text", csv_text.unquote(F.col("col.fields")))
        .withColumn("value", F.when(is_data, present_text(F.col("text"))))
    )
    return cells_df.groupBy(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col.header_columns").alias("column_name"),
    ).agg(
        csv_text.inferred_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("n_present"),
        (F.count_if(is_data) - F.count("value")).alias("n_missing"),
    )
