"""Ingest delivered CSV files into log tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.skew import broadcast_if_small
from loglens.sources import deliveries
from loglens.sources.scratch import materialize
from loglens.sources.store import Commit, Table

# Append-only table of the records from every delivery.
ALL_RECORDS = Table("records")

# The records and version of the latest accepted delivery for each file name.
CURRENT_RECORDS = Table("current_records", key=("file_name",))
CURRENT_DELIVERIES = Table("current_deliveries", key=("file_name",))

QUARANTINE = Table("quarantine", key=("file_id",))


def append_deliveries(commit: Commit, load: DataFrame) -> None:
    """Append the records of every delivery, even if its file name has been delivered before."""
    parsed_df = materialize(deliveries.validate_deliveries(load).parse())
    commit.write(ALL_RECORDS, deliveries.get_valid_records(parsed_df))
    commit.write(QUARANTINE, deliveries.get_quarantined_records(parsed_df))


def merge_deliveries(commit: Commit, load: DataFrame) -> None:
    """Replace all records for a file name when a newer delivery of it is accepted.

    Deliveries are selected using only their headers, so superseded file bodies are never parsed.
    """
    version = F.struct("delivered_at", "file_id").alias("version")
    validated = deliveries.validate_deliveries(load)
    status_df = materialize(validated.verdicts.select("file_name", "accepted", version))
    latest_df = (
        status_df.where("accepted")
        .groupBy("file_name")
        .agg(F.max("version").alias("version"))
    )
    existing_df = commit.before(CURRENT_DELIVERIES)
    if existing_df is not None:
        latest_df = (
            latest_df.join(
                existing_df.withColumnRenamed("version", "held"), "file_name", "left"
            )
            .where(F.col("held").isNull() | (F.col("version") > F.col("held")))
            .drop("held")
        )
    upserted_df = commit.write(CURRENT_DELIVERIES, latest_df)

    rejected_df = status_df.where(~F.col("accepted"))
    file_ids_df = upserted_df.select("version.file_id").union(
        rejected_df.select("version.file_id")
    )
    to_parse_df = validated.verdicts.join(
        broadcast_if_small(file_ids_df), "file_id", "semi"
    )
    parsed_df = materialize(validated.parse(to_parse_df))
    commit.write(
        CURRENT_RECORDS, deliveries.get_valid_records(parsed_df), remove=upserted_df
    )
    commit.write(QUARANTINE, deliveries.get_quarantined_records(parsed_df))
