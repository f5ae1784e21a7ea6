"""Helpers for writing Parquet output."""

from pyspark.sql import DataFrame

from loglens.sources import files


def write_parquet(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `table` to `path`, overwriting previous output, and return it as read back."""
    spark = table.sparkSession
    files.require_safe_to_overwrite(spark, path)
    writer = table.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def rebalance_by(table: DataFrame, column_name: str) -> DataFrame:
    """Rebalance rows by a column before a partitioned write to avoid small files.

    Unlike `repartition`, this lets Spark split a skewed partition across several tasks.
    """
    return table.hint("rebalance", column_name)
