"""Streaming sources for the jobs: landing folders and replays of stored tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.incremental.pruning import as_date, distinct_days
from loglens.operators.skew import target_parallelism
from loglens.sources.deliveries import listing_to_deliveries
from loglens.sources.scratch import new_scratch_path, scratch_scope

# Approximate input size per task in each micro-batch when processing a backlog.
BATCH_BYTES_PER_TASK = 128 * 2**20

REPLAY_LOADS = 3


def _max_bytes_per_batch(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_TASK * target_parallelism(spark)


def read_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's existing and new Parquet files in micro-batches of bounded size."""
    reader = spark.readStream.option("maxBytesPerTrigger", _max_bytes_per_batch(spark))
    return reader.schema(spark.read.parquet(folder).schema).parquet(folder)


def read_table_as_stream(
    spark: SparkSession, path: str, n_batches: int = REPLAY_LOADS
) -> DataFrame:
    """Stream a stored table in a few micro-batches, to backfill or test a job.

    Batches consist of whole files. A table with enough files is read in place; otherwise its rows
    are first copied, unchanged, into more files.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = new_scratch_path(spark)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / n_batches)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(df.schema).parquet(path)


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, schema: StructType
) -> DataFrame:
    """Stream an inbox's Parquet files with no batch size limit, so that a load is never split."""
    return spark.readStream.schema(schema).parquet(inbox_path)


def read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV files that arrive in a folder as deliveries.

    The stream carries paths rather than content, so a batch can read even a single large file in
    parallel. Spark treats empty and hidden files as not having arrived.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", _max_bytes_per_batch(spark))
    schema = "path string, modificationTime timestamp, length long, content binary"
    listing_df = reader.load(folder, "binaryFile", schema, recursiveFileLookup=True)
    return listing_to_deliveries(listing_df, folder)


def split_loads_by_date(
    df: DataFrame, date: Column, n_loads: int = REPLAY_LOADS
) -> list[DataFrame]:
    """Split a DataFrame into loads that cover ascending ranges of whole, non-null dates.

    Returns fewer than `n_loads` loads if there are fewer distinct dates.
    """
    days = sorted(distinct_days(df, date))
    n_loads = min(n_loads, len(days))
    loads = []
    for index in range(n_loads):
        load_days = days[
            index * len(days) // n_loads : (index + 1) * len(days) // n_loads
        ]
        loads.append(
            df.where(date.between(as_date(load_days[0]), as_date(load_days[-1])))
        )
    return loads or [df]


def replay_loads(
    loads: Sequence[DataFrame], start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Backfill a job that depends on arrival order by running it to completion after each load."""
    spark = loads[0].sparkSession
    with scratch_scope(spark):
        inbox_path = new_scratch_path(spark)
        for load_df in loads:
            load_df.write.parquet(inbox_path, mode="append")
            start_query(
                read_inbox_stream(spark, inbox_path, load_df.schema)
            ).awaitTermination()
