"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result that is read several times is written out as Parquet. Unlike a cache, it survives executor
loss, and each later pass reads only the columns that it needs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loglens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[files.ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be set except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = _current_scope.get()
    if folder is None:
        folder = files.ManagedFolder(spark, get_scratch_root(spark), "loglens")
        folder.remove_at_exit()
    return files.join(folder.path, uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's intermediate tables on exit so that long jobs don't accumulate them.

    DataFrames derived from these tables must not be used after the block.
    """
    folder = files.ManagedFolder(spark, get_scratch_root(spark), "loglens")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back, truncating its lineage.

    Set `rows_per_file` so that later passes can split one large partition across several tasks.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
