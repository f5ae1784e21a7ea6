"""Read named Parquet tables from a data folder, and build small constant tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loglens.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Build a small DataFrame from one literal in the query plan, so executors need no Python.

    Each row is a sequence in schema order, or a dict in which keys outside the schema are ignored.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [
            row if isinstance(row, dict) else dict(zip(row_type.names, row))
            for row in rows
        ]
    )
    rows_array = F.from_json(
        F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows_array))
