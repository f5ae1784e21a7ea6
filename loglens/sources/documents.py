"""Read and write JSON documents, one per detector run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PARTITION_COLUMN = "run"
_SAFE_FOLDER_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"


def write_run_documents(documents_df: DataFrame, path: str) -> None:
    """Write each row to the partition `run=<run_id>`, overwriting only that run's document.

    An ID that is unsafe as a folder name is hashed; the document always keeps the original ID.
    """
    run_id = F.col("run_id")
    partition_value = F.when(run_id.rlike(_SAFE_FOLDER_NAME_PATTERN), run_id).otherwise(
        F.concat(F.lit("~"), F.sha2(run_id, 256))
    )
    (
        documents_df.withColumn(_PARTITION_COLUMN, partition_value)
        .write.options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
        .partitionBy(_PARTITION_COLUMN)
        .json(path, mode="overwrite")
    )


def read_run_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all documents under `path` into one DataFrame."""
    return spark.read.schema(schema).json(
        path, mode="FAILFAST", recursiveFileLookup=True
    )
