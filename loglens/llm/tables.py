"""DataFrame helpers shared by the operators' corpus-wide stages."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.schema import column
from loglens.sources.scratch import new_scratch_path, scratch_scope

_MATERIALIZE_CONF = {
    # Shuffle files are never read again once the result has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Disable auto-broadcast: these tables grow with the corpus, and their compressed size is a
    # poor estimate of their size in memory.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its shuffle files.

    This truncates the lineage, so losing an executor does not recompute upstream stages.
    """
    return _write(df, new_scratch_path(df.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and clean up the intermediate tables it wrote."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write(build_df(), path)


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF nondeterministic so Spark won't inline it into each filter or column."""
    return function.asNondeterministic()


def as_text(name: str) -> Column:
    """Cast a string or binary column to string, replacing null with "" and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def content_key(*columns: Column) -> Column:
    """Return a 128-bit content hash, for use as a join key that needs no reliable row IDs."""
    digests = [
        F.coalesce(F.sha2(col.cast("string"), 256), F.lit("null")) for col in columns
    ]
    return F.unhex(F.substring(F.sha2(F.concat(*digests), 256), 1, 32))


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame that may be skewed on it.

    Spark splits a skewed join only if both sides are shuffled for that join. Selecting the key
    from an aggregate instead of the grouping column stops the join from reusing the `groupBy`
    shuffle.
    """
    grouped = df.groupBy(F.col(key).alias("grouping_key"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("grouping_key")


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` distinct rows with the lowest key hashes.

    A sort and limit alone would collect `size` rows from every partition, so most rows are
    filtered out first.
    """
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    key_hash = F.xxhash64(key)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(key_hash, key)
        .limit(size)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting input columns with the same names."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `lookup_df` and return the result along with the name of the value column.

    `lookup_df` must have a unique `key` column and a `value` column. Unmatched rows get null.
    """
    key_name = unique_column_name(df, "found_key")
    value_name = unique_column_name(df, "found_value")
    lookup_df = lookup_df.select(
        F.col("key").alias(key_name), F.col("value").alias(value_name)
    )
    joined_df = df.withColumn(key_name, key).join(
        lookup_df.hint("merge"), key_name, "left"
    )
    return joined_df.drop(key_name), value_name
