"""Data profiling: table shape, missing values and per-column statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.missing import is_present
from loglens.functions.numbers import null_to_zero
from loglens.operators.activity import unpivot_columns, value_frequencies
from loglens.operators.distributions import group_means, summarize_values
from loglens.schema import column, data_columns, numeric_columns
from loglens.sources.tables import constant_table

# Row labels of a transposed profile, in order, mapped to their source column in `describe_all`.
TEXT_STATISTICS = {"count": "count", "unique": "n_unique", "top": "top", "freq": "freq"}
NUMBER_STATISTICS = {
    "count": "count",
    "mean": "mean",
    "std": "std",
    "min": "min",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "max",
}
STATISTICS = tuple({**TEXT_STATISTICS, **NUMBER_STATISTICS})


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_columns`, excluding metadata columns."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(data_columns(df))).alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each data column's `position`, `data_type`, `n_present` and `n_missing` in one pass."""
    column_stats = []
    for position, name in enumerate(data_columns(df), start=1):
        data_type = df.schema[name].dataType
        n_present = F.count_if(is_present(column(name), data_type))
        column_stats.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(data_type.simpleString()).alias("data_type"),
                n_present.alias("n_present"),
                (F.count("*") - n_present).alias("n_missing"),
            )
        )
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def _complete_column_profile(
    df: DataFrame, columns: Sequence[str], profile: DataFrame
) -> DataFrame:
    """Add `data_type`, and a row for each column that had no values to profile."""
    column_types = [(name, df.schema[name].dataType.simpleString()) for name in columns]
    schema_df = constant_table(
        df.sparkSession, column_types, "column_name string, data_type string"
    )
    return schema_df.join(F.broadcast(profile), "column_name", "left")


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `count`, `n_missing`, `n_unique`, the mode (`top`) and its `freq` per column.

    Values are cast to strings. Ties for the mode go to the first value in code-point order.
    """
    has_value = F.col("value").isNotNull()
    frequency = F.col("count")
    mode = F.min(F.when(has_value, F.struct((-frequency).alias("rank"), "value")))
    profile = (
        value_frequencies(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(has_value, frequency)).alias("count"),
            F.sum(F.when(~has_value, frequency)).alias("n_missing"),
            F.count("value").alias("n_unique"),
            mode["value"].alias("top"),
            (-mode["rank"]).alias("freq"),
        )
    )
    return _complete_column_profile(df, columns, profile).na.fill(
        0, ["count", "n_missing", "n_unique"]
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact `count`, `mean`, `std`, `min`, `q1`, `median`, `q3` and `max` per column."""
    profile = summarize_values(unpivot_columns(df, columns, "double"), ["column_name"])
    return _complete_column_profile(df, columns, profile).withColumn(
        "count", null_to_zero("count")
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Profile all data columns, numeric and categorical. Inapplicable statistics are null."""
    numeric_names = [name for name in data_columns(df) if name in numeric_columns(df)]
    categorical_names = [name for name in data_columns(df) if name not in numeric_names]
    if not categorical_names:
        return describe_numeric(df, numeric_names)
    profile = describe_categorical(df, categorical_names).drop("n_missing")
    if not numeric_names:
        return profile
    return profile.unionByName(
        describe_numeric(df, numeric_names), allowMissingColumns=True
    )


def transpose_profile(profile: DataFrame, df: DataFrame) -> DataFrame:
    """Transpose `describe_all` output to one row per `statistic` and one column per data column.

    Categorical or numeric statistics are omitted if `df` has no column of that kind.
    """
    column_names = data_columns(df)
    numeric_names = set(numeric_columns(df))

    def get_stat_fields(name: str) -> dict[str, str]:
        return NUMBER_STATISTICS if name in numeric_names else TEXT_STATISTICS

    def get_stat_value(name: str, statistic: str) -> Column:
        field = get_stat_fields(name).get(statistic)
        value = F.col("by_name")[name][field] if field else F.lit(None)
        return value.cast("double" if name in numeric_names else "string").alias(name)

    stat_rows = [
        F.struct(
            F.lit(statistic).alias("statistic"),
            *[get_stat_value(name, statistic) for name in column_names]
        )
        for statistic in STATISTICS
        if any(statistic in get_stat_fields(name) for name in column_names)
    ]
    # A profile has only one row per column, so it is small enough to collect into a single map.
    stats_by_column = F.map_from_entries(
        F.collect_list(F.struct("column_name", F.struct("*")))
    )
    return profile.agg(stats_by_column.alias("by_name")).select(
        F.inline(F.array(*stat_rows))
    )


def statistic_sort_order(label_column: str) -> list[Column]:
    """Return sort keys for a transposed profile: `STATISTICS` order, then any other labels."""
    position = F.array_position(F.lit(list(STATISTICS)), F.col(label_column))
    return [position == 0, position, F.col(label_column)]


def summary_with_group_means(
    df: DataFrame, value_column: str = "value", category_column: str = "category"
) -> DataFrame:
    """Profile a value and a category column, then full outer join the group means on `label`."""
    values_df = df.select(
        column(value_column).cast("double").alias("value_stat"),
        column(category_column).cast("string").alias("category_stat"),
    )
    summary = transpose_profile(describe_all(values_df), values_df).withColumnRenamed(
        "statistic", "label"
    )
    means = group_means(values_df, "category_stat", "value_stat")
    return summary.join(
        means.withColumnRenamed("category_stat", "label"), "label", "full"
    )
