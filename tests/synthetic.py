"""Seeded generators for synthetic DataFrames of any size.

Values are derived from a hash of the seed and row ID, so they do not depend on partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORIES = ("A", "B", "C")


def _random_uniform(seed: int, stream: str) -> Column:
    """A draw from the open interval between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), "id"), 12)
    return (bits + 0.5) / 2**52


def _random_normal(seed: int, stream: str) -> Column:
    """Return a column of standard normal samples using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(_random_uniform(seed, f"{stream} radius")))
    return radius * F.cos(2 * math.pi * _random_uniform(seed, f"{stream} angle"))


def generate_values(
    spark: SparkSession,
    n_rows: int = 100,
    seed: int = 0,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Generate rows with a `row_id`, a standard normal `value` and a uniformly sampled `category`."""
    category_index = (_random_uniform(seed, "category") * len(categories)).cast("int")
    return spark.range(1, n_rows + 1).select(
        F.col("id").alias("row_id"),
        _random_normal(seed, "value").alias("value"),
        F.get(F.lit(list(categories)), category_index).alias("category"),
    )


def generate_labelled(
    spark: SparkSession,
    n_rows: int = 400,
    n_features: int = 5,
    n_informative: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Generate two labelled Gaussian clusters separated along the first `n_informative` features."""
    label = (_random_uniform(seed, "label") < 0.5).cast("int")
    cluster_mean = 2 * label - 1
    features = [
        (
            _random_normal(seed, f"f{index}")
            + (cluster_mean if index < n_informative else 0)
        ).alias(f"f{index}")
        for index in range(n_features)
    ]
    return spark.range(1, n_rows + 1).select(
        F.col("id").alias("point_id"), *features, label.alias("label")
    )
