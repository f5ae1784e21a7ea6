"""Approximate aggregations with known error, for logs where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.missing import present_text
from loglens.operators.cleaning import drop_missing
from loglens.operators.distributions import QUARTILES
from loglens.operators.features import with_address
from loglens.schema import IP_COLUMN, column, require_columns

# An HLL sketch with 2**14 registers has a 0.8% standard error and is nearly exact for small sets.
SKETCH_LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.005


def approx_distinct(text: Column) -> Column:
    """Build an aggregate that estimates the number of distinct non-missing strings."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(present_text(text), SKETCH_LOG2_REGISTERS)
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact `n_present` and `n_missing` and an approximate distinct count per text column.

    Runs in a single pass, with each task emitting one sketch per column.
    """
    column_stats = []
    for name in columns:
        n_present = F.count(present_text(column(name)))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                n_present.alias("n_present"),
                (F.count("*") - n_present).alias("n_missing"),
                approx_distinct(column(name)).alias("approx_unique"),
            )
        )
    profile = require_columns(df, columns).agg(F.array(*column_stats).alias("entries"))
    return profile.select(F.inline("entries"))


def approx_users(logs: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct user count per IP address."""
    return (
        with_address(require_columns(logs, ["user", "ip"]))
        .groupBy(IP_COLUMN)
        .agg(
            F.count("*").alias("count_per_ip"),
            approx_distinct(F.col("user")).alias("approx_users"),
        )
    )


def approx_quartiles(
    df: DataFrame, category_column: str, value_column: str
) -> DataFrame:
    """Compute exact `count`, `min` and `max` and approximate quartiles per category."""
    value = column(value_column)
    quartiles = F.percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        drop_missing(df, [category_column, value_column])
        .groupBy(column(category_column))
        .agg(
            F.count("*").alias("count"),
            F.min(value).alias("min"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(value).alias("max"),
        )
    )


def find_heavy_hitter_addresses(
    logs: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find IPs that account for at least `min_share` of all rows, without shuffling every IP.

    A frequent-items pass yields at most `2 / min_share` candidates with no false negatives.
    A second pass counts only those candidates.
    """
    addresses = with_address(logs).select(IP_COLUMN)
    candidates = addresses.stat.freqItems([IP_COLUMN], min_share / 2).toDF("candidates")
    candidates = candidates.select(F.explode("candidates").alias(IP_COLUMN))
    # Allow for floating-point error so that an IP exactly at the threshold is included.
    min_count = min_share * logs.count() * (1 - 1e-12)
    return (
        addresses.join(F.broadcast(candidates), IP_COLUMN, "left_semi")
        .groupBy(IP_COLUMN)
        .agg(F.count("*").alias("approx_count"))
        .where(F.col("approx_count") >= min_count)
    )
