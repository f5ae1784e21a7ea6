"""Exact summary statistics for numeric columns: moments, quantiles and histograms."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.missing import is_finite, present_number, present_text
from loglens.functions.numbers import flag
from loglens.operators import running
from loglens.operators.cleaning import fill_numeric
from loglens.schema import column
from loglens.sources.scratch import materialize
from loglens.sources.tables import constant_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HISTOGRAM_BINS = 20


def summarize_values(
    df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute `count`, `mean`, sample `std`, `min`, exact quartiles and `max` per group.

    Only finite values are used, and groups without any are omitted. Spark's `percentile` holds
    all distinct values of a group in one task's memory, so this instead counts and ranks them in
    parallel and derives the quartiles from the ranks.
    """
    value = F.col("_value")
    frequency = F.col("_copies")
    value_counts = materialize(
        df.where(is_finite(F.col(value_column)))
        .groupBy(*keys, F.col(value_column).cast("double").alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    ranked_df = running.with_running(
        value_counts,
        keys,
        [value],
        {
            "_rank": running.running_sum(frequency),
            "_count": running.group_sum(frequency),
            "_sum": running.group_sum(value * frequency),
        },
    )
    count = F.sum(frequency)
    mean = F.col("_sum") / F.col("_count")
    sum_of_squares = F.when(
        F.count("*") > 1, F.sum(frequency * F.pow(value - mean, 2))
    ).otherwise(0.0)
    return ranked_df.groupBy(*keys).agg(
        count.alias("count"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std"),
        F.min(value).alias("min"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max"),
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates at 0-based index `probability * (count - 1)`."""
    index = probability * (F.col("_count") - 1)
    lower = F.min(F.when(F.col("_rank") > F.floor(index), F.col("_value")))
    upper = F.min(F.when(F.col("_rank") > F.ceil(index), F.col("_value")))
    return lower + (upper - lower) * F.max(index - F.floor(index))


def group_means(df: DataFrame, category_column: str, value_column: str) -> DataFrame:
    """Compute `mean_value` per non-missing category, or null if it has no finite values."""
    return (
        df.where(present_text(column(category_column)).isNotNull())
        .groupBy(column(category_column))
        .agg(F.avg(present_number(column(value_column))).alias("mean_value"))
    )


@dataclass(frozen=True)
class Binning:
    """Equal-width bins for a set of columns. The last bin includes its upper edge."""

    ranges: Mapping[str, tuple[float, float] | None]
    bins: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
    ) -> "Binning":
        """Fit each column's range to its finite values, padding a constant by 0.5 on each side."""
        values = [_finite_value(name) for name in columns]
        bounds = df.agg(
            *[F.array(F.min(value), F.max(value)) for value in values]
        ).first()
        ranges = dict.fromkeys(columns)
        for name, (low, high) in zip(columns, bounds):
            if low is not None:
                ranges[name] = (low, high) if low < high else (low - 0.5, high + 0.5)
        return cls(ranges, bins)

    def bin_of(self, column_name: str) -> Column:
        """Return the 0-based bin index of a column's value, or null if missing or non-finite."""
        if self.ranges[column_name] is None:
            return F.lit(None).cast("int")
        low, high = self.ranges[column_name]
        value = _finite_value(column_name)
        index = F.floor(F.try_divide(self.bins * (value - low), F.lit(high - low)))
        return F.when(value.isNotNull(), F.least(index, F.lit(self.bins - 1))).cast(
            "int"
        )

    def count(
        self, df: DataFrame, also: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Count rows per bin, including empty bins.

        Returns `column_name`, `bin`, `lower_edge`, `upper_edge` and `count`. Each named condition
        in `also` adds a column counting the rows that satisfy it.
        """
        bin_structs = [
            F.struct(F.lit(name).alias("column_name"), self.bin_of(name).alias("bin"))
            for name in self.ranges
        ]
        conditions = {"count": F.lit(True), **(also or {})}
        flags = [flag(condition).alias(name) for name, condition in conditions.items()]
        counts = (
            df.select(F.inline(F.array(*bin_structs)), *flags)
            .groupBy("column_name", "bin")
            .agg(*[F.sum(name).alias(name) for name in conditions])
        )
        all_bins = constant_table(
            df.sparkSession,
            self._edges(),
            "column_name string, bin int, lower_edge double, upper_edge double",
        )
        return fill_numeric(
            all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left")
        )

    def _edges(self) -> Iterator[tuple[str, int, float, float]]:
        for name, value_range in self.ranges.items():
            if value_range:
                low, high = value_range
                edges = [
                    low + index * (high - low) / self.bins
                    for index in range(self.bins + 1)
                ]
                yield from (
                    (name, index, *pair) for index, pair in enumerate(pairwise(edges))
                )


def _finite_value(column_name: str) -> Column:
    return present_number(column(column_name).cast("double"))


def histogram(df: DataFrame, column_name: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram over a column's min-max range; empty if it has no finite values."""
    return Binning.fit(df, [column_name], bins).count(df).drop("column_name")
