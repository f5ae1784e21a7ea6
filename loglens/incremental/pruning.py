"""Partition pruning and filters that limit a stored table to the rows a load can affect."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from loglens.operators.skew import MAX_BROADCAST_ROWS
from loglens.schema import IP_COLUMN
from loglens.sources.scratch import materialize

# A date as days since the Unix epoch, or None for null. Python dates would overflow when computing
# the dates adjacent to sentinel timestamps such as 9999-12-31 23:59:59.
Day = int | None

# Tables with one or a few rows per IP address are hash-partitioned by address.
BUCKET = "address_bucket"
N_BUCKETS = 8

# Tables of rows adjacent to long time gaps are partitioned into cells: date ranges at least as long
# as the gap. The largest cell size, in days, exceeds the full supported date range.
CELL = "cell"
_CELL_DAYS = tuple(4**power for power in range(1, 12))
SECONDS_PER_DAY = MICROS_PER_DAY // MICROS_PER_SECOND


def distinct_days(df: DataFrame, *date_exprs: Column) -> set[Day]:
    """Collect the distinct values of the date expressions. The date range bounds the result size."""
    days = F.explode(F.array(*map(F.unix_date, date_exprs)))
    return {day for (day,) in df.select(days).distinct().collect()}


def as_date(day: Day) -> Column:
    """Convert an epoch day to a date literal."""
    return F.date_from_unix_date(F.lit(day))


def date_at(timestamp: Column, offset_micros: int) -> Column:
    """Return the UTC date of a timestamp shifted by `offset_micros`."""
    return utc_date(F.timestamp_micros(F.unix_micros(timestamp) + offset_micros))


def date_in_days(date: Column, days: Collection[Day]) -> Column:
    """Build a predicate that tests whether `date` is in `days` and supports partition pruning."""
    is_in_days = date.isin([as_date(day) for day in sorted(set(days) - {None})])
    return is_in_days | date.isNull() if None in days else is_in_days


def address_bucket() -> Column:
    """Return the hash `BUCKET` of a row's IP address."""
    return F.pmod(F.xxhash64(IP_COLUMN), F.lit(N_BUCKETS)).cast("int").alias(BUCKET)


def gap_cell(date: Column, gap_days: Column) -> Column:
    """Return the `CELL` of a row needed by loads up to `gap_days` away, or by all loads if null.

    A load reads three cells of each size around its dates, so the number of rows read per address
    is bounded regardless of the length of the history.
    """
    cell = F.when(gap_days.isNull(), F.concat(F.lit("open_"), address_bucket()))
    for cell_days in _CELL_DAYS:
        period = F.floor(F.unix_date(date) / cell_days)
        cell = cell.when(
            gap_days <= cell_days, F.concat(F.lit(f"days{cell_days}_"), period)
        )
    return cell.alias(CELL)


@dataclass(frozen=True)
class Reach:
    """The IP addresses in a load: their buckets and, if small enough to broadcast, their hashes.

    `sizes` holds each address's `hash` and row `count`. Like `hashes` and `dates`, it is derived
    from a materialized summary, so using these DataFrames never rescans the load.
    """

    buckets: list[int]
    hashes: DataFrame | None
    dates: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, load_df: DataFrame, date_columns: Sequence[str] = ()) -> "Reach":
        """Compute the load's distinct addresses and `date_columns` values in a single pass."""
        hashed_df = load_df.select(
            "*", F.xxhash64(IP_COLUMN).alias("_mentioned"), address_bucket()
        )
        address_keys = ["_mentioned", BUCKET]
        grouping_sets = (
            [address_keys, list(date_columns)] if date_columns else [address_keys]
        )
        summary_df = materialize(
            hashed_df.groupingSets(grouping_sets, *address_keys, *date_columns).count()
        )
        addresses_df = summary_df.where(F.col(BUCKET).isNotNull())
        dates = summary_df.where(F.col(BUCKET).isNull()).select(*date_columns)
        bucket_counts = dict(addresses_df.groupBy(BUCKET).count().collect())
        can_broadcast = sum(bucket_counts.values()) <= MAX_BROADCAST_ROWS
        hashes = addresses_df.select("_mentioned") if can_broadcast else None
        sizes = addresses_df.select(F.col("_mentioned").alias("hash"), "count")
        return cls(sorted(bucket_counts), hashes, dates, sizes)

    def sizes_with(self, stored_df: DataFrame) -> DataFrame:
        """Return row counts per address hash for the load and `stored_df` combined."""
        stored_counts_df = stored_df.select(
            F.xxhash64(IP_COLUMN).alias("hash"), F.lit(1).alias("count")
        )
        combined_df = self.sizes.unionByName(stored_counts_df)
        return materialize(
            combined_df.groupBy("hash").agg(F.sum("count").alias("count"))
        )

    def of_addresses(self, stored_df: DataFrame) -> DataFrame:
        """Pre-filter stored rows to the load's addresses before a shuffle.

        This is only an optimization. If there are too many addresses to broadcast, only whole
        buckets are pruned, since a row-level filter would need the shuffle it is meant to avoid.
        """
        if BUCKET in stored_df.columns:
            stored_df = stored_df.where(F.col(BUCKET).isin(self.buckets)).drop(BUCKET)
        if self.hashes is None:
            return stored_df
        join_condition = F.xxhash64(IP_COLUMN) == F.col("_mentioned")
        return stored_df.join(F.broadcast(self.hashes), join_condition, "semi")

    def in_cells_near(self, days: Collection[Day]) -> Column:
        """Build a predicate for the `gap_cell` partitions that may hold rows relevant to `days`."""
        cells = {f"open_{bucket}" for bucket in self.buckets}
        for cell_days in _CELL_DAYS:
            periods = {day // cell_days for day in days if day is not None}
            cells |= {
                f"days{cell_days}_{period + offset}"
                for period in periods
                for offset in (-1, 0, 1)
            }
        return F.col(CELL).isin(sorted(cells))
