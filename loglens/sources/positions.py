"""Track the position of each row in its input file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators import running
from loglens.operators.skew import broadcast_if_small
from loglens.schema import ROW_ID, column
from loglens.sources.scratch import materialize

# A block is the file split that one task reads. Row offsets are consecutive within a block.
FILE, BLOCK, OFFSET = "_file", "_block", "_offset"
POSITION_COLUMNS = (FILE, BLOCK, OFFSET)


def file_position_columns() -> list[Column]:
    """Return the `POSITION_COLUMNS` expressions, to be selected directly from a file scan."""
    return [
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias(OFFSET),
    ]


def with_row_index(df: DataFrame, index_col: str, per: Sequence[str]) -> DataFrame:
    """Add a zero-based row index to a materialized scan, restarting for each `per` group.

    Only one row per block is shuffled.
    """
    blocks_df = df.groupBy(FILE, BLOCK).agg(
        F.count("*").alias("own"), F.min(OFFSET).alias("first")
    )
    # With a partition key, even a constant one, the blocks are sliced only if there are very many.
    blocks_df = materialize(blocks_df.withColumn("all", F.lit(0)))
    running_aggs = {"so_far": running.running_sum(F.col("own"))}
    totals_df = running.with_running(
        blocks_df, ["all", *per], [F.col(FILE), F.col(BLOCK)], running_aggs
    )
    shifts_df = totals_df.select(
        FILE, BLOCK, (F.col("so_far") - F.col("own") - F.col("first")).alias(index_col)
    )
    joined_df = df.join(broadcast_if_small(shifts_df), [FILE, BLOCK])
    return joined_df.withColumn(index_col, F.col(index_col) + F.col(OFFSET))


def assign_row_ids_in_file_order(df: DataFrame) -> DataFrame:
    """Replace the `POSITION_COLUMNS` of a materialized scan with a one-based `row_id`."""
    data_columns = [column(name) for name in df.columns if name not in POSITION_COLUMNS]
    return with_row_index(df, "_place", per=[]).select(
        (F.col("_place") + 1).alias(ROW_ID), *data_columns
    )


def drop_first_row_per_file(df: DataFrame) -> DataFrame:
    """Drop the first row of each file from a materialized scan."""
    block_starts_df = df.groupBy(FILE, BLOCK).agg(F.min(OFFSET).alias(OFFSET))
    file_starts_df = (
        block_starts_df.groupBy(FILE)
        .agg(F.min(BLOCK), F.min_by(OFFSET, BLOCK))
        .toDF(*POSITION_COLUMNS)
    )
    remaining_df = df.join(
        broadcast_if_small(materialize(file_starts_df)), list(POSITION_COLUMNS), "anti"
    )
    return remaining_df.select(*map(column, df.columns))
