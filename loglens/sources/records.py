"""Read CSV records in parallel, even from large files with quoted line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file can't know
whether it is inside quotes. This module evaluates each block for both starting quote states, then
resolves the actual state from one summary row per block, so a stray quote adds no extra cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loglens.functions import csv_text
from loglens.functions.numbers import flag, null_to_zero
from loglens.operators.running import (
    full_partition_frame,
    preceding_rows_frame,
    cumulative_frame,
)
from loglens.operators.skew import broadcast_if_small
from loglens.sources.positions import BLOCK, FILE, OFFSET, file_position_columns
from loglens.sources.scratch import materialize

# The quote states in which a line or block can start. For each starting state, the column
# `from_<state>` indicates whether the line or block ends inside quotes.
_QUOTE_STATES = ("outside", "inside")


class CsvFiles(NamedTuple):
    """The records and headers of a set of CSV files.

    `records` has one row per `record`, including headers, with its file position.

    `headers` has one row per file with any record: its `header`, and whether the file ends with an
    `unclosed` quote. The end of such a value can't be determined, so its record is dropped.
    """

    records: DataFrame
    headers: DataFrame


def _is_non_empty_line(line: Column) -> Column:
    return ~line.isin("", "\r")


def _strip_trailing_cr(text: Column) -> Column:
    """Strip the carriage return left by a CRLF line ending."""
    stripped = F.left(text, F.length(text) - 1)
    return F.when(text.endswith("\r"), stripped).otherwise(text).alias("record")


def _select_by_quote_state(is_inside: Column, name_template: str) -> Column:
    """Select the column that `name_template` names for the given quote state."""
    when_outside, when_inside = (
        F.col(name_template.format(state)) for state in _QUOTE_STATES
    )
    return F.when(is_inside, when_inside).otherwise(when_outside)


def _with_starting_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add `if_<state>`: whether each row starts inside quotes, given the window's initial state.

    Each row is a state transition that preserves the state, toggles it, or resets it to a constant.
    """
    preceding_frame = preceding_rows_frame(window)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    n_toggles = F.col("swaps")
    last_reset = F.last(
        F.when(from_outside == from_inside, flag(from_inside) + n_toggles), True
    )
    return (
        transitions_df.withColumn(
            "swaps",
            null_to_zero(
                F.sum(flag(from_outside & ~from_inside)).over(preceding_frame)
            ),
        )
        .withColumn("last_set", last_reset.over(preceding_frame))
        .withColumns(
            {
                f"if_{state}": (F.coalesce("last_set", F.lit(initial)) + n_toggles) % 2
                == 1
                for initial, state in enumerate(_QUOTE_STATES)
            }
        )
        .drop("swaps", "last_set")
    )


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's starting quote state and the number of preceding records in its file."""

    def ends_inside_quotes(state: str) -> Column:
        return _select_by_quote_state(F.col(f"if_{state}"), "from_{}")

    file_window = Window.partitionBy(FILE).orderBy(BLOCK)
    summaries_df = lines_df.groupBy(FILE, BLOCK).agg(
        *[
            F.max_by(ends_inside_quotes(state), OFFSET).alias(f"from_{state}")
            for state in _QUOTE_STATES
        ],
        *[
            F.max(f"number_if_{state}").alias(f"number_if_{state}")
            for state in _QUOTE_STATES
        ],
    )
    starts_inside = F.col("if_outside")
    n_records = F.sum(_select_by_quote_state(starts_inside, "number_if_{}"))
    file_ends_inside = F.last(ends_inside_quotes("outside")).over(
        full_partition_frame(file_window)
    )
    return _with_starting_quote_states(summaries_df, file_window).select(
        FILE,
        BLOCK,
        starts_inside.alias("entered_inside"),
        null_to_zero(n_records.over(preceding_rows_frame(file_window))).alias(
            "records_ahead"
        ),
        F.when(
            file_ends_inside, n_records.over(full_partition_frame(file_window))
        ).alias("unclosed_record"),
    )


def _assemble_multiline_records(lines_df: DataFrame) -> CsvFiles:
    """Assemble records that may span lines and blocks.

    In the result, each file is a single block and the offset is the record number.
    """
    line = F.col("value")
    block_window = Window.partitionBy(FILE, BLOCK).orderBy(OFFSET)

    def running_record_count(state: str) -> Column:
        return F.sum(flag(_is_non_empty_line(line) & ~F.col(f"if_{state}"))).over(
            cumulative_frame(block_window)
        )

    record_counts = {
        f"number_if_{state}": running_record_count(state) for state in _QUOTE_STATES
    }
    # Materialize to scan only once: block boundaries can change with the number of live executors.
    lines_df = materialize(
        _with_starting_quote_states(lines_df, block_window).withColumns(record_counts)
    )
    blocks_df = materialize(_compute_block_states(lines_df))

    starts_inside = _select_by_quote_state(F.col("entered_inside"), "if_{}")
    is_multiline = starts_inside | F.col("from_outside")
    record_number = F.col("records_ahead") + _select_by_quote_state(
        F.col("entered_inside"), "number_if_{}"
    )
    lines_df = (
        lines_df.join(broadcast_if_small(blocks_df), [FILE, BLOCK])
        .withColumn("number", record_number)
        .where(~F.col("number").eqNullSafe(F.col("unclosed_record")))
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct(BLOCK, OFFSET, line)))["value"]
    records_df = (
        lines_df.where(~is_multiline & _is_non_empty_line(line))
        .select(FILE, "number", line)
        .union(
            lines_df.where(is_multiline)
            .groupBy(FILE, "number")
            .agg(F.array_join(ordered_lines, "\n"))
        )
        .select(
            _strip_trailing_cr(line),
            FILE,
            F.lit(0).alias(BLOCK),
            F.col("number").alias(OFFSET),
        )
    )
    first_records_df = records_df.where(F.col(OFFSET) == 1).select(
        FILE, F.col("record").alias("header")
    )
    unclosed_files_df = (
        blocks_df.where(F.col("unclosed_record").isNotNull()).select(FILE).distinct()
    )
    headers_df = first_records_df.join(
        unclosed_files_df.withColumn("unclosed", F.lit(True)), FILE, "full"
    )
    return CsvFiles(records_df, materialize(headers_df.na.fill(False)))


def read_records(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    """Split files, or folders of files, into records using the `csv_text` dialect.

    A first pass checks for lines with an unclosed quote. If there are none, each line is a record
    and no shuffle is needed. In that case the positions are valid for a single scan only.
    """
    line = F.col("value")
    text_df = spark.read.text(list(paths), lineSep="\n")
    has_quotes = line.contains('"')
    lines_df = text_df.select(
        line,
        (has_quotes & csv_text.has_unclosed_quote(line)).alias("from_outside"),
        (~has_quotes | csv_text.has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
            "from_inside"
        ),
        *file_position_columns(),
    )
    position = F.when(_is_non_empty_line(line), F.struct(BLOCK, OFFSET))
    file_summaries_df = materialize(
        lines_df.groupBy(FILE).agg(
            _strip_trailing_cr(F.min_by(line, position)).alias("header"),
            # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
            F.array_max(F.collect_set("from_outside")).alias("unclosed"),
        )
    )
    if not file_summaries_df.where("unclosed").isEmpty():
        return _assemble_multiline_records(lines_df)
    records_df = text_df.where(_is_non_empty_line(line)).select(
        _strip_trailing_cr(line), *file_position_columns()
    )
    return CsvFiles(records_df, file_summaries_df.where(F.col("header").isNotNull()))
