"""Bucketing rows by binary search over a fixed list of boundary values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loglens.functions.numbers import flag

_VALUE = "_searched_value"


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add a bucket index: the number of ascending `boundaries` <= `value`, or 0 for a null value.

    This is MLlib's `Bucketizer` for struct values, with each boundary serialized by `to_json`.
    The binary search is unrolled into one projection per level, which keeps it in whole-stage
    codegen. Aggregate, window or write the new column before filtering on it: predicate pushdown
    would otherwise inline every level into the filter, doubling the expression size each time.
    """
    df = df.withColumns({_VALUE: value, output_col: F.lit(0)})
    array_type = ArrayType(df.schema[_VALUE].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 2**level
        pivots_json = ",".join(boundaries[stride - 1 :: 2 * stride])
        pivots = F.from_json(F.lit(f"[{pivots_json}]"), array_type)
        goes_right = flag(F.get(pivots, output_col) <= F.col(_VALUE))
        df = df.withColumn(output_col, 2 * F.col(output_col) + goes_right)
    return df.drop(_VALUE)
