"""Top-N row selection with row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.skew import sort_key
from loglens.schema import ROW_ID, column


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows in ascending `order_by` order, with a 1-based `position`.

    Each task keeps only its local top `n`, which avoids a global sort.
    """
    row_struct = F.struct(*map(column, df.columns)).alias("row")
    sorted_rows = F.sort_array(F.collect_list(F.struct(sort_key(order_by), row_struct)))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sorted_rows.alias("ranked"))
        .select(F.posexplode("ranked.row"))
        .select((F.col("pos") + 1).alias("position"), "col.*")
    )


def head(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows ordered by `row_id`, so the result is deterministic."""
    return top_n_rows(df, [F.col(ROW_ID)], n)
