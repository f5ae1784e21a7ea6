"""Build labelled, numeric training examples from a feature table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from loglens.functions.labels import as_label, proxy_label
from loglens.functions.missing import present_number
from loglens.functions.numbers import null_to_zero
from loglens.schema import MODEL_FEATURES, ROW_ID, column, require_columns
from loglens.sources.scratch import materialize

logger = logging.getLogger(__name__)

PROXY_LABEL = "label_proxy"

# Examples compress so well that millions would fit in one row group, which only one task can read.
ROWS_PER_FILE = 200_000


@dataclass(frozen=True)
class Examples:
    """A dataset with an integer `label` and one finite double column per name in `features`.

    `label_source` is the column the label was derived from. `stored` is true when the rows are
    read directly from Parquet files, so each pass costs only a scan.
    """

    rows: DataFrame
    features: tuple[str, ...]
    label_source: str = "label"
    stored: bool = False

    def with_rows(self, rows: DataFrame) -> "Examples":
        """Return a copy with the same features and the given rows."""
        return replace(self, rows=rows, stored=False)

    def where(self, condition: Column) -> "Examples":
        """Filter the examples by `condition`."""
        return self.with_rows(self.rows.where(condition))

    def materialized(self) -> "Examples":
        """Materialize the examples, if not already stored, to avoid recomputation across passes."""
        if self.stored:
            return self
        return replace(self, rows=materialize(self.rows, ROWS_PER_FILE), stored=True)


def ensure_label(
    table: DataFrame, label_column: str | None = None
) -> tuple[DataFrame, str]:
    """Return the table and its label column name, adding a proxy if `label_column` is missing."""
    if label_column in table.columns:
        return table, label_column
    if "event" not in table.columns:
        raise ValueError(
            "The input has neither a label column nor an event column for the proxy"
        )
    if label_column:
        logger.warning(
            "There is no column %r; the proxy label is used instead", label_column
        )
    return table.withColumn(PROXY_LABEL, proxy_label(F.col("event"))), PROXY_LABEL


def select_features(
    table: DataFrame, candidates: Sequence[str] = MODEL_FEATURES
) -> tuple[str, ...]:
    """Return the candidates that exist as numeric or boolean columns, preserving their order."""
    usable_cols = {
        f.name
        for f in table.schema
        if isinstance(f.dataType, (NumericType, BooleanType))
    }
    features = tuple(name for name in candidates if name in usable_cols)
    if not features:
        raise ValueError(
            f"The input has none of the numeric features {', '.join(candidates)}"
        )
    logger.info("Features used: %s", ", ".join(features))
    return features


def feature_value(name: str) -> Column:
    """Cast a feature to double and fill missing values with 0."""
    return null_to_zero(present_number(column(name).cast("double")))


def make_examples(
    table: DataFrame,
    label_column: str | None = None,
    candidates: Sequence[str] = MODEL_FEATURES,
    keep: Sequence[str] = (ROW_ID,),
) -> Examples:
    """Build examples from a feature table's `keep` columns, label and usable features."""
    table, label_name = ensure_label(table, label_column)
    features = select_features(table, candidates)
    rows = table.select(
        *keep,
        as_label(column(label_name)).alias("label"),
        *[feature_value(name).alias(name) for name in features],
    )
    return Examples(rows, features, label_name)


def proxy_agreement(logs_df: DataFrame, label_column: str = "is_attack") -> DataFrame:
    """Cross-tabulate analyst `verdict` and proxy label into six rows with `count` and `share`."""
    label = column(label_column)
    verdict = (
        F.when(label == 1, "attack")
        .when(label == 0, "harmless")
        .otherwise("unreviewed")
    )
    labels_df = require_columns(logs_df, [label_column, "event"]).select(
        verdict.alias("verdict"), proxy_label(F.col("event")).alias(PROXY_LABEL)
    )

    def build_cell(name: str, proxy: int) -> Column:
        has_verdict = F.col("verdict") == name
        count = F.count_if(has_verdict & (F.col(PROXY_LABEL) == proxy))
        return F.struct(
            F.lit(name).alias("verdict"),
            F.lit(proxy).alias(PROXY_LABEL),
            count.alias("count"),
            F.try_divide(count, F.count_if(has_verdict)).alias("share"),
        )

    cells = [
        build_cell(name, proxy)
        for name in ("attack", "harmless", "unreviewed")
        for proxy in (0, 1)
    ]
    return labels_df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
