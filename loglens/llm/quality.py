"""Quality filtering: two fixed rules, then gradient-boosted trees over document statistics.

The model is trained on a bounded sample of labelled documents. All documents are scored in a single
pass without a shuffle, and the model sent to the executors is only a few kilobytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.boosting import BoostingSettings, Forest, constant_forest, fit_forest
from loglens.llm.ragged import Ragged, map_blocks, make_struct_array
from loglens.llm.tables import evaluated_once, hash_sample, as_text, with_fields
from loglens.llm.text_statistics import count_statistics
from loglens.schema import column

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 20_000

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class RatioFeature(NamedTuple):
    """A model feature computed as `count / per`.

    `direction` is a monotonic constraint: -1 means that a higher value never raises the score.
    """

    count: str
    per: str
    direction: int


FEATURES = (
    RatioFeature("n_symbols", "word_chars", -1),
    RatioFeature("n_capitals", "word_chars", -1),
    RatioFeature("n_digits", "word_chars", -1),
    RatioFeature("n_exclamations", "n_words", -1),
    RatioFeature("n_repeat_words", "n_words", -1),
    RatioFeature("n_stutters", "n_words", -1),
    RatioFeature("n_dup_lines", "n_lines", -1),
    RatioFeature("word_chars", "n_words", 0),
    RatioFeature("n_pauses", "n_words", 0),
    RatioFeature("n_words", "n_lines", 0),
)


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [counts[f.count] / np.maximum(counts[f.per], 1) for f in FEATURES]
    )


def _training_rows(texts: pa.Array) -> pa.Array:
    counts = count_statistics(texts)
    features = Ragged(
        feature_matrix(counts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
    return make_struct_array(features=features.to_lists(), n_words=counts["n_words"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the model on at most `max_training_rows` labelled documents, sampled by id hash.

    Labels are 1 for good and 0 for bad; conflicting labels resolve to the minimum. Null ids and
    labels are ignored, as are texts shorter than `MIN_WORDS`, which the base rules already reject.
    If the sample does not contain both classes, returns a constant model that accepts everything.
    """

    @F.arrow_udf("features array<double>, n_words long")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_blocks(_training_rows, texts)

    texts = docs.select(
        column(id_column).alias("id"), as_text(text_column).alias("text")
    )
    valid_labels = (
        labels.select(column(id_column), column(label_column).cast("int"))
        .toDF("id", "label")
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled_labels = hash_sample(valid_labels, "id", max_training_rows)
    sample = (
        with_fields(
            texts.join(F.broadcast(sampled_labels), "id"),
            evaluated_once(extract_features)("text"),
        )
        .where(F.col("n_words") >= MIN_WORDS)
        .select("id", "features", "label")
        .orderBy(F.xxhash64("id"), "id", "features")
        .limit(max_training_rows)
        .collect()
    )
    if len({row.label for row in sample}) < 2:
        return constant_forest(np.inf)
    x_train = np.array([r.features for r in sample])
    y_train = np.array([r.label for r in sample])
    return fit_forest(
        x_train, y_train, [feature.direction for feature in FEATURES], settings
    )


def score_quality(
    docs: DataFrame, model: Forest, text_column: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add the `REPORTED_COUNTS`, `base_failed`, `kept` and `quality_score` columns.

    Existing columns with those names are overwritten. A text fails the base rules if it has fewer
    than `MIN_WORDS` words (including null and empty texts), or if more than `MAX_REPEAT_PERCENT`
    percent of its words are in repeated windows. Any other text is kept if it scores at least
    `min_score`. Every row, including duplicates, is scored independently on its full text.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.probabilities(feature_matrix(counts))
        return make_struct_array(
            **{name: counts[name] for name in REPORTED_COUNTS},
            base_failed=base_failed,
            kept=~base_failed & (scores >= min_score),
            quality_score=scores,
        )

    count_fields = ", ".join(f"{name} long" for name in REPORTED_COUNTS)

    @F.arrow_udf(
        f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(score_block, texts)

    return with_fields(docs, score_texts(as_text(text_column)))
