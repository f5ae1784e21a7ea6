"""Detector scoring. Detectors have few parameters, so scores are built as column expressions."""

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.labels import predict
from loglens.functions.numbers import sigmoid
from loglens.schema import ROW_ID, column, require_columns
from loglens.sources.scratch import materialize

# Terms are clipped to this magnitude so that overflows of opposite sign can't sum to NaN.
_MAX_TERM_MAGNITUDE = 1e300

# Maximum number of models whose parameters are embedded in a single query plan.
MODELS_PER_PASS = 1000


class Term(NamedTuple):
    """One feature's contribution to the log odds: `weight * (value - mean) / scale`."""

    feature: str
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class Detector:
    """A logistic regression model over named features."""

    intercept: float
    terms: tuple[Term, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the detector's input columns."""
        return tuple(term.feature for term in self.terms)

    def score(self) -> Column:
        """Return the attack probability as a column. Assumes the features are non-null."""
        return build_score_column([self], F.lit(0))

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Add `score` and `prediction` columns to a feature table."""
        scored_df = require_columns(features_df, self.features).withColumn(
            "score", self.score()
        )
        return scored_df.withColumn("prediction", predict(F.col("score")))


def build_score_column(detectors: Sequence[Detector], detector_index: Column) -> Column:
    """Build a column that scores each row with the detector at `detector_index`.

    Parameters are looked up in a single literal, so the generated code doesn't grow with the number
    of detectors. Each detector gets weight 0 for features that only other detectors use.
    """
    features = list(
        dict.fromkeys(name for detector in detectors for name in detector.features)
    )

    def flatten_params(detector: Detector) -> list[float]:
        by_feature = {feature: term_params for feature, *term_params in detector.terms}
        return [
            detector.intercept,
            *(x for name in features for x in by_feature.get(name, (0, 1, 0))),
        ]

    params_json = json.dumps([flatten_params(detector) for detector in detectors])
    params = F.get(
        F.from_json(F.lit(params_json), "array<array<double>>"), detector_index
    )

    def build_term(feature_index: int, name: str) -> Column:
        mean, scale, weight = (
            F.get(params, 3 * feature_index + offset) for offset in (1, 2, 3)
        )
        value = weight * (column(name) - mean) / scale
        return F.greatest(
            F.least(value, F.lit(_MAX_TERM_MAGNITUDE)), F.lit(-_MAX_TERM_MAGNITUDE)
        )

    terms = [build_term(i, name) for i, name in enumerate(features)]
    return sigmoid(reduce(operator.add, terms, F.get(params, 0)))


def read_detectors(models_df: DataFrame) -> Iterator[tuple[str, Detector]]:
    """Yield `(model_id, detector)` pairs from a registry of `model_id`, `intercept` and `terms`."""
    for model in models_df.select("model_id", "intercept", "terms").toLocalIterator():
        terms = tuple(
            Term(*[term[field] for field in Term._fields]) for term in model.terms
        )
        yield model.model_id, Detector(model.intercept, terms)


def score_with_all_models(
    features_df: DataFrame, models_df: DataFrame, keep: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Compute a `score` and `prediction` for every pair of feature row and registered model.

    Models are embedded in the query plan, one batch per pass, so no join is needed.
    """
    model_batches = list(batched(read_detectors(models_df), MODELS_PER_PASS)) or [()]
    if len(model_batches) > 1:
        features_df = materialize(features_df)

    def score_batch(batch: tuple[tuple[str, Detector], ...]) -> DataFrame:
        require_columns(
            features_df, [name for _, detector in batch for name in detector.features]
        )
        model_ids = F.from_json(
            F.lit(json.dumps([model_id for model_id, _ in batch])), "array<string>"
        )
        exploded_df = features_df.select(
            "*", F.posexplode(model_ids).alias("_model", "model_id")
        )
        score = build_score_column([detector for _, detector in batch], F.col("_model"))
        return exploded_df.select(*keep, "model_id", score.alias("score"))

    scored_df = reduce(DataFrame.unionByName, map(score_batch, model_batches))
    return scored_df.select(
        "model_id", *keep, "score", predict(F.col("score")).alias("prediction")
    )
