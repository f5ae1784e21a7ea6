"""Unsupervised anomaly scoring and ranking.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature
gets a histogram, and a value scores the log ratio of the largest bin count to its own bin's count.
Counts and time gaps span many orders of magnitude, so they are binned on a log scale. Calendar
fields and flags get one bin per value.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.detector.examples import feature_value, select_features
from loglens.functions.times import HOURS_PER_DAY
from loglens.operators import running
from loglens.operators.distributions import Binning
from loglens.schema import MODEL_FEATURES, ROW_ID
from loglens.sources.scratch import materialize

DISCRETE_FEATURES = ("is_valid_ipv4", "hour", "weekday", "is_weekend", "is_peak_hour")


def anomaly_scores(
    df: DataFrame, candidates: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each row's `anomaly_score` and its rank (`position`), most anomalous first.

    `top_feature` is the feature that contributes the most to the score.
    """
    features = select_features(df, candidates)
    scaled_df = materialize(
        df.select(ROW_ID, *[_signed_log1p(n).alias(n) for n in features])
    )
    discrete_ranges = {
        name: (-0.5, HOURS_PER_DAY - 0.5)
        for name in features
        if name in DISCRETE_FEATURES
    }
    binning = Binning(
        {**Binning.fit(scaled_df, features).ranges, **discrete_ranges}, HOURS_PER_DAY
    )
    counts = defaultdict(dict)
    for row in binning.count(scaled_df).collect():
        counts[row.column_name][row.bin] = row["count"]

    def score_feature(name: str) -> Column:
        max_count = max([1, *counts[name].values()])
        bin_scores = [
            math.log(max_count / max(counts[name].get(i, 1), 1))
            for i in range(binning.bins)
        ]
        return F.get(F.lit(bin_scores), binning.bin_of(name))

    feature_scores = {name: score_feature(name) for name in features}
    top_feature = F.array_max(
        F.array(
            *[
                F.struct(score, F.lit(name).alias("name"))
                for name, score in feature_scores.items()
            ]
        )
    )
    scored_df = scaled_df.select(
        ROW_ID,
        reduce(operator.add, feature_scores.values()).alias("anomaly_score"),
        top_feature["name"].alias("top_feature"),
    )
    order_by = [-F.col("anomaly_score"), F.col(ROW_ID)]
    return running.with_running(
        materialize(scored_df), [], order_by, {"position": running.position()}
    )


def _signed_log1p(name: str) -> Column:
    value = feature_value(name)
    if name in DISCRETE_FEATURES:
        return F.least(F.greatest(value, F.lit(0)), F.lit(HOURS_PER_DAY - 1))
    return F.signum(value) * F.log1p(F.abs(value))
