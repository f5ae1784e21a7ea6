"""Exploratory feature diagnostics to run before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.detector.examples import Examples
from loglens.operators import metrics
from loglens.operators.activity import unpivot_columns
from loglens.operators.distributions import Binning, summarize_values


def profile_by_label(examples: Examples) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles by feature and label."""
    long_df = unpivot_columns(
        examples.rows, examples.features, "double", keep=["label"]
    )
    return summarize_values(
        long_df.withColumnRenamed("column_name", "feature"), ["feature", "label"]
    )


def attack_histograms(examples: Examples) -> DataFrame:
    """Compute a histogram for each `feature`, with row and attack counts per bin."""
    binning = Binning.fit(examples.rows, examples.features)
    bins_df = binning.count(examples.rows, also={"n_attacks": F.col("label") == 1})
    return bins_df.withColumnsRenamed({"column_name": "feature", "count": "n_rows"})


def rank_features(
    df: DataFrame, features: Sequence[str], labels: Mapping[str, Column]
) -> DataFrame:
    """Compute the univariate ROC AUC of each feature against each named binary label.

    `position` ranks the features for each label by the absolute distance of their AUC from 0.5.
    """
    long_df = unpivot_columns(
        df.withColumns(dict(labels)), features, "double", keep=list(labels)
    )
    label_counts = [
        F.struct(
            F.lit(name).alias("label_name"),
            F.sum(name).alias("positives"),
            (F.count("*") - F.sum(name)).alias("negatives"),
        )
        for name in labels
    ]
    counts_df = (
        long_df.groupBy(
            F.col("column_name").alias("feature"), F.col("value").alias("score")
        )
        .agg(F.array(*label_counts).alias("per_label"))
        .select("feature", "score", F.inline("per_label"))
    )
    rank_window = Window.partitionBy("label_name").orderBy(
        F.desc("separation"), "feature"
    )
    return metrics.evaluate_counts(counts_df, ["label_name", "feature"]).select(
        "label_name",
        "feature",
        "roc_auc",
        F.row_number().over(rank_window).alias("position"),
    )
