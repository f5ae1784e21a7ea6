"""Queries that prepare and inspect training data: labels, splits, weights, scaling and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.detector import diagnostics, scaling
from loglens.detector.examples import (
    PROXY_LABEL,
    Examples,
    ensure_label,
    make_examples,
    proxy_agreement,
)
from loglens.functions.labels import as_label, proxy_label
from loglens.operators import splits
from loglens.operators.features import build_features
from loglens.schema import MODEL_FEATURES, POINT_FEATURES, ROW_ID
from loglens.sources.tables import read_table


def raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the raw log without saving it."""
    return build_features(read_table(spark, data_dir, "raw_logs"))


def attack_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Build examples from the raw log's model features and the analyst-assigned label."""
    return make_examples(raw_features(spark, data_dir), "is_attack")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "raw_logs")
    return logs.select(ROW_ID, as_label(F.col("is_attack")).alias("label"))


def proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proxy label for each log row."""
    labelled_df, label_column = ensure_label(read_table(spark, data_dir, "raw_logs"))
    return labelled_df.select(ROW_ID, label_column)


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the proxy label with the analyst-assigned label."""
    return proxy_agreement(read_table(spark, data_dir, "raw_logs"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's label and an array of its model features in their fixed order."""
    examples = attack_examples(spark, data_dir)
    return examples.rows.select(
        ROW_ID, "label", F.array(*examples.features).alias("features")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into training and test sets of exact sizes, stratified by the attack label."""
    return splits.with_stratified_split(_labels(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and class counts for the stratified training and test sets."""
    return splits.class_balance(splits.with_stratified_split(_labels(spark, data_dir)))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random split of the labelled points, independent of labels and features."""
    points = read_table(spark, data_dir, "labelled_points").select("point_id")
    return splits.with_random_split(points, id_column="point_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five shuffled folds, stratified by the attack label."""
    return splits.with_stratified_folds(_labels(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give the attack and benign classes equal total weight."""
    return scaling.with_balanced_weights(_labels(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all points using statistics computed from the labelled points only."""
    scaled_df = scaling.standardize(
        read_table(spark, data_dir, "labelled_points"), POINT_FEATURES
    )
    z_scores = [
        F.col(name).alias(f"z{index}") for index, name in enumerate(POINT_FEATURES)
    ]
    return scaled_df.select("point_id", "label", *z_scores)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each model feature, separately for attack and benign rows."""
    return diagnostics.profile_by_label(attack_examples(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model feature, including the attack count per bin."""
    return diagnostics.attack_histograms(
        attack_examples(spark, data_dir).materialized()
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by univariate class separation for both the true and proxy labels."""
    labels = {
        "is_attack": as_label(F.col("is_attack")),
        PROXY_LABEL: proxy_label(F.col("event")),
    }
    return diagnostics.rank_features(
        raw_features(spark, data_dir), MODEL_FEATURES, labels
    )
