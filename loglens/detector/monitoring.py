"""Model monitoring for saved detectors: alert explanations and data drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.detector.examples import feature_value, select_features
from loglens.detector.scoring import score_with_all_models
from loglens.operators.skew import broadcast_if_small
from loglens.schema import LOAD_DATE, ROW_ID, require_columns
from loglens.sources.scratch import materialize

# Each model is about 1 KB. Above this limit, a shuffle join is used and gives the same result.
MAX_BROADCAST_MODELS = 50_000


def _feature_values(df: DataFrame, key_col: str) -> DataFrame:
    features = select_features(require_columns(df, [key_col]))
    return df.select(key_col, *[feature_value(name).alias(name) for name in features])


def alert_reasons(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each term's `contribution` to the log odds for every row that a model flags.

    `position` ranks the terms by descending contribution, breaking ties by feature name.
    """
    values_df = _feature_values(df, ROW_ID)
    features = values_df.columns[1:]

    def add_feature_index(term: Column) -> Column:
        index = F.array_position(F.lit(features), term.feature) - 1
        return term.withField("place", index.cast("int"))

    def build_reason(term: Column) -> Column:
        value = F.get("values", term.place)
        neg_contribution = -(term.weight * (value - term.mean) / term.scale)
        fields = {"negated": neg_contribution, "feature": term.feature, "value": value}
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    # The explode blocks predicate pushdown. Otherwise Spark would inline the score into the filter
    # and compute it twice, in a generated method too large for the JVM to compile.
    alerts_df = (
        score_with_all_models(values_df, models_df, keep=values_df.columns)
        .withColumn("prediction", F.explode(F.array("prediction")))
        .where(F.col("prediction") == 1)
    )
    terms_df = models_df.select(
        "model_id", F.transform("terms", add_feature_index).alias("terms")
    )
    ranked_reasons = F.posexplode_outer(
        F.sort_array(F.transform("terms", build_reason))
    )
    position = (F.col("pos") + 1).alias("position")
    contribution = (-F.col("col.negated")).alias("contribution")
    return (
        alerts_df.join(broadcast_if_small(terms_df, MAX_BROADCAST_MODELS), "model_id")
        .withColumn("values", F.array(*features))
        .select("model_id", ROW_ID, "score", ranked_reasons)
        .select(
            "model_id",
            ROW_ID,
            "col.feature",
            position,
            "col.value",
            contribution,
            "score",
        )
    )


def drift_report(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Measure drift from the training data for each model, `load_date` and feature.

    `mean_shift` and `spread_ratio` are normalized by the term's scale, so a load without drift
    gives about 0 and 1 respectively. `flagged_share` is the fraction of its rows the model flags.
    """
    values_df = materialize(_feature_values(df, LOAD_DATE))

    def summarize_feature(name: str) -> Column:
        stddev = F.when(F.min(name) == F.max(name), 0.0).otherwise(F.stddev_pop(name))
        mean = F.avg(name).alias("centre")
        return F.struct(F.lit(name).alias("feature"), mean, stddev.alias("spread"))

    feature_stats_df = (
        values_df.groupBy(LOAD_DATE)
        .agg(F.array(*map(summarize_feature, values_df.columns[1:])).alias("features"))
        .select(LOAD_DATE, F.inline("features"))
    )
    alert_rates_df = (
        score_with_all_models(values_df, models_df, keep=[LOAD_DATE])
        .groupBy("model_id", LOAD_DATE)
        .agg(F.count("*").alias("n_rows"), F.avg("prediction").alias("flagged_share"))
    )
    return (
        alert_rates_df.join(models_df.select("model_id", F.inline("terms")), "model_id")
        .join(feature_stats_df, [LOAD_DATE, "feature"])
        .select(
            "model_id",
            LOAD_DATE,
            "feature",
            "n_rows",
            ((F.col("centre") - F.col("mean")) / F.col("scale")).alias("mean_shift"),
            (F.col("spread") / F.col("scale")).alias("spread_ratio"),
            "flagged_share",
        )
    )
