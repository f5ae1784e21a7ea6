"""Tests for `alert_reasons`: query plan efficiency and edge-case rows and models."""

from collections import Counter

from pyspark.sql import functions as F

from loglens.detector.monitoring import alert_reasons
from loglens.schema import MODEL_FEATURES
from loglens.sources.tables import constant_table
from tests.support import get_physical_plan

MODEL_SCHEMA = (
    "model_id string, intercept double, "
    "terms array<struct<feature string, mean double, scale double, weight double>>"
)


def make_term(feature, weight, mean=0.0):
    return {"feature": feature, "mean": mean, "scale": 1.0, "weight": weight}


def test_plan_computes_score_once_and_avoids_per_row_maps(spark):
    features_df = spark.range(10).select(
        *[F.col("id").alias(n) for n in ("row_id", *MODEL_FEATURES)]
    )
    terms = [make_term(name, 1.0) for name in MODEL_FEATURES]
    plan = get_physical_plan(
        alert_reasons(
            features_df, constant_table(spark, [("all", 0.0, terms)], MODEL_SCHEMA)
        )
    )
    assert plan.count("EXP(") == 1
    assert "map_from_arrays" not in plan


def test_handles_ties_nulls_duplicates_and_models_without_terms(spark):
    rows = [(1, 2, 2, None), (1, 2, 2, None), (2, -9, 0, 0)]
    features_df = constant_table(
        spark, rows, "row_id long, hour int, weekday int, is_weekend int"
    )
    models = [
        (
            "tied",
            0.0,
            [
                make_term("weekday", 1.0),
                make_term("is_weekend", 1.0, 3.0),
                make_term("hour", 1.0),
            ],
        ),
        ("no mean", 0.0, [make_term("weekday", 1.0, None)]),
        ("no terms", 1.0, []),
        ("twice", 0.0, [make_term("hour", -1.0)]),
        ("twice", 0.0, [make_term("hour", -1.0)]),
        (None, 0.0, [make_term("hour", 1.0)]),
    ]
    models = constant_table(spark, models, MODEL_SCHEMA)
    assert Counter(
        map(tuple, alert_reasons(features_df, models).drop("score").collect())
    ) == {
        ("tied", 1, "hour", 1, 2.0, 2.0): 2,
        ("tied", 1, "weekday", 2, 2.0, 2.0): 2,
        ("tied", 1, "is_weekend", 3, 0.0, -3.0): 2,
        ("no mean", 1, "weekday", 1, 2.0, None): 2,
        ("no mean", 2, "weekday", 1, 0.0, None): 1,
        ("no terms", 1, None, None, None, None): 2,
        ("no terms", 2, None, None, None, None): 1,
        ("twice", 2, "hour", 1, -9.0, 9.0): 4,
    }
    assert alert_reasons(features_df.limit(0), models).isEmpty()
    assert alert_reasons(features_df, models.limit(0)).isEmpty()
