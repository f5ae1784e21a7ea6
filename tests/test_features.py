"""Tests for the feature table, using a synthetic log with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import features, triage
from loglens.operators.cleaning import clean
from loglens.sources.tables import read_table
from tests.support import assert_same_rows, records

SCHEMA = "row_id long, timestamp string, event string, user string, ip string"
LOG_ROWS = [
    (1, "2025-03-07 09:00:00", "login", "ann", "10.1.1.1"),
    (2, "2025-03-07 09:05:00", "ERROR", "ben", " 10.1.1.1\t"),
    (3, "3/7/25 9:05", "login", "ann", "10.1.1.1"),
    (4, "2025-03-07 09:10:00", "admin", None, "10.1.1.1"),
    (5, "2025-03-07 09:20:01", "logout", "ann", "10.1.1.1"),
    (6, "2025-03-08 09:30:00", "login", "cy", "10.1.1.1"),
    (7, "2025-03-09 23:59:59", "login", "dee", "10.1.1.256"),
    (8, "2025-03-10 00:00:00", "view", "eli", None),
    (9, "2025-03-10 00:04:00", "view", "fay", "N/A"),
    (10, "2025-03-10 05:00:00", None, "gus", "01.2.3.4"),
    (11, "not a time", "view", "NULL", "01.2.3.4"),
]
COLUMNS = [
    "weekday",
    "is_valid_ipv4",
    "count_per_ip",
    "unique_users_per_ip",
    "events_per_ip_hour",
    "secs_since_prev_event",
    "secs_to_next_event",
    "events_prev_10min",
    "events_next_10min",
    "is_peak_hour",
]
EXPECTED_FEATURES = [
    (4, 1, 6, 3, 6, 0, 300, 0, 3, 1),
    (4, 1, 6, 3, 6, 300, 0, 1, 2, 1),
    (4, 1, 6, 3, 6, 0, 300, 2, 1, 1),
    (4, 1, 6, 3, 6, 300, 601, 3, 0, 1),
    (4, 1, 6, 3, 6, 601, 86999, 0, 0, 1),
    (5, 1, 6, 3, 6, 86999, 0, 0, 0, 1),
    (6, 0, 1, 1, 1, 0, 0, 0, 0, 0),
    (0, 0, 2, 2, 2, 0, 240, 0, 1, 1),
    (0, 0, 2, 2, 2, 240, 0, 1, 0, 1),
    (0, 1, 2, 1, 1, 0, 0, 0, 0, 1),
    (0, 1, 2, 1, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG_ROWS, SCHEMA)


def test_features_match_expected_values(log, either_route):
    features_df = features.build_features(log).orderBy("row_id").select(COLUMNS)
    assert [tuple(row) for row in features_df.collect()] == EXPECTED_FEATURES


def test_extra_columns_pass_through_and_numeric_nulls_are_filled(log):
    input_df = log.withColumns(
        {"bytes.sent": F.lit(None).cast("double"), "a note": F.lit("n/a")}
    )
    features_df = features.build_features(input_df)
    assert features_df.columns[:8] == [
        "row_id",
        "timestamp_parsed",
        *input_df.columns[1:],
    ]
    assert {(row["bytes.sent"], row["a note"]) for row in features_df.collect()} == {
        (0.0, None)
    }


def test_extra_columns_colliding_with_derived_columns_are_prefixed(log):
    input_df = log.withColumns(
        {"Date": F.lit("a"), "hour": F.lit("b"), "input_hour": F.lit("c")}
    )
    row = features.build_features(input_df).orderBy("row_id").first()
    assert (row.input_Date, row.input_input_hour, row.input_hour) == ("a", "b", "c")
    assert (str(row.date), row.hour) == ("2025-03-07", 9)


def test_build_features_is_idempotent(log, either_route):
    features_df = features.build_features(log)
    rebuilt_df = features.build_features(features_df)
    assert rebuilt_df.columns == features_df.columns
    assert_same_rows(records(rebuilt_df), records(features_df))


def test_accepts_timestamp_type_input(log):
    typed_df = features.with_time(log).withColumn(
        "timestamp", F.col("timestamp_parsed")
    )
    features_df = features.build_features(typed_df).orderBy("row_id").select(COLUMNS)
    assert [tuple(row) for row in features_df.collect()] == EXPECTED_FEATURES


def test_missing_columns_are_reported_in_sorted_order(log):
    with pytest.raises(ValueError, match="event, ip, user$"):
        features.build_features(log.select("row_id", "timestamp"))


def test_address_activity_requires_row_features(log):
    with pytest.raises(ValueError, match="hour, ip_clean, timestamp_parsed$"):
        features.with_address_activity(log)


def test_unique_users_per_ip_defaults_to_one_without_user_column(log):
    features_df = features.with_address_activity(
        features.with_row_features(log.drop("user"))
    )
    assert {row.unique_users_per_ip for row in features_df.collect()} == {1}


@pytest.mark.parametrize("absent", ["user", "status"])
def test_filter_critical_rows_raises_on_missing_column(log, absent):
    with pytest.raises(ValueError, match=absent):
        triage.filter_critical_rows(
            log.withColumn("status", F.lit("warning")).drop(absent)
        )


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_table(spark, awkward_dir, "raw_logs"))
    assert_same_rows(records(clean(cleaned_df)), records(cleaned_df))
