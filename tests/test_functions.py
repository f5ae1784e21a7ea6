"""Test column expressions against hand-computed expected values. All inputs are synthetic."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import csv_text, times
from loglens.functions.addresses import clean_address, is_valid_ipv4
from loglens.functions.labels import predict, proxy_label
from loglens.functions.missing import MISSING_MARKERS, present_number, present_text
from tests.support import records


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    result_df = df.select(function(F.col("value")).alias("result"))
    return [row["result"] for row in records(result_df)]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_only_exact_missing_markers_become_null(spark):
    assert len(set(MISSING_MARKERS)) == 19
    unchanged_cases = {text: text for text in ("none", "-", " ", " NA", "nan ", "Null")}
    assert_function_outputs(
        spark,
        present_text,
        {None: None, **dict.fromkeys(MISSING_MARKERS), **unchanged_cases},
    )


def test_non_finite_numbers_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None, -1.7e308]
    assert evaluate_column_function(spark, present_number, values, "double") == [
        1.5,
        *[None] * 4,
        -1.7e308,
    ]


def test_both_timestamp_formats_are_parsed_as_utc(spark):
    cases = {
        "2025-03-07 09:05:01": datetime(2025, 3, 7, 9, 5, 1),
        "2025-03-07T09:05:01.5Z": datetime(2025, 3, 7, 9, 5, 1, 500_000),
        "2025-03-07 09:05:01.000001": datetime(2025, 3, 7, 9, 5, 1, 1),
        "2025-01-01T01:00:00+02:00": datetime(2024, 12, 31, 23),
        "2025-01-01 01:00:00-00:30": datetime(2025, 1, 1, 1, 30),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "10/21/25 8:10": datetime(2025, 10, 21, 8, 10),
        "2/29/24 0:00": datetime(2024, 2, 29),
        "01/02/99 23:59": datetime(2099, 1, 2, 23, 59),
    }
    assert_function_outputs(spark, times.parse_time, cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        *(
            None,
            "",
            "x",
            "10:05",
            "2025",
            "2025-03-07",
            "2025-03-07 09:05",
            "2025-3-7 09:05:01",
        ),
        *(" 2025-03-07 09:05:01", "2025-03-07 09:05:01\n", "2025-03-07 09:05:01 UTC"),
        *("2025-03-07 09:05:01.", "2025-03-07 09:05:01.1234567", "2025-03-07t09:05:01"),
        *("2025-02-29 00:00:00", "2025-03-07 24:00:00", "2025-03-07 23:59:60"),
        *("0000-01-01 00:00:00", "2025-03-07T09:05:01+02:60"),
        *("13/1/25 9:05", "2/29/25 9:05", "3/7/25 24:00", "3/7/2025 9:05"),
    ]
    assert_function_outputs(spark, times.parse_time, dict.fromkeys(invalid_timestamps))


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (
            "2025-03-09 23:59:59.999999",
            (date(2025, 3, 9), 23, 59, 6, 1, "2025-03-09 23:59"),
        ),
        ("2025-03-10 00:00:00", (date(2025, 3, 10), 0, 0, 0, 0, "2025-03-10 00:00")),
        (
            "1969-12-31 23:59:59.5",
            (date(1969, 12, 31), 23, 59, 2, 0, "1969-12-31 23:59"),
        ),
        (
            "9999-12-31 23:59:59.999999",
            (date(9999, 12, 31), 23, 59, 4, 0, "9999-12-31 23:59"),
        ),
    ],
)
def test_extracts_calendar_fields(spark, text, parts):
    timestamp = times.parse_time(F.lit(text))
    extractors = (
        times.utc_date,
        times.utc_hour,
        times.utc_minute,
        times.utc_weekday,
        times.is_weekend,
    )
    columns = [extract(timestamp) for extract in extractors] + [
        times.format_minute(times.floor_minute(timestamp))
    ]
    assert tuple(spark.range(1).select(*columns).first()) == parts


def test_clean_address_trims_unicode_whitespace(spark):
    cases = {
        "\u00a0 192.0.2.1\t\r\n": "192.0.2.1",
        "\u3000Host A\u2003": "Host A",
        "\u200b192.0.2.1": "\u200b192.0.2.1",
        " ": "",
        " NA": "NA",
        "NA": "nan",
        None: "nan",
    }
    assert_function_outputs(spark, clean_address, cases)


def test_ipv4_validation(spark):
    valid = ["0.0.0.0", "255.255.255.255", "01.2.3.4", "199.249.250.99"]
    invalid = [
        "001.2.3.4",
        "1.2.3.256",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.4\n",
        "::1",
        "١.2.3.4",
        "",
    ]
    assert_function_outputs(
        spark,
        is_valid_ipv4,
        {**dict.fromkeys(valid, 1), **dict.fromkeys(invalid, 0), None: 0},
    )


def test_proxy_label_uses_case_insensitive_exact_match(spark):
    cases = {
        "error": 1,
        "ADMIN": 1,
        "error ": 0,
        "admin_panel": 0,
        "ｅｒｒｏｒ": 0,
        None: 0,
    }
    assert_function_outputs(spark, proxy_label, cases)


def test_prediction_threshold_is_inclusive(spark):
    assert_function_outputs(spark, predict, {0.5: 1, 0.49999999: 0, 1.0: 1}, "double")


def parsed_fields(content):
    return F.transform(
        csv_text.split_records(content),
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
    )


csv_files = st.lists(
    st.lists(st.text(alphabet='a," \n\r\\é', max_size=5), min_size=1, max_size=4),
    max_size=5,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(tables=st.lists(csv_files, min_size=20, max_size=20), quote_all=st.booleans())
def test_csv_parser_round_trips_stdlib_writer_output(spark, tables, quote_all):
    contents = []
    for rows in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerows(rows)
        contents.append(buffer.getvalue())
    assert evaluate_column_function(spark, parsed_fields, contents) == tables


def test_csv_parser_handles_large_and_malformed_values(spark):
    long_value = 'say "hi",\n' * 100_000
    contents = [
        '"' + long_value.replace('"', '""') + '",b',
        'a"b,c\n"open,d',
        "," * 50_000,
    ]
    assert evaluate_column_function(spark, parsed_fields, contents) == [
        [[long_value, "b"]],
        [['a"b', "c"], ['"open', "d"]],
        [[""] * 50_001],
    ]


def test_infers_narrowest_type(spark):
    cases = {
        (None,): "empty",
        ("1", "-2", "+007", None): "bigint",
        ("1", ".5", "1e-04", "2."): "double",
        ("9" * 19,): "double",
        ("true", "FALSE"): "boolean",
        ("true", "1"): "string",
        ("1 ",): "string",
        ("1,000",): "string",
    }
    rows = [(index, value) for index, values in enumerate(cases) for value in values]
    df = spark.createDataFrame(rows, "index int, value string")
    result_df = (
        df.groupBy("index").agg(csv_text.inferred_type(F.col("value"))).orderBy("index")
    )
    assert [dtype for _, dtype in result_df.collect()] == list(cases.values())
