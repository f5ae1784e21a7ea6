"""Test helpers for running queries and comparing results."""

import io
import math
import tomllib
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def measure_max_tasks_per_stage(spark, action):
    """Call `action` and return the highest task count among its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(table):
    """Return DataFrame or Arrow table rows as dicts, converting tz-aware timestamps to naive UTC."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def collect_by_key(table, key):
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = records(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_query(query, spark, data_dir):
    """Return a query's result, validating the schema its users rely on if listed in `RESULT_COLUMNS`."""
    result_df = query(spark, data_dir)
    if query.__name__ in RESULT_COLUMNS:
        assert [
            f"{name} {dtype}" for name, dtype in result_df.dtypes
        ] == RESULT_COLUMNS[query.__name__]
    return result_df


def run_sql(statement, data_dir):
    """Run a DuckDB statement over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _close(left, right):
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    approx_columns = {
        n
        for row in actual
        for n, value in row.items()
        if isinstance(value, (float, list))
    }
    exact_columns = [name for name in actual[0] if name not in approx_columns]

    def sort_key(row):
        return [repr(row[name]) for name in exact_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            n: (actual_row[n], expected_row[n])
            for n in actual_row
            if not _close(actual_row[n], expected_row[n])
        }
        assert not mismatches, f"(found, wanted) {mismatches} in {actual_row}"


def assert_matches_sql(result_df, statement, data_dir):
    """Assert that a DataFrame matches a DuckDB result in column names, column order and rows."""
    expected = run_sql(statement, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), records(expected))


def read_csv_folder_text(folder):
    """Concatenate a folder's CSV part files into one string, keeping only the first header."""
    parts = [
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*.csv"))
    ]
    return parts[0] + "".join(part.partition("\n")[2] for part in parts[1:])
