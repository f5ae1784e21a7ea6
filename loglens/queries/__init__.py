"""Predefined queries over a data directory. Each takes a SparkSession and the directory path.

The directory contains these Parquet tables: `raw_logs`, `status_logs`, `minimal_logs`, `log_files`,
`measurements`, `labelled_points`, `detector_scores` and `saved_models`. Queries that run a full
job write its output to a scratch directory; call the job in `loglens.plans` to keep the output.

Each module has a `_sql` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
