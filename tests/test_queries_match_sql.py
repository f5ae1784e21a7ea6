"""Compare every query that can be expressed in SQL with its reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loglens.operators.skew import MIN_TASK_ROWS_SETTING
from loglens.queries import (
    arrivals,
    arrivals_sql,
    behaviour,
    behaviour_sql,
    cleaning,
    cleaning_sql,
    detectors,
    detectors_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    files,
    files_sql,
    profiles,
    profiles_sql,
)
from tests.support import assert_matches_sql, run_query, settings

REFERENCE_SQL_BY_QUERY = {
    files.read_log_files: files_sql.LOG_FILE_RECORDS,
    files.quarantined_records: files_sql.QUARANTINE,
    files.validate_log_files: files_sql.FILE_VALIDATION,
    files.infer_file_schemas: files_sql.FILE_SCHEMAS,
    files.export_logs_csv: files_sql.EXPORTED_LOG,
    files.store_logs_by_date: files_sql.DATE_PARTITION_SUMMARY,
    cleaning.clean_logs: cleaning_sql.CLEANED_LOG,
    cleaning.drop_missing: cleaning_sql.COMPLETE_STATUS_ROWS,
    cleaning.drop_duplicates: cleaning_sql.DISTINCT_STATUS_ROWS,
    cleaning.duplicate_count: cleaning_sql.DUPLICATE_COUNT,
    cleaning.fill_numeric: cleaning_sql.FILLED_READINGS,
    cleaning.duplicate_rows: cleaning_sql.DUPLICATE_ENTRIES,
    cleaning.load_quality_report: cleaning_sql.DATA_QUALITY_BY_LOAD,
    cleaning.repair_event_names: cleaning_sql.REPAIRED_EVENTS,
    cleaning.parse_timestamps: cleaning_sql.PARSED_TIMESTAMPS,
    cleaning.validate_addresses: cleaning_sql.ADDRESS_INVENTORY,
    profiles.event_summary: profiles_sql.RAW_EVENT_COUNTS,
    profiles.events_per_minute: profiles_sql.EVENTS_PER_MINUTE,
    profiles.activity_report: profiles_sql.ACTIVITY,
    profiles.peak_hours: profiles_sql.PEAK_HOURS,
    profiles.weekly_activity: profiles_sql.WEEKLY_ACTIVITY_HEATMAP,
    profiles.value_counts: profiles_sql.RANKED_VALUES,
    profiles.preview_logs: profiles_sql.FIRST_ROWS,
    profiles.table_shape: profiles_sql.STATUS_LOG_SHAPE,
    profiles.column_info: profiles_sql.RAW_LOG_COLUMNS,
    profiles.profile_logs: profiles_sql.STATUS_LOG_PROFILE,
    profiles.profile_sheet: profiles_sql.RAW_LOG_TRANSPOSED_PROFILE,
    profiles.describe_numeric: profiles_sql.POINT_FEATURE_SUMMARY,
    profiles.describe_all: profiles_sql.READINGS_PROFILE,
    profiles.group_mean: profiles_sql.CATEGORY_MEANS,
    profiles.value_summary: profiles_sql.READINGS_SUMMARY,
    profiles.value_histogram: profiles_sql.READINGS_HISTOGRAM,
    behaviour.log_features: behaviour_sql.FEATURE_TABLE,
    behaviour.cleaned_log_features: behaviour_sql.CLEANED_FEATURE_TABLE,
    behaviour.user_features: behaviour_sql.USER_FEATURE_TABLE,
    behaviour.filter_errors: behaviour_sql.ERROR_ROWS,
    behaviour.filter_critical: behaviour_sql.CRITICAL_ROWS,
    behaviour.critical_context: behaviour_sql.CRITICAL_EVENT_CONTEXT,
    behaviour.address_timeline: behaviour_sql.ADDRESS_TIMELINE,
    behaviour.address_profile: behaviour_sql.ADDRESS_PROFILES,
    behaviour.top_bursts: behaviour_sql.TOP_BURSTS_BY_ADDRESS,
    examples.proxy_labels: examples_sql.PROXY_LABELS,
    examples.proxy_label_agreement: examples_sql.PROXY_AGREEMENT,
    examples.feature_matrix: examples_sql.FEATURE_MATRIX,
    examples.class_balance: examples_sql.SPLIT_SIZES,
    examples.balanced_weights: examples_sql.BALANCED_WEIGHTS,
    examples.standardize_features: examples_sql.STANDARDIZED_POINTS,
    examples.feature_profile: examples_sql.FEATURES_BY_LABEL,
    examples.feature_histograms: examples_sql.FEATURE_HISTOGRAMS,
    examples.feature_ranking: examples_sql.FEATURE_RANKING,
    detectors.score_logs: detectors_sql.SAVED_MODEL_SCORES,
    detectors.explain_alerts: detectors_sql.ALERT_REASONS,
    detectors.detector_drift: detectors_sql.DRIFT_PER_LOAD,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.ranking_metrics: evaluation_sql.AUC_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.cross_validation_metrics: evaluation_sql.FOLD_AUC_METRICS,
    evaluation.compare_runs: evaluation_sql.RUN_COMPARISON,
    evaluation.metrics_document: evaluation_sql.EVALUATION_METRICS,
    evaluation.errors_by_event: evaluation_sql.CONFUSION_COUNTS_PER_EVENT,
    evaluation.daily_top_alerts: evaluation_sql.DAILY_TOP_FLAGGED_ADDRESSES,
    arrivals.merge_clean_loads: arrivals_sql.FIRST_LOADED_COPIES,
    arrivals.refresh_features: arrivals_sql.DERIVED_FEATURES,
    arrivals.upsert_log_files: arrivals_sql.LATEST_DELIVERY_RECORDS,
    arrivals.stream_log_files: files_sql.DELIVERED_RECORDS,
    arrivals.stream_event_summary: profiles_sql.RAW_EVENT_COUNTS,
    arrivals.stream_events_per_minute: profiles_sql.EVENTS_PER_MINUTE,
    arrivals.stream_clean_logs: arrivals_sql.DISTINCT_ENTRIES,
    arrivals.stream_status_alerts: arrivals_sql.STATUS_ALERTS,
    arrivals.stream_address_totals: arrivals_sql.ADDRESS_TOTALS,
    arrivals.stream_address_sessions: arrivals_sql.ADDRESS_SESSIONS,
    arrivals.stream_backward_features: arrivals_sql.LOOKBACK_FEATURE_TABLE,
    arrivals.stream_detector_quality: arrivals_sql.DETECTOR_QUALITY,
    arrivals.stream_score_logs: arrivals_sql.ARRIVAL_SCORES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


def compare_selected_queries(request, spark, folder):
    """Compare each selected query with its reference SQL and return the futures keyed by query.

    Small jobs leave most cores idle, so four run concurrently.
    """

    def compare_query(query):
        assert_matches_sql(
            run_query(query, spark, folder), REFERENCE_SQL_BY_QUERY[query], folder
        )

    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in dependent_tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare_query, query) for query in reversed(queries)}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    return compare_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with settings(spark, {MIN_TASK_ROWS_SETTING: "1"}):
        return compare_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compare_selected_queries(request, spark, empty_dir)


@parametrize_queries
def test_matches_sql_on_sample_data(on_sample_data, query):
    on_sample_data[query].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_with_hot_keys_sliced(on_awkward_rows, query):
    on_awkward_rows[query].result()


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()
