"""Compare every query expressible in SQL against its reference SQL run in DuckDB."""

import pytest

from paysieve.plans import (
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    features.build_features: features_sql.FEATURE_TABLE,
    features.csv_to_feature_table: features_sql.EXPORT_FEATURE_TABLE,
    features.stateless_features: features_sql.SERVING_FEATURES,
    features.time_order: features_sql.TIME_ORDER,
    features.clock_window_features: features_sql.TIME_RANGE_WINDOWS,
    features.feature_table_late_merge: features_sql.MERGED_ONLINE_FEATURES,
    features.standardize_all: features_sql.STANDARDIZED_FEATURES,
    features.standardize_on_normal: features_sql.FEATURES_STANDARDIZED_ON_NORMAL,
    ingest.csv_typed_scan: ingest_sql.PARSED_LINES,
    ingest.message_validation: ingest_sql.DECODED_MESSAGES,
    ingest.request_validation: ingest_sql.REQUEST_VALIDATION_ERRORS,
    ingest.insert_if_absent: ingest_sql.ONLINE_TABLE_AFTER_INSERTS,
    ingest.online_table_database_load: ingest_sql.ONLINE_TABLE,
    ingest.online_duplicate_audit: ingest_sql.STORED_DUPLICATES,
    streams.stream_insert_if_absent: ingest_sql.ONLINE_TABLE_AFTER_INSERTS,
    runs.metrics_report: runs_sql.METRICS_REPORT,
    runs.ranking_metrics: runs_sql.RANKING_METRICS,
    runs.threshold_rule_metrics: runs_sql.RULE_COMPARISON,
    runs.binary_cross_entropy: runs_sql.CROSS_ENTROPY,
    runs.epoch_loss: runs_sql.EPOCH_LOSSES,
    runs.precision_recall_curve: runs_sql.PRECISION_RECALL_CURVE,
    runs.best_f2_threshold: runs_sql.BEST_F2_THRESHOLD,
    runs.run_leaderboard: runs_sql.LEADERBOARD,
    runs.run_errors_by_hour: runs_sql.ERRORS_BY_HOUR,
    runs.score_reliability: runs_sql.RELIABILITY_BANDS,
    diagnostics.saved_model_evaluation: diagnostics_sql.CLASSIFIER_COMPARISON,
    diagnostics.serving_feature_skew: diagnostics_sql.FEATURE_SKEW,
    diagnostics.serving_label_skew: diagnostics_sql.LABEL_SKEW,
    diagnostics.boosting_round_curve: diagnostics_sql.LOSS_BY_TREE,
    diagnostics.top_anomalies: diagnostics_sql.TOP_ANOMALIES,
    diagnostics.anomaly_separation: diagnostics_sql.ANOMALY_SEPARATION,
    diagnostics.reconstruction_error_by_feature: diagnostics_sql.ERROR_BY_INPUT,
    diagnostics.input_profile: diagnostics_sql.FIELD_PROFILE,
    diagnostics.hourly_fraud_profile: diagnostics_sql.HOURLY_FRAUD_PROFILE,
    diagnostics.live_traffic_drift: diagnostics_sql.FIELD_DRIFT,
    streams.stream_score_and_store: streams_sql.STORED_WITH_SCORES,
    streams.stream_publish_and_score: streams_sql.PUBLISHED_HISTORY_SCORES,
    streams.stream_store_restart: streams_sql.STORED_OR_QUARANTINED,
    streams.stream_database_serving: streams_sql.DATABASE_ROWS_WITH_LATEST_SCORE,
    streams.stream_model_switch: streams_sql.SCORES_ACROSS_MODEL_SWITCH,
    streams.stream_resend_filter: streams_sql.DEDUPLICATED_TRANSACTIONS,
    streams.stream_latest_score: streams_sql.LATEST_LIVE_SCORE,
    streams.stream_hourly_alerts: streams_sql.HOURLY_ALERTS,
    streams.stream_sliding_volume: streams_sql.SLIDING_VOLUME,
    streams.stream_reject_monitor: streams_sql.STREAM_HEALTH,
    streams.stream_history_scores: streams_sql.SCORES_WITH_PARTITION_HISTORY,
    streams.stream_anomaly_scores: streams_sql.LIVE_ANOMALY_SCORES,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_tables, query):
    result = query(spark, awkward_tables).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[query], awkward_tables)
