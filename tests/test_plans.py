"""Tests comparing the built-in queries with their equivalent DuckDB SQL."""

import pytest

from flowsieve.plans import (
    archive,
    evaluation,
    feature_store,
    features,
    geo,
    records,
    scoring,
    traffic,
    triage,
)
from tests.comparing import assert_matches_sql

EQUIVALENT_SQL = {
    features.flow_features: features.MINUTE_FEATURES_SQL,
    features.subscriber_features: features.SUBSCRIBER_FEATURES_SQL,
    features.group_flows: features.ACTIVE_GROUPS_SQL,
    features.unique_src_ips: features.UNIQUE_IPS_SQL,
    features.unique_src_ports: features.UNIQUE_PORTS_SQL,
    features.record_count: features.RECORD_COUNT_SQL,
    features.tx_bytes_stats: features.TX_BYTES_SQL,
    features.rx_bytes_stats: features.RX_BYTES_SQL,
    features.duration_stats: features.DURATION_STATISTICS_SQL,
    features.event_time_publish: features.PUBLISH_TIME_FEATURES_SQL,
    features.event_time_end: features.END_TIME_FEATURES_SQL,
    features.tumbling_windows: features.NETWORK_STATISTICS_SQL,
    features.stamp_processing_time: features.END_TIME_FEATURES_SQL,
    features.sink_features_json: features.MINUTE_FEATURES_SQL,
    features.sink_features_text: features.END_TIME_FEATURES_SQL,
    records.decode_payloads: records.DECODED_PAYLOADS_SQL,
    records.parse_flows: records.MESSAGE_FLOWS_SQL,
    records.parse_envelopes: records.ARCHIVED_FLOWS_SQL,
    records.parse_text_flows: records.TEXT_FLOWS_SQL,
    records.split_rejects: records.MESSAGE_ROUTES_SQL,
    records.project_flow_rows: records.FLOW_ROWS_SQL,
    records.validate_flow_rows: records.ROW_VALIDATION_SQL,
    records.conform_to_table: records.LOG_SHAPED_FLOWS_SQL,
    records.parse_flow_times: records.LINE_TIMES_SQL,
    records.format_flow_times: records.FORMATTED_TIMES_SQL,
    records.flow_duration: records.DURATIONS_SQL,
    records.epoch_seconds: records.EPOCH_SECONDS_SQL,
    records.payload_key_drift: records.SCHEMA_DRIFT_SQL,
    archive.archive_enriched_append: archive.ARCHIVED_RECORDS_SQL,
    archive.sink_raw_append: archive.WIRE_RECORDS_SQL,
    archive.sink_enriched_append: archive.FULL_RECORDS_SQL,
    archive.message_dead_letters: archive.MESSAGE_DEAD_LETTERS_SQL,
    archive.sink_dead_letters: archive.DEAD_LETTERS_PER_FILE_SQL,
    archive.dead_letter_replay: archive.REPLAYED_DEAD_LETTERS_SQL,
    archive.table_day_clustered: archive.STORED_DAYS_SQL,
    archive.log_value_audit: archive.VALUE_AUDIT_SQL,
    archive.log_deduplicate: archive.DISTINCT_FLOWS_SQL,
    archive.late_arrival_report: archive.LATENESS_COST_SQL,
    archive.sink_messages: archive.PUBLISHED_MESSAGES_SQL,
    archive.job_publish_flows: archive.PUBLISHED_VALUES_SQL,
    feature_store.feature_store_latest: feature_store.LATEST_FEATURES_SQL,
    feature_store.feature_store_as_of: feature_store.FEATURES_AS_OF_SQL,
    feature_store.feature_daily_rollup: feature_store.DAILY_PROFILES_SQL,
    feature_store.feature_normalize: feature_store.SCALED_INPUTS_SQL,
    traffic.tcp_flag_patterns: traffic.FLAG_PATTERNS_SQL,
    traffic.protocol_usage: traffic.PROTOCOL_MIX_SQL,
    traffic.byte_spikes: traffic.BYTE_SPIKES_SQL,
    traffic.duration_outliers: traffic.LONG_FLOWS_SQL,
    traffic.port_scan_windows: traffic.PORT_SCANS_SQL,
    traffic.flow_sessions: traffic.SESSIONS_SQL,
    geo.geo_enrich_flows: geo.LOCATED_FLOWS_SQL,
    geo.geo_unexpected_country: geo.UNEXPECTED_COUNTRIES_SQL,
    geo.geo_impossible_travel: geo.IMPOSSIBLE_TRAVEL_SQL,
    scoring.vae_encode: scoring.LATENTS_SQL,
    scoring.vae_decode: scoring.EXPECTED_STATISTICS_SQL,
    scoring.vae_reconstruct: scoring.RECONSTRUCTIONS_SQL,
    scoring.vae_loss: scoring.ROW_LOSSES_SQL,
    scoring.vae_batch_loss: scoring.DAILY_BATCH_LOSS_SQL,
    scoring.flag_anomalies: scoring.FLAGGED_HISTORY_SQL,
    scoring.sink_anomalies: scoring.HISTORY_ALERTS_SQL,
    scoring.job_backfill_detect: scoring.ARCHIVE_ALERTS_SQL,
    evaluation.anomaly_threshold: evaluation.RULE_THRESHOLDS_SQL,
    evaluation.threshold_sigma_clipped: evaluation.SIGMA_CLIPPING_SQL,
    evaluation.threshold_from_labels: evaluation.BEST_F1_THRESHOLDS_SQL,
    evaluation.detector_quality: evaluation.DETECTOR_QUALITY_SQL,
    evaluation.model_compare: evaluation.MODEL_COMPARISON_SQL,
    evaluation.injected_anomaly_recall: evaluation.INJECTED_RECALL_SQL,
    evaluation.score_drift_daily: evaluation.SCORE_DRIFT_SQL,
    evaluation.feature_drift: evaluation.INPUT_DRIFT_SQL,
    triage.anomaly_explain: triage.EXPLANATIONS_SQL,
    triage.anomaly_episodes: triage.EPISODES_SQL,
    triage.anomaly_top_subscribers: triage.TOP_SUBSCRIBERS_SQL,
    triage.anomaly_flow_drilldown: triage.EVIDENCE_SQL,
    triage.anomaly_campaigns: triage.CAMPAIGNS_SQL,
    triage.job_retro_hunt: triage.HUNTED_CONTACTS_SQL,
}

# These queries eagerly fit, aggregate or write data before building their result, so they must handle empty input.
EAGER_QUERIES = [
    archive.dead_letter_replay,
    archive.late_arrival_report,
    evaluation.anomaly_threshold,
    evaluation.detector_quality,
    evaluation.feature_drift,
    evaluation.model_compare,
    evaluation.score_drift_daily,
    evaluation.threshold_from_labels,
    feature_store.feature_normalize,
    feature_store.feature_store_latest,
    geo.geo_enrich_flows,
    scoring.job_backfill_detect,
    scoring.vae_batch_loss,
    triage.anomaly_campaigns,
    triage.job_retro_hunt,
]


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EQUIVALENT_SQL[query], data_dir)


@pytest.mark.parametrize("query", EAGER_QUERIES)
def test_eager_query_handles_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EQUIVALENT_SQL[query], empty_dir)
