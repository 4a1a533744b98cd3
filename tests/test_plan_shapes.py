"""Tests for physical plan properties that matter at scale but have no visible effect on small inputs."""

import re

import pytest

from flowsieve.plans import (
    evaluation,
    feature_store,
    features,
    geo,
    records,
    scoring,
    traffic,
    triage,
)
from flowsieve.session import overridden
from tests.comparing import get_physical_plan

# The JVM does not JIT-compile methods above this bytecode size; it interprets them, which is many times slower.
JIT_LIMIT = 8_000


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_flow_features_prunes_scan_and_partially_aggregates_before_both_shuffles(
    spark, sample_dir
):
    df = features.flow_features(spark, sample_dir)
    plan = get_physical_plan(df)
    formatted_plan = get_physical_plan(df, "formatted")
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.* HashAggregate.*partial_", plan))
        == 2
    )
    assert "PushedFilters: [IsNotNull(publish_time)]" in formatted_plan
    assert not re.search(
        "ReadSchema.*(dst_port|tcp_flag|protocol|processing_time)", formatted_plan
    )


def test_filtering_on_reject_reason_does_not_duplicate_parsing(spark, sample_dir):
    with overridden(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(records.parse_flows(spark, sample_dir))
    assert [
        plan.count(call)
        for call in ("from_json(", "jsonObjectKeys(", "split(", "RLIKE(")
    ] == [1, 1, 1, 3]


def test_scoring_avoids_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_physical_plan(triage.anomaly_explain(spark, sample_dir))
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.flow_features,
        records.parse_flows,
        scoring.vae_reconstruct,
        scoring.flag_anomalies,
        scoring.vae_batch_loss,
        evaluation.feature_drift,
        evaluation.injected_anomaly_recall,
        triage.anomaly_episodes,
    ],
)
def test_generated_methods_stay_below_jit_limit(spark, sample_dir, query):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_physical_plan(query(spark, sample_dir), "codegen"),
        )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize(
    "query",
    [
        traffic.flow_sessions,
        traffic.byte_spikes,
        traffic.protocol_usage,
        traffic.port_scan_windows,
        geo.geo_impossible_travel,
        feature_store.feature_store_as_of,
        feature_store.feature_daily_rollup,
        evaluation.detector_quality,
        triage.anomaly_flow_drilldown,
        triage.job_retro_hunt,
    ],
)
def test_plan_avoids_cross_joins_collect_aggregates_single_partitions_and_python_udfs(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|collect_set|collect_list|SinglePartition|Python",
        plan,
    )


def test_daily_top_ten_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*10, Partial",
        get_physical_plan(triage.anomaly_top_subscribers(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query, table, most",
    [
        (traffic.flow_sessions, "flow_log", 6),
        (evaluation.score_drift_daily, "feature_history", 5),
    ],
)
def test_reused_intermediate_result_is_not_recomputed_from_source(
    spark, sample_dir, query, table, most
):
    df = query(spark, sample_dir)
    plan = get_physical_plan(df)
    assert not any(table in path for path in df.inputFiles())
    assert plan.count("FileScan") == 2 and count_shuffles(plan) <= most
