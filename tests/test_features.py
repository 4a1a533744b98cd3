from pyspark.sql import functions as F

from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.operators.features import (
    FLOW_MEASURES,
    SOURCE_COUNTS,
    aggregate_estimated_features,
    aggregate_features,
    window_features,
)
from flowsieve.schemas import FEATURE_KEY, FEATURE_FIELDS, FLOW_LOG_SCHEMA
from flowsieve.session import overridden
from tests.builders import timestamp_at, make_flow, make_df
from tests.comparing import assert_same_rows, collect_tuples

FLOWS = [
    make_flow(2, 2, publish_time=timestamp_at(3)),
    make_flow(
        14, 4, publish_time=timestamp_at(15), src_port=1001, tx_bytes=200, rx_bytes=20
    ),
    make_flow(
        59,
        9,
        publish_time=timestamp_at(59.999999),
        src_ip="198.51.100.2",
        src_port=1002,
        tx_bytes=600,
        rx_bytes=60,
    ),
    make_flow(59, 1, publish_time=timestamp_at(60), tx_bytes=300, rx_bytes=30),
    make_flow(
        20, 0, publish_time=timestamp_at(21), dst_ip="10.0.0.2", tx_bytes=0, rx_bytes=0
    ),
    make_flow(
        124.5,
        9.5,
        publish_time=timestamp_at(115),
        subscriber_id="s2",
        tx_bytes=18_000,
        rx_bytes=9_000,
    ),
]
IDLE_FEATURES = ("s1", "10.0.0.2", 1, 1, 1, 0, 0, 0.0, 0, 0, 0.0, 0.0, 0.0, 0.0)
BURST_FEATURES = (
    "s2",
    "10.0.0.1",
    1,
    1,
    1,
    18_000,
    18_000,
    18_000.0,
    9_000,
    9_000,
    9_000.0,
    9.5,
    9.5,
    9.5,
)


def make_flood_flows(spark, num_flows: int):
    """Build flows for a single subscriber and destination pair, each with a distinct source address."""
    source_columns = {
        "src_ip": F.col("n").cast("string"),
        "src_port": F.col("n") % 1_000,
    }
    numbered = make_df(spark, [make_flow()], FLOW_LOG_SCHEMA).withColumn(
        "n", F.expr(f"explode(sequence(1L, {num_flows}))")
    )
    return numbered.withColumns(source_columns).repartition(8)


def test_minute_features_by_publish_time(spark):
    features = window_features(
        make_df(spark, FLOWS, FLOW_LOG_SCHEMA), "publish_time", 60
    )
    expected = [
        (
            timestamp_at(0),
            "s1",
            "10.0.0.1",
            2,
            3,
            3,
            100,
            600,
            300.0,
            10,
            60,
            30.0,
            2.0,
            9.0,
            5.0,
        ),
        (
            timestamp_at(60),
            "s1",
            "10.0.0.1",
            1,
            1,
            1,
            300,
            300,
            300.0,
            30,
            30,
            30.0,
            1.0,
            1.0,
            1.0,
        ),
        (timestamp_at(0), *IDLE_FEATURES),
        (timestamp_at(60), *BURST_FEATURES),
    ]
    assert_same_rows(collect_tuples(features, *FEATURE_KEY, *FEATURE_FIELDS), expected)


def test_two_minute_features_by_end_time(spark):
    features = window_features(make_df(spark, FLOWS, FLOW_LOG_SCHEMA), "end_time", 120)
    expected = [
        (
            timestamp_at(0),
            timestamp_at(120),
            "s1",
            "10.0.0.1",
            2,
            3,
            4,
            100,
            600,
            300.0,
            10,
            60,
            30.0,
            1.0,
            9.0,
            4.0,
        ),
        (timestamp_at(0), timestamp_at(120), *IDLE_FEATURES),
        (timestamp_at(120), timestamp_at(240), *BURST_FEATURES),
    ]
    assert_same_rows(collect_tuples(features), expected)


def test_counts_null_sources_skips_null_measures_and_avoids_overflow(spark):
    null_flow = make_flow(
        src_ip=None,
        src_port=None,
        dst_ip=None,
        rx_bytes=None,
        start_time=None,
        tx_bytes=2**62,
    )
    flows = [
        null_flow,
        null_flow,
        make_flow(src_ip="", src_port=0, dst_ip=None, rx_bytes=None, tx_bytes=2**62),
        make_flow(end_time=None),
    ]
    features = window_features(make_df(spark, flows, FLOW_LOG_SCHEMA), "end_time", 60)
    expected = (None, 2, 2, 3, 2**62, 2**62, 2.0**62, None, None, None, 2.0, 2.0, 2.0)
    assert collect_tuples(features, "dst_ip", *FEATURE_FIELDS) == [expected]


def test_skewed_key_is_counted_exactly_and_spread_across_partitions(spark):
    flows = make_flood_flows(spark, 80_000)
    assert collect_tuples(
        aggregate_features(flows, ["dst_ip"]), *SOURCE_COUNTS, "num_records"
    ) == [(80_000, 1_000, 80_000)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partial_aggregates = DistinctAggregation(
            SOURCE_COUNTS, FLOW_MEASURES
        ).summarize(flows, ["dst_ip"])
        assert (
            max(
                row["count"]
                for row in partial_aggregates.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 11_000
        )


def test_estimated_counts_are_close_at_high_cardinality_and_include_null_and_empty_sources(
    spark,
):
    ((ip_count, port_count),) = collect_tuples(
        aggregate_estimated_features(make_flood_flows(spark, 80_000), ["dst_ip"]),
        *SOURCE_COUNTS,
    )
    assert 76_000 < ip_count <= 80_000 and 950 < port_count < 1_050
    small_df = make_df(
        spark,
        [
            make_flow(src_ip=None, src_port=None),
            make_flow(src_ip="", src_port=None),
            make_flow(),
        ],
        FLOW_LOG_SCHEMA,
    )
    assert collect_tuples(
        aggregate_estimated_features(small_df, ["dst_ip"])
    ) == collect_tuples(aggregate_features(small_df, ["dst_ip"]))


def test_merged_partial_aggregates_match_full_aggregation(spark):
    aggregation = DistinctAggregation(SOURCE_COUNTS, FLOW_MEASURES)
    keys = ["subscriber_id"]
    first, second = (
        aggregation.summarize(make_df(spark, part, FLOW_LOG_SCHEMA), keys)
        for part in (FLOWS[:2], FLOWS[2:])
    )
    merged = aggregation.finish(aggregation.merge(first.union(second), keys), keys)
    assert_same_rows(
        collect_tuples(merged),
        collect_tuples(aggregation(make_df(spark, FLOWS, FLOW_LOG_SCHEMA), keys)),
    )
