"""Boundary tests for traffic operators. ``test_plans`` compares the same operators with SQL on full datasets."""

from flowsieve.functions.times import HOUR
from flowsieve.operators import traffic
from flowsieve.operators.feature_store import features_as_of
from flowsieve.operators.hunting import retro_hunt
from flowsieve.operators.parsing import parse_flows
from flowsieve.operators.quality import compute_late_data_loss
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA, FLOW_LOG_SCHEMA, MESSAGE_SCHEMA
from tests.builders import timestamp_at, make_feature_row, make_flow, make_df, message
from tests.comparing import assert_same_rows, collect_tuples


def test_long_flow_extends_session_and_gap_is_inclusive(spark):
    flows = [
        make_flow(1_000, 1_000),
        make_flow(10, 5, src_ip=None),
        make_flow(1_061, 1),
        make_flow(1_121.000001, 0),
        make_flow(2_000, -1),
    ]
    sessions_df = traffic.sessionize_flows(make_df(spark, flows, FLOW_LOG_SCHEMA))
    assert_same_rows(
        collect_tuples(
            sessions_df, "session_start", "session_end", "flows", "unique_ips"
        ),
        [
            (timestamp_at(0), timestamp_at(1_061), 3, 2),
            (timestamp_at(1_121.000001), timestamp_at(1_121.000001), 1, 1),
        ],
    )


def test_volume_spike_requires_five_windows_in_72_hours_and_must_exceed_flat_baseline(
    spark,
):
    def make_subscriber_flows(
        subscriber_id: str, last_end_seconds: float, tx_bytes: int
    ) -> list[dict]:
        return [make_flow(60 * n, subscriber_id=subscriber_id) for n in range(5)] + [
            make_flow(last_end_seconds, subscriber_id=subscriber_id, tx_bytes=tx_bytes)
        ]

    flows = (
        make_subscriber_flows("edge", 72 * HOUR, 101)
        + make_subscriber_flows("past", 72 * HOUR + 60, 999)
        + make_subscriber_flows("flat", 300, 100)
    )
    assert collect_tuples(
        traffic.detect_volume_spikes(make_df(spark, flows, FLOW_LOG_SCHEMA))
    ) == [("edge", timestamp_at(72 * HOUR), 111, 5, 110.0, 110.0)]


def test_port_scan_requires_twenty_non_null_targets_making_up_half_of_flows(spark):
    def make_subscriber_flows(
        subscriber_id: str, num_targets: int, num_null_ports: int
    ) -> list[dict]:
        return [
            make_flow(subscriber_id=subscriber_id, dst_port=port)
            for port in [*range(num_targets), *[None] * num_null_ports]
        ]

    flows = (
        make_subscriber_flows("scan", 20, 20)
        + make_subscriber_flows("few", 19, 1)
        + make_subscriber_flows("diluted", 20, 21)
    )
    assert collect_tuples(
        traffic.detect_port_scans(make_df(spark, flows, FLOW_LOG_SCHEMA))
    ) == [(timestamp_at(0), "scan", 40, 1, 20, 20)]


def test_point_in_time_lookup_uses_only_features_available_at_window_start(spark):
    history = [
        make_feature_row(1, 0, processing_time=timestamp_at(120)),
        make_feature_row(2, 60, processing_time=timestamp_at(120.000001)),
        make_feature_row(3, 0, processing_time=timestamp_at(200)),
        make_feature_row(4, 240, processing_time=timestamp_at(0)),
    ]
    flows_df = make_df(
        spark, [make_flow(end) for end in (119, 179, 180, 240, 300)], FLOW_LOG_SCHEMA
    )
    result_df = features_as_of(
        flows_df, make_df(spark, history, FEATURE_HISTORY_SCHEMA), []
    )
    expected = [
        (timestamp_at(60), None, None),
        (timestamp_at(120), 1, 120.0),
        (timestamp_at(180), 2, 120.0),
        (timestamp_at(240), 2, 180.0),
        (timestamp_at(300), 4, 60.0),
    ]
    assert_same_rows(
        collect_tuples(result_df, "window_start", "feature_id", "age_seconds"), expected
    )


def test_lateness_depends_only_on_strictly_earlier_deliveries(spark):
    messages = [
        message(10),
        message(150),
        message(20, delay=130),
        message(30, delay=121),
        message(40, delay=200, dst_ip=None),
    ]
    result_df = compute_late_data_loss(
        parse_flows(make_df(spark, messages, MESSAGE_SCHEMA)), allowances=[0, 30, 31]
    )
    assert collect_tuples(result_df) == [
        (0, 5, 2, 2, 1),
        (30, 5, 2, 2, 1),
        (31, 5, 0, 0, 0),
    ]


def test_sums_return_null_on_int64_overflow(spark):
    baseline_flows = [make_flow(60 * n) for n in range(5)]
    flows_df = make_df(
        spark,
        [*baseline_flows, make_flow(300), make_flow(300, tx_bytes=2**63 - 1)],
        FLOW_LOG_SCHEMA,
    )
    assert collect_tuples(
        traffic.sessionize_flows(flows_df), "flows", "tx_bytes", "rx_bytes"
    ) == [(7, None, 70)]
    assert collect_tuples(
        traffic.compute_protocol_mix(flows_df), "flows", "tx_bytes", "rx_bytes"
    ) == [(7, None, 70)]
    assert collect_tuples(
        traffic.detect_volume_spikes(flows_df), "window_start", "total_bytes"
    ) == [(timestamp_at(300), None)]


def test_retro_hunt_matches_half_open_window_padded_by_margin(spark):
    indicators = [
        make_feature_row(n, start) for n, start in enumerate((600, 600, 660, 1_200))
    ]
    reviewed_df = make_df(spark, indicators, FEATURE_HISTORY_SCHEMA).selectExpr(
        "*", "false AS is_normal"
    )
    end_times = (499.999999, 500, 700, 819.999999, 820, 1_099, 1_100, 1_359, 1_360)
    flows = (
        [make_flow(end, subscriber_id=str(end)) for end in end_times]
        + [make_flow(700)] * 2
        + [make_flow(700, dst_ip="elsewhere")]
    )
    assert_same_rows(
        collect_tuples(
            retro_hunt(make_df(spark, flows, FLOW_LOG_SCHEMA), reviewed_df, 100),
            "subscriber_id",
            "flows",
            "already_known",
        ),
        [
            ("s1", 2, True),
            *[(str(end), 1, False) for end in (500, 700, 819.999999, 1_100, 1_359)],
        ],
    )
