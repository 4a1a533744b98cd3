"""Tests for streaming jobs using synthetic topics and malformed payloads. Jobs are restarted between segments."""

import os
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.jobs.archive import create_tables
from flowsieve.model.drift import median_score
from flowsieve.model.store import ModelStore
from flowsieve.operators.features import aggregate_estimated_features, window_features
from flowsieve.schemas import (
    FEATURE_HISTORY_SCHEMA,
    FLOW_LOG_SCHEMA,
    GEO_BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
)
from flowsieve.sources.anomalies import AnomalyLog
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.files import read_feature_files
from flowsieve.sources.tables import AppendTable, KeyedTable, TableNotFound, read_rows
from flowsieve.sources.topic import FolderTopic
from flowsieve.streaming import (
    alerts,
    ingest,
    monitoring,
    online_store,
    reconciliation,
    serving,
    windows,
)
from flowsieve.streaming.deduplication import start_deduplicated_features
from flowsieve.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    StreamSettings,
)
from tests.builders import (
    timestamp_at,
    make_feature_row,
    make_flow,
    make_df,
    message,
    make_payload,
    make_untrained_model,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.failures import InjectedFailure, fail_once

CLOSING_HEARTBEAT = message(1_000_000) | {"payload": None}
ATTACK = {"tx_bytes": 50_000}


class StreamingHarness:
    """Test harness that provides a file-backed topic and settings for the jobs that consume it."""

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root
        self.topic = FolderTopic(spark, f"{root}/topic")
        self.messages = self.topic.stream()
        self.settings = StreamSettings(
            f"{root}/progress",
            conf=ROCKSDB_STATE_CONF | {"spark.sql.shuffle.partitions": "2"},
        )

    def run(self, start_job: Callable[[], StreamJob], *messages: dict) -> StreamJob:
        """Publish the messages, run the job until all available input is processed, then stop it."""
        self.topic.publish(make_df(self.spark, messages, MESSAGE_SCHEMA).coalesce(2))
        with start_job() as job:
            job.catch_up()
        return job

    def output(self, stream_df: DataFrame, *segments: list[dict]) -> DataFrame:
        for segment in segments:
            self.run(
                lambda: self.settings.to_files(
                    stream_df, "output", f"{self.root}/output"
                ),
                *segment,
            )
        return self.spark.read.schema(stream_df.schema).parquet(f"{self.root}/output")


@pytest.fixture
def rig(spark, folder) -> StreamingHarness:
    return StreamingHarness(spark, folder)


def test_window_is_emitted_once_when_valid_flow_advances_watermark(rig):
    features_df = windows.compute_live_features(rig.messages)
    first_segment = [
        message(10),
        message(119.999999, src_ip=None),
        message(120),
        message(900, b"a reject moves no clock"),
    ]
    assert collect_tuples(
        rig.output(features_df, first_segment), "window_start", "unique_ips"
    ) == [(timestamp_at(0), 2)]
    second_segment = [message(20), message(121), message(122, src_port=7), message(240)]
    job = rig.run(
        lambda: rig.settings.to_files(features_df, "output", f"{rig.root}/output"),
        *second_segment,
    )
    emitted = collect_tuples(
        rig.output(features_df),
        "window_start",
        "unique_ips",
        "unique_ports",
        "num_records",
    )
    assert sorted(emitted) == [(timestamp_at(0), 2, 1, 2), (timestamp_at(120), 1, 2, 3)]
    assert job.late_rows() > 0


def test_incremental_backlog_processing_matches_single_run(spark, rig):
    for index, segment_name in enumerate(["z{1,2}*", "b", "a"]):
        seconds = range(400 * index, 400 * index + 400, 10)
        rig.topic.publish(
            make_df(spark, map(message, seconds), MESSAGE_SCHEMA).repartition(4),
            segment_name,
        )
    settings = replace(rig.settings, trigger=AVAILABLE_NOW_TRIGGER)
    emitted = []
    for messages_df in (*rig.topic.backlog(2), rig.messages):
        features_df = windows.compute_live_features(messages_df)
        settings.to_files(
            features_df, "output", f"{rig.root}/output"
        ).await_termination()
        emitted.append(
            sorted(
                collect_tuples(rig.output(features_df), "window_start", "num_records")
            )
        )
    assert emitted == [
        [(timestamp_at(120 * n), 12) for n in range(num_closed_windows)]
        for num_closed_windows in (6, 9, 9)
    ]


def test_pre_epoch_publish_times_and_old_segments_are_not_dropped(spark, rig):
    features_df = windows.compute_live_features(rig.messages, seconds=1_001)
    pre_epoch_offset = -60 * 365 * 86_400
    rig.output(features_df, [message(pre_epoch_offset)])
    rig.topic.publish(
        make_df(spark, [message(pre_epoch_offset)], MESSAGE_SCHEMA), "restored"
    )
    for path in Path(rig.root, "topic/restored").iterdir():
        os.utime(path, (1e9, 1e9))
    result_df = rig.output(features_df, [CLOSING_HEARTBEAT]).selectExpr(
        "unix_seconds(window_start)", "num_records"
    )
    assert collect_tuples(result_df) == [
        (timestamp_at(pre_epoch_offset).timestamp() // 1_001 * 1_001, 2)
    ]


def test_estimated_features_restore_sketch_state_after_restart(rig):
    features_df = windows.compute_live_features(
        rig.messages, aggregate=aggregate_estimated_features
    )
    first_segment, second_segment = (
        [message(1, src_ip=f"source {n}") for n in source_ids]
        for source_ids in (range(2_000), range(1_000, 3_000))
    )
    actual = collect_tuples(
        rig.output(features_df, first_segment, [*second_segment, CLOSING_HEARTBEAT]),
        "unique_ips",
        "unique_ports",
        "num_records",
    )
    assert actual == [(pytest.approx(3_000, rel=0.06), 1, 4_000)]


def test_end_time_windows_allow_lateness_and_accept_pre_epoch_times_in_first_batch(rig):
    def make_message_ending_at(seconds: float) -> dict:
        return message(0, make_payload(make_flow(seconds)))

    pre_epoch_offset = -60 * 365 * 86_400
    segments = [
        make_message_ending_at(pre_epoch_offset),
        make_message_ending_at(0),
        make_message_ending_at(420),
    ], [
        make_message_ending_at(pre_epoch_offset),
        make_message_ending_at(119),
        make_message_ending_at(120),
        CLOSING_HEARTBEAT,
    ]
    result_df = rig.output(
        windows.end_time_features(rig.messages, delay_seconds=300), *segments
    )
    assert sorted(collect_tuples(result_df, "window_start", "num_records")) == [
        (timestamp_at(start), 1) for start in (pre_epoch_offset, 0, 120, 360)
    ]


def test_deduplication_keeps_earliest_on_time_delivery(rig):
    first_segment = [
        message(1, message_id=1, tx_bytes=1),
        message(1, message_id=2, tx_bytes=1),
        message(2, message_id=3, delay=5),
        message(2, b"spoilt", message_id=3),
        message(90_000, message_id=4, delay=-89_990),
    ]
    second_segment = [
        message(1, message_id=1, delay=900),
        message(119, message_id=5, delay=3_600, tx_bytes=4),
        message(119, message_id=6, delay=3_600.000001),
    ]
    later_segments = [message(20_000, b"", message_id=7)], [
        message(29_100, message_id=2),
        CLOSING_HEARTBEAT,
    ]

    def start_job():
        return start_deduplicated_features(rig.messages, rig.root, rig.settings)

    with fail_once(AppendTable, "append", when_done=True), pytest.raises(
        StreamingQueryException
    ):
        rig.run(start_job, *first_segment)
    for segment in (second_segment, *later_segments):
        rig.run(start_job, *segment)
    result_df = rig.spark.read.parquet(f"{rig.root}/features")
    assert sorted(
        collect_tuples(result_df, "window_start", "num_records", "avg_tx_bytes")
    ) == [(timestamp_at(0), 3, 2.0), (timestamp_at(90_000), 1, 100.0)]


def test_feature_job_writes_exactly_once_after_partial_batch_failure(spark, rig):
    def start_job():
        return ingest.start_feature_job(
            rig.messages, rig.root, f"{rig.root}/logs", rig.settings, enriched=True
        )

    with pytest.raises(TableNotFound):
        start_job()
    create_tables(spark, rig.root)
    with fail_once(AppendTable, "append", when_done=True), pytest.raises(
        StreamingQueryException
    ):
        rig.run(start_job, message(1), message(130), message(2, b""))
    assert not spark.streams.active
    rig.run(
        start_job,
        message(131, src_ip=None),
        message(132, dst_ip=None),
        message(300, b"{}"),
        CLOSING_HEARTBEAT,
    )
    reconciled = collect_tuples(ingest.reconcile(spark, rig.root, f"{rig.root}/logs"))
    assert sorted(reconciled) == [
        (timestamp_at(0), 1, 1, 1, 1, 1),
        (timestamp_at(120), 3, 2, 3, 3, 0),
        (timestamp_at(240), 0, 0, 0, 0, 1),
    ]


def test_read_streamed_features_prunes_date_partitions(spark, rig):
    log_path = create_tables(spark, rig.root).logs.root.path
    messages = message(1), message(86_400), CLOSING_HEARTBEAT
    rig.run(
        lambda: ingest.start_feature_job(
            rig.messages, rig.root, log_path, rig.settings
        ),
        *messages,
    )
    assert read_feature_files(spark, f"{rig.root}/aggregate").count() == 2
    for path in Path(rig.root, "aggregate/window_date=2024-01-01").glob("*.json"):
        path.write_text("made unreadable")
    second_day_df = ingest.read_streamed_features(
        spark, rig.root, [timestamp_at(86_400).date()]
    )
    assert collect_tuples(second_day_df, "window_start") == [(timestamp_at(86_400),)]


def test_archive_appends_late_flows_and_preserves_existing_rows(spark, rig):
    log_table = create_tables(spark, rig.root).logs
    log_table.append(make_df(spark, [make_flow(7)], FLOW_LOG_SCHEMA))
    for segment in ([message(5_000), CLOSING_HEARTBEAT], [message(1)]):
        rig.run(
            lambda: ingest.start_archive(
                rig.messages, rig.root, log_table.root.path, rig.settings
            ),
            *segment,
        )
    assert sorted(collect_tuples(log_table.read(), "end_time", "publish_time")) == [
        (timestamp_at(1), None),
        (timestamp_at(7), timestamp_at(7)),
        (timestamp_at(5_000), None),
    ]
    assert DeadLetterStore(spark, rig.root).read().count() == 0


def test_alert_writes_are_idempotent_on_batch_replay(spark, rig):
    def start_job():
        return alerts.start_detection(
            rig.messages,
            make_untrained_model(),
            f"{rig.root}/anomalies",
            rig.root,
            rig.settings,
        )

    incomplete_message = message(3, subscriber_id="s2", rx_bytes=None, **ATTACK)
    with fail_once(AnomalyLog, "append", when_done=True), pytest.raises(
        StreamingQueryException
    ):
        rig.run(
            start_job,
            message(1, **ATTACK),
            message(2, dst_ip=None, **ATTACK),
            incomplete_message,
            message(4, b""),
            message(130),
        )
    rig.run(start_job, message(131, **ATTACK), message(250), CLOSING_HEARTBEAT)
    anomaly_log = AnomalyLog(spark, f"{rig.root}/anomalies")
    assert sorted(collect_tuples(anomaly_log.read(), "window_start", "records")) == [
        (timestamp_at(0), 1),
        (timestamp_at(120), 2),
    ]
    assert (
        anomaly_log.quarantine.read().count()
        == DeadLetterStore(spark, rig.root).read().count()
        == 1
    )


def test_alert_cooldowns_persist_across_restarts_and_are_not_extended(spark, rig):
    def run_and_collect_alerts(*messages):
        rig.run(
            lambda: alerts.start_throttled_alerts(
                rig.messages, make_untrained_model(), rig.root, rig.settings
            ),
            *messages,
        )
        alerts_df = alerts.read_throttled_alerts(spark, rig.root)
        return sorted(
            collect_tuples(
                alerts_df,
                "subscriber_id",
                "window_start",
                "flagged_rows",
                "suppressed_rows",
            )
        )

    assert run_and_collect_alerts(
        message(0, **ATTACK), message(0, dst_ip=None, **ATTACK), message(120)
    ) == [("s1", timestamp_at(0), 2, 0)]
    run_and_collect_alerts(
        message(240, **ATTACK),
        message(360, subscriber_id="s2", **ATTACK),
        message(480, **ATTACK),
    )
    final_alerts = run_and_collect_alerts(
        *[message(start, **ATTACK) for start in (600, 1_080, 1_200)], CLOSING_HEARTBEAT
    )
    assert final_alerts == [
        ("s1", timestamp_at(0), 2, 2),
        ("s1", timestamp_at(600), 1, 1),
        ("s1", timestamp_at(1_200), 1, 0),
        ("s2", timestamp_at(360), 1, 0),
    ]


def test_new_model_applies_from_cutover_and_preserves_open_windows(spark, rig):
    store = ModelStore(spark, f"{rig.root}/models")
    store.save("old", make_untrained_model(1))
    store.deploy("old")
    with serving.start_scoring(rig.messages, store, rig.root, rig.settings) as job:
        rig.topic.publish(
            make_df(spark, [message(1, rx_bytes=None), message(130)], MESSAGE_SCHEMA)
        )
        job.catch_up()
        store.save("new", make_untrained_model(2, threshold=0))
        store.deploy("new", int(timestamp_at(150).timestamp() * 1e6))
        rig.run(lambda: job, message(200), message(240), CLOSING_HEARTBEAT)
    scores = collect_tuples(
        read_rows(spark, f"{rig.root}/scores"),
        "window_start",
        "num_records",
        "model_name",
        "is_anomaly",
    )
    assert sorted(scores) == [
        (timestamp_at(0), 1, "old", None),
        (timestamp_at(120), 2, "old", 0),
        (timestamp_at(240), 1, "new", 1),
    ]
    assert collect_tuples(
        AnomalyLog(spark, f"{rig.root}/anomalies").read(), "window_start"
    ) == [(timestamp_at(240),)]


def test_serving_job_retrains_only_after_drift(spark, rig):
    def make_window_messages(
        window_start: int, base_bytes: int, num_subscribers: int
    ) -> list[dict]:
        return [
            message(
                window_start,
                subscriber_id=str(n),
                tx_bytes=base_bytes + n,
                rx_bytes=base_bytes,
            )
            for n in range(num_subscribers)
        ]

    def start_job():
        policy = serving.RetrainingPolicy(min_rows=10)
        return serving.start_serve_and_retrain(
            rig.messages, store, rig.root, rig.settings, policy
        )

    store = ModelStore(spark, f"{rig.root}/models")
    model = make_untrained_model()
    store.save("first", model)
    store.deploy(
        "first",
        usual_score=median_score(
            make_df(spark, [make_feature_row(1)], FEATURE_HISTORY_SCHEMA), model
        ),
    )
    rig.run(
        start_job, *make_window_messages(0, 100, 12), *make_window_messages(60, 500, 20)
    )
    assert store.names() == ["first"]
    rig.run(start_job, *make_window_messages(120, 500, 20))
    rig.run(start_job, CLOSING_HEARTBEAT)
    _, retrained_name = store.names()
    scores_df = (
        read_rows(spark, f"{rig.root}/scores")
        .groupBy("window_start", "model_name")
        .avg("score")
    )
    baseline_row, drifted_row, retrained_row = sorted(collect_tuples(scores_df))
    assert (baseline_row[1], drifted_row[1], retrained_row[1]) == (
        "first",
        "first",
        retrained_name,
    ) and retrained_row[2] < drifted_row[2]


def test_online_store_keeps_latest_window_per_key(spark, rig):
    history = [
        make_feature_row(1, 0, dst_ip=None),
        make_feature_row(2, 600),
        make_feature_row(3, -60, subscriber_id="idle"),
    ]
    store = online_store.OnlineStore.load(
        make_df(spark, history, FEATURE_HISTORY_SCHEMA), f"{rig.root}/store"
    )
    first_segment = [
        message(1, dst_ip=None),
        message(2),
        message(3, subscriber_id="new"),
        message(61, subscriber_id="new"),
    ]
    for segment in (first_segment, [CLOSING_HEARTBEAT]):
        rig.run(
            lambda: online_store.start_online_store(
                rig.messages, f"{rig.root}/store", rig.settings
            ),
            *segment,
        )
    assert_same_rows(
        collect_tuples(store.read(), "subscriber_id", "window_start", "origin"),
        [
            ("s1", timestamp_at(0), "stream"),
            ("s1", timestamp_at(600), "history"),
            ("idle", timestamp_at(-60), "history"),
            ("new", timestamp_at(60), "stream"),
        ],
    )


def test_small_upsert_is_visible_to_all_readers_before_and_after_compaction(
    spark, folder
):
    def make_features_df(window_start: int, *subscriber_ids: int):
        return make_df(
            spark,
            [
                make_feature_row(n, window_start, subscriber_id=str(n))
                for n in subscriber_ids
            ],
            FEATURE_HISTORY_SCHEMA,
        )

    def get_streamed_subscriber_ids() -> list[int]:
        stored_df = read_rows(spark, f"{folder}/store")
        assert stored_df.count() == store.read().count() == 500
        return sorted(
            int(subscriber_id)
            for (subscriber_id,) in collect_tuples(
                stored_df.filter("origin = 'stream'"), "subscriber_id"
            )
        )

    store = online_store.OnlineStore.load(
        make_features_df(0, *range(500)), f"{folder}/store", buckets=5
    )
    initial_files = set(store.read().inputFiles())
    with fail_once(KeyedTable, "_scan"):
        for load_id, updates_df in (
            ("new", make_features_df(60, 1)),
            ("new", make_features_df(60, 1)),
            ("stale", make_features_df(-60, 2)),
        ):
            store.upsert(updates_df, load_id)
    assert get_streamed_subscriber_ids() == [1]
    store.table.compact()
    compacted_files = set(store.read().inputFiles())
    assert (
        get_streamed_subscriber_ids() == [1]
        and compacted_files & initial_files
        and not any("_updates" in path for path in compacted_files)
    )
    store.upsert(make_features_df(0, 3, 4, 5), "more")
    assert get_streamed_subscriber_ids() == [1, 3, 4, 5]


def test_late_flows_confirm_add_and_withdraw_alerts(spark, rig):
    log_table = create_tables(spark, rig.root).logs
    model = make_untrained_model(threshold=1e8)
    tables = reconciliation.CorrectableTables(
        spark, f"{rig.root}/scored", f"{rig.root}/alerts"
    )

    def start_job():
        return reconciliation.start_correctable_detection(
            rig.messages, model, tables, log_table.root.path, rig.root, rig.settings
        )

    def make_message(subscriber_id: str, tx_bytes: int, **overrides) -> dict:
        return message(1, subscriber_id=subscriber_id, tx_bytes=tx_bytes, **overrides)

    rig.run(
        start_job,
        make_message("loud", 90_000),
        make_message("alone", 90_000),
        make_message("diluted", 20_000),
        make_message("calm", 9),
        message(130),
    )
    late_messages = [
        make_message("loud", 90_000),
        make_message("diluted", 9),
        make_message("calm", 9),
        make_message("unseen", 90_000, dst_ip=None),
    ]
    rig.run(start_job, *late_messages, message(131), message(250))
    with fail_once(KeyedTable, "update", after=3), pytest.raises(InjectedFailure):
        reconciliation.correct_closed_windows(log_table.read(), model, tables)
    reconciliation.correct_closed_windows(log_table.read(), model, tables)
    with fail_once(KeyedTable, "update"):
        reconciliation.correct_closed_windows(log_table.read(), model, tables)

    expected_changes = [
        ("loud", 1, 2, "confirmed"),
        ("diluted", 1, 2, "withdrawn"),
        ("unseen", 0, 1, "missed"),
    ]
    report = collect_tuples(
        tables.report(), "subscriber_id", "live_records", "final_records", "outcome"
    )
    assert_same_rows(report, [*expected_changes, ("alone", 1, 1, "confirmed")])
    recorded_changes = collect_tuples(
        tables.changes.read(), "subscriber_id", "old_records", "num_records", "outcome"
    )
    assert_same_rows(recorded_changes, expected_changes)
    assert_same_rows(
        collect_tuples(tables.alerts.read(), "subscriber_id", "records"),
        [("loud", 2), ("alone", 1)],
    )
    assert collect_tuples(tables.quarantine.read(), "subscriber_id") == [("unseen",)]
    batch_features_df = window_features(log_table.read(), "publish_time", 120).filter(
        F.col("window_end") <= timestamp_at(240)
    )
    assert_same_rows(
        collect_tuples(tables.features.read(), *batch_features_df.columns),
        collect_tuples(batch_features_df),
    )


def test_ingest_health_counts_all_deliveries_except_heartbeats(rig):
    heartbeat = message(30) | {"payload": None}
    segments = [message(-100, delay=101.5), message(2, b"\xff"), heartbeat], [
        message(40, b""),
        message(59),
        message(60),
    ]
    assert collect_tuples(
        rig.output(monitoring.ingest_health(rig.messages), *segments)
    ) == [(timestamp_at(0), 4, 2, 1, 1, 0, 0, 0, 0.5, 101.5)]


def test_fan_in_uses_sliding_windows_and_handles_byte_count_overflow(rig):
    first_segment = [
        message(59, src_ip=None, tx_bytes=2**63 - 1),
        message(60, subscriber_id="s2", tx_bytes=5),
    ]
    second_segment = [
        message(120, src_ip="other", tx_bytes=None),
        message(121, dst_ip=None),
        CLOSING_HEARTBEAT,
    ]
    result_df = rig.output(
        monitoring.destination_fan_in(rig.messages, min_sources=2),
        first_segment,
        second_segment,
    )
    assert sorted(
        collect_tuples(
            result_df, "window_start", "unique_ips", "unique_subscribers", "tx_bytes"
        )
    ) == [(timestamp_at(0), 2, 2, None), (timestamp_at(60), 2, 2, 5)]


def test_geo_traffic_counts_each_flow_once_with_overlapping_ip_ranges(spark, rig):
    blocks = [
        {"block_id": n, "first_ip": 0, "last_ip": 255 * n, "geo_city": f"city {n}"}
        for n in (1, 2)
    ]
    traffic_df = monitoring.aggregate_geo_traffic(
        rig.messages, make_df(spark, blocks, GEO_BLOCK_SCHEMA)
    )
    result_df = rig.output(
        traffic_df,
        [message(1, src_ip="0.0.0.1"), message(2)],
        [message(3, src_ip="0.0.0.2"), CLOSING_HEARTBEAT],
    )
    assert_same_rows(
        collect_tuples(result_df, "geo_city", "flows", "subscribers", "tx_bytes"),
        [("city 1", 2, 1, 200), (None, 1, 1, 100)],
    )


@pytest.mark.parametrize(
    "yardstick, verdicts",
    [(5e4, [(0.5, False), (0.0, True)]), (None, [(None, None)] * 2)],
)
def test_score_drift_is_evaluated_per_ten_minute_window(rig, yardstick, verdicts):
    segment = [
        message(0),
        message(599, **ATTACK),
        message(60, rx_bytes=None),
        message(600),
        CLOSING_HEARTBEAT,
    ]
    result_df = rig.output(
        monitoring.compute_live_score_drift(
            rig.messages, make_untrained_model(), yardstick
        ),
        segment,
    )
    assert sorted(collect_tuples(result_df)) == [
        (timestamp_at(0), 2, 1, *verdicts[0]),
        (timestamp_at(600), 1, 0, *verdicts[1]),
    ]
