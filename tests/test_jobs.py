"""End-to-end batch job tests, including reruns and failure recovery. Malformed payloads are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from flowsieve.jobs import archive, backfill, detection
from flowsieve.jobs.feature_import import import_feature_files
from flowsieve.jobs.feature_store import export_latest
from flowsieve.jobs.incremental import backfill_new_files
from flowsieve.jobs.publish import publish_flows, replay_archive
from flowsieve.jobs.recluster import recluster_log, get_row_positions
from flowsieve.operators.parsing import parse_flows
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA, FLOW_LOG_SCHEMA, MESSAGE_SCHEMA
from flowsieve.sources.anomalies import AnomalyLog
from flowsieve.sources.broker import BrokerTopic, from_kafka_records
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.files import (
    read_feature_files,
    read_feature_range,
    write_avro_messages,
    write_feature_files,
)
from flowsieve.sources.layouts import Layout
from flowsieve.sources.storage import Location
from flowsieve.sources.tables import SnapshotTable, TableNotFound, read_rows
from tests.builders import (
    timestamp_at,
    make_feature_row,
    make_flow,
    make_df,
    message,
    make_payload,
    make_untrained_model,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.failures import InjectedFailure, fail_once


def test_avro_backfill_is_idempotent_after_failure_and_success(spark, folder):
    messages = [
        message(1),
        message(59, make_payload(publishTime="ignored")),
        message(60),
        message(2, b"\xff"),
    ]
    write_avro_messages(make_df(spark, messages, MESSAGE_SCHEMA), f"{folder}/in")
    args = spark, f"{folder}/in/*.avro", f"{folder}/out"
    with fail_once(DeadLetterStore, "replace", when_done=True), pytest.raises(
        InjectedFailure
    ):
        backfill.backfill_avro(*args)
    assert backfill.backfill_avro(*args) == f"{folder}/out/aggregate/anomaly"
    features_df = read_feature_files(spark, f"{folder}/out/aggregate/anomaly")
    assert sorted(collect_tuples(features_df, "window_start", "num_records")) == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 1),
    ]
    assert collect_tuples(
        DeadLetterStore(spark, f"{folder}/out").read(), "publish_time", "payload"
    ) == [(timestamp_at(2), b"\xff")]
    assert read_feature_files(spark, backfill.backfill_avro(*args)).count() == 2


def test_runs_sharing_an_output_root_overwrite_only_their_own_files(spark, folder):
    def run_backfill(run_name: str, version: int, *messages: dict) -> str:
        write_avro_messages(
            make_df(spark, messages, MESSAGE_SCHEMA), f"{folder}/{run_name}{version}"
        )
        return backfill.backfill_avro(
            spark, f"{folder}/{run_name}{version}", f"{folder}/out", run=run_name
        )

    run_backfill("a", 1, message(1), message(2 * 86_400), message(2, b""))
    features_path = run_backfill("b", 1, message(2), message(86_400), message(3, b"{}"))
    run_b_files = {
        path
        for path in read_feature_range(spark, features_path).inputFiles()
        if "run=b" in path
    }
    with fail_once(Location, "move_to", after=3), pytest.raises(InjectedFailure):
        run_backfill("a", 2, message(1), message(1))
    run_backfill("a", 3, message(1), message(1))
    first_day_df = read_feature_range(
        spark, features_path, timestamp_at(0), timestamp_at(86_400)
    )
    assert_same_rows(
        collect_tuples(first_day_df, "run", "num_records"), [("a", 2), ("b", 1)]
    )
    assert all("window_date=2024-01-01" in path for path in first_day_df.inputFiles())
    assert collect_tuples(
        read_feature_range(spark, features_path, timestamp_at(1)), "run", "window_start"
    ) == [("b", timestamp_at(86_400))]
    assert run_b_files < set(read_feature_range(spark, features_path).inputFiles())
    assert collect_tuples(
        DeadLetterStore(spark, f"{folder}/out").read(), "payload"
    ) == [(b"{}",)]


def test_recluster_preserves_rows_and_rewrites_only_past_partitions_with_new_data(
    spark, folder
):
    log_table = archive.create_tables(spark, folder).logs
    today = timestamp_at(2 * 86_400).date()
    appended_rows = []

    def append_flows(days: list[int]) -> None:
        rows = [
            make_flow(86_400 * day, dst_ip=dst_ip)
            for day in days
            for dst_ip in ("b", None, "é", "a", "a", "B")
        ]
        log_table.append(make_df(spark, rows, FLOW_LOG_SCHEMA))
        appended_rows.extend((row["ingest_date"], row["dst_ip"]) for row in rows)

    def append_before_commit(
        marker: Location, content: object, create_json=Location.create_json
    ) -> None:
        assert_same_rows(
            collect_tuples(log_table.read(), "ingest_date", "dst_ip"), appended_rows
        )
        append_flows([1])
        create_json(marker, content)

    append_flows([0, 1, 2])
    append_flows([2, 1, 0])
    pre_recluster_df = log_table.read()
    with fail_once(Location, "create_json"), pytest.raises(InjectedFailure):
        recluster_log(spark, log_table.root.path, timestamp_at(86_400).date())
    assert recluster_log(
        spark, log_table.root.path, timestamp_at(86_400).date(), 9_000
    ) == [timestamp_at(0).date()]
    with mock.patch.object(Location, "create_json", append_before_commit):
        recluster_log(spark, log_table.root.path, today)
    assert [recluster_log(spark, log_table.root.path, today) for _ in range(2)] == [
        [timestamp_at(86_400).date()],
        [],
    ]

    assert pre_recluster_df.count() == 36 and len(log_table.superseded_folders()) == 6
    for df in (log_table.read(), spark.read.parquet(log_table.root.path)):
        assert_same_rows(collect_tuples(df, "ingest_date", "dst_ip"), appended_rows)
    positions = collect_tuples(
        get_row_positions(log_table), "ingest_date", "file_no", "row_no", "dst_ip"
    )
    first_day_rows = sorted(
        row[1:] for row in positions if row[0] == timestamp_at(0).date()
    )
    assert [dst_ip for *_, dst_ip in first_day_rows] == [
        None,
        None,
        *"BBaaaabbéé",
    ] and first_day_rows[-1][0] > 1
    assert all((file_no is None) == (day == today) for day, file_no, *_ in positions)


def test_recluster_does_not_commit_on_row_count_mismatch(spark, folder):
    log_table = archive.create_tables(spark, folder).logs
    log_table.append(make_df(spark, [make_flow(), make_flow()], FLOW_LOG_SCHEMA))
    with mock.patch.object(
        Layout, "cluster", lambda _, df, files: df.distinct()
    ), pytest.raises(OSError):
        recluster_log(spark, log_table.root.path, timestamp_at(86_400).date())
    assert log_table.read().count() == 2


def test_replayed_and_published_messages_round_trip_through_kafka_records(
    spark, folder
):
    archived_messages = [
        message(0.25, b"", message_id=-1),
        message(-3e9, b"\xff", message_id=2**63 - 1),
    ] * 2
    write_avro_messages(
        make_df(spark, archived_messages, MESSAGE_SCHEMA), f"{folder}/in"
    )
    replay_topic, publish_topic = (
        BrokerTopic(name, folder=f"{folder}/records") for name in ("replayed", "fresh")
    )
    replay_archive(spark, f"{folder}/in", replay_topic)
    publish_flows(make_df(spark, [make_flow()], FLOW_LOG_SCHEMA), publish_topic)
    consumed_messages = collect_tuples(
        from_kafka_records(replay_topic.records(spark)).drop("delivered_at")
    )
    assert_same_rows(
        consumed_messages, [tuple(row.values())[:3] for row in archived_messages]
    )
    assert collect_tuples(
        parse_flows(from_kafka_records(publish_topic.records(spark))), "tx_bytes"
    ) == [(100,)]


def test_text_backfill_aggregates_across_files_and_preserves_rejected_bytes(
    spark, tmp_path
):
    (tmp_path / "a.json").write_bytes(
        b"\n".join(
            [
                make_payload(make_flow(1)),
                b"",
                b"caf\xe9",
                make_payload(subscriberId=None),
            ]
        )
    )
    (tmp_path / "b.json").write_bytes(make_payload(make_flow(119, src_port=7)) + b"\n")
    features_df = read_feature_files(
        spark, backfill.backfill_text(spark, f"{tmp_path}/*.json", f"{tmp_path}/out")
    )
    assert collect_tuples(
        features_df.filter("processing_time IS NOT NULL"), "window_end", "unique_ports"
    ) == [(timestamp_at(120), 2)]
    assert_same_rows(
        collect_tuples(
            DeadLetterStore(spark, f"{tmp_path}/out").read(),
            "file_name",
            "stage",
            "payload",
        ),
        [
            ("a.json", "json", b""),
            ("a.json", "json", b"caf\xe9"),
            ("a.json", "row", make_payload(subscriberId=None)),
        ],
    )


@pytest.mark.parametrize(
    "clock", ["0001-01-01T00:00:00", "1582-10-10T00:00:00", "9999-12-31T23:58:00"]
)
def test_boundary_timestamps_round_trip_through_storage(spark, tmp_path, clock):
    payload = make_payload(endTime=clock)
    epoch_seconds = int(datetime.fromisoformat(f"{clock}Z").timestamp())
    (tmp_path / "a.json").write_bytes(payload)
    features_df = read_feature_files(
        spark, backfill.backfill_text(spark, f"{tmp_path}/*.json", f"{tmp_path}/out")
    )
    assert collect_tuples(features_df.selectExpr("unix_seconds(window_end)")) == [
        (epoch_seconds + 120,)
    ]
    log_table = archive.create_tables(spark, str(tmp_path)).logs
    archive.archive_messages(
        make_df(spark, [message(0, payload)], MESSAGE_SCHEMA),
        log_table.root.path,
        f"{tmp_path}/out",
    )
    assert collect_tuples(log_table.read().selectExpr("unix_seconds(end_time)")) == [
        (epoch_seconds,)
    ]


def test_late_files_are_merged_exactly_once_after_failure(spark, folder):
    def run_backfill():
        return backfill_new_files(spark, f"{folder}/in", f"{folder}/out").read()

    write_avro_messages(
        make_df(spark, [message(1), message(61), message(7_200)], MESSAGE_SCHEMA),
        f"{folder}/in/first",
    )
    unaffected_files = [
        path
        for path in run_backfill().inputFiles()
        if f"window_hour={int(timestamp_at(7_200).timestamp()) // 3_600}" in path
    ]
    late_messages = [
        message(2, tx_bytes=400),
        message(3, src_ip=None, tx_bytes=None),
        message(4, b""),
    ]
    write_avro_messages(
        make_df(spark, late_messages, MESSAGE_SCHEMA), f"{folder}/in/second"
    )
    with fail_once(SnapshotTable, "replace_partitions"), pytest.raises(
        StreamingQueryException
    ):
        run_backfill()
    merged_df = run_backfill()
    assert_same_rows(
        collect_tuples(
            merged_df,
            "window_start",
            "unique_ips",
            "unique_ports",
            "num_records",
            "avg_tx_bytes",
            "revisions",
        ),
        [
            (timestamp_at(0), 2, 1, 3, 250.0, 2),
            (timestamp_at(60), 1, 1, 1, 100.0, 1),
            (timestamp_at(7_200), 1, 1, 1, 100.0, 1),
        ],
    )
    assert unaffected_files and set(unaffected_files) < set(
        merged_df.inputFiles()
    ) == set(run_backfill().inputFiles())
    assert DeadLetterStore(spark, f"{folder}/out").read().count() == 1


def test_archiving_requires_log_table_and_preserves_existing_rows(spark, folder):
    messages_df = make_df(
        spark, [message(5.75, lasting=-0.5), message(6, b"{}")], MESSAGE_SCHEMA
    )
    with pytest.raises(TableNotFound):
        archive.archive_messages(messages_df, f"{folder}/logs", folder)
    assert not list(Path(folder).iterdir())
    log_table = archive.create_tables(spark, folder).logs
    log_table.append(make_df(spark, [make_flow(1.5)], FLOW_LOG_SCHEMA))
    for _ in range(2):
        archive.archive_messages(messages_df, f"{folder}/logs", folder, load_id="same")
    assert_same_rows(
        collect_tuples(log_table.read(), "publish_time", "duration"),
        [(timestamp_at(1.5), None), (timestamp_at(5), -0.5)],
    )
    assert DeadLetterStore(spark, folder).read().count() == 1


def test_each_dead_letter_is_replayed_once(spark, folder):
    log_table = archive.create_tables(spark, folder).logs
    dead_letter_store = DeadLetterStore(spark, f"{folder}/intake")
    unrecoverable_payload = make_payload(vlan=1, endTime=None)
    for payloads, total_recovered in (
        ([make_payload(vlan=1), unrecoverable_payload], 1),
        ([], 1),
        ([make_payload(endTime="2024-01-01 00:00:02")], 2),
    ):
        dead_letter_store.keep(
            parse_flows(
                make_df(
                    spark, [message(0, payload) for payload in payloads], MESSAGE_SCHEMA
                )
            )
        )
        archive.replay_dead_letters(
            spark, f"{folder}/intake", f"{folder}/logs", f"{folder}/replay"
        )
        assert (
            collect_tuples(log_table.read(), "end_time")
            == [(timestamp_at(2),)] * total_recovered
        )
    assert collect_tuples(
        DeadLetterStore(spark, f"{folder}/replay").read(), "reject_reason", "payload"
    ) == [("bad_time", unrecoverable_payload)]


def test_detection_backfill_rerun_overwrites_previous_output(spark, folder):
    log_df = make_df(
        spark,
        [
            make_flow(),
            make_flow(86_400, tx_bytes=50_000),
            make_flow(dst_ip=None, tx_bytes=50_000),
        ],
        FLOW_LOG_SCHEMA,
    )
    for threshold, alert_count in ((1e6, 1), (1e6, 1), (1e30, 0)):
        model = make_untrained_model(threshold=threshold)
        anomaly_log = detection.backfill_detection(
            log_df, model, f"{folder}/features", f"{folder}/anomalies"
        )
        assert (
            collect_tuples(anomaly_log.read(), "window_start", "records")
            == [(timestamp_at(86_400), 1)] * alert_count
        )
        assert (
            collect_tuples(anomaly_log.quarantine.read(), "dst_ip")
            == [(None,)] * alert_count
        )
        assert read_rows(spark, f"{folder}/features").count() == 3


def test_flag_history_rerun_does_not_duplicate_alerts(spark, folder):
    history_df = make_df(
        spark, [make_feature_row(1, level=9e4)], FEATURE_HISTORY_SCHEMA
    )
    for _ in range(2):
        detection.flag_history(
            history_df, make_untrained_model(), f"{folder}/anomalies", "january"
        )
    assert AnomalyLog(spark, f"{folder}/anomalies").read().count() == 1


def test_load_model_inputs_quarantines_incomplete_rows(spark, folder):
    write_feature_files(
        make_df(
            spark,
            [make_feature_row(1), make_feature_row(2, avg_duration=float("inf"))],
            FEATURE_HISTORY_SCHEMA,
        ),
        f"{folder}/in",
    )
    (valid_row,) = collect_dicts(
        detection.load_model_inputs(spark, f"{folder}/in", f"{folder}/aside")
    )
    assert valid_row["inputs"] == [50, 200, 100, 50, 200, 100, 1, 9, 5]
    assert collect_tuples(
        read_feature_files(spark, f"{folder}/aside"), "feature_id"
    ) == [(2,)]


def test_export_replaces_previous_snapshot(spark, folder):
    export_latest(
        make_df(
            spark, [make_feature_row(1, subscriber_id="gone")], FEATURE_HISTORY_SCHEMA
        ),
        folder,
    )
    rows = [
        make_feature_row(2, 60),
        make_feature_row(3, 0, processing_time=timestamp_at(900)),
        make_feature_row(4, 120, max_rx_bytes=None),
    ]
    assert collect_tuples(
        export_latest(make_df(spark, rows, FEATURE_HISTORY_SCHEMA), folder).read(),
        "feature_id",
    ) == [(2,)]
