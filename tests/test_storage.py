"""Tests for table, file, topic and dead-letter storage, including recovery from failed writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsieve.jobs.archive import wire_records
from flowsieve.jobs.feature_store import FEATURES_BY_WINDOW, merge_features
from flowsieve.operators.parsing import parse_flows
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA, FLOW_LOG_SCHEMA, MESSAGE_SCHEMA
from flowsieve.session import (
    overridden,
    get_shared_dir,
    create_small_df,
    create_work_dir,
)
from flowsieve.sources import files
from flowsieve.sources.broker import BrokerTopic, from_kafka_records
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.layouts import ANOMALY_LAYOUT, LOG_LAYOUT
from flowsieve.sources.storage import Location
from flowsieve.sources.tables import (
    AppendTable,
    SnapshotTable,
    TableNotFound,
    read_rows,
)
from flowsieve.sources.topic import FolderTopic
from tests.builders import (
    timestamp_at,
    make_feature_row,
    make_flow,
    make_df,
    message,
    make_payload,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.failures import InjectedFailure, fail_once

TWO_DAY_FLOWS = [make_flow(0), make_flow(0), make_flow(86_400)]


def test_table_create_and_open_validate_existence_layout_and_type(spark, folder):
    with pytest.raises(TableNotFound):
        AppendTable.open(spark, folder)
    assert AppendTable.create(spark, folder, LOG_LAYOUT).read().count() == 0
    assert AppendTable.create(spark, folder, LOG_LAYOUT).layout == LOG_LAYOUT
    with pytest.raises(ValueError, match="another layout"):
        AppendTable.create(spark, folder, ANOMALY_LAYOUT)
    with pytest.raises(ValueError, match="not a SnapshotTable"):
        SnapshotTable.open(spark, folder)


def test_append_rejects_null_or_missing_required_column(spark, folder):
    table = AppendTable.create(spark, folder, LOG_LAYOUT)
    with pytest.raises(PySparkException, match="required column subscriber_id"):
        table.append(
            make_df(
                spark, [make_flow(), make_flow(subscriber_id=None)], FLOW_LOG_SCHEMA
            )
        )
    with pytest.raises(ValueError, match="ingest_date is missing"):
        table.append(make_df(spark, [make_flow()], FLOW_LOG_SCHEMA).drop("ingest_date"))
    assert table.read().count() == 0


@pytest.mark.parametrize("renames_before_the_crash", [0, 1, 2])
def test_interrupted_append_commits_exactly_once_on_retry(
    spark, folder, renames_before_the_crash
):
    table = AppendTable.create(spark, folder, LOG_LAYOUT)
    flows_df = make_df(spark, TWO_DAY_FLOWS, FLOW_LOG_SCHEMA)
    with fail_once(Location, "move_to", after=renames_before_the_crash), pytest.raises(
        InjectedFailure
    ):
        table.append(flows_df, "first")
    table.append(flows_df, "first")
    table.append(flows_df, "first")
    assert table.read().count() == 3
    table.append(flows_df)
    assert (
        table.read().count()
        == read_rows(spark, folder).count()
        == spark.read.parquet(folder).count()
        == 6
    )


def test_read_by_date_prunes_partitions(spark, folder):
    table = AppendTable.create(spark, folder, LOG_LAYOUT)
    table.append(make_df(spark, TWO_DAY_FLOWS, FLOW_LOG_SCHEMA))
    day_df = table.read([timestamp_at(0).date(), "2030-01-01"])
    assert day_df.count() == 2 and all(
        "ingest_date=2024-01-01" in path for path in day_df.inputFiles()
    )


@pytest.mark.parametrize("prepare", [LOG_LAYOUT.cluster, wire_records])
def test_data_files_are_sorted_by_destination_and_subscriber(spark, folder, prepare):
    flows = [
        make_flow(dst_ip=[None, "b", "a", "é"][n % 4], subscriber_id=str(n * 7 % 13))
        for n in range(400)
    ]
    AppendTable.create(spark, folder, LOG_LAYOUT).append(
        prepare(make_df(spark, flows, FLOW_LOG_SCHEMA))
    )
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(folder).glob("ingest_date=*/*/*.parquet")
    ]
    assert sum(map(len, rows_per_file)) == 400
    for rows in rows_per_file:
        keys = [(row["dst_ip"] or "", row["subscriber_id"]) for row in rows]
        assert keys == sorted(keys)


def test_clustering_spreads_skewed_key_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = LOG_LAYOUT.cluster(
            make_df(
                spark, [make_flow(tx_bytes=n) for n in range(4_000)], FLOW_LOG_SCHEMA
            )
        )
        assert (
            max(
                row["count"]
                for row in clustered_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1_000
        )


def test_upsert_replaces_stale_rows_without_rewriting_other_partitions(spark, folder):
    def upsert_rows(*rows):
        return merge_features(make_df(spark, rows, FEATURE_HISTORY_SCHEMA), folder)

    original_row = make_feature_row(1, dst_ip=None)
    updated_row = make_feature_row(
        2, dst_ip=None, processing_time=timestamp_at(500), avg_duration=None
    )
    table = upsert_rows(original_row, make_feature_row(3, 86_400))
    other_partition_files = table.read(["2024-01-02"]).inputFiles()
    for batch in ([updated_row], [updated_row], [original_row], []):
        upsert_rows(*batch)
        assert sorted(collect_tuples(table.read(), "feature_id", "avg_duration")) == [
            (2, None),
            (3, 5.0),
        ]
    assert table.read(["2024-01-02"]).inputFiles() == other_partition_files
    assert table.snapshot_number() == 4 and len(table.superseded_folders()) == 3
    assert not any(
        stale_dir in path
        for stale_dir in table.superseded_folders()
        for path in table.read().inputFiles()
    )


def test_interrupted_upsert_is_atomic_and_retryable(spark, folder):
    merge_features(
        make_df(
            spark,
            [make_feature_row(1), make_feature_row(2, 60)],
            FEATURE_HISTORY_SCHEMA,
        ),
        folder,
    )
    updates_df = make_df(spark, [make_feature_row(3)], FEATURE_HISTORY_SCHEMA)
    with fail_once(Location, "move_to"), pytest.raises(InjectedFailure):
        merge_features(updates_df, folder)
    assert sorted(collect_tuples(read_rows(spark, folder), "feature_id")) == [
        (1,),
        (2,),
    ]
    assert sorted(
        collect_tuples(merge_features(updates_df, folder).read(), "feature_id")
    ) == [(2,), (3,)]


def test_replace_with_empty_dataframe_truncates_table(spark, folder):
    table = merge_features(
        make_df(spark, [make_feature_row(1)], FEATURE_HISTORY_SCHEMA), folder
    )
    table.replace(table.read().filter("false"))
    assert (
        table.read().count() == 0
        and table.read().columns == FEATURES_BY_WINDOW.schema.names
    )


def test_dead_letter_writes_are_split_by_stage_and_idempotent(spark, folder):
    # Both payloads are corrupted on purpose.
    parsed_df = parse_flows(
        make_df(
            spark,
            [message(0), message(1, b"\xff"), message(2, make_payload(endTime=""))],
            MESSAGE_SCHEMA,
        )
    )
    store = DeadLetterStore(spark, folder)
    store.keep(parsed_df, "load")
    store.keep(parsed_df, "load")
    assert store.read().count() == 2
    assert collect_tuples(
        spark.read.parquet(f"{folder}/badletters/json/load"), "payload"
    ) == [(b"\xff",)]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/badletters/row/load"), "reject_reason"
    ) == [("bad_time",)]


@pytest.mark.parametrize(
    "read", [files.read_avro_messages, files.read_text_lines, files.read_feature_files]
)
@pytest.mark.parametrize("pattern", ["", "/missing", "/*.none"])
def test_readers_raise_when_glob_matches_no_files(spark, folder, read, pattern):
    with pytest.raises(FileNotFoundError):
        read(spark, folder + pattern)


@pytest.mark.parametrize(
    "pattern, name",
    [
        ("", "é 1/a+b%.json"),
        ("/*/*.json", "é 1/a+b%.json"),
        ("/é 1/a*", "a+b%.json"),
        ("/é 1/a+b%.json", "a+b%.json"),
    ],
)
def test_text_lines_preserve_whitespace_and_include_source_file(
    spark, tmp_path, pattern, name
):
    (tmp_path / "é 1").mkdir()
    (tmp_path / "é 1" / "a+b%.json").write_bytes(b" one \r\n\ntwo")
    lines_df = files.read_text_lines(spark, f"{tmp_path}{pattern}")
    assert collect_tuples(lines_df) == [(name, " one "), (name, ""), (name, "two")]


def test_feature_files_round_trip_nulls_non_finite_values_and_microseconds(
    spark, folder
):
    edge_values = {
        "dst_ip": None,
        "avg_duration": float("nan"),
        "max_duration": float("-inf"),
        "processing_time": timestamp_at(0.000001),
    }
    features_df = make_df(
        spark, [make_feature_row(1, **edge_values)], FEATURE_HISTORY_SCHEMA
    )
    files.write_feature_files(features_df, f"{folder}/out")
    assert_same_rows(
        collect_tuples(files.read_feature_files(spark, folder), *features_df.columns),
        collect_tuples(features_df),
    )
    (line,) = [
        line
        for path in Path(folder).glob("out/*.json")
        for line in path.read_text().splitlines()
    ]
    assert json.loads(line)["dst_ip"] is None
    with pytest.raises(FileExistsError):
        files.write_feature_files(features_df, f"{folder}/out")


def test_publishing_named_segment_is_idempotent(spark, folder):
    topic = FolderTopic(spark, folder)
    messages_df = make_df(spark, [message(0)], MESSAGE_SCHEMA)
    for segment_name in ("retried", "retried", None):
        topic.publish(messages_df, segment_name)
    assert collect_dicts(topic.read()) == [message(0)] * 2


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = [
        (0, 1, b"a", timestamp_at(5)),
        (1, 0, b"b", timestamp_at(6)),
        (1, 1, None, timestamp_at(7)),
    ]
    records_df = create_small_df(
        spark, records, "partition int, offset long, value binary, timestamp timestamp"
    )
    messages_df = from_kafka_records(
        records_df.selectExpr(
            "*", "array(struct('message_id' AS key, value)) AS headers"
        )
    )
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert len(set(collect_tuples(messages_df, "message_id"))) == 3
    assert collect_tuples(messages_df, "payload", "publish_time") == [
        record[2:] for record in records
    ]


def test_kafka_source_starts_at_earliest_offsets_and_includes_headers():
    options = BrokerTopic("flows", "broker.example:9092").source_options
    assert (options["startingOffsets"], options["includeHeaders"]) == (
        "earliest",
        "true",
    )


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "a.json").write_text("\ufefffirst\n\ufeffsecond\n", encoding="utf-8")
    assert collect_tuples(
        files.read_text_lines(spark, f"{tmp_path}/*.json"), "line_text"
    ) == [("first",), ("\ufeffsecond",)]


def test_work_dir_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert create_work_dir(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
