"""End-to-end tests that chain CLI commands into typical user workflows."""

import pytest

from flowsieve.cli import COMMANDS, main
from flowsieve.model.store import ModelStore
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA, FLOW_LOG_SCHEMA, MESSAGE_SCHEMA
from flowsieve.sources.files import read_feature_files, write_avro_messages
from flowsieve.sources.tables import read_rows
from flowsieve.sources.topic import FolderTopic
from flowsieve.streaming.ingest import read_streamed_features
from tests.builders import (
    timestamp_at,
    make_feature_row,
    make_flow,
    make_df,
    message,
    make_payload,
    make_untrained_model,
)
from tests.comparing import collect_tuples


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{folder}/") for arg in command.split()], spark
    )


def test_every_command_prints_help(run, capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            run(f"{name} --help")
        assert f"flowsieve {name}" in capsys.readouterr().out


def test_batch_pipeline_from_archived_messages_to_deployed_model(
    spark, folder, run, capsys
):
    messages = [message(60 * n, tx_bytes=100 + n) for n in range(40)] + [
        message(9_000, tx_bytes=90_000)
    ] * 2
    write_avro_messages(
        make_df(spark, [*messages, message(5, make_payload(vlan=1))], MESSAGE_SCHEMA),
        f"{folder}/avro",
    )
    run("create-tables @tables")
    run("archive-avro @avro @tables/logs @intake")
    run("replay-dead-letters @intake @tables/logs @replay")
    run("deduplicate-log @tables/logs @distinct")
    assert (
        read_rows(spark, f"{folder}/tables/logs").count(),
        read_rows(spark, f"{folder}/distinct").count(),
    ) == (43, 42)

    run("backfill-avro @avro/*.avro @backfill")
    run("merge-features @backfill/aggregate @merged")
    run("export-latest @merged @latest")
    assert collect_tuples(read_rows(spark, f"{folder}/latest"), "window_start") == [
        (timestamp_at(9_000),)
    ]

    run(
        "train @backfill/aggregate @models @tables/anomalies --epochs 50 --state-folder @state"
    )
    run("backfill-detection @distinct @models @features @found")
    for table in ("tables/anomalies", "found"):
        assert collect_tuples(
            read_rows(spark, f"{folder}/{table}"), "window_start"
        ) == [(timestamp_at(9_000),)]
    run("retrain-on-drift @features @models next")
    assert "retrained=False" in capsys.readouterr().out
    run(
        "deploy @models serving --from-utc 1970-01-01T00:00:01 --baseline-table @features"
    )
    ((name, from_micros, baseline_score),) = ModelStore(
        spark, f"{folder}/models"
    ).deployments()
    assert (name, from_micros) == ("serving", 1_000_000) and baseline_score > 0


def test_streaming_commands_consume_topic(spark, folder, run):
    FolderTopic(spark, f"{folder}/topic").publish(
        make_df(spark, [message(1, tx_bytes=90_000)], MESSAGE_SCHEMA)
    )
    make_df(spark, [make_feature_row(1, -60)], FEATURE_HISTORY_SCHEMA).write.parquet(
        f"{folder}/history"
    )
    ModelStore(spark, f"{folder}/models").save("serving", make_untrained_model())
    for command in (
        "publish-heartbeat @topic",
        "create-tables @tables",
        "load-online-store @history @store",
    ):
        run(command)
    for command in (
        "stream-features @topic @intake @tables/logs",
        "stream-detect @topic @models @tables/anomalies @detection",
        "stream-online-store @topic @store",
        "stream-view @topic health @health --segments-per-step 1",
        "stream-deduplicated @topic @once",
        "stream-correctable @topic @models @tables/logs @scored @correctable @intake2",
    ):
        run(f"{command} --checkpoint @progress/{command.split()[0]} --until-caught-up")
    run("compact @store")
    run("reconcile-alerts @tables/logs @models @scored @correctable")
    run("recluster-log @tables/logs 9999-01-01")
    tables = ("tables/anomalies", "store", "health", "once/features", "correctable")
    outputs = [read_rows(spark, f"{folder}/{table}") for table in tables]
    for df in (read_streamed_features(spark, f"{folder}/intake"), *outputs):
        assert collect_tuples(df, "window_start") == [(timestamp_at(0),)]
    assert not spark.streams.active


def test_flows_can_be_loaded_published_and_backfilled(spark, folder, run):
    make_df(spark, [make_flow()], FLOW_LOG_SCHEMA).write.parquet(f"{folder}/flows")
    make_df(spark, [make_feature_row(1)], FEATURE_HISTORY_SCHEMA).write.parquet(
        f"{folder}/history"
    )
    run("load-history @flows @history @tables")
    run("publish-flows @tables/logs @topic")
    published = FolderTopic(spark, f"{folder}/topic").read()
    write_avro_messages(published, f"{folder}/avro")
    published.selectExpr("string(payload)").write.text(f"{folder}/text")
    run("backfill-new-files @avro @incremental")
    run("backfill-text @text @backfill --window-seconds 10")
    assert collect_tuples(
        read_rows(spark, f"{folder}/incremental/features"), "max_tx_bytes"
    ) == [(100,)]
    assert collect_tuples(
        read_feature_files(spark, f"{folder}/backfill/aggregate"), "window_end"
    ) == [(timestamp_at(10),)]


def test_remaining_streaming_commands_terminate_on_empty_topic(
    spark, folder, run, awkward_dir
):
    ModelStore(spark, f"{folder}/models").save("serving", make_untrained_model())
    run("deploy @models serving")
    for command in (
        "stream-alerts @topic @models @alerts",
        "stream-serve @topic @models @serving",
        f"stream-drift @topic @models {awkward_dir}/feature_history.parquet @drift",
        f"stream-geo @topic {awkward_dir}/geo_blocks.parquet @map --segments-per-step 3",
        *[
            f"stream-view @topic {view} @{view}"
            for view in ("fan-in", "estimated", "by-end-time")
        ],
    ):
        run(f"{command} --checkpoint @progress --until-caught-up")
    assert not spark.streams.active


def test_builtin_query_writes_output(spark, folder, run, awkward_dir):
    run(f"query traffic.port_scan_windows {awkward_dir} --output @scans")
    assert "unique_targets" in read_rows(spark, f"{folder}/scans").columns
