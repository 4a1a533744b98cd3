"""Create, load and repair the logs, features and anomalies tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.times import floor_time, flow_duration, utc_date
from flowsieve.operators.features import with_processing_time
from flowsieve.operators.parsing import (
    parse_archived_flows,
    repair_flows,
    filter_valid_flows,
    drop_valid_payloads,
)
from flowsieve.operators.quality import deduplicate
from flowsieve.schemas import FLOW_FIELDS, LONG, TIMESTAMP
from flowsieve.session import run_in_parallel, materialize
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.layouts import (
    ANOMALY_LAYOUT,
    FEATURE_LAYOUT,
    LOG_LAYOUT,
    build_daily_layout,
)
from flowsieve.sources.tables import AppendTable, SnapshotTable
from flowsieve.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamSettings

DISTINCT_FLOWS = build_daily_layout(
    "ingest_date",
    {**FLOW_FIELDS, "publish_time": TIMESTAMP, "copies": LONG},
    "subscriber_id",
)


class Warehouse(NamedTuple):
    logs: AppendTable
    features: AppendTable
    anomalies: AppendTable


def create_tables(spark: SparkSession, root: str) -> Warehouse:
    """Create ``logs``, ``features`` and ``anomalies`` under ``root``. Existing tables are left unchanged."""
    layouts = {
        "logs": LOG_LAYOUT,
        "features": FEATURE_LAYOUT,
        "anomalies": ANOMALY_LAYOUT,
    }
    return Warehouse(
        **{
            name: AppendTable.create(spark, f"{root}/{name}", layout)
            for name, layout in layouts.items()
        }
    )


def load_history(
    warehouse: Warehouse, flow_log: DataFrame, features: DataFrame
) -> None:
    """Bulk-load flows and feature rows, clustered by destination and subscriber within each ingest date partition."""
    flows = LOG_LAYOUT.cluster(flow_log).withColumn("duration", flow_duration())
    feature_rows = FEATURE_LAYOUT.cluster(
        features.withColumn("ingest_date", utc_date("processing_time"))
    )
    load_tasks = [
        lambda: warehouse.logs.append(flows),
        lambda: warehouse.features.append(feature_rows),
    ]
    run_in_parallel(flow_log.sparkSession, load_tasks)


def wire_records(flows: DataFrame) -> DataFrame:
    """Select the twelve wire fields and add the current UTC date as ``ingest_date``."""
    return flows.select(
        *FLOW_FIELDS, utc_date("current_timestamp()").alias("ingest_date")
    )


def full_records(flows: DataFrame) -> DataFrame:
    """Add duration, processing time and ingest date. Publish and processing times are truncated to seconds."""
    return with_processing_time(flows, whole_seconds=True).withColumns(
        {
            "duration": flow_duration(),
            "publish_time": floor_time("publish_time", 1),
            "ingest_date": utc_date("processing_time"),
        }
    )


def archive_messages(
    messages: DataFrame, log_path: str, output_root: str, load_id: str | None = None
) -> None:
    """Append valid flows from archived messages to an existing log table, and store the rest as dead letters.

    Pass a ``load_id`` to make the job idempotent.
    """
    spark = messages.sparkSession
    log = AppendTable.open(spark, log_path)
    dead_letters = DeadLetterStore(spark, output_root)
    _store(
        materialize(drop_valid_payloads(parse_archived_flows(messages))),
        log,
        dead_letters,
        load_id,
    )


def replay_dead_letters(
    spark: SparkSession, source_root: str, log_path: str, output_root: str
) -> DataFrame:
    """Repair the dead letters under ``source_root`` and append the recovered flows to an existing log table.

    Unrecoverable records are written to ``output_root`` with their original bytes. Each load of dead letters is
    replayed exactly once across runs. Returns every dead letter with its ``old_reason`` and new parse result.
    """
    log = AppendTable.open(spark, log_path)
    source = DeadLetterStore(spark, source_root)

    def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
        return repair_flows(
            dead_letters.drop("stage").withColumnRenamed("reject_reason", "old_reason")
        )

    def write_batch(parsed: DataFrame, load_id: str) -> None:
        _store(parsed, log, DeadLetterStore(spark, output_root), load_id)

    settings = StreamSettings(f"{output_root}/progress", AVAILABLE_NOW_TRIGGER)
    settings.for_each_load(
        repair_dead_letters(source.stream()), "replay", write_batch
    ).await_termination()
    return repair_dead_letters(source.read())


def _store(
    parsed: DataFrame,
    log: AppendTable,
    dead_letters: DeadLetterStore,
    load_id: str | None,
) -> None:
    records = full_records(filter_valid_flows(parsed))
    run_in_parallel(
        parsed.sparkSession,
        [
            lambda: log.append(records, load_id),
            lambda: dead_letters.keep(parsed, load_id),
        ],
    )


def rewrite_without_copies(flow_log: DataFrame, path: str) -> SnapshotTable:
    """Write a deduplicated snapshot of the flow log, replacing any previous snapshot."""
    table = SnapshotTable.create(flow_log.sparkSession, path, DISTINCT_FLOWS)
    table.replace(deduplicate(flow_log))
    return table
