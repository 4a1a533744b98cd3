"""Streaming ingestion: validate messages, archive the flows, write their features and dead-letter invalid messages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.jobs.archive import full_records, wire_records
from flowsieve.operators.feature_store import with_window_date
from flowsieve.operators.features import with_window_start, with_processing_time
from flowsieve.operators.parsing import (
    parse_flows,
    filter_valid_flows,
    drop_valid_payloads,
)
from flowsieve.schemas import DATE, FEATURE_FILE_SCHEMA, build_schema
from flowsieve.session import run_in_parallel
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.files import FEATURE_JSON_OPTIONS
from flowsieve.sources.tables import AppendTable
from flowsieve.sources.topic import drop_heartbeats
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import WINDOW_SECONDS, compute_live_features


def start_dead_letters(
    messages: DataFrame, output_root: str, settings: StreamSettings
) -> StreamJob:
    """Write every message that is not a valid flow to the dead-letter store under ``badletters``."""
    rejected = parse_flows(drop_heartbeats(messages)).filter(
        "reject_reason IS NOT NULL"
    )
    return settings.for_each_load(
        rejected, "badletters", DeadLetterStore(messages.sparkSession, output_root).keep
    )


def start_archive(
    messages: DataFrame,
    output_root: str,
    log_table: str,
    settings: StreamSettings,
    enriched: bool = False,
) -> StreamJob:
    """Append every valid flow, however late, to a log table that must already exist, and store the dead letters.

    Each row has the twelve wire fields, plus duration, publish time and processing time if ``enriched``.
    """
    spark = messages.sparkSession
    flow_log = AppendTable.open(spark, log_table)
    dead_letters = DeadLetterStore(spark, output_root)
    to_records = full_records if enriched else wire_records

    def write_batch(parsed: DataFrame, load_id: str) -> None:
        records = to_records(filter_valid_flows(parsed))
        run_in_parallel(
            spark,
            [
                lambda: flow_log.append(records, load_id),
                lambda: dead_letters.keep(parsed, load_id),
            ],
        )

    return settings.for_each_load(
        drop_valid_payloads(parse_flows(drop_heartbeats(messages))),
        "archive",
        write_batch,
    )


def start_feature_job(
    messages: DataFrame,
    output_root: str,
    log_table: str,
    settings: StreamSettings,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
    enriched: bool = False,
) -> StreamJob:
    """Run ``start_archive`` and write each closed window's features as JSON under ``aggregate``, partitioned by day.

    The two queries commit independently, so their outputs are consistent once both have caught up.
    """
    features = with_window_date(
        with_processing_time(
            compute_live_features(messages, window_seconds, delay_seconds)
        )
    )
    features_path = f"{output_root}/aggregate"
    return StreamJob.of(
        lambda: start_archive(messages, output_root, log_table, settings, enriched),
        lambda: settings.to_files(
            features,
            "features",
            features_path,
            "json",
            "window_date",
            **FEATURE_JSON_OPTIONS,
        ),
    )


def read_streamed_features(
    spark: SparkSession, output_root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the feature records committed so far by ``start_feature_job``, pruning partitions to ``days`` if given."""
    reader = spark.read.schema(
        StructType([*FEATURE_FILE_SCHEMA, *build_schema({"window_date": DATE})])
    )
    features = reader.json(f"{output_root}/aggregate")
    return (
        features if days is None else features.filter(F.col("window_date").isin(*days))
    ).drop("feature_id", "window_date")


def reconcile(
    spark: SparkSession,
    output_root: str,
    log_table: str,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return totals per publish-time window for each of the three outputs of an ``enriched`` feature job.

    A closed window has no lost or duplicated records if its ``archived_rows`` equal its ``feature_records``.
    """
    archived = with_window_start(
        AppendTable.open(spark, log_table).read(), "publish_time", window_seconds
    )
    rejected = with_window_start(
        DeadLetterStore(spark, output_root).read(), "publish_time", window_seconds
    )
    features = read_streamed_features(spark, output_root).selectExpr(
        "window_start",
        "1 AS feature_rows",
        "num_records AS feature_records",
        "unique_ips AS unique_ips_total",
    )
    counts = (
        archived.selectExpr("window_start", "1 AS archived_rows")
        .unionByName(features, allowMissingColumns=True)
        .unionByName(
            rejected.selectExpr("window_start", "1 AS dead_letters"),
            allowMissingColumns=True,
        )
    )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:]
    ]
    return counts.groupBy("window_start").agg(*totals)
