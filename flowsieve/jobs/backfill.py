"""Backfill JSON feature files, partitioned by window date, and dead letters from wire-format flow files.

Multiple runs can share an output root. Each run has a name, derived from its input pattern by default. Rerunning it,
after failure or success, overwrites its previous output without affecting files from other runs.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.features import with_processing_time, window_features
from flowsieve.operators.parsing import (
    parse_archived_flows,
    parse_flows,
    filter_valid_flows,
    drop_valid_payloads,
)
from flowsieve.session import run_in_parallel, materialize
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.files import (
    read_avro_messages,
    read_text_lines,
    overwrite_feature_run,
)
from flowsieve.sources.storage import Location

_UNUSED_FLOW_COLUMNS = ("dst_port", "tcp_flag", "protocol_name", "protocol_number")


def backfill_avro(
    spark: SparkSession,
    pattern: str,
    output_root: str,
    window_seconds: int = 60,
    run: str | None = None,
) -> str:
    """Backfill features from archived messages, windowed by publish time. Returns the ``aggregate/anomaly`` path."""
    parsed = _materialize_parsed(
        parse_archived_flows(read_avro_messages(spark, pattern))
    )
    features = window_features(
        filter_valid_flows(parsed), "publish_time", window_seconds
    )
    return _overwrite_run(
        parsed,
        features,
        output_root,
        "aggregate/anomaly",
        run or _run_name_from_pattern(pattern),
    )


def backfill_text(
    spark: SparkSession,
    pattern: str,
    output_root: str,
    window_seconds: int = 120,
    run: str | None = None,
) -> str:
    """Backfill features from JSON-lines files, windowed by flow end time. Returns the ``aggregate`` path."""
    parsed = _materialize_parsed(parse_text_files(spark, pattern))
    features = with_processing_time(
        window_features(filter_valid_flows(parsed), "end_time", window_seconds)
    )
    return _overwrite_run(
        parsed,
        features,
        output_root,
        "aggregate",
        run or _run_name_from_pattern(pattern),
    )


def write_dead_letters(
    spark: SparkSession, pattern: str, output_root: str
) -> DeadLetterStore:
    """Write only the dead letters from JSON-lines files, so that invalid records can be reported to each collector."""
    store = DeadLetterStore(spark, output_root)
    store.keep(parse_text_files(spark, pattern))
    return store


def parse_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Parse every line of the matching files, keeping its ``file_name`` and the raw line as ``payload``."""
    return parse_flows(
        read_text_lines(spark, pattern).withColumnRenamed("line_text", "payload")
    )


def _run_name_from_pattern(pattern: str) -> str:
    return f"files-{hashlib.sha256(pattern.encode()).hexdigest()[:16]}"


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed records to shared storage so that both outputs reuse them, each reading only its columns."""
    return materialize(drop_valid_payloads(parsed).drop(*_UNUSED_FLOW_COLUMNS))


def _overwrite_run(
    parsed: DataFrame, features: DataFrame, output_root: str, subfolder: str, run: str
) -> str:
    spark = parsed.sparkSession
    folder = (Location(spark, output_root) / subfolder).path
    dead_letters = DeadLetterStore(spark, output_root)
    run_in_parallel(
        spark,
        [
            lambda: dead_letters.replace(parsed, run),
            lambda: overwrite_feature_run(features, folder, run),
        ],
    )
    return folder
