"""Feature store tables: one keyed by window for analysis, one keyed by pair for online lookup."""

from dataclasses import replace

from pyspark.sql import DataFrame

from flowsieve.functions.values import has_complete_inputs
from flowsieve.operators.feature_store import (
    RERUN_ORDER,
    get_latest_per_pair,
    with_window_date,
)
from flowsieve.operators.sketches import build_daily_contact_sketches
from flowsieve.schemas import (
    BINARY,
    DATE,
    FEATURE_KEY,
    INT,
    KEYED_FEATURE_FIELDS,
    LONG,
    PAIR_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from flowsieve.sources.layouts import Layout, build_daily_layout
from flowsieve.sources.tables import SnapshotTable

BUCKETS = 16

FEATURES_BY_WINDOW = build_daily_layout(
    "window_date",
    {"feature_id": LONG, **KEYED_FEATURE_FIELDS, "processing_time": TIMESTAMP},
)
LATEST_BY_PAIR = Layout(
    build_schema({"feature_id": LONG, **KEYED_FEATURE_FIELDS, "bucket": INT}),
    "bucket",
    key=PAIR_KEY,
)
CONTACT_SUMMARIES = Layout(
    build_schema(
        {
            "dst_ip": STRING,
            "flows": LONG,
            "sources": BINARY,
            "subscribers": BINARY,
            "ingest_date": DATE,
        }
    ),
    "ingest_date",
    order=("dst_ip",),
)


def merge_features(updates_df: DataFrame, path: str) -> SnapshotTable:
    """Upsert feature rows by window and pair, keeping the latest run's row regardless of load order."""
    table = SnapshotTable.create(updates_df.sparkSession, path, FEATURES_BY_WINDOW)
    table.upsert(with_window_date(updates_df), FEATURE_KEY, RERUN_ORDER)
    return table


def export_latest(
    history_df: DataFrame, path: str, num_buckets: int = BUCKETS
) -> SnapshotTable:
    """Overwrite the snapshot with the latest complete feature row for each pair."""
    table = SnapshotTable.create(
        history_df.sparkSession, path, replace(LATEST_BY_PAIR, buckets=num_buckets)
    )
    table.replace(get_latest_per_pair(history_df.filter(has_complete_inputs())))
    return table


def summarize_contacts(log_df: DataFrame, path: str) -> SnapshotTable:
    """Write daily contact sketches per destination. ``log_df`` must hold whole days, as those days are overwritten."""
    table = SnapshotTable.create(log_df.sparkSession, path, CONTACT_SUMMARIES)
    table.replace_partitions(build_daily_contact_sketches(log_df))
    return table
