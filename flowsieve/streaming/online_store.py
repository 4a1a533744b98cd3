"""The online feature store: the latest feature row for each pair, upserted from the live stream."""

from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE
from flowsieve.jobs.feature_store import BUCKETS
from flowsieve.operators.feature_store import get_latest_per_pair
from flowsieve.schemas import INT, KEYED_FEATURE_FIELDS, PAIR_KEY, STRING, build_schema
from flowsieve.sources.layouts import Layout
from flowsieve.sources.tables import KeyedTable
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import compute_live_features

# The latest window takes precedence; ties are resolved in favor of the streamed row.
ONLINE_STORE_LAYOUT = Layout(
    build_schema({**KEYED_FEATURE_FIELDS, "origin": STRING, "bucket": INT}),
    "bucket",
    key=PAIR_KEY,
    version=("window_start", "origin = 'stream'"),
)


class OnlineStore:
    """Stores one row per pair in a ``KeyedTable`` that must already exist. All readers see updates immediately."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable.open(spark, path)

    @classmethod
    def load(cls, history: DataFrame, path: str, buckets: int = BUCKETS) -> Self:
        """Initialize the store with the latest row for each pair in the feature history."""
        table = KeyedTable.create(
            history.sparkSession, path, replace(ONLINE_STORE_LAYOUT, buckets=buckets)
        )
        table.replace(
            get_latest_per_pair(history).withColumn("origin", F.lit("history"))
        )
        return cls(history.sparkSession, path)

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, features: DataFrame, load_id: str) -> None:
        """Upsert live feature rows unless the stored row is newer. This operation is idempotent."""
        self.table.update(features.withColumn("origin", F.lit("stream")), load_id)


def start_online_store(
    messages: DataFrame,
    path: str,
    settings: StreamSettings,
    window_seconds: int = MINUTE,
    delay_seconds: int = 0,
) -> StreamJob:
    """Upsert the features of every window into the store as the window closes."""
    store = OnlineStore(messages.sparkSession, path)
    return settings.for_each_load(
        compute_live_features(messages, window_seconds, delay_seconds),
        "online-store",
        store.upsert,
    )
