"""Flow messages and a file-based topic stored as a directory of segments.

A message has ``message_id``, ``payload``, ``publish_time`` and ``delivered_at``. A message with a null payload
is a *heartbeat*: it advances event time to its ``publish_time``, which lets windows close on an
idle topic.
"""

import re
import secrets
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.schemas import MESSAGE_SCHEMA
from flowsieve.sources.loads import UNLIMITED_FILE_AGE
from flowsieve.sources.storage import Location

IS_HEARTBEAT = "payload IS NULL"


class FolderTopic:
    """A topic backed by a shared directory. Each publish writes one segment atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.folder.make_folder()

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish messages as a segment. Reusing an existing segment name is a no-op, so retries are safe."""
        target = self.folder / (segment or uuid.uuid4().hex)
        if not target.exists():
            target.create(messages.select(*MESSAGE_SCHEMA.names).write.parquet)

    def read(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Read all published messages, or only the given segments."""
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._pattern(segments))
        )

    def stream(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Stream messages in publish order, regardless of file age, in micro-batches of whole segments."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.parquet(self._pattern(segments))

    def backlog(self, segments_per_batch: int) -> Iterator[DataFrame]:
        """Return one stream per batch of published segments, oldest first.

        Run the job on each until it catches up, then on ``stream``, always with the same checkpoint. Segments are never
        split across batches: their files are unordered, so splitting one would cause late data.
        """
        return map(
            self.stream,
            batched(self.folder.names(oldest_first=True), segments_per_batch),
        )

    def _pattern(self, segments: Sequence[str] | None) -> str:
        if segments is None:
            return self.folder.path
        escaped = [re.sub(r"[][*?{},\\]", r"\\\g<0>", name) for name in segments]
        return f"{self.folder.path}/{{{','.join(escaped)}}}"


def to_messages(df: DataFrame, payload: Column, publish_time: Column) -> DataFrame:
    """Convert each row to a message. IDs are unique within a call and randomly offset between calls."""
    message_id = F.monotonically_increasing_id().bitwiseXOR(F.lit(secrets.randbits(63)))
    return df.select(
        message_id.alias("message_id"),
        payload.alias("payload"),
        publish_time.alias("publish_time"),
        publish_time.alias("delivered_at"),
    )


def create_heartbeat(spark: SparkSession, publish_time: Column) -> DataFrame:
    """Create a heartbeat indicating that all messages before ``publish_time`` have been published."""
    return to_messages(
        spark.range(1, numPartitions=1), F.lit(None).cast("binary"), publish_time
    )


def drop_heartbeats(messages: DataFrame) -> DataFrame:
    return messages.filter(f"NOT ({IS_HEARTBEAT})")
