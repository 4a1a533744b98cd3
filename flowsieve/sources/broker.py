"""Convert messages to and from Kafka records. Connecting to a broker requires the ``spark-sql-kafka`` package.

The record value holds the payload. Two headers carry the original message ID and publish time, so a replayed message
is assigned to its original window and is detected as a duplicate.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.times import format_wire_time, parse_wire_time
from flowsieve.sources.storage import Location

ID_HEADER = "message_id"
TIME_HEADER = "publish_time"
KAFKA_RECORD_SCHEMA = "topic string, key binary, value binary, headers array<struct<key: string, value: binary>>"


def header_value_sql(name: str) -> str:
    """Build a SQL expression that returns the last value of the named record header as a string."""
    return f"string(try_element_at(filter(headers, header -> header.key = '{name}'), -1).value)"


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka sink rows. Keys are null to distribute records evenly; null headers are omitted."""

    def build_header(name: str, value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value")),
        )

    headers = {
        ID_HEADER: F.col("message_id").cast("string"),
        TIME_HEADER: format_wire_time("publish_time"),
    }
    return messages.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").alias("value"),
        F.array_compact(
            F.array(*[build_header(name, value) for name, value in headers.items()])
        ).alias("headers"),
    )


def from_kafka_records(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert Kafka source rows to messages.

    If a header is missing or invalid, the ID falls back to the partition and offset, and the publish time to the
    record timestamp.
    """
    fallback_id = "shiftleft(bigint(`partition`), 48) + `offset`"
    return records.select(
        F.expr(
            f"coalesce(try_cast({header_value_sql(ID_HEADER)} AS BIGINT), {fallback_id}) AS message_id"
        ),
        F.col("value").alias("payload"),
        F.coalesce(parse_wire_time(header_value_sql(TIME_HEADER)), "timestamp").alias(
            "publish_time"
        ),
        F.current_timestamp().alias("delivered_at"),
        *extra_cols,
    )


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic on ``servers`` or, for dry runs, a ``folder`` that stores the same records as Parquet."""

    name: str
    servers: str | None = None
    folder: str | None = None

    def __post_init__(self):
        if (self.servers is None) == (self.folder is None):
            raise ValueError("name either the brokers or a folder for the records")

    @property
    def source_options(self) -> dict[str, str]:
        """Kafka source options. The first run starts at the earliest offsets; restarts resume from the checkpoint."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish messages with at-least-once delivery. In folder mode, a named ``segment`` is written exactly once."""
        writer = to_kafka_records(messages, self.name).write
        if self.servers:
            writer.format("kafka").option(
                "kafka.bootstrap.servers", self.servers
            ).save()
        elif not (
            target := Location(messages.sparkSession, self.folder)
            / (segment or uuid.uuid4().hex)
        ).exists():
            target.create(writer.parquet)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic on the brokers."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options).load()
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Batch-read all raw Kafka records. In folder mode, partition, offset and timestamp are null."""
        if self.servers:
            return spark.read.format("kafka").options(**self.source_options).load()
        reader = spark.read.schema(
            f"{KAFKA_RECORD_SCHEMA}, partition int, offset long, timestamp timestamp"
        )
        return (
            reader.option("recursiveFileLookup", "true")
            .parquet(self.folder)
            .filter(F.col("topic") == self.name)
        )
