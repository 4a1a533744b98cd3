"""Publish flows or archived messages to the topic that the streaming jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.wire import encode_flow
from flowsieve.sources.broker import BrokerTopic
from flowsieve.sources.files import read_avro_messages
from flowsieve.sources.topic import FolderTopic, to_messages, create_heartbeat


def publish_flows(
    flows_df: DataFrame, topic: str | BrokerTopic, segment: str | None = None
) -> None:
    """Publish all flows unchanged to a topic directory or Kafka, using the current time as the publish time.

    Pass a ``segment`` name to make publishing to a directory idempotent.
    """
    destination = (
        FolderTopic(flows_df.sparkSession, topic) if isinstance(topic, str) else topic
    )
    destination.publish(
        to_messages(flows_df, encode_flow(), F.current_timestamp()), segment
    )


def replay_archive(spark: SparkSession, pattern: str, topic: BrokerTopic) -> None:
    """Republish archived Avro messages byte for byte, unparsed, with their original ids and timestamps."""
    topic.publish(read_avro_messages(spark, pattern, with_ids=True))


def publish_heartbeat(spark: SparkSession, topic: str) -> None:
    """Publish a heartbeat with the current time so that consumers of an idle topic can close their windows."""
    FolderTopic(spark, topic).publish(create_heartbeat(spark, F.current_timestamp()))
