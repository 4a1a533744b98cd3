"""Streaming features deduplicated by message id: only the earliest delivery counts, however late a duplicate arrives."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import HOUR, MICROS_PER_SECOND, utc_date
from flowsieve.operators.joins import disable_broadcast, apply_bloom_filter
from flowsieve.operators.parsing import parse_flows
from flowsieve.schemas import DATE, FLOW_FIELDS, LONG, build_schema
from flowsieve.sources.layouts import Layout
from flowsieve.sources.tables import AppendTable
from flowsieve.sources.topic import FolderTopic, create_heartbeat, drop_heartbeats
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import (
    WINDOW_SECONDS,
    filter_after_watermark,
    aggregate_by_window_and_pair,
    with_event_time_watermark,
    with_window_bounds,
)

SEEN_IDS_LAYOUT = Layout(
    build_schema({"message_id": LONG, "delivery_date": DATE}),
    "delivery_date",
    order=("message_id",),
)


def start_deduplicated_features(
    messages: DataFrame,
    output_root: str,
    settings: StreamSettings,
    window_seconds: int = WINDOW_SECONDS,
    max_delay_seconds: int = HOUR,
    remember_days: int | None = None,
) -> StreamJob:
    """Append the features of each ``message_id``'s first delivery to the Parquet folder ``features``.

    Messages must arrive in delivery order. Deliveries more than ``max_delay_seconds`` after their publish time are
    discarded, which bounds how long windows stay open; nothing else is dropped. One query publishes first deliveries
    to a topic and records their ids in a table; a second runs the windowed aggregation. Messages are checked against
    all recorded ids, unless ``remember_days`` limits the lookback to that many earlier days.
    """
    spark = messages.sparkSession
    seen_ids_table = AppendTable.create(
        spark, f"{output_root}/seen_ids", SEEN_IDS_LAYOUT
    )
    deduplicated_topic = FolderTopic(spark, f"{output_root}/first_deliveries")

    def publish_first_deliveries(batch: DataFrame, load_id: str) -> None:
        id_range = (
            drop_heartbeats(batch)
            .select(F.min("message_id"), F.max("message_id"))
            .first()
        )
        min_delivery_date, max_delivery_micros = batch.select(
            utc_date("min(delivered_at)"), F.unix_micros(F.max("delivered_at"))
        ).first()
        # Files are sorted by id and brokers assign increasing ids, so min/max statistics skip most files.
        seen_ids = seen_ids_table.read().filter(F.col("message_id").between(*id_range))
        if remember_days is not None:
            seen_ids = seen_ids.filter(
                F.col("delivery_date") >= min_delivery_date - timedelta(remember_days)
            )
        candidate_duplicates = disable_broadcast(
            apply_bloom_filter(seen_ids.select("message_id"), batch, ["message_id"])
        )
        new_messages = _deduplicate_on_time_messages(batch, max_delay_seconds).join(
            candidate_duplicates, "message_id", "anti"
        )
        # Record the ids last, from the published segment, so a retry cannot treat its own messages as duplicates.
        deduplicated_topic.publish(
            new_messages.unionByName(
                create_heartbeat(
                    batch.sparkSession, F.timestamp_micros(F.lit(max_delivery_micros))
                )
            ),
            load_id,
        )
        published = drop_heartbeats(deduplicated_topic.read([load_id]))
        seen_ids_table.append(
            published.withColumn("delivery_date", utc_date("delivered_at")), load_id
        )

    features = _features(
        deduplicated_topic.stream(), window_seconds, max_delay_seconds + 1
    )
    return settings.chain(
        lambda: settings.for_each_load(
            messages, "first-deliveries", publish_first_deliveries
        ),
        lambda: settings.to_files(features, "deduplicated", f"{output_root}/features"),
    )


def _deduplicate_on_time_messages(
    batch: DataFrame, max_delay_seconds: int
) -> DataFrame:
    is_on_time = f"unix_micros(delivered_at) - unix_micros(publish_time) <= {max_delay_seconds * MICROS_PER_SECOND}L"
    first_delivery = F.min(F.struct("delivered_at", "publish_time", "payload")).alias(
        "first"
    )
    return (
        drop_heartbeats(batch)
        .filter(is_on_time)
        .groupBy("message_id")
        .agg(first_delivery)
        .select("message_id", "first.*")
    )


def _features(
    first_deliveries: DataFrame, window_seconds: int, delay_seconds: int
) -> DataFrame:
    parsed = parse_flows(first_deliveries).selectExpr(
        *FLOW_FIELDS, "reject_reason IS NULL AS is_flow", "publish_time"
    )
    # Spark uses the minimum of the two watermarks, so a publish time in the future cannot close windows early.
    delivery_times = with_event_time_watermark(
        first_deliveries.select("delivered_at"), "delivered_at", delay_seconds
    )
    flows = filter_after_watermark(
        with_event_time_watermark(parsed, "publish_time", delay_seconds), "is_flow"
    ).unionByName(
        filter_after_watermark(delivery_times, "false"), allowMissingColumns=True
    )
    return with_window_bounds(aggregate_by_window_and_pair(flows, window_seconds))
