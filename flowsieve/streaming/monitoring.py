"""Streaming monitoring metrics: aggregate a message stream and emit each window as it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE, seconds_between
from flowsieve.functions.values import (
    has_complete_inputs,
    narrow_to_long,
    widen_to_decimal,
)
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.drift import median_score
from flowsieve.model.scoring import exceeds_threshold, score
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.operators.features import aggregate_statistics
from flowsieve.operators.geo import geolocate_flows
from flowsieve.operators.parsing import parse_flows
from flowsieve.schemas import REJECT_STAGES
from flowsieve.sources.topic import IS_HEARTBEAT
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import (
    WINDOW_SECONDS,
    event_window,
    filter_after_watermark,
    stream_valid_flows,
    aggregate_by_window_and_pair,
    with_event_time_watermark,
    assign_event_windows,
    with_window_bounds,
)

NO_DRIFT_SHARE_RANGE = (0.3, 0.7)


def _byte_sum_aggregates(*columns: str) -> dict[str, tuple[str, str]]:
    return {column: ("sum", widen_to_decimal(column)) for column in columns}


def ingest_health(
    messages: DataFrame, seconds: int = MINUTE, delay_seconds: int = 0
) -> DataFrame:
    """Compute the message count, reject count by reason and maximum delay per delivery-time window."""
    parsed = parse_flows(messages).select(
        "reject_reason",
        F.expr(f"NOT ({IS_HEARTBEAT}) AS is_message"),
        seconds_between("publish_time", "delivered_at").alias("delay"),
        "delivered_at",
    )
    deliveries = filter_after_watermark(
        with_event_time_watermark(parsed, "delivered_at", delay_seconds), "is_message"
    )
    metrics = (
        assign_event_windows(deliveries, seconds)
        .groupBy("window")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(reject_reason IS NULL) AS valid_flows"),
            *[
                F.expr(f"count_if(reject_reason = '{reason}') AS {reason}")
                for reason in REJECT_STAGES
            ],
            F.expr("count(reject_reason) / count(*) AS reject_share"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return with_window_bounds(metrics).drop("window_end")


def destination_fan_in(
    messages: DataFrame,
    seconds: int = WINDOW_SECONDS,
    every_seconds: int = MINUTE,
    min_sources: int = 10,
    delay_seconds: int = 0,
) -> DataFrame:
    """Find destinations with at least ``min_sources`` distinct source IPs per sliding window, across subscribers."""
    flows = filter_after_watermark(
        stream_valid_flows(messages, delay_seconds=delay_seconds), "dst_ip IS NOT NULL"
    )
    distinct_columns = {"unique_ips": "src_ip", "unique_subscribers": "subscriber_id"}
    aggregate = DistinctAggregation(
        distinct_columns,
        {"num_records": ("count", "1")} | _byte_sum_aggregates("tx_bytes"),
    )
    fan_in = aggregate(
        assign_event_windows(flows, seconds, every_seconds), ["window", "dst_ip"]
    )
    high_fan_in = fan_in.filter(f"unique_ips >= {min_sources}")
    return with_window_bounds(
        high_fan_in.selectExpr(
            "window",
            "dst_ip",
            *distinct_columns,
            "num_records",
            *narrow_to_long("tx_bytes"),
        )
    )


def aggregate_geo_traffic(
    messages: DataFrame,
    geo_blocks: DataFrame,
    seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
) -> DataFrame:
    """Aggregate flow counts, distinct subscribers and byte totals per window and source city."""
    location_columns = ("geo_country", "geo_city")
    byte_columns = ("tx_bytes", "rx_bytes")
    flows = assign_event_windows(
        geolocate_flows(
            stream_valid_flows(messages, delay_seconds=delay_seconds), geo_blocks
        ),
        seconds,
    )
    aggregate = DistinctAggregation(
        {"subscribers": "subscriber_id"},
        {"flows": ("count", "1")} | _byte_sum_aggregates(*byte_columns),
    )
    return with_window_bounds(
        aggregate(flows, ["window", *location_columns])
    ).selectExpr(
        "window_start",
        *location_columns,
        "flows",
        "subscribers",
        *narrow_to_long(*byte_columns),
    )


def compute_live_score_drift(
    messages: DataFrame,
    model: Autoencoder,
    baseline_median: float | None,
    period_seconds: int = 600,
    delay_seconds: int = 0,
) -> DataFrame:
    """Compute each period's share of one-minute scores above ``baseline_median``, the historical median score.

    Without drift the share is about 0.5; ``drifted`` is true when it falls outside ``NO_DRIFT_SHARE_RANGE``.
    """
    minute_features = aggregate_by_window_and_pair(
        stream_valid_flows(messages, delay_seconds=delay_seconds),
        MINUTE,
        aggregate_statistics,
    )
    return (
        score(minute_features.filter(has_complete_inputs()), model)
        .groupBy(event_window("window", period_seconds))
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(exceeds_threshold(model)).alias("flagged_rows"),
            F.avg(
                (F.col("score") > F.lit(baseline_median).cast("double")).cast("int")
            ).alias("share_above"),
        )
        .transform(with_window_bounds)
        .selectExpr(
            "window_start AS period_start", "* EXCEPT (window_start, window_end)"
        )
        .withColumn("drifted", ~F.col("share_above").between(*NO_DRIFT_SHARE_RANGE))
    )


def start_drift_monitor(
    messages: DataFrame,
    model: Autoencoder,
    history: DataFrame,
    monitoring_table: str,
    settings: StreamSettings,
    delay_seconds: int = 0,
) -> StreamJob:
    """Run ``compute_live_score_drift`` against the historical median and append closed periods to a Parquet table."""
    drift_metrics = compute_live_score_drift(
        messages, model, median_score(history, model), delay_seconds=delay_seconds
    )
    return settings.to_files(drift_metrics, "score-drift", monitoring_table)
