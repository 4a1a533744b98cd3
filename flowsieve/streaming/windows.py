"""Event-time window aggregation of a message stream. Each row is emitted once, when its window closes.

A window closes when the watermark (the maximum event time of valid flows minus a delay) reaches its
end. Its state is then evicted, and flows that arrive for it afterwards are dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import add_seconds
from flowsieve.operators.features import aggregate_features
from flowsieve.operators.parsing import parse_flows
from flowsieve.schemas import FLOW_FIELDS, PAIR_KEY
from flowsieve.sources.topic import IS_HEARTBEAT

WINDOW_SECONDS = 120
END_TIME_DELAY_SECONDS = 600

# Spark's watermark starts at the epoch, so pre-epoch timestamps would be late before any data arrives. To avoid this,
# event time is shifted forward by the seconds between year 1 (the earliest possible wire timestamp) and the epoch.
_EVENT_TIME_OFFSET_SECONDS = 62_135_596_800

Aggregation = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_event_time_watermark(
    rows: DataFrame, time_expr: str, delay_seconds: int
) -> DataFrame:
    """Add a watermarked ``event_time`` column: the SQL expression ``time_expr`` plus the event-time offset."""
    timestamped = rows.withColumn(
        "event_time", add_seconds(time_expr, _EVENT_TIME_OFFSET_SECONDS)
    )
    return timestamped.withWatermark("event_time", f"{delay_seconds} seconds")


def event_window(
    time_column: str, seconds: int, slide_seconds: int | None = None
) -> Column:
    """Build a window expression over ``event_time`` or a shorter window, aligned to the epoch in unshifted time."""
    slide = slide_seconds or seconds
    return F.window(
        time_column,
        f"{seconds} seconds",
        f"{slide} seconds",
        f"{_EVENT_TIME_OFFSET_SECONDS % slide} seconds",
    )


def filter_after_watermark(rows: DataFrame, condition: str) -> DataFrame:
    """Filter rows only after they have advanced the watermark.

    Catalyst pushes a predicate below the watermark unless it references the event time, which is never null.
    """
    return rows.filter(f"({condition}) OR event_time IS NULL")


def stream_valid_flows(
    messages: DataFrame, time_column: str = "publish_time", delay_seconds: int = 0
) -> DataFrame:
    """Return valid flows watermarked on ``time_column``. Heartbeats also advance the watermark; rejects do not."""
    flows_and_heartbeats = parse_flows(messages).filter(
        f"reject_reason IS NULL OR {IS_HEARTBEAT}"
    )
    tagged = flows_and_heartbeats.selectExpr(
        *FLOW_FIELDS, f"NOT ({IS_HEARTBEAT}) AS is_flow", "publish_time"
    )
    watermarked = with_event_time_watermark(
        tagged, f"if(is_flow, {time_column}, publish_time)", delay_seconds
    )
    return filter_after_watermark(watermarked, "is_flow").drop(
        "is_flow", "publish_time"
    )


def assign_event_windows(
    rows: DataFrame, seconds: int, slide_seconds: int | None = None
) -> DataFrame:
    """Add each ``window`` containing the row's ``event_time``; tumbling unless ``slide_seconds`` is given."""
    return rows.withColumn("window", event_window("event_time", seconds, slide_seconds))


def with_window_bounds(rows: DataFrame) -> DataFrame:
    """Replace ``window`` with unshifted ``window_start`` and ``window_end``. No windowed aggregation can follow."""
    bounds = [
        add_seconds(f"window.{bound}", -_EVENT_TIME_OFFSET_SECONDS).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    ]
    return rows.select(*bounds, F.expr("* EXCEPT (window)"))


def aggregate_by_window_and_pair(
    flows: DataFrame, seconds: int, aggregate: Aggregation = aggregate_features
) -> DataFrame:
    return aggregate(assign_event_windows(flows, seconds), ["window", *PAIR_KEY])


def compute_live_features(
    messages: DataFrame,
    seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
    aggregate: Aggregation = aggregate_features,
) -> DataFrame:
    """Compute features per publish-time window, subscriber and destination."""
    flows = stream_valid_flows(messages, delay_seconds=delay_seconds)
    return with_window_bounds(aggregate_by_window_and_pair(flows, seconds, aggregate))


def end_time_features(
    messages: DataFrame,
    seconds: int = WINDOW_SECONDS,
    delay_seconds: int = END_TIME_DELAY_SECONDS,
) -> DataFrame:
    """Compute features windowed on flow end time, allowing ``delay_seconds`` of lateness for slow senders.

    The watermark follows the senders' clocks, so one clock running far ahead makes all other senders' flows late.
    """
    return with_window_bounds(
        aggregate_by_window_and_pair(
            stream_valid_flows(messages, "end_time", delay_seconds), seconds
        )
    )
