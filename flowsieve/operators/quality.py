"""Data quality checks on incoming data: implausible values, duplicates, schema drift and late messages."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.addresses import is_ipv4
from flowsieve.functions.times import period_number
from flowsieve.operators.joins import Lookup
from flowsieve.operators.parsing import decode_flows
from flowsieve.schemas import FLOW_FIELDS, PAIR_KEY, PROTOCOLS, TCP_FLAGS
from flowsieve.session import materialize

ALLOWED_LATENESS_SECONDS = (0, 30, 120, 300, 900, 1800)


def audit_values(flow_log: DataFrame) -> DataFrame:
    """Count the flows that fail each plausibility check per ingestion day. Nulls fail only ``with_nulls``."""
    known_protocol = " OR ".join(
        f"(protocol_name = '{name}' AND protocol_number = {number})"
        for name, number in PROTOCOLS.items()
    )
    checks = {
        "with_nulls": F.expr(" OR ".join(f"{name} IS NULL" for name in FLOW_FIELDS)),
        "bad_port": F.expr(
            "src_port NOT BETWEEN 0 AND 65535 OR dst_port NOT BETWEEN 0 AND 65535"
        ),
        "negative_bytes": F.expr("tx_bytes < 0 OR rx_bytes < 0"),
        "reversed_times": F.expr("end_time < start_time"),
        "not_ipv4": ~is_ipv4("src_ip") | ~is_ipv4("dst_ip"),
        "unknown_flag": ~F.col("tcp_flag").isin(*TCP_FLAGS),
        "bad_protocol": F.expr(
            f"protocol_name IS NOT NULL AND protocol_number IS NOT NULL AND NOT ({known_protocol})"
        ),
    }
    failure_counts = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return flow_log.groupBy("ingest_date").agg(
        F.count("*").alias("flows"), *failure_counts
    )


def deduplicate(flow_log: DataFrame) -> DataFrame:
    """Return one row per distinct flow, with its earliest publish time and ingestion day and its count, ``copies``."""
    return flow_log.groupBy(*FLOW_FIELDS).agg(
        F.min("publish_time").alias("publish_time"),
        F.min("ingest_date").alias("ingest_date"),
        F.count("*").alias("copies"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each missing or unexpected key in well-formed payloads, with its message count and time range."""
    return (
        decode_flows(messages)
        .filter("size(missing_keys) + size(extra_keys) > 0")
        .selectExpr(
            "publish_time",
            "explode(map('missing', missing_keys, 'unexpected', extra_keys))",
        )
        .selectExpr("explode(value) AS key_name", "key AS problem", "publish_time")
        .groupBy("key_name", "problem")
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def compute_late_data_loss(
    flows: DataFrame,
    window_seconds: int = 120,
    allowances: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """For each allowed lateness, count the flows a stream would drop and the feature rows affected or lost.

    A window closes on the first delivery of a flow published at or after the window end plus the allowed
    lateness, and anything delivered after that is late. Each flow is therefore compared with only a few
    close times per window, so the flows never need to be sorted.
    """
    tick_seconds = gcd(window_seconds, *allowances)
    bucketed = materialize(
        flows.select(
            period_number("publish_time", window_seconds).alias("window"),
            period_number("publish_time", tick_seconds).alias("tick"),
            *PAIR_KEY,
            "delivered_at",
        )
    )
    deadlines = (
        bucketed.select("window")
        .distinct()
        .select("window", F.explode(F.lit(list(allowances))).alias("allowed"))
    )
    deadlines = deadlines.selectExpr(
        "*", f"((window + 1) * {window_seconds} + allowed) DIV {tick_seconds} AS tick"
    )
    close_times = (
        _add_earliest_delivery_from_tick(deadlines, bucketed)
        .groupBy("window")
        .agg(
            *[
                F.expr(f"min(reached_at) FILTER (WHERE allowed = {a}) AS closed_{a}")
                for a in allowances
            ]
        )
    )
    late_counts = [
        F.expr(f"count_if(delivered_at > closed_{a}) AS late_{a}") for a in allowances
    ]
    group_counts = (
        Lookup(close_times)
        .attach(bucketed, ["window"])
        .groupBy("window", *PAIR_KEY)
        .agg(F.count("*").alias("flows"), *late_counts)
    )
    loss_exprs = [
        f"""struct({a} AS allowed_seconds, coalesce(sum(flows), 0) AS flows, coalesce(sum(late_{a}), 0) AS late_flows,
                   count_if(late_{a} > 0) AS groups_hit, count_if(late_{a} = flows) AS groups_lost)"""
        for a in allowances
    ]
    return group_counts.selectExpr(
        f"array({', '.join(loss_exprs)}) AS costs"
    ).selectExpr("inline(costs)")


def _add_earliest_delivery_from_tick(
    deadlines: DataFrame, bucketed: DataFrame
) -> DataFrame:
    """Add ``reached_at``, the earliest delivery among flows published in the row's tick or any later one."""
    earliest_deliveries = bucketed.groupBy("tick").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    # One row per tick and per window deadline, so the size scales with the time range, not the traffic volume.
    timeline = earliest_deliveries.unionByName(deadlines, allowMissingColumns=True)
    with_reached_at = timeline.selectExpr(
        "*", "min(delivered_at) OVER (ORDER BY tick DESC) AS reached_at"
    )
    return with_reached_at.filter("window IS NOT NULL")
