"""Rule-based analyses of the flow archive: TCP flags, protocol mix, volume spikes, long flows, port scans and sessions.

Byte totals that overflow a 64-bit integer are returned as null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    flow_duration,
    period_number,
)
from flowsieve.functions.values import narrow_to_long, widen_to_decimal
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.operators.features import with_window_start
from flowsieve.operators.joins import Lookup, join_on, disable_broadcast
from flowsieve.schemas import FEATURE_KEY, PAIR_KEY, TCP_FLAGS
from flowsieve.session import materialize

SOURCE_SALTS = 128
BYTE_COLUMNS = ("tx_bytes", "rx_bytes")


def count_tcp_flags(
    flows: DataFrame, window_seconds: int = 120, min_flows: int = 10
) -> DataFrame:
    """Count each TCP flag per window, subscriber and destination.

    ``syn_heavy`` marks groups with at least ``min_flows`` flows, of which at least 80% are SYN.
    """
    flag_columns = [flag.lower() for flag in TCP_FLAGS]
    count_exprs = [
        F.expr(f"count_if(tcp_flag = '{flag}') AS {flag.lower()}") for flag in TCP_FLAGS
    ]
    return (
        with_window_start(flows, "end_time", window_seconds)
        .groupBy(*FEATURE_KEY)
        .agg(F.count("*").alias("flows"), *count_exprs)
        .selectExpr(
            "*",
            f"flows - ({' + '.join(flag_columns)}) AS other_flags",
            f"flows >= {min_flows} AND 5 * syn >= 4 * flows AS syn_heavy",
        )
    )


def compute_protocol_mix(flows: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Compute each protocol's share of flows per hour and over the preceding ``lookback_hours``."""
    hourly_by_protocol = (
        flows.filter("end_time IS NOT NULL")
        .groupBy(period_number("end_time", HOUR).alias("hour"), "protocol_name")
        .agg(
            F.count("*").alias("flows"),
            *[
                F.expr(f"sum({widen_to_decimal(name)}) AS {name}")
                for name in BYTE_COLUMNS
            ],
        )
    )
    # Explode each count to its own hour and to every later hour whose lookback window includes it.
    hourly_totals = (
        hourly_by_protocol.selectExpr(
            "hour", "flows", f"explode(sequence(0, {lookback_hours})) AS ahead"
        )
        .groupBy(F.expr("hour + ahead AS hour"))
        .agg(
            F.expr("sum(flows) FILTER (WHERE ahead = 0) AS hour_flows"),
            F.expr("sum(flows) FILTER (WHERE ahead > 0) AS prior_flows"),
        )
    )
    lookback_window = (
        Window.partitionBy("protocol_name")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    return (
        hourly_by_protocol.withColumn(
            "own_prior_flows", F.sum("flows").over(lookback_window)
        )
        .join(hourly_totals, "hour")
        .selectExpr(
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "protocol_name",
            "flows",
            *narrow_to_long(*BYTE_COLUMNS),
            "flows / hour_flows AS flow_share",
            "coalesce(own_prior_flows, 0) / prior_flows AS prior_share",
        )
    )


def detect_volume_spikes(
    flows: DataFrame, baseline_hours: int = 72, min_windows: int = 5, sigmas: float = 3
) -> DataFrame:
    """Find minutes in which a subscriber's bytes exceed its rolling mean by more than ``sigmas`` standard deviations.

    Spark recomputes a sliding window frame for every row. To avoid that, time is split into buckets as long as
    the baseline, so each baseline is the head of the current bucket plus the tail of the previous one.
    Both are expanding frames computed in a single pass, and their moments combine without loss of precision.
    """
    bucket_minutes = baseline_hours * HOUR // MINUTE
    volumes = (
        flows.filter("end_time IS NOT NULL")
        .groupBy("subscriber_id", period_number("end_time", MINUTE).alias("minute"))
        .agg(
            F.expr(
                f"sum({widen_to_decimal('coalesce(tx_bytes, 0)')} + coalesce(rx_bytes, 0)) AS total_bytes"
            )
        )
    )
    exploded = volumes.selectExpr(
        "*",
        f"pmod(minute, {bucket_minutes}) AS place",
        "explode(array(true, false)) AS is_own",
    )
    partition_clause = (
        f"PARTITION BY subscriber_id, minute - place + if(is_own, 0, {bucket_minutes})"
    )
    baseline_parts = {
        "head": (
            "is_own",
            f"{partition_clause} ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        ),
        "tail": ("NOT is_own", f"{partition_clause} ORDER BY place DESC"),
    }
    moment_exprs = [
        f"coalesce({aggregate}(if({condition}, double(total_bytes), NULL)) OVER ({window_spec}), 0) AS {part}_{aggregate}"
        for part, (condition, window_spec) in baseline_parts.items()
        for aggregate in ("count", "sum", "var_pop")
    ]
    mean_diff = "coalesce(try_divide(head_sum, head_count) - try_divide(tail_sum, tail_count), 0)"
    sum_of_squares = f"head_var_pop * head_count + tail_var_pop * tail_count + pow({mean_diff}, 2) * head_count * tail_count / n"
    return (
        exploded.selectExpr("*", *moment_exprs)
        .selectExpr("*", "head_count + tail_count AS n")
        .filter(f"is_own AND n >= {max(min_windows, 2)}")
        .selectExpr(
            "subscriber_id",
            f"timestamp_seconds(minute * {MINUTE}) AS window_start",
            "total_bytes",
            "n AS baseline_windows",
            "(head_sum + tail_sum) / n AS baseline_mean",
            f"(head_sum + tail_sum) / n + {sigmas}D * sqrt(({sum_of_squares}) / (n - 1)) AS threshold",
        )
        .filter("total_bytes > threshold")
        .withColumn("total_bytes", F.col("total_bytes").try_cast("long"))
    )


def detect_long_flows(flows: DataFrame, sigmas: float = 3) -> DataFrame:
    """Find flows whose duration exceeds their protocol's mean by more than ``sigmas`` standard deviations."""
    flows_with_duration = flows.withColumn("duration", flow_duration()).filter(
        "duration >= 0"
    )
    thresholds = flows_with_duration.groupBy("protocol_name").agg(
        (F.avg("duration") + sigmas * F.stddev_samp("duration")).alias("threshold")
    )
    threshold_lookup = Lookup(thresholds.filter("threshold IS NOT NULL"))
    return threshold_lookup.attach(
        flows_with_duration, ["protocol_name"], where=F.expr("duration > threshold")
    )


def detect_port_scans(
    flows: DataFrame, window_seconds: int = 120, min_targets: int = 20
) -> DataFrame:
    """Find windows in which a subscriber contacts many distinct (IP, port) targets, averaging at most two flows each."""
    group_keys = ["window_start", "subscriber_id"]
    target_counts = (
        with_window_start(flows, "end_time", window_seconds)
        .groupBy(*group_keys, "dst_ip", "dst_port")
        .count()
    )
    aggregate_targets = DistinctAggregation(
        counted={"unique_destinations": "dst_ip", "unique_dst_ports": "dst_port"},
        measures={"flows": ("sum", "count"), "unique_targets": ("sum", "is_target")},
        null_is_a_value=False,
    )
    stats = aggregate_targets(
        target_counts.selectExpr(
            "*", "bigint(dst_ip IS NOT NULL AND dst_port IS NOT NULL) AS is_target"
        ),
        group_keys,
    )
    scans = stats.filter(
        f"unique_targets >= {min_targets} AND 2 * unique_targets >= flows"
    )
    return scans.select(
        *group_keys,
        "flows",
        "unique_destinations",
        "unique_dst_ports",
        "unique_targets",
    )


def sessionize_flows(flows: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Group flows into sessions per subscriber and destination.

    A new session begins when a flow starts more than ``gap_seconds`` after all earlier flows have ended.

    Flows that start in the same ``gap_seconds`` time slot always share a session. Session boundaries are
    therefore computed from a few pre-aggregated rows per pair and slot, regardless of flow count, and then
    joined back to the source IPs. The join key is salted by source IP to spread skewed slots across tasks.
    """
    salted_key = [*PAIR_KEY, "slot", "salt"]
    sum_columns = ("flows", *BYTE_COLUMNS)
    salted_flows = flows.filter("end_time >= start_time").withColumns(
        {
            "slot": period_number("start_time", gap_seconds),
            "salt": F.pmod(F.xxhash64("src_ip"), F.lit(SOURCE_SALTS)),
        }
    )
    time_bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
        "end_time"
    )
    byte_sums = [
        F.expr(f"sum({widen_to_decimal(name)}) AS {name}") for name in BYTE_COLUMNS
    ]
    by_source = materialize(
        salted_flows.groupBy(*salted_key, "src_ip").agg(
            *time_bounds, F.count("*").alias("flows"), *byte_sums
        )
    )

    window_prefix = "PARTITION BY subscriber_id, dst_ip ORDER BY start_time, salt ROWS BETWEEN UNBOUNDED PRECEDING AND"
    idle_micros = f"unix_micros(start_time) - unix_micros(max(end_time) OVER ({window_prefix} 1 PRECEDING))"
    session_starts = (
        by_source.groupBy(*salted_key)
        .agg(*time_bounds)
        .selectExpr(
            "*",
            f"if({idle_micros} <= {gap_seconds * MICROS_PER_SECOND}L, NULL, start_time) AS opening",
        )
        .selectExpr(
            *salted_key,
            f"max(opening) OVER ({window_prefix} CURRENT ROW) AS session_start",
        )
    )
    aggregate_sessions = DistinctAggregation(
        counted={"unique_ips": "src_ip"},
        measures={"session_end": ("max", "end_time")}
        | {name: ("sum", name) for name in sum_columns},
    )
    sessions = aggregate_sessions(
        join_on(by_source, disable_broadcast(session_starts), salted_key),
        [*PAIR_KEY, "session_start"],
    )
    return sessions.selectExpr(
        *PAIR_KEY,
        "session_start",
        "session_end",
        "flows",
        "unique_ips",
        *narrow_to_long(*BYTE_COLUMNS),
    )
