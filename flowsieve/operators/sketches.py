"""Approximate aggregations using bounded-size sketches: distinct sources, quantiles and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import flow_duration

# 16,384 HyperLogLog registers: at most about 8 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_METRICS = ("tx_bytes", "rx_bytes", "duration")

# Frequent-item sketches are first merged in this many groups, so that no task receives one from every input partition.
MERGE_GROUPS = 256

# A group's quantile summaries are merged in one task, so cap the tasks producing them regardless of input partition count.
SUMMARY_TASKS = 4_096


def build_daily_contact_sketches(flow_log: DataFrame) -> DataFrame:
    """Count flows and build HyperLogLog sketches of sources and subscribers per destination and ingestion day."""
    # Hash the inputs because sketches ignore empty strings.
    source_hash = F.when(F.col("src_ip").isNotNull(), F.xxhash64("src_ip"))
    return (
        flow_log.filter("dst_ip IS NOT NULL")
        .groupBy("dst_ip", "ingest_date")
        .agg(
            F.count("*").alias("flows"),
            F.hll_sketch_agg(source_hash, SKETCH_PRECISION).alias("sources"),
            F.hll_sketch_agg(F.xxhash64("subscriber_id"), SKETCH_PRECISION).alias(
                "subscribers"
            ),
        )
    )


def estimate_weekly_contacts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct sources, and rolling seven-day distinct sources and subscribers, from daily sketches."""
    week_window = (
        Window.partitionBy("dst_ip")
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "dst_ip",
        "ingest_date",
        "flows",
        F.hll_sketch_estimate("sources").alias("day_sources"),
        F.hll_sketch_estimate(F.hll_union_agg("sources").over(week_window)).alias(
            "week_sources"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("subscribers").over(week_window)).alias(
            "week_subscribers"
        ),
    )


def estimate_traffic_quantiles(
    flow_log: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate byte and duration percentiles per ingestion day and protocol, accurate to ``rank_error`` in rank."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summaries = [
        F.expr(
            f"""struct('{name}' AS metric, count({name}) AS value_count,
                       percentile_approx(double({name}), array({probabilities}), {math.ceil(1 / rank_error)}) AS found)"""
        )
        for name in QUANTILE_METRICS
    ]
    keys = ("ingest_date", "protocol_name")
    return (
        flow_log.coalesce(SUMMARY_TASKS)
        .withColumn("duration", flow_duration())
        .groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .selectExpr(*keys, "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            *keys,
            "metric",
            "value_count",
            *[f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(
    flow_log: DataFrame, fields: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find each string field's non-null values that occur in at least a ``min_support`` fraction of rows, in one pass.

    Counts come from Misra-Gries sketches with an error of at most a tenth of that threshold, so there are no
    false negatives and no value below four fifths of the threshold is returned.
    """
    max_error = min_support / 10
    max_items_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_support - 2 * max_error))
    sketches = flow_log.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in fields
        ],
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    return (
        sketches.unpivot("row_count", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("row_count").alias("row_count"), F.expr(top_k_expr))
        .selectExpr("row_count", "field_name", "inline(top) AS (field_value, flows)")
        .filter(
            f"field_value IS NOT NULL AND flows >= {min_support - max_error}D * row_count"
        )
        .drop("row_count")
    )
