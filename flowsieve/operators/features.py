"""The twelve traffic features: three counts, and the minimum, maximum and mean of bytes and duration.

Null counts as one distinct source address or port, flows are not deduplicated, and the statistics ignore nulls.
The ``aggregate_*`` functions take precomputed grouping keys and support both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import (
    DURATION_MICROS,
    MICROS_PER_SECOND,
    floor_time,
    add_seconds,
)
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.schemas import FEATURE_KEY, PAIR_KEY

SOURCE_COUNTS = {"unique_ips": "src_ip", "unique_ports": "src_port"}

# Each metric's SQL expression and the unit conversion for its results. Durations stay in whole microseconds
# until after aggregation, so that their sum does not depend on row order.
_METRICS = {
    "tx_bytes": ("tx_bytes", ""),
    "rx_bytes": ("rx_bytes", ""),
    "duration": (DURATION_MICROS, f"/ {MICROS_PER_SECOND}D"),
}

# Mergeable aggregates for a group of flows, and the SQL expressions that derive the features from them.
FLOW_MEASURES = {"num_records": ("count", "1")} | {
    f"{name}_{aggregate}": (
        aggregate,
        f"double({value})" if aggregate == "sum" else value,
    )
    for name, (value, _) in _METRICS.items()
    for aggregate in ("min", "max", "sum", "count")
}
FLOW_STATISTICS = ["num_records"] + [
    f"{result} {conversion} AS {statistic}_{name}"
    for name, (_, conversion) in _METRICS.items()
    for statistic, result in (
        ("min", f"{name}_min"),
        ("max", f"{name}_max"),
        ("avg", f"try_divide({name}_sum, {name}_count)"),
    )
]

# 4,096 HyperLogLog registers: at most about 2 KB per sketch, for a standard error of 1.6%.
SKETCH_PRECISION = 12


def _aggregate_flows(
    flows: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    measures = [
        f"{aggregate}({value}) AS {name}"
        for name, (aggregate, value) in FLOW_MEASURES.items()
    ]
    return flows.groupBy(*keys).agg(*map(F.expr, [*measures, *extra_aggs]))


def aggregate_features(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all twelve features per group, with exact distinct counts."""
    aggregated = DistinctAggregation(SOURCE_COUNTS, FLOW_MEASURES)(flows, keys)
    return aggregated.selectExpr(*keys, *SOURCE_COUNTS, *FLOW_STATISTICS)


def aggregate_statistics(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the features needed for scoring (all but the distinct counts) in a single shuffle."""
    return _aggregate_flows(flows, keys).selectExpr(*keys, *FLOW_STATISTICS)


def aggregate_estimated_features(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the features with approximate distinct counts, using a single shuffle and bounded memory per group."""
    # Hash the inputs because sketches ignore nulls and empty strings.
    estimates = [
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {SKETCH_PRECISION})) AS {name}"
        for name, column in SOURCE_COUNTS.items()
    ]
    capped_counts = [f"least({name}, num_records) AS {name}" for name in SOURCE_COUNTS]
    return _aggregate_flows(flows, keys, *estimates).selectExpr(
        *keys, *capped_counts, *FLOW_STATISTICS
    )


def with_window_start(
    flows: DataFrame, time_col: str, window_seconds: int
) -> DataFrame:
    """Drop flows with a null ``time_col`` and add the ``window_start`` of each flow's tumbling window."""
    return flows.filter(f"{time_col} IS NOT NULL").withColumn(
        "window_start", floor_time(time_col, window_seconds)
    )


def with_window_end(df: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``window_end`` and make ``window_start`` and ``window_end`` the first two columns."""
    window_end = add_seconds("window_start", window_seconds).alias("window_end")
    return df.select("window_start", window_end, F.expr("* EXCEPT (window_start)"))


def window_features(flows: DataFrame, time_col: str, window_seconds: int) -> DataFrame:
    """Compute the twelve features per subscriber, destination and tumbling window on ``time_col``."""
    return with_window_end(
        aggregate_features(
            with_window_start(flows, time_col, window_seconds), FEATURE_KEY
        ),
        window_seconds,
    )


def window_statistics(
    flows: DataFrame, time_col: str, window_seconds: int, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Compute ``num_records`` and the nine statistics, grouped by ``keys`` and tumbling window on ``time_col``."""
    return with_window_end(
        aggregate_statistics(
            with_window_start(flows, time_col, window_seconds), ["window_start", *keys]
        ),
        window_seconds,
    )


def with_processing_time(df: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Add the wall-clock time as ``processing_time``, constant within a query or micro-batch."""
    now = (
        floor_time("current_timestamp()", 1) if whole_seconds else F.current_timestamp()
    )
    return df.withColumn("processing_time", now)
