"""Queries over the feature history, where reruns may have written duplicate rows for a window and pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE, period_number, seconds_between, utc_date
from flowsieve.functions.values import has_complete_inputs
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.operators.ordering import latest
from flowsieve.schemas import FEATURE_KEY, INPUT_FIELDS, PAIR_KEY

# Deduplication order: for each window and pair, the row that sorts last by these columns is current.
RERUN_ORDER = ("processing_time", "feature_id")
RECENCY_ORDER = ("window_start", *RERUN_ORDER)

BASELINE_DAYS = 7
RECENT_DAYS = 3


def get_latest_per_window(history: DataFrame) -> DataFrame:
    """Return the row from the latest run for each window and pair."""
    return latest(history, FEATURE_KEY, RERUN_ORDER)


def get_latest_per_pair(history: DataFrame) -> DataFrame:
    """Return the current row of each pair's most recent window."""
    return latest(history, PAIR_KEY, RECENCY_ORDER)


def with_window_date(features: DataFrame) -> DataFrame:
    return features.withColumn("window_date", utc_date("window_start"))


def complete_by_day(features: DataFrame) -> DataFrame:
    """Filter to rows that have all nine model inputs and add ``window_date``."""
    return with_window_date(features.filter(has_complete_inputs()))


def in_baseline(df: DataFrame, days: int = BASELINE_DAYS) -> Column:
    """Return a predicate matching the earliest ``days`` distinct ``window_date`` values in ``df``."""
    return _in_first_n_days(df, F.asc("window_date"), days)


def is_recent(df: DataFrame, days: int = RECENT_DAYS) -> Column:
    """Return a predicate matching the latest ``days`` distinct ``window_date`` values in ``df``."""
    return _in_first_n_days(df, F.desc("window_date"), days)


def _in_first_n_days(df: DataFrame, sort_order: Column, days: int) -> Column:
    first_dates = (
        df.select("window_date")
        .distinct()
        .orderBy(sort_order)
        .limit(days)
        .select(F.unix_date("window_date"))
    )
    return F.col("window_date").isin(
        [F.date_from_unix_date(F.lit(day)) for (day,) in first_dates.collect()]
    )


def daily_rollup(history: DataFrame) -> DataFrame:
    """Aggregate current, complete feature rows by subscriber and day. Means are weighted by flow count."""
    measures = {"records": ("sum", "num_records")}
    for name in INPUT_FIELDS:
        statistic = name.split("_")[0]
        measures[name] = (
            ("sum", f"{name} * num_records")
            if statistic == "avg"
            else (statistic, name)
        )
    distinct_counts = {"active_windows": "window_start", "destinations": "dst_ip"}
    rollup = DistinctAggregation(distinct_counts, measures, null_is_a_value=False)(
        complete_by_day(get_latest_per_window(history)),
        ["window_date", "subscriber_id"],
    )
    return rollup.withColumns(
        {
            name: F.try_divide(name, "records")
            for name in INPUT_FIELDS
            if name.startswith("avg")
        }
    )


def features_as_of(
    flows: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Look up point-in-time features for each minute and pair that has flows.

    Each gets the latest feature row from an earlier window that was already stored when the minute began.

    Flows and feature rows are aggregated by pair and minute and then unioned, with each feature row assigned
    to the first minute in which it is available. A running maximum forward-fills the latest row, so the work
    per pair scales with its active minutes rather than its row count, and no range join is needed.
    """
    flow_minutes = flows.filter("end_time IS NOT NULL").select(
        *PAIR_KEY, period_number("end_time", MINUTE).alias("minute")
    )
    last_unavailable_time = (
        "greatest(window_start, timestamp_micros(unix_micros(processing_time) - 1))"
    )
    candidates = history.select(
        *PAIR_KEY,
        (period_number(last_unavailable_time, MINUTE) + 1).alias("minute"),
        F.struct(*RECENCY_ORDER, *columns).alias("candidate"),
    )
    keys = [*PAIR_KEY, "minute"]
    timeline = (
        flow_minutes.groupBy(*keys)
        .agg(F.count("*").alias("flows"))
        .unionByName(
            candidates.groupBy(*keys).agg(F.max("candidate").alias("candidate")),
            allowMissingColumns=True,
        )
    )
    return (
        timeline.withColumn(
            "known",
            F.max("candidate").over(Window.partitionBy(*PAIR_KEY).orderBy("minute")),
        )
        .filter("flows IS NOT NULL")
        .withColumn("window_start", F.timestamp_seconds(F.col("minute") * MINUTE))
        .select(
            *FEATURE_KEY,
            "flows",
            *[f"known.{name}" for name in ("feature_id", *columns)],
            seconds_between("known.window_start", "window_start").alias("age_seconds"),
        )
    )
