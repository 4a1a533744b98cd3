"""Real-time anomaly detection: score each window as it closes and raise alerts."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scoring import filter_anomalies, flag_anomalies
from flowsieve.operators.features import aggregate_statistics
from flowsieve.sources.anomalies import AnomalyLog
from flowsieve.sources.loads import UNLIMITED_FILE_AGE
from flowsieve.sources.storage import Location
from flowsieve.streaming.ingest import start_dead_letters
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import (
    WINDOW_SECONDS,
    compute_live_features,
    stream_valid_flows,
    aggregate_by_window_and_pair,
    with_window_bounds,
)

COOLDOWN_SECONDS = 600

_DECISION_SCHEMA = "subscriber_id string, window_start timestamp, alert_start timestamp, flagged_rows long, max_score double"


def start_detection(
    messages: DataFrame,
    model: Autoencoder,
    anomalies_table: str,
    output_root: str,
    settings: StreamSettings,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
) -> StreamJob:
    """Start queries that append flagged feature rows to the anomalies table and store dead letters."""
    anomaly_log = AnomalyLog(messages.sparkSession, anomalies_table)
    anomalies = flag_anomalies(
        compute_live_features(messages, window_seconds, delay_seconds), model
    ).where("is_anomaly = 1")
    return StreamJob.of(
        lambda: settings.for_each_load(anomalies, "alerts", anomaly_log.append),
        lambda: start_dead_letters(messages, output_root, settings),
    )


def start_throttled_alerts(
    messages: DataFrame,
    model: Autoencoder,
    output_root: str,
    settings: StreamSettings,
    quiet_seconds: int = COOLDOWN_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
) -> StreamJob:
    """Start queries that append one row per subscriber and flagged window to ``decisions`` as each window closes.

    A row raises an alert if its ``alert_start`` equals its ``window_start``. Otherwise it is suppressed by the cooldown
    of the alert raised at ``alert_start``. Spark does not support arbitrary stateful processing after an aggregation,
    so one query writes the flagged windows and a second reads them, keeping each subscriber's last alert time in state
    until the cooldown expires.
    """
    spark = messages.sparkSession
    staging_dir = f"{output_root}/flagged_windows"
    flows = stream_valid_flows(messages, delay_seconds=delay_seconds)
    anomalies = filter_anomalies(
        aggregate_by_window_and_pair(flows, window_seconds, aggregate_statistics), model
    )
    flagged_windows = (
        anomalies.groupBy("window", "subscriber_id")
        .agg(F.count("*").alias("flagged_rows"), F.max("score").alias("max_score"))
        .transform(with_window_bounds)
        .selectExpr(
            "subscriber_id",
            "unix_seconds(window_start) AS start",
            "flagged_rows",
            "max_score",
        )
    )
    Location(spark, staging_dir).make_folder()
    decisions = (
        spark.readStream.schema(flagged_windows.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(staging_dir)
        # Used only for state timeouts. The watermark starts at the epoch, so clamp earlier windows to keep them on time.
        .withColumn("event_time", F.timestamp_seconds(F.greatest("start", F.lit(1))))
        .withWatermark("event_time", f"{window_seconds} seconds")
        .groupBy("subscriber_id")
        .applyInPandasWithState(
            partial(_throttle_alerts, quiet_seconds),
            outputStructType="subscriber_id string, start long, flagged_rows long, max_score double, alert long",
            stateStructType="alert long",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "* EXCEPT (start, alert)",
            "timestamp_seconds(start) AS window_start",
            "timestamp_seconds(alert) AS alert_start",
        )
    )
    return settings.chain(
        lambda: settings.to_files(flagged_windows, "flagged-windows", staging_dir),
        lambda: settings.to_files(decisions, "decisions", f"{output_root}/decisions"),
    )


def _throttle_alerts(
    quiet_seconds: int, _key: tuple, rows: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    windows = pd.concat(rows).sort_values("start")
    alert_start = state.get[0] if state.exists else None
    alert_starts = []
    for window_start in windows["start"].tolist():
        if alert_start is None or window_start >= alert_start + quiet_seconds:
            alert_start = window_start
        alert_starts.append(alert_start)
    state.update((alert_start,))
    state.setTimeoutTimestamp(
        max((alert_start + quiet_seconds) * 1000, state.getCurrentWatermarkMs() + 1)
    )
    yield windows.drop(columns="event_time").assign(alert=alert_starts)


def read_throttled_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """Return one row per alert raised so far, with the number of flagged rows suppressed during its cooldown."""
    decisions = spark.read.schema(_DECISION_SCHEMA).parquet(f"{output_root}/decisions")
    alerts = decisions.groupBy("subscriber_id", "alert_start").agg(
        F.expr("sum(if(window_start = alert_start, flagged_rows, 0)) AS flagged_rows"),
        F.expr("max(if(window_start = alert_start, max_score, NULL)) AS max_score"),
        F.expr(
            "sum(if(window_start = alert_start, 0, flagged_rows)) AS suppressed_rows"
        ),
    )
    return alerts.withColumnRenamed("alert_start", "window_start")
