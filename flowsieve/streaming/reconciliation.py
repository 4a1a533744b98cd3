"""Streaming anomaly detection whose features and alerts are corrected afterwards for late-arriving flows."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.times import format_wire_time
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scoring import flag_anomalies
from flowsieve.operators.feature_store import with_window_date
from flowsieve.operators.features import with_window_start, window_features
from flowsieve.operators.joins import Lookup, join_on, disable_broadcast
from flowsieve.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURE_KEY,
    FEATURE_FIELDS,
    LONG,
    STRING,
    WINDOW_PAIR_FIELDS,
)
from flowsieve.session import run_in_parallel, materialize
from flowsieve.sources.layouts import (
    ANOMALY_RECORD_FIELDS,
    ANOMALY_REQUIRED_COLUMNS,
    Layout,
    build_daily_layout,
)
from flowsieve.sources.tables import KeyedTable
from flowsieve.streaming.ingest import start_archive
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import WINDOW_SECONDS, compute_live_features


def _build_correctable_layout(
    columns: dict, flows: str, *required: str, removed: str | None = None
) -> Layout:
    """Build a daily layout versioned by the count column ``flows``, since a window's flow count only increases."""
    return replace(
        build_daily_layout("window_date", columns, *required),
        key=FEATURE_KEY,
        version=(flows,),
        removed=removed,
    )


def _prediction_fields(prefix: str) -> dict:
    return {
        f"{prefix}_records": LONG,
        f"{prefix}_score": DOUBLE,
        f"{prefix}_flagged": BOOLEAN,
    }


def _outcome_sql(flagged_before: str, flagged_after: str) -> str:
    return f"CASE WHEN {flagged_before} THEN if({flagged_after}, 'confirmed', 'withdrawn') WHEN {flagged_after} THEN 'missed' END AS outcome"


_ALERT_FIELDS = {**ANOMALY_RECORD_FIELDS, "withdrawn": BOOLEAN}
SCORED_FEATURES_LAYOUT = _build_correctable_layout(
    {
        **WINDOW_PAIR_FIELDS,
        **FEATURE_FIELDS,
        "score": DOUBLE,
        "flagged": BOOLEAN,
        **_prediction_fields("live"),
    },
    "num_records",
)
CHANGES_LAYOUT = _build_correctable_layout(
    {
        **WINDOW_PAIR_FIELDS,
        **_prediction_fields("old"),
        "num_records": LONG,
        "score": DOUBLE,
        "outcome": STRING,
    },
    "num_records",
)


class CorrectableTables:
    """Scored feature and alert tables keyed by window and pair, created if missing.

    Feature rows also retain their live prediction. A quarantine table for alerts without a destination and an alert
    change log are stored alongside the alerts table.
    """

    def __init__(self, spark: SparkSession, features_table: str, anomalies_table: str):
        create_table = partial(KeyedTable.create, spark)
        build_alert_layout = partial(
            _build_correctable_layout, _ALERT_FIELDS, "records", removed="withdrawn"
        )
        self.features = create_table(features_table, SCORED_FEATURES_LAYOUT)
        self.alerts = create_table(
            anomalies_table, build_alert_layout(*ANOMALY_REQUIRED_COLUMNS)
        )
        self.quarantine = create_table(
            f"{self.alerts.root.path}_quarantine", build_alert_layout()
        )
        self.changes = create_table(
            f"{self.alerts.root.path}_changes",
            replace(CHANGES_LAYOUT, key=(*FEATURE_KEY, "num_records")),
        )

    def alert_updates(self, scored: DataFrame, load_id: str) -> list[partial]:
        """Return callables that upsert alerts for flagged rows and withdraw alerts for unflagged rows."""
        alerts = scored.withColumnRenamed("num_records", "records").withColumns(
            {
                "withdrawn": ~F.col("flagged"),
                "processing_time": format_wire_time("current_timestamp()"),
            }
        )
        is_valid = self.alerts.layout.has_required_values()
        targets = (self.alerts, is_valid), (self.quarantine, ~is_valid)
        return [
            partial(table.update, alerts.filter(condition), load_id)
            for table, condition in targets
        ]

    def report(self) -> DataFrame:
        """Classify each group flagged live or after correction as ``confirmed``, ``missed`` or ``withdrawn``."""
        return (
            self.features.read()
            .filter("live_flagged OR flagged")
            .selectExpr(
                *FEATURE_KEY,
                "live_records",
                "num_records AS final_records",
                "live_score",
                "score AS final_score",
                _outcome_sql("live_flagged", "flagged"),
            )
        )


def start_correctable_detection(
    messages: DataFrame,
    model: Autoencoder,
    tables: CorrectableTables,
    log_table: str,
    output_root: str,
    settings: StreamSettings,
    window_seconds: int = WINDOW_SECONDS,
) -> StreamJob:
    """Write features and alerts as windows close, archive every valid flow however late, and store dead letters."""

    def write_batch(features: DataFrame, load_id: str) -> None:
        live_features = features.selectExpr(
            "*",
            "num_records AS live_records",
            "score AS live_score",
            "flagged AS live_flagged",
        )
        writes = [
            partial(tables.features.update, live_features, load_id),
            *tables.alert_updates(live_features.filter("flagged"), load_id),
        ]
        run_in_parallel(features.sparkSession, writes)

    scored = _score_features(compute_live_features(messages, window_seconds), model)
    return StreamJob.of(
        lambda: start_archive(
            messages, output_root, log_table, settings, enriched=True
        ),
        lambda: settings.for_each_load(scored, "correctable", write_batch),
    )


def correct_closed_windows(
    archive: DataFrame,
    model: Autoencoder,
    tables: CorrectableTables,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Recompute the features and alerts of closed windows from the archived flows.

    Only groups whose archived flow count exceeds the stored count are recomputed and written. Features are written
    last, so a retry after a failure finds the same groups; a run that finds none writes nothing. To skip older days,
    filter the archive so that it begins at a window boundary.
    """
    stored = tables.features.read()
    last_closed_start_micros = stored.selectExpr(
        "unix_micros(max(window_start))"
    ).first()[0]
    flows = with_window_start(archive, "publish_time", window_seconds).filter(
        F.unix_micros("window_start") <= last_closed_start_micros
    )
    old_predictions = stored.selectExpr(
        *FEATURE_KEY,
        "num_records AS old_records",
        "score AS old_score",
        "flagged AS old_flagged",
        *_prediction_fields("live"),
    )
    joined_counts = join_on(
        flows.groupBy(*FEATURE_KEY).count(),
        disable_broadcast(old_predictions),
        FEATURE_KEY,
        "left",
    )
    defaults = {
        "old_records": 0,
        "live_records": 0,
        "old_flagged": False,
        "live_flagged": False,
    }
    stale_groups = Lookup(
        joined_counts.fillna(defaults).filter("count > old_records").drop("count")
    )
    if stale_groups.is_empty:
        return

    recomputed = window_features(
        stale_groups.attach(flows, FEATURE_KEY, "semi"), "publish_time", window_seconds
    )
    corrected = materialize(
        _score_features(stale_groups.attach(recomputed, FEATURE_KEY), model)
    )
    load_id = f"correction-{uuid.uuid4().hex}"
    changes = corrected.selectExpr("*", _outcome_sql("old_flagged", "flagged")).filter(
        "outcome IS NOT NULL"
    )
    record_changes = partial(tables.changes.update, changes, load_id)
    run_in_parallel(
        archive.sparkSession,
        [record_changes, *tables.alert_updates(corrected, load_id)],
    )
    tables.features.update(corrected, load_id)


def _score_features(features: DataFrame, model: Autoencoder) -> DataFrame:
    return with_window_date(flag_anomalies(features, model)).withColumn(
        "flagged", F.expr("is_anomaly <=> 1")
    )
