"""Scoring a stream with the currently deployed model, and retraining that model while the stream runs."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import DAY, MICROS_PER_SECOND, MINUTE
from flowsieve.jobs.detection import DRIFT_THRESHOLD
from flowsieve.model.drift import median_score
from flowsieve.model.scoring import flag_anomalies
from flowsieve.model.shards import sharded
from flowsieve.model.store import Deployment, ModelStore
from flowsieve.model.tuning import NoImprovement, adapt, with_sigma_threshold
from flowsieve.operators.feature_store import with_window_date
from flowsieve.schemas import DOUBLE, FEATURE_FIELDS, INT, STRING, WINDOW_PAIR_FIELDS
from flowsieve.session import cached, run_in_parallel
from flowsieve.sources.anomalies import AnomalyLog
from flowsieve.sources.layouts import build_daily_layout
from flowsieve.sources.tables import AppendTable
from flowsieve.streaming.ingest import start_dead_letters
from flowsieve.streaming.runtime import StreamJob, StreamSettings
from flowsieve.streaming.windows import WINDOW_SECONDS, compute_live_features

SCORES_LAYOUT = build_daily_layout(
    "window_date",
    {
        **WINDOW_PAIR_FIELDS,
        **FEATURE_FIELDS,
        "model_name": STRING,
        "score": DOUBLE,
        "is_anomaly": INT,
    },
)


def start_scoring(
    messages: DataFrame,
    store: ModelStore,
    output_root: str,
    settings: StreamSettings,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = 0,
) -> StreamJob:
    """Score each closed window, appending all rows to the ``scores`` table and flagged rows to ``anomalies``.

    Each micro-batch reloads the store's deployments. Models are applied after the aggregation,
    so a new deployment does not affect open windows, and every row is scored by exactly one model.
    """
    spark = messages.sparkSession
    if not store.deployments():
        raise ValueError("deploy a model before starting to score")
    scores = AppendTable.create(spark, f"{output_root}/scores", SCORES_LAYOUT)
    alerts = AnomalyLog(spark, f"{output_root}/anomalies")
    load_model = cache(store.load)

    def score_batch(features: DataFrame, load_id: str) -> None:
        assigned = _assign_models(features, store.deployments())
        model_names = [
            row[0] for row in assigned.select("model_name").distinct().collect()
        ]
        scored_dfs = [
            flag_anomalies(
                assigned.filter(F.col("model_name") == name), load_model(name)
            )
            for name in model_names
        ]
        with cached(
            with_window_date(reduce(DataFrame.unionByName, scored_dfs))
        ) as scored:
            run_in_parallel(
                spark,
                [
                    lambda: scores.append(scored, load_id),
                    lambda: alerts.append(scored, load_id),
                ],
            )

    return settings.for_each_load(
        compute_live_features(messages, window_seconds, delay_seconds),
        "scores",
        score_batch,
    )


def _assign_models(features: DataFrame, deployments: list[Deployment]) -> DataFrame:
    """Add ``model_name`` from the latest deployment covering each window, falling back to the first deployment."""
    start_micros = F.unix_micros("window_start")
    candidates = [
        (
            F.lit(name)
            if since_micros is None
            else F.when(start_micros >= since_micros, name)
        )
        for name, since_micros, _ in deployments
    ]
    return features.withColumn(
        "model_name",
        F.coalesce(*reversed(candidates), F.lit(deployments[0].model_name)),
    )


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retrain when most scores in the lookback window exceed ``drift_limit`` times the baseline score.

    Retraining requires at least ``min_rows`` unflagged rows.
    """

    drift_limit: float = DRIFT_THRESHOLD
    lookback_seconds: int = 30 * MINUTE
    min_rows: int = 50


def start_serve_and_retrain(
    messages: DataFrame,
    store: ModelStore,
    output_root: str,
    settings: StreamSettings,
    policy: RetrainingPolicy = RetrainingPolicy(),
    window_seconds: int = MINUTE,
    delay_seconds: int = 0,
) -> StreamJob:
    """Run ``start_scoring`` with a separate query that monitors the scores and deploys a new model on drift.

    Retraining therefore never blocks scoring. Only a deployment with a ``usual_score`` is monitored.
    """
    scores = AppendTable.create(
        messages.sparkSession, f"{output_root}/scores", SCORES_LAYOUT
    )

    def check_drift(batch: DataFrame, _load_id: str) -> None:
        until_micros = batch.selectExpr("unix_micros(max(window_end))").first()[0]
        _retrain_if_drifted(scores, store, policy, until_micros)

    return StreamJob.of(
        lambda: start_scoring(
            messages, store, output_root, settings, window_seconds, delay_seconds
        ),
        lambda: start_dead_letters(messages, output_root, settings),
        lambda: settings.for_each_load(
            scores.stream().select("window_end"), "retraining", check_drift
        ),
    )


def _retrain_if_drifted(
    scores: AppendTable, store: ModelStore, policy: RetrainingPolicy, until_micros: int
) -> None:
    active_deployment = store.deployments()[-1]
    if active_deployment.usual_score is None:
        return
    since_micros = until_micros - policy.lookback_seconds * MICROS_PER_SECOND
    epoch_days = range(
        since_micros // (DAY * MICROS_PER_SECOND),
        until_micros // (DAY * MICROS_PER_SECOND) + 1,
    )
    recent_scores = (
        scores.read(date(1970, 1, 1) + timedelta(day) for day in epoch_days)
        .filter(
            f"window_start >= timestamp_micros({since_micros}) AND window_start < timestamp_micros({until_micros})"
        )
        .filter(
            F.col("score").isNotNull()
            & (F.col("model_name") == active_deployment.model_name)
        )
    )
    high_score_agg = F.count_if(
        F.col("score") > policy.drift_limit * active_deployment.usual_score
    )
    row_count, high_score_count, unflagged_count = recent_scores.select(
        F.count("*"), high_score_agg, F.expr("count_if(is_anomaly = 0)")
    ).first()
    if 2 * high_score_count <= row_count or unflagged_count < max(policy.min_rows, 2):
        return
    # The name depends only on the batch, so a retry reuses the model saved by the first attempt.
    model_name = f"retrained-{until_micros // MICROS_PER_SECOND}"
    if model_name not in store.names():
        model = store.load(active_deployment.model_name)
        try:
            with sharded(
                recent_scores.filter("is_anomaly = 0"), model.ranges
            ) as shards:
                store.save(
                    model_name, with_sigma_threshold(shards, adapt(shards, model))
                )
        except NoImprovement:
            logging.getLogger(__name__).warning(
                "scores have drifted, but %s cannot be improved",
                active_deployment.model_name,
            )
            return
    store.deploy(
        model_name, until_micros, median_score(recent_scores, store.load(model_name))
    )
