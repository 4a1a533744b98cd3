"""Train the anomaly detector, score historical data, and retrain on traffic drift."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE, add_seconds
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scaling import InputRanges, split_input_vectors
from flowsieve.model.scoring import exceeds_threshold, flag_anomalies, score
from flowsieve.model.shards import sharded
from flowsieve.model.store import ModelStore
from flowsieve.model.training import TrainingSettings, train
from flowsieve.model.tuning import adapt, summarize_scores, with_sigma_threshold
from flowsieve.operators.feature_store import (
    complete_by_day,
    is_recent,
    with_window_date,
)
from flowsieve.operators.features import (
    with_processing_time,
    window_features,
    with_window_end,
)
from flowsieve.operators.ordering import compute_medians
from flowsieve.schemas import FEATURE_KEY, INPUT_FIELDS
from flowsieve.session import run_in_parallel, materialize
from flowsieve.sources.anomalies import AnomalyLog, AnomalySnapshot
from flowsieve.sources.files import read_feature_files, write_feature_files
from flowsieve.sources.layouts import FEATURE_RECORD_FIELDS, build_daily_layout
from flowsieve.sources.tables import SnapshotTable, is_table, read_rows

DRIFT_THRESHOLD = 1.5

FEATURES_BY_DAY = build_daily_layout(
    "window_date", FEATURE_RECORD_FIELDS, "subscriber_id"
)


def load_model_inputs(
    spark: SparkSession, pattern: str, quarantine_dir: str
) -> DataFrame:
    """Return complete feature rows with their ``inputs`` vector and write incomplete rows to a new directory."""
    vectors_df, incomplete_df = split_input_vectors(read_feature_files(spark, pattern))
    write_feature_files(incomplete_df, quarantine_dir)
    return vectors_df


def fit_model(
    features_df: DataFrame,
    settings: TrainingSettings,
    scale_inputs: bool = False,
    checkpoints: ModelStore | None = None,
) -> tuple[Autoencoder, DataFrame]:
    """Train on all complete rows and fit the three-sigma threshold. Return the model and its loss history.

    If ``scale_inputs`` is set, inputs are scaled to their ranges, which are stored with the model. Pass
    ``checkpoints`` to allow an interrupted run to resume.
    """
    with sharded(
        features_df, InputRanges.fit(features_df) if scale_inputs else None
    ) as shards:
        run = train(shards, settings, checkpoints)
        return with_sigma_threshold(shards, run.model), run.loss_history(
            features_df.sparkSession
        )


def detect_anomalies(
    spark: SparkSession,
    pattern: str,
    model_dir: str,
    anomalies_table: str,
    model_name: str = "trained",
    settings: TrainingSettings = TrainingSettings(),
    scale_inputs: bool = False,
    checkpoints: ModelStore | None = None,
    window_seconds: int = MINUTE,
) -> tuple[DataFrame, Autoencoder]:
    """Run ``fit_model`` on feature files or a table, append the anomalies, and save the model and its loss history.

    The model is saved last, so a retry after an earlier failure trains the same model and appends no duplicates.
    Rows without a ``window_end`` are assumed to span ``window_seconds``. Returns all scored rows and the model.
    """
    store = ModelStore(spark, model_dir)
    if model_name in store.names():
        raise FileExistsError(f"a model named {model_name} is already saved")
    source_df = (
        read_rows(spark, pattern)
        if is_table(spark, pattern)
        else materialize(read_feature_files(spark, pattern))
    )
    existing_end = (
        F.col("window_end") if "window_end" in source_df.columns else F.lit(None)
    )
    features_df = source_df.withColumn(
        "window_end",
        F.coalesce(existing_end, add_seconds("window_start", window_seconds)),
    )
    model, loss_history = fit_model(features_df, settings, scale_inputs, checkpoints)
    flagged_df = flag_anomalies(features_df, model)
    AnomalyLog(spark, anomalies_table).append(
        flagged_df, f"training-{model.fingerprint()}"
    )
    store.save(model_name, model, loss_history)
    return flagged_df, model


def flag_history(
    history_df: DataFrame,
    model: Autoencoder,
    anomalies_table: str,
    load_id: str,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Score stored features and append the anomalies, idempotently per model and ``load_id``. Return all scored rows."""
    flagged_df = flag_anomalies(
        with_window_end(history_df.drop("window_end"), window_seconds), model
    )
    AnomalyLog(history_df.sparkSession, anomalies_table).append(
        flagged_df, f"{load_id}-{model.fingerprint()}"
    )
    return flagged_df


def backfill_detection(
    log_df: DataFrame,
    model: Autoencoder,
    features_table: str,
    anomalies_table: str,
    window_seconds: int = MINUTE,
) -> AnomalySnapshot:
    """Build and score features for the entire flow archive. A rerun overwrites both tables."""
    spark = log_df.sparkSession
    features = SnapshotTable.create(spark, features_table, FEATURES_BY_DAY)
    features.replace(
        with_window_date(
            with_processing_time(window_features(log_df, "end_time", window_seconds))
        )
    )
    anomalies = AnomalySnapshot(spark, anomalies_table)
    anomalies.replace(flag_anomalies(features.read(), model))
    return anomalies


class RetrainingResult(NamedTuple):
    """Drift check metrics and the outcome of any retraining."""

    baseline_rows: int
    recent_rows: int
    drift_ratio: float | None
    training_rows: int
    old_mean_score: float | None
    retrained: bool = False
    new_mean_score: float | None = None
    new_threshold: float | None = None


RETRAINING_SCHEMA = """baseline_rows long, recent_rows long, drift_ratio double, training_rows long,
    old_mean_score double, retrained boolean, new_mean_score double, new_threshold double"""


def retrain_on_drift(
    features_df: DataFrame,
    model: Autoencoder,
    store: ModelStore,
    new_name: str,
    drift_threshold: float = DRIFT_THRESHOLD,
) -> RetrainingResult:
    """Save a fine-tuned model as ``new_name`` if the recent-to-baseline median score ratio exceeds ``drift_threshold``.

    Training continues from ``model`` on the recent rows that it does not flag, so attacks are not learned as normal.
    """
    dated_df = complete_by_day(features_df)
    key_columns = [
        name for name in ("feature_id", *FEATURE_KEY) if name in features_df.columns
    ]
    scored_df = materialize(
        score(dated_df, model).select(
            *key_columns, *INPUT_FIELDS, "score", is_recent(dated_df).alias("recent")
        )
    )
    normal_df = scored_df.filter("recent").filter(~exceeds_threshold(model))
    period_stats, (training_rows, old_mean) = run_in_parallel(
        features_df.sparkSession,
        [
            compute_medians(scored_df, ["recent"], "score").collect,
            normal_df.selectExpr("count(*)", "avg(score)").first,
        ],
    )
    counts = {row.recent: row.n for row in period_stats}
    medians = {row.recent: row.median for row in period_stats}
    drift_ratio = (
        medians[True] / medians[False]
        if medians.get(False) and True in medians
        else None
    )
    result = RetrainingResult(
        counts.get(False, 0), counts.get(True, 0), drift_ratio, training_rows, old_mean
    )
    if drift_ratio is None or drift_ratio <= drift_threshold or training_rows < 2:
        return result
    with sharded(normal_df, model.ranges) as shards:
        tuned_model = adapt(shards, model)
        summary = summarize_scores(shards, tuned_model)
    store.save(new_name, tuned_model.with_threshold(summary.threshold))
    return result._replace(
        retrained=True, new_mean_score=summary.mean, new_threshold=summary.threshold
    )
