"""Queries that apply the serving model to stored features and the flow archive."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.draws import SeededRandom
from flowsieve.functions.values import has_complete_inputs
from flowsieve.jobs.detection import backfill_detection, flag_history
from flowsieve.model import scoring
from flowsieve.model.objective import daily_batch_loss
from flowsieve.plans import sql_parts as sql
from flowsieve.plans.inputs import load_serving_model
from flowsieve.schemas import FEATURE_KEY, INPUT_FIELDS
from flowsieve.session import create_work_dir
from flowsieve.sources.anomalies import AnomalyLog
from flowsieve.sources.dataset import read_table


def vae_reconstruct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature row's latent distribution and reconstruction, or nulls for incomplete rows."""
    reconstructed_df = scoring.reconstruct(
        read_table(spark, sf_dir, "feature_history"), load_serving_model(spark, sf_dir)
    )
    return reconstructed_df.select("feature_id", "mu", "log_var", "reconstruction")


RECONSTRUCTIONS_SQL = f"""
    SELECT feature_id, mu, log_var, reconstruction
    FROM feature_history LEFT JOIN {sql.SCORED_HISTORY} USING (feature_id)"""


def vae_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latent mean and log variance of each complete feature row."""
    return (
        vae_reconstruct(spark, sf_dir).filter("mu IS NOT NULL").drop("reconstruction")
    )


LATENTS_SQL = f"SELECT feature_id, mu, log_var FROM {sql.SCORED_HISTORY}"


def vae_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nine reconstructed input features of each complete feature row."""
    reconstructed_columns = [
        f"reconstruction[{index}] AS {name}" for index, name in enumerate(INPUT_FIELDS)
    ]
    return (
        vae_reconstruct(spark, sf_dir)
        .filter("mu IS NOT NULL")
        .selectExpr("feature_id", *reconstructed_columns)
    )


_RECONSTRUCTED_COLUMNS = ", ".join(
    f"reconstruction[{index}] AS {name}"
    for index, name in enumerate(INPUT_FIELDS, start=1)
)
EXPECTED_STATISTICS_SQL = (
    f"SELECT feature_id, {_RECONSTRUCTED_COLUMNS} FROM {sql.SCORED_HISTORY}"
)


def vae_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reconstruction error, KL divergence and anomaly score of each complete feature row."""
    complete_df = read_table(spark, sf_dir, "feature_history").filter(
        has_complete_inputs()
    )
    return scoring.score(complete_df, load_serving_model(spark, sf_dir)).select(
        "feature_id", "mse", "kl", "score"
    )


ROW_LOSSES_SQL = f"SELECT feature_id, mse, kl, score FROM {sql.SCORED_HISTORY}"


def vae_sample_latent(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Score rows with a sampled latent, as in training. Sampling is deterministic per seed and feature row."""
    complete_df = read_table(spark, sf_dir, "feature_history").filter(
        has_complete_inputs()
    )
    scored_df = scoring.score_sampled(
        complete_df, load_serving_model(spark, sf_dir), SeededRandom(seed, "feature_id")
    )
    return scored_df.select("feature_id", "mu", "log_var", "eps", "z", "sampled_score")


def vae_batch_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training loss, treating each day's feature rows as one batch."""
    return daily_batch_loss(
        read_table(spark, sf_dir, "feature_history"), load_serving_model(spark, sf_dir)
    )


DAILY_BATCH_LOSS_SQL = f"""
    SELECT window_date, count(*) AS row_count, avg(mse) AS mse, sum(kl) AS kl, avg(mse) + sum(kl) AS loss
    FROM {sql.scored(sql.COMPLETE_HISTORY, batch="window_date")} GROUP BY window_date HAVING count(*) >= 2"""


def flag_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and flag every stored feature row, appending the flagged ones to an anomalies table."""
    table_path = f"{create_work_dir(spark, 'detection')}/anomalies"
    flagged_df = flag_history(
        read_table(spark, sf_dir, "feature_history"),
        load_serving_model(spark, sf_dir),
        table_path,
        "history",
    )
    return flagged_df.select(
        "feature_id", *FEATURE_KEY, "mse", "kl", "score", "is_anomaly"
    )


FLAGGED_HISTORY_SQL = f"""
    SELECT feature_id, h.window_start, h.subscriber_id, h.dst_ip, mse, kl, score, flagged::INT AS is_anomaly
    FROM feature_history h LEFT JOIN {sql.SCORED_HISTORY} USING (feature_id)"""


def sink_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run detection on the stored feature rows and return the resulting anomalies table."""
    table_path = f"{create_work_dir(spark, 'detection')}/anomalies"
    flag_history(
        read_table(spark, sf_dir, "feature_history"),
        load_serving_model(spark, sf_dir),
        table_path,
        "history",
    )
    return AnomalyLog(spark, table_path).read()


HISTORY_ALERTS_SQL = sql.alerts(
    "(SELECT *, window_start + INTERVAL 60 SECOND AS window_end FROM feature_history)"
)


def job_backfill_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and score features for the entire flow archive and return the resulting anomalies table."""
    work_dir = create_work_dir(spark, "backfill")
    flows = read_table(spark, sf_dir, "flow_log")
    return backfill_detection(
        flows,
        load_serving_model(spark, sf_dir),
        f"{work_dir}/features",
        f"{work_dir}/anomalies",
    ).read()


ARCHIVE_ALERTS_SQL = sql.alerts(sql.features("flow_log", "end_time", 60))
