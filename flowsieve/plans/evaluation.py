"""Queries for threshold selection, evaluation and drift monitoring of the saved models."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.values import has_complete_inputs
from flowsieve.model import drift, evaluation, thresholds
from flowsieve.model.scoring import score, score_with_models
from flowsieve.model.store import CANDIDATE, SERVING, ModelStore
from flowsieve.plans import sql_parts as sql
from flowsieve.plans.inputs import load_saved_models, load_serving_model
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.session import create_small_df, create_work_dir
from flowsieve.sources.dataset import read_table


def _score_history_per_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    models = load_saved_models(spark, sf_dir)
    return score_with_models(
        read_table(spark, sf_dir, "feature_history"), models
    ).select(*models)


def anomaly_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's anomaly thresholds using the three-sigma and four-times-mean rules."""
    return thresholds.rule_thresholds(_score_history_per_model(spark, sf_dir))


_MODEL_NAMES = "(SELECT DISTINCT model_name FROM model_weights)"
RULE_THRESHOLDS_SQL = f"""
    WITH scores AS MATERIALIZED (
        SELECT model_name, score FROM {_MODEL_NAMES} LEFT JOIN {sql.SCORED_BY_EACH_MODEL} USING (model_name)),
    fitted AS (
        SELECT model_name, count(score) AS scored_rows, avg(score) AS mean_score, stddev_samp(score) AS stddev_score,
               mean_score + 3 * stddev_score AS sigma_threshold, 4 * mean_score AS mean_threshold
        FROM scores GROUP BY model_name)
    SELECT fitted.*, sum((score > sigma_threshold)::INT)::BIGINT AS above_sigma,
           sum((score > mean_threshold)::INT)::BIGINT AS above_mean
    FROM fitted JOIN scores USING (model_name) GROUP BY ALL"""


def threshold_sigma_clipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Iteratively refit the three-sigma threshold, excluding the rows flagged in each iteration."""
    complete_rows = read_table(spark, sf_dir, "feature_history").filter(
        has_complete_inputs()
    )
    return thresholds.sigma_clipping(
        score(complete_rows, load_serving_model(spark, sf_dir))
    )


SIGMA_CLIPPING_SQL = f"""
    WITH RECURSIVE scores AS MATERIALIZED (SELECT score FROM {sql.SCORED_HISTORY}),
    passes AS (
        SELECT 1 AS round_no, 'inf'::DOUBLE AS cutoff, count(*) AS kept_rows, avg(score) AS mean_score,
               avg(score) + 3 * stddev_samp(score) AS threshold, max(score) AS highest
        FROM scores HAVING count(*) >= 2
        UNION ALL
        SELECT round_no + 1, threshold, count(*), avg(score), avg(score) + 3 * stddev_samp(score), max(score)
        FROM passes JOIN scores ON score <= threshold WHERE highest > threshold AND round_no < 20
        GROUP BY round_no, threshold)
    SELECT round_no, kept_rows, mean_score, threshold,
           (SELECT count(*) FROM scores WHERE score > threshold AND score <= cutoff) AS removed_rows
    FROM passes"""


def threshold_alert_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the thresholds that would limit alerts to 1, 10 and 50 per thousand feature rows."""
    return thresholds.budget_thresholds(_score_history_per_model(spark, sf_dir))


def threshold_from_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1 on labelled traffic and save it with a copy of the model."""
    history = read_table(spark, sf_dir, "feature_history")
    labels = read_table(spark, sf_dir, "feature_labels")
    models = load_saved_models(spark, sf_dir)
    store = ModelStore(spark, create_work_dir(spark, "models"))
    best_thresholds = evaluation.best_f1_thresholds(history, labels, models)
    threshold_rows = best_thresholds.collect()
    for row in threshold_rows:
        store.save(row.model_name, models[row.model_name].with_threshold(row.threshold))
    return create_small_df(spark, threshold_rows, best_thresholds.schema)


_LABELLED_SCORES = f"""(
    SELECT model_name, score, flagged, traffic_type <> 'normal' AS positive
    FROM {sql.SCORED_BY_EACH_MODEL} JOIN feature_labels USING (feature_id))"""
BEST_F1_THRESHOLDS_SQL = f"""
    WITH candidates AS (
        SELECT DISTINCT model_name, score AS threshold, count(*) FILTER (positive) OVER above AS true_positives,
               count(*) FILTER (NOT positive) OVER above AS false_positives,
               count(*) FILTER (positive) OVER (PARTITION BY model_name ORDER BY score) AS false_negatives
        FROM {_LABELLED_SCORES}
        WINDOW above AS (PARTITION BY model_name ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
    SELECT model_name, threshold, 2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1,
           true_positives, false_positives, false_negatives
    FROM candidates WHERE true_positives + false_negatives > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""


def detector_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and ROC AUC on labelled traffic."""
    history = read_table(spark, sf_dir, "feature_history")
    labels = read_table(spark, sf_dir, "feature_labels")
    return evaluation.quality_against_labels(
        history, labels, load_saved_models(spark, sf_dir)
    )


DETECTOR_QUALITY_SQL = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS middle_rank
        FROM {_LABELLED_SCORES}),
    counted AS (
        SELECT model_name, count(*) FILTER (flagged AND positive) AS true_positives,
               count(*) FILTER (flagged AND NOT positive) AS false_positives,
               count(*) FILTER (NOT flagged AND positive) AS false_negatives,
               count(*) FILTER (NOT flagged AND NOT positive) AS true_negatives,
               count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
               sum(middle_rank) FILTER (positive) AS ranks
        FROM {_MODEL_NAMES} LEFT JOIN ranked USING (model_name) GROUP BY model_name)
    SELECT * EXCLUDE (p, n, ranks), true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
           true_positives / nullif(p, 0) AS flag_recall, (ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc
    FROM counted"""


def model_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the candidate and serving models' predictions and median scores per day."""
    models = load_saved_models(spark, sf_dir)
    return evaluation.compare_models(
        read_table(spark, sf_dir, "feature_history"), models[SERVING], models[CANDIDATE]
    )


MODEL_COMPARISON_SQL = f"""
    WITH scores AS MATERIALIZED (
        SELECT feature_id, window_date, model_name, score, flagged FROM {sql.SCORED_BY_EACH_MODEL})
    SELECT s.window_date, count(*) FILTER (s.flagged AND c.flagged) AS both_flag,
           count(*) FILTER (s.flagged AND NOT c.flagged) AS serving_only,
           count(*) FILTER (NOT s.flagged AND c.flagged) AS candidate_only,
           count(*) FILTER (NOT s.flagged AND NOT c.flagged) AS neither_flag,
           median(s.score) AS serving_median, median(c.score) AS candidate_median
    FROM scores s JOIN scores c USING (feature_id)
    WHERE s.model_name = 'serving' AND c.model_name = 'candidate' GROUP BY ALL"""


def injected_anomaly_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure recall on synthetic anomalies created by multiplying the archived flows' byte counts by 20."""
    return evaluation.recall_on_injected(
        read_table(spark, sf_dir, "flow_log"), load_serving_model(spark, sf_dir)
    )


_INJECTED_ATTACK_FLOWS = "(SELECT * REPLACE (tx_bytes::HUGEINT * 20 AS tx_bytes, rx_bytes::HUGEINT * 20 AS rx_bytes) FROM flow_log)"
INJECTED_RECALL_SQL = f"""
    SELECT o.window_start::DATE AS window_date, count(*) AS scored_rows,
           count(*) FILTER (o.flagged) AS flagged_original, count(*) FILTER (a.flagged) AS flagged_injected,
           avg(a.flagged::INT) FILTER (NOT o.flagged) AS recall
    FROM {sql.scored(sql.features("flow_log", "end_time", 60))} o
    JOIN {sql.scored(sql.features(_INJECTED_ATTACK_FLOWS, "end_time", 60))} a
      ON o.window_start = a.window_start AND o.subscriber_id = a.subscriber_id
     AND o.dst_ip IS NOT DISTINCT FROM a.dst_ip
    GROUP BY ALL"""


def score_drift_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each day's scores and the first-week baseline."""
    return drift.score_drift(
        read_table(spark, sf_dir, "feature_history"), load_serving_model(spark, sf_dir)
    )


SCORE_DRIFT_SQL = f"""
    WITH scores AS MATERIALIZED (SELECT window_date, score, flagged FROM {sql.SCORED_HISTORY}),
    days AS (SELECT window_date, count(*) AS scored_rows, avg(flagged::INT) AS flagged_share FROM scores GROUP BY ALL),
    sides AS (
        SELECT window_date, score, 1 AS own FROM scores
        UNION ALL SELECT days.window_date, score, 0 FROM days, scores WHERE scores.window_date IN {sql.BASELINE_DATES}),
    gaps AS (
        SELECT window_date,
               abs(sum(own) OVER up_to / sum(own) OVER whole - sum(1 - own) OVER up_to / sum(1 - own) OVER whole) AS gap
        FROM sides WINDOW whole AS (PARTITION BY window_date), up_to AS (PARTITION BY window_date ORDER BY score))
    SELECT days.*, max(gap) AS ks_distance FROM days JOIN gaps USING (window_date) GROUP BY ALL"""


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model input's daily population stability index (PSI) against the first-week baseline."""
    return drift.input_drift(read_table(spark, sf_dir, "feature_history"))


INPUT_DRIFT_SQL = f"""
    WITH cells AS MATERIALIZED (
        SELECT window_date, window_date IN {sql.BASELINE_DATES} AS in_baseline, unnest({list(INPUT_FIELDS)}) AS input_name,
               unnest([{sql.INPUT_COLUMNS}]::DOUBLE[]) AS value
        FROM {sql.COMPLETE_HISTORY}),
    deciles AS (
        SELECT input_name, list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::BIGINT]) AS edges
        FROM (SELECT input_name, list(value ORDER BY value) AS sorted FROM cells WHERE in_baseline GROUP BY ALL)),
    counts AS (
        SELECT window_date, in_baseline, input_name, bin, count(*) AS row_count,
               count(*) FILTER (len(list_filter(edges, lambda edge: edge < value)) = bin) AS in_bin
        FROM cells JOIN deciles USING (input_name), range(10) bins(bin) GROUP BY ALL),
    shares AS (
        SELECT *, (in_bin + 1) / (row_count + 10) AS d,
               (sum(in_bin) FILTER (in_baseline) OVER same + 1)
               / (sum(row_count) FILTER (in_baseline) OVER same + 10) AS b
        FROM counts WINDOW same AS (PARTITION BY input_name, bin))
    SELECT window_date, input_name, row_count, sum((d - b) * ln(d / b)) AS psi, psi > 0.2 AS drifted
    FROM shares GROUP BY window_date, input_name, row_count"""
