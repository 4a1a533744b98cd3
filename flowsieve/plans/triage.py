"""Triage queries for investigating traffic flagged by the serving model."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.model import triage
from flowsieve.model.evaluation import with_labels
from flowsieve.model.scoring import filter_anomalies
from flowsieve.operators.hunting import retro_hunt
from flowsieve.plans import sql_parts as sql
from flowsieve.plans.inputs import load_serving_model
from flowsieve.schemas import FLOW_FIELDS, INPUT_FIELDS
from flowsieve.sources.dataset import read_table

_CURRENT_ANOMALIES = f"""(
    SELECT window_start, subscriber_id, dst_ip, num_records, score
    FROM {sql.scored(sql.CURRENT_HISTORY)} WHERE flagged)"""


def anomaly_explain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributing features for each alert, with their actual and expected values."""
    return triage.explain_anomalies(
        read_table(spark, sf_dir, "feature_history"), load_serving_model(spark, sf_dir)
    )


EXPLANATIONS_SQL = f"""
    WITH cells AS (
        SELECT feature_id, unnest(range(9)) AS place, unnest({list(INPUT_FIELDS)}) AS input_name, unnest(inputs) AS actual,
               unnest(reconstruction) AS expected
        FROM {sql.SCORED_HISTORY} WHERE flagged)
    SELECT feature_id, row_number() OVER (PARTITION BY feature_id ORDER BY squared DESC, place)::INT AS error_rank,
           input_name, actual, expected,
           coalesce(squared / nullif(sum(squared) OVER (PARTITION BY feature_id), 0), 0) AS error_share
    FROM (SELECT *, (actual - expected) ** 2 AS squared FROM cells) QUALIFY error_rank <= 3"""


def anomaly_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge nearby flagged windows into episodes for each subscriber-destination pair."""
    history = read_table(spark, sf_dir, "feature_history")
    return triage.group_into_episodes(
        triage.current_anomalies(history, load_serving_model(spark, sf_dir))
    )


EPISODES_SQL = f"""
    WITH stepped AS (
        SELECT *, lag(window_start) OVER (PARTITION BY subscriber_id, dst_ip ORDER BY window_start) AS previous_start
        FROM {_CURRENT_ANOMALIES}),
    numbered AS (
        SELECT *, count(*) FILTER (window_start > previous_start + INTERVAL 120 SECOND)
                  OVER (PARTITION BY subscriber_id, dst_ip ORDER BY window_start) AS episode_no
        FROM stepped)
    SELECT subscriber_id, dst_ip, min(window_start) AS episode_start,
           max(window_start) + INTERVAL 60 SECOND AS episode_end, count(*) AS flagged_windows,
           sum(num_records)::BIGINT AS records, max(score) AS peak_score
    FROM numbered GROUP BY subscriber_id, dst_ip, episode_no"""


def anomaly_top_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten subscribers per day by number of flagged rows."""
    history = read_table(spark, sf_dir, "feature_history")
    return triage.top_subscribers(
        triage.current_anomalies(history, load_serving_model(spark, sf_dir))
    )


TOP_SUBSCRIBERS_SQL = f"""
    SELECT window_date,
           row_number() OVER (PARTITION BY window_date ORDER BY flagged_rows DESC, peak_score DESC, subscriber_id)::INT
               AS day_rank,
           subscriber_id, flagged_rows, destinations, peak_score
    FROM (SELECT window_start::DATE AS window_date, subscriber_id, count(*) AS flagged_rows,
                 count(DISTINCT dst_ip) AS destinations, max(score) AS peak_score
          FROM {_CURRENT_ANOMALIES} GROUP BY ALL)
    QUALIFY day_rank <= 10"""


def anomaly_flow_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archived flows underlying each flagged one-minute window as supporting evidence."""
    return triage.get_anomalous_flows(
        read_table(spark, sf_dir, "flow_log"), load_serving_model(spark, sf_dir)
    )


EVIDENCE_SQL = f"""
    SELECT g.window_start, g.score, {", ".join(f"f.{name}" for name in FLOW_FIELDS)}
    FROM flow_log f JOIN {sql.scored(sql.features("flow_log", "end_time", 60))} g
      ON g.window_start = {sql.time_bucket("f.end_time", 60)} AND g.subscriber_id = f.subscriber_id
     AND g.dst_ip IS NOT DISTINCT FROM f.dst_ip
    WHERE g.flagged"""


def anomaly_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group flagged subscribers into campaigns: connected components linked by shared destinations."""
    return triage.find_campaigns(
        filter_anomalies(
            read_table(spark, sf_dir, "feature_history"),
            load_serving_model(spark, sf_dir),
        )
    )


CAMPAIGNS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT subscriber_id, dst_ip FROM {sql.SCORED_HISTORY} WHERE flagged AND dst_ip IS NOT NULL),
    reached AS (
        SELECT dst_ip, min(subscriber_id) AS origin FROM links GROUP BY dst_ip
        UNION
        SELECT far.dst_ip, origin FROM reached JOIN links near USING (dst_ip) JOIN links far USING (subscriber_id)),
    named AS (
        SELECT * FROM links JOIN (SELECT dst_ip, min(origin) AS campaign FROM reached GROUP BY dst_ip) USING (dst_ip)),
    totals AS (
        SELECT campaign, count(DISTINCT subscriber_id) AS subscribers, count(DISTINCT dst_ip) AS destinations,
               count(*) AS links
        FROM named GROUP BY campaign)
    SELECT DISTINCT subscriber_id, totals.* FROM named JOIN totals USING (campaign)"""


def job_retro_hunt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subscribers that contacted a destination within 24 hours of confirmed anomalous traffic to it."""
    labeled_df = with_labels(
        read_table(spark, sf_dir, "feature_history"),
        read_table(spark, sf_dir, "feature_labels"),
    )
    return retro_hunt(read_table(spark, sf_dir, "flow_log"), labeled_df)


HUNTED_CONTACTS_SQL = """
    WITH indicators AS (
        SELECT * FROM feature_history JOIN feature_labels USING (feature_id) WHERE traffic_type <> 'normal')
    SELECT dst_ip, subscriber_id, count(*) AS flows, min(end_time) AS first_seen, max(end_time) AS last_seen,
           sum(tx_bytes)::DOUBLE AS tx_bytes, sum(rx_bytes)::DOUBLE AS rx_bytes,
           EXISTS (FROM indicators i WHERE i.dst_ip = f.dst_ip AND i.subscriber_id = f.subscriber_id) AS already_known
    FROM flow_log f
    WHERE EXISTS (FROM indicators i WHERE i.dst_ip = f.dst_ip AND end_time >= window_start - INTERVAL 24 HOUR
                                      AND end_time < window_start + INTERVAL 60 SECOND + INTERVAL 24 HOUR)
    GROUP BY dst_ip, subscriber_id"""
