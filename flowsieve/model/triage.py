"""Anomaly triage: explain, group and rank flagged rows so that operators can act on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE, add_seconds, seconds_between
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scoring import (
    filter_anomalies,
    exceeds_threshold,
    reconstruct,
    score,
)
from flowsieve.operators.components import connected_components
from flowsieve.operators.feature_store import (
    RERUN_ORDER,
    get_latest_per_window,
    with_window_date,
)
from flowsieve.operators.features import with_window_start, window_statistics
from flowsieve.operators.joins import Lookup, disable_broadcast
from flowsieve.schemas import FEATURE_KEY, FLOW_FIELDS, INPUT_FIELDS, PAIR_KEY
from flowsieve.session import checkpoint


def explain_anomalies(
    features: DataFrame, model: Autoencoder, top_n: int = 3
) -> DataFrame:
    """Return each flagged row's ``top_n`` inputs by reconstruction error, with their share of the total error."""
    squared_errors_sql = "zip_with(inputs, reconstruction, (actual, expected) -> pow(actual - expected, 2))"
    ranked_errors_sql = "sort_array(transform(errors, (error, place) -> struct(-error AS negated, place)))"
    return (
        reconstruct(features, model)
        .filter(exceeds_threshold(model))
        .selectExpr(
            "feature_id", "inputs", "reconstruction", f"{squared_errors_sql} AS errors"
        )
        .selectExpr(
            "*",
            "aggregate(errors, 0D, (total, error) -> total + error) AS total",
            f"posexplode(slice({ranked_errors_sql}, 1, {top_n}).place) AS (ahead, place)",
        )
        .withColumn("names", F.lit(list(INPUT_FIELDS)))
        .selectExpr(
            "feature_id",
            "ahead + 1 AS error_rank",
            "names[place] AS input_name",
            "inputs[place] AS actual",
            "reconstruction[place] AS expected",
            "coalesce(try_divide(errors[place], total), 0) AS error_share",
        )
    )


def current_anomalies(history: DataFrame, model: Autoencoder) -> DataFrame:
    """Return the windows whose latest run is flagged. Scoring runs first so that only narrow rows are shuffled."""
    scored_df = score(history, model).select(
        *FEATURE_KEY, *RERUN_ORDER, "num_records", "score"
    )
    return get_latest_per_window(scored_df).filter(exceeds_threshold(model))


def group_into_episodes(
    anomalies: DataFrame, max_gap_seconds: int = 120, window_seconds: int = MINUTE
) -> DataFrame:
    """Sessionize each pair's flagged windows (one row per window) into episodes by the gap between start times."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("window_start")
    is_same_episode = (
        seconds_between("previous_start", "window_start") <= max_gap_seconds
    )
    return (
        anomalies.withColumn("previous_start", F.lag("window_start").over(pair_window))
        .withColumn(
            "episode_start",
            F.max(F.when(is_same_episode, None).otherwise(F.col("window_start"))).over(
                pair_window
            ),
        )
        .groupBy(*PAIR_KEY, "episode_start")
        .agg(
            add_seconds("max(window_start)", window_seconds).alias("episode_end"),
            F.count("*").alias("flagged_windows"),
            F.sum("num_records").alias("records"),
            F.max("score").alias("peak_score"),
        )
    )


def top_subscribers(anomalies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top subscribers by flagged rows. Spark limits each partition to ``top_n`` before ranking."""
    rank_window = Window.partitionBy("window_date").orderBy(
        F.desc("flagged_rows"), F.desc("peak_score"), "subscriber_id"
    )
    return (
        with_window_date(anomalies)
        .groupBy("window_date", "subscriber_id")
        .agg(
            F.count("*").alias("flagged_rows"),
            F.count_distinct("dst_ip").alias("destinations"),
            F.max("score").alias("peak_score"),
        )
        .select(
            "window_date",
            F.row_number().over(rank_window).alias("day_rank"),
            F.expr("* EXCEPT (window_date)"),
        )
        .filter(F.col("day_rank") <= top_n)
    )


def get_anomalous_flows(
    flows: DataFrame, model: Autoencoder, window_seconds: int = MINUTE
) -> DataFrame:
    """Return all flows whose ``end_time`` window and pair are flagged, with the window start and score."""
    anomalies_df = filter_anomalies(
        window_statistics(flows, "end_time", window_seconds), model
    ).select(*FEATURE_KEY, "score")
    matched_df = Lookup(anomalies_df).attach(
        with_window_start(flows, "end_time", window_seconds), FEATURE_KEY
    )
    return matched_df.select("window_start", "score", *FLOW_FIELDS)


def find_campaigns(anomalies: DataFrame) -> DataFrame:
    """Group subscribers that are transitively connected through shared flagged destinations.

    Each destination is represented by its minimum subscriber ID (``anchor``). This yields one edge per link,
    whereas pairing all subscribers of a destination would yield a quadratic number of edges.
    """
    links_df = checkpoint(
        anomalies.filter("dst_ip IS NOT NULL").select(*PAIR_KEY).distinct()
    )
    anchor_lookup = Lookup(
        links_df.groupBy("dst_ip").agg(F.min("subscriber_id").alias("anchor"))
    )
    edges_df = anchor_lookup.attach(links_df, ["dst_ip"])
    components_df = connected_components(
        edges_df.selectExpr("subscriber_id AS a", "anchor AS b")
    )
    members_df = checkpoint(
        edges_df.groupBy("subscriber_id")
        .agg(
            F.count("*").alias("own_links"),
            F.expr("count_if(anchor = subscriber_id) AS anchored"),
        )
        .join(
            disable_broadcast(components_df.withColumnRenamed("node", "subscriber_id")),
            "subscriber_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "subscriber_id"))
    )
    totals_df = members_df.groupBy("component").agg(
        F.min("subscriber_id").alias("campaign"),
        F.count("*").alias("subscribers"),
        F.sum("anchored").alias("destinations"),
        F.sum("own_links").alias("links"),
    )
    return (
        Lookup(totals_df)
        .attach(members_df.select("subscriber_id", "component"), ["component"])
        .drop("component")
    )
