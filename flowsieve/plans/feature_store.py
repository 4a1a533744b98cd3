"""Feature store queries: latest snapshots, point-in-time lookups, daily rollups and scaled inputs."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs.feature_store import export_latest
from flowsieve.model.scaling import InputRanges, normalize
from flowsieve.model.store import ModelStore
from flowsieve.operators.feature_store import (
    complete_by_day,
    daily_rollup,
    features_as_of,
    in_baseline,
)
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import FEATURE_FIELDS, INPUT_FIELDS, PAIR_KEY
from flowsieve.session import create_work_dir
from flowsieve.sources.dataset import read_table


def feature_store_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a snapshot of the latest complete feature row per subscriber and destination, and read it back."""
    snapshot = export_latest(
        read_table(spark, sf_dir, "feature_history"),
        create_work_dir(spark, "latest-features"),
    )
    return snapshot.read().select(
        *PAIR_KEY, "feature_id", "window_start", *FEATURE_FIELDS
    )


LATEST_FEATURES_SQL = f"""
    SELECT subscriber_id, dst_ip, feature_id, window_start, {sql.FEATURE_COLUMNS} FROM {sql.COMPLETE_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, dst_ip
                               ORDER BY window_start DESC, processing_time DESC, feature_id DESC) = 1"""


def feature_store_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up point-in-time mean bytes and duration for each minute, subscriber and destination in the archive."""
    flows = read_table(spark, sf_dir, "flow_log")
    history = read_table(spark, sf_dir, "feature_history")
    return features_as_of(
        flows, history, ["avg_tx_bytes", "avg_rx_bytes", "avg_duration"]
    )


FEATURES_AS_OF_SQL = f"""
    WITH minutes AS (
        SELECT {sql.time_bucket("end_time", 60)} AS window_start, subscriber_id, dst_ip, count(*) AS flows
        FROM flow_log WHERE end_time IS NOT NULL GROUP BY ALL)
    SELECT m.*, h.feature_id, h.avg_tx_bytes, h.avg_rx_bytes, h.avg_duration,
           (epoch_us(m.window_start) - epoch_us(h.window_start)) / 1e6 AS age_seconds
    FROM minutes m LEFT JOIN feature_history h
      ON h.subscriber_id = m.subscriber_id AND h.dst_ip IS NOT DISTINCT FROM m.dst_ip
     AND h.window_start < m.window_start AND h.processing_time <= m.window_start
    QUALIFY row_number() OVER (PARTITION BY m.window_start, m.subscriber_id, m.dst_ip
                               ORDER BY h.window_start DESC, h.processing_time DESC, h.feature_id DESC) = 1"""


def feature_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily profile per subscriber using only the per-minute features."""
    return daily_rollup(read_table(spark, sf_dir, "feature_history"))


_ROLLUP_AGGREGATES = ", ".join(
    f"""min(min_{name}) AS min_{name}, max(max_{name}) AS max_{name},
        sum(avg_{name} * num_records) / nullif(sum(num_records), 0) AS avg_{name}"""
    for name in ("tx_bytes", "rx_bytes", "duration")
)
DAILY_PROFILES_SQL = f"""
    SELECT window_start::DATE AS window_date, subscriber_id, count(DISTINCT window_start) AS active_windows,
           count(DISTINCT dst_ip) AS destinations, sum(num_records)::BIGINT AS records, {_ROLLUP_AGGREGATES}
    FROM {sql.CURRENT_HISTORY} WHERE {sql.IS_COMPLETE} GROUP BY ALL"""


def feature_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a min-max scaler on the first week, save it, and apply the saved scaler to all complete rows."""
    complete_rows = complete_by_day(read_table(spark, sf_dir, "feature_history"))
    store = ModelStore(spark, create_work_dir(spark, "models"))
    store.save_tensors(
        "scaling",
        InputRanges.fit(complete_rows.filter(in_baseline(complete_rows))).to_tensors(),
    )
    return normalize(
        complete_rows.select("feature_id", *INPUT_FIELDS),
        InputRanges.from_tensors(store.load_tensors("scaling")),
    )


_MIN_MAX_AGGREGATES = ", ".join(
    f"min({name})::DOUBLE AS low_{name}, max({name})::DOUBLE AS high_{name}"
    for name in INPUT_FIELDS
)
_SCALED_COLUMNS = ", ".join(
    f"coalesce(({name} - low_{name}) / nullif(high_{name} - low_{name}, 0), 0) AS {name}"
    for name in INPUT_FIELDS
)
_IS_OUT_OF_RANGE = " OR ".join(
    f"h.{name} NOT BETWEEN low_{name} AND high_{name}" for name in INPUT_FIELDS
)
SCALED_INPUTS_SQL = f"""
    SELECT feature_id, {_SCALED_COLUMNS}, {_IS_OUT_OF_RANGE} AS out_of_range
    FROM {sql.COMPLETE_HISTORY} h,
         (SELECT {_MIN_MAX_AGGREGATES} FROM {sql.COMPLETE_HISTORY} WHERE window_date IN {sql.BASELINE_DATES})"""
