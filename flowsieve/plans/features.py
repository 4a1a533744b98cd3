"""Feature queries over the flow archive: all twelve features, subsets, and other time columns and window sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import features
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import FEATURE_KEY, FEATURE_FIELDS, WINDOW_PAIR_FIELDS
from flowsieve.session import create_work_dir
from flowsieve.sources.dataset import read_table
from flowsieve.sources.files import read_feature_files, write_feature_files


def flow_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic features per one-minute publish-time window, subscriber and destination."""
    return features.window_features(
        read_table(spark, sf_dir, "flow_log"), "publish_time", 60
    )


MINUTE_FEATURES_SQL = f"SELECT * FROM {sql.features('flow_log', 'publish_time', 60)}"


def subscriber_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the flow count and nine statistics per two-minute window and subscriber, across all destinations."""
    flows = read_table(spark, sf_dir, "flow_log")
    statistics = features.window_statistics(
        flows, "publish_time", 120, ["subscriber_id"]
    )
    return statistics.withColumnRenamed("num_records", "records")


SUBSCRIBER_FEATURES_SQL = f"""
    SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, subscriber_id, count(*) AS records,
           {sql.METRIC_AGGREGATES}
    FROM (SELECT *, {sql.time_bucket("publish_time", 120)} AS window_start FROM flow_log WHERE publish_time IS NOT NULL)
    GROUP BY window_start, subscriber_id"""


def event_time_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features in two-minute windows by publish time, the batch equivalent of the streaming job's output."""
    return features.window_features(
        read_table(spark, sf_dir, "flow_log"), "publish_time", 120
    )


PUBLISH_TIME_FEATURES_SQL = (
    f"SELECT * FROM {sql.features('flow_log', 'publish_time', 120)}"
)


def event_time_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features in two-minute windows by flow end time."""
    return features.window_features(
        read_table(spark, sf_dir, "flow_log"), "end_time", 120
    )


END_TIME_FEATURES_SQL = f"SELECT * FROM {sql.features('flow_log', 'end_time', 120)}"


def stamp_processing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the run's wall-clock processing time to the output of ``event_time_end``."""
    return features.with_processing_time(event_time_end(spark, sf_dir))


def tumbling_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the network-wide flow count and nine statistics per one-minute tumbling window."""
    return features.window_statistics(
        read_table(spark, sf_dir, "flow_log"), "publish_time", 60, keys=()
    )


NETWORK_STATISTICS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS num_records, {sql.METRIC_AGGREGATES}
    FROM (SELECT *, {sql.time_bucket("publish_time", 60)} AS window_start FROM flow_log WHERE publish_time IS NOT NULL)
    GROUP BY window_start"""


def _round_trip_feature_files(df: DataFrame) -> DataFrame:
    output_dir = f"{create_work_dir(df.sparkSession, 'features')}/aggregate"
    write_feature_files(df, output_dir)
    return read_feature_files(df.sparkSession, output_dir)


def sink_features_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the output of ``flow_features`` as JSON files and read it back."""
    return _round_trip_feature_files(flow_features(spark, sf_dir)).select(
        *WINDOW_PAIR_FIELDS, *FEATURE_FIELDS
    )


def sink_features_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the output of ``stamp_processing_time`` as one record per line and read it back."""
    return _round_trip_feature_files(stamp_processing_time(spark, sf_dir)).drop(
        "feature_id"
    )


def _read_minute_windowed_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.with_window_start(
        read_table(spark, sf_dir, "flow_log"), "publish_time", 60
    )


def _compute_metric_statistics(
    spark: SparkSession, sf_dir: str, metric: str
) -> DataFrame:
    statistics = features.aggregate_statistics(
        _read_minute_windowed_flows(spark, sf_dir), FEATURE_KEY
    )
    return statistics.select(
        *FEATURE_KEY, f"min_{metric}", f"max_{metric}", f"avg_{metric}"
    )


def _minute_columns_sql(*columns: str) -> str:
    return f"SELECT {', '.join([*FEATURE_KEY, *columns])} FROM ({MINUTE_FEATURES_SQL})"


def group_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct (minute, subscriber, destination) keys in the flow archive."""
    return _read_minute_windowed_flows(spark, sf_dir).select(*FEATURE_KEY).distinct()


ACTIVE_GROUPS_SQL = _minute_columns_sql()


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flows per minute, subscriber and destination, including duplicates."""
    return (
        _read_minute_windowed_flows(spark, sf_dir)
        .groupBy(*FEATURE_KEY)
        .agg(F.count("*").alias("num_records"))
    )


RECORD_COUNT_SQL = _minute_columns_sql("num_records")


def unique_src_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct source IPs per minute, subscriber and destination."""
    return DistinctAggregation({"unique_ips": "src_ip"}, {})(
        _read_minute_windowed_flows(spark, sf_dir), FEATURE_KEY
    )


UNIQUE_IPS_SQL = _minute_columns_sql("unique_ips")


def unique_src_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct source ports per minute, subscriber and destination."""
    return DistinctAggregation({"unique_ports": "src_port"}, {})(
        _read_minute_windowed_flows(spark, sf_dir), FEATURE_KEY
    )


UNIQUE_PORTS_SQL = _minute_columns_sql("unique_ports")


def tx_bytes_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max and mean bytes sent per minute, subscriber and destination."""
    return _compute_metric_statistics(spark, sf_dir, "tx_bytes")


TX_BYTES_SQL = _minute_columns_sql("min_tx_bytes", "max_tx_bytes", "avg_tx_bytes")


def rx_bytes_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max and mean bytes received per minute, subscriber and destination."""
    return _compute_metric_statistics(spark, sf_dir, "rx_bytes")


RX_BYTES_SQL = _minute_columns_sql("min_rx_bytes", "max_rx_bytes", "avg_rx_bytes")


def duration_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max and mean flow duration per minute, subscriber and destination."""
    return _compute_metric_statistics(spark, sf_dir, "duration")


DURATION_STATISTICS_SQL = _minute_columns_sql(
    "min_duration", "max_duration", "avg_duration"
)
