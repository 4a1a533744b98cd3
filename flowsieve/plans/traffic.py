"""Rule-based detection and approximate aggregation queries over the flow archive."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs.feature_store import summarize_contacts
from flowsieve.operators import sketches, traffic
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import TCP_FLAGS
from flowsieve.session import create_work_dir
from flowsieve.sources.dataset import read_table


def tcp_flag_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count TCP flags per two-minute window and subscriber-destination pair, marking SYN-heavy traffic."""
    return traffic.count_tcp_flags(read_table(spark, sf_dir, "flow_log"))


_FLAG_COUNTS = ", ".join(
    f"count(*) FILTER (tcp_flag = '{flag}') AS {flag.lower()}" for flag in TCP_FLAGS
)
FLAG_PATTERNS_SQL = f"""
    SELECT *, flows >= 10 AND syn >= 0.8 * flows AS syn_heavy
    FROM (SELECT {sql.time_bucket("end_time", 120)} AS window_start, subscriber_id, dst_ip, count(*) AS flows,
                 {_FLAG_COUNTS}, count(*) FILTER (coalesce(tcp_flag, '') NOT IN {TCP_FLAGS}) AS other_flags
          FROM flow_log WHERE end_time IS NOT NULL GROUP BY ALL)"""


def protocol_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hour's protocol mix with the preceding 24 hours."""
    return traffic.compute_protocol_mix(read_table(spark, sf_dir, "flow_log"))


PROTOCOL_MIX_SQL = """
    WITH hourly AS (
        SELECT date_trunc('hour', end_time) AS hour_start, protocol_name, count(*) AS flows,
               sum(tx_bytes)::BIGINT AS tx_bytes, sum(rx_bytes)::BIGINT AS rx_bytes
        FROM flow_log WHERE end_time IS NOT NULL GROUP BY ALL)
    SELECT *, flows / sum(flows) OVER (PARTITION BY hour_start) AS flow_share,
           (SELECT sum(if(p.protocol_name IS NOT DISTINCT FROM h.protocol_name, p.flows, 0)) / sum(p.flows)
            FROM hourly p
            WHERE p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR) AS prior_share
    FROM hourly h"""


def byte_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect one-minute windows in which a subscriber's byte volume far exceeds its rolling three-day baseline."""
    return traffic.detect_volume_spikes(read_table(spark, sf_dir, "flow_log"))


BYTE_SPIKES_SQL = f"""
    WITH volumes AS (
        SELECT subscriber_id, {sql.time_bucket("end_time", 60)} AS window_start,
               sum(coalesce(tx_bytes, 0) + coalesce(rx_bytes, 0))::BIGINT AS total_bytes
        FROM flow_log WHERE end_time IS NOT NULL GROUP BY ALL)
    SELECT *, count(*) OVER baseline AS baseline_windows, avg(total_bytes) OVER baseline AS baseline_mean,
           avg(total_bytes) OVER baseline + 3 * stddev_samp(total_bytes) OVER baseline AS threshold
    FROM volumes
    WINDOW baseline AS (PARTITION BY subscriber_id ORDER BY window_start
                        RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
    QUALIFY baseline_windows >= 5 AND total_bytes > threshold"""


def duration_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect flows with an unusually long duration for their protocol."""
    return traffic.detect_long_flows(read_table(spark, sf_dir, "flow_log")).select(
        "subscriber_id",
        "src_ip",
        "dst_ip",
        "protocol_name",
        "start_time",
        "end_time",
        "duration",
        "threshold",
    )


LONG_FLOWS_SQL = f"""
    SELECT *, avg(duration) OVER protocol + 3 * stddev_samp(duration) OVER protocol AS threshold
    FROM (SELECT subscriber_id, src_ip, dst_ip, protocol_name, start_time, end_time, {sql.DURATION} AS duration
          FROM flow_log WHERE end_time >= start_time)
    WINDOW protocol AS (PARTITION BY protocol_name)
    QUALIFY duration > threshold"""


def port_scan_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect subscribers that scan many ports or hosts within a two-minute window."""
    return traffic.detect_port_scans(read_table(spark, sf_dir, "flow_log"))


PORT_SCANS_SQL = f"""
    SELECT {sql.time_bucket("end_time", 120)} AS window_start, subscriber_id, count(*) AS flows,
           count(DISTINCT dst_ip) AS unique_destinations, count(DISTINCT dst_port) AS unique_dst_ports,
           count(DISTINCT dst_port || '@' || dst_ip) AS unique_targets
    FROM flow_log WHERE end_time IS NOT NULL GROUP BY ALL HAVING unique_targets >= 20 AND unique_targets >= flows / 2"""


def flow_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize flows per subscriber-destination pair. Sessions can span fixed window boundaries."""
    return traffic.sessionize_flows(read_table(spark, sf_dir, "flow_log"))


SESSIONS_SQL = """
    WITH marked AS (
        SELECT *, max(end_time) OVER (PARTITION BY subscriber_id, dst_ip ORDER BY epoch_us(start_time)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
        FROM flow_log WHERE end_time >= start_time),
    numbered AS (
        SELECT *, count(*) FILTER (start_time > busy_until + INTERVAL 60 SECOND)
                  OVER (PARTITION BY subscriber_id, dst_ip ORDER BY start_time) AS session_no
        FROM marked)
    SELECT subscriber_id, dst_ip, min(start_time) AS session_start, max(end_time) AS session_end, count(*) AS flows,
           count(DISTINCT [src_ip]) AS unique_ips, sum(tx_bytes)::BIGINT AS tx_bytes, sum(rx_bytes)::BIGINT AS rx_bytes
    FROM numbered GROUP BY subscriber_id, dst_ip, session_no"""


def distinct_sources_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct contacts per destination from stored daily sketches."""
    sketch_table = summarize_contacts(
        read_table(spark, sf_dir, "flow_log"), create_work_dir(spark, "contacts")
    )
    return sketches.estimate_weekly_contacts(sketch_table.read())


def traffic_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of bytes and duration per protocol."""
    return sketches.estimate_traffic_quantiles(read_table(spark, sf_dir, "flow_log"))


def heavy_hitters_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the subscribers, sources and destinations that account for at least 0.5% of all flows."""
    return sketches.find_heavy_hitters(
        read_table(spark, sf_dir, "flow_log"), ["subscriber_id", "src_ip", "dst_ip"]
    )
