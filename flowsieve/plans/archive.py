"""Queries that persist flows, dead letters and messages, and audit the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.jobs import archive
from flowsieve.jobs.publish import publish_flows
from flowsieve.operators.parsing import decode_flows, parse_flows, filter_valid_flows
from flowsieve.operators.quality import audit_values, compute_late_data_loss
from flowsieve.plans import inputs
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import FLOW_FIELDS, PAIR_KEY
from flowsieve.session import ensure_min_partitions, create_work_dir
from flowsieve.sources.dataset import read_table
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.layouts import LOG_RECORD_FIELDS, LOG_LAYOUT
from flowsieve.sources.tables import AppendTable
from flowsieve.sources.topic import FolderTopic


def archive_enriched_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive messages as enriched records in a new log table and read it back."""
    work_dir = create_work_dir(spark, "archive")
    log_table = AppendTable.create(spark, f"{work_dir}/logs", LOG_LAYOUT)
    archive.archive_messages(
        inputs.messages(spark, sf_dir), log_table.root.path, work_dir
    )
    return log_table.read().select(*LOG_RECORD_FIELDS)


ARCHIVED_RECORDS_SQL = f"""
    SELECT {sql.FLOW_COLUMNS}, {sql.DURATION} AS duration, date_trunc('second', publish_time) AS publish_time
    FROM {sql.ARCHIVED_FLOWS}"""


def sink_raw_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append only the wire-format fields of valid collector flows to a new log table and read it back."""
    log_table = AppendTable.create(spark, create_work_dir(spark, "logs"), LOG_LAYOUT)
    log_table.append(
        archive.wire_records(
            filter_valid_flows(
                parse_flows(inputs.read_flow_lines(spark, sf_dir), "line_text")
            )
        )
    )
    return log_table.read().select(*LOG_RECORD_FIELDS)


WIRE_RECORDS_SQL = f"""
    SELECT {sql.FLOW_COLUMNS}, NULL::DOUBLE AS duration, NULL::TIMESTAMPTZ AS publish_time,
           NULL::TIMESTAMPTZ AS processing_time
    FROM {sql.LINE_FLOWS}"""


def sink_enriched_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the flow archive into a new log table as enriched records and read it back."""
    log_table = AppendTable.create(spark, create_work_dir(spark, "logs"), LOG_LAYOUT)
    log_table.append(archive.full_records(read_table(spark, sf_dir, "flow_log")))
    return log_table.read().select(*LOG_RECORD_FIELDS)


FULL_RECORDS_SQL = f"""
    SELECT {sql.FLOW_COLUMNS}, {sql.DURATION} AS duration, date_trunc('second', publish_time) AS publish_time
    FROM flow_log"""


def message_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid messages to the dead-letter store and read them back with their reject reason and raw payload."""
    store = DeadLetterStore(spark, create_work_dir(spark, "dead-letters"))
    store.keep(parse_flows(inputs.messages(spark, sf_dir)))
    return store.read().select(
        "message_id", "publish_time", "stage", "reject_reason", "payload"
    )


MESSAGE_DEAD_LETTERS_SQL = f"""
    SELECT message_id, publish_time, {sql.REJECT_STAGE} AS stage, reject_reason, payload
    FROM {sql.PARSED_MESSAGES} WHERE reject_reason IS NOT NULL"""


def sink_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid lines to the dead-letter store, then count lines and bytes by file, stage and reject reason."""
    store = DeadLetterStore(spark, create_work_dir(spark, "dead-letters"))
    store.keep(
        parse_flows(
            inputs.read_flow_lines(spark, sf_dir).withColumnRenamed(
                "line_text", "payload"
            )
        )
    )
    by_reason = store.read().groupBy("file_name", "stage", "reject_reason")
    return by_reason.agg(
        F.count("*").alias("dead_letters"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )


DEAD_LETTERS_PER_FILE_SQL = f"""
    SELECT file_name, {sql.REJECT_STAGE} AS stage, reject_reason, count(*) AS dead_letters,
           sum(strlen(line_text))::BIGINT AS payload_bytes
    FROM {sql.PARSED_LINES} WHERE reject_reason IS NOT NULL GROUP BY ALL"""

_RECOVERED_COLUMNS = [
    f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
    for name in (*PAIR_KEY, "start_time", "end_time")
]


def dead_letter_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and replay dead letters, returning the recovered flow or the new reject reason for each."""
    work_dir = create_work_dir(spark, "replay")
    DeadLetterStore(spark, f"{work_dir}/intake").keep(
        parse_flows(inputs.messages(spark, sf_dir))
    )
    log_table = AppendTable.create(spark, f"{work_dir}/logs", LOG_LAYOUT)
    replayed = archive.replay_dead_letters(
        spark, f"{work_dir}/intake", log_table.root.path, f"{work_dir}/replay"
    )
    return replayed.selectExpr(
        "message_id", "old_reason", "reject_reason AS new_reason", *_RECOVERED_COLUMNS
    )


_REPAIRED_MESSAGES = sql.parse_payloads(
    f"(SELECT message_id, payload, reject_reason AS old_reason FROM {sql.PARSED_MESSAGES} WHERE reject_reason NOTNULL)",
    sql.PAYLOAD_TEXT,
    keys=f"list_intersect(keys, {sql.WIRE_KEY_LIST})",
    time=r"regexp_replace(regexp_replace(regexp_replace({}, ' ', 'T'), 'Z$', ''), '(\.\d{6})\d+$', '\1')",
)
REPLAYED_DEAD_LETTERS_SQL = f"""
    SELECT message_id, old_reason, reject_reason AS new_reason, {", ".join(_RECOVERED_COLUMNS)} FROM {_REPAIRED_MESSAGES}"""


def table_day_clustered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load logs and features into tables partitioned by day and clustered by pair key, and summarize each partition."""
    warehouse = archive.create_tables(spark, create_work_dir(spark, "warehouse"))
    archive.load_history(
        warehouse,
        read_table(spark, sf_dir, "flow_log"),
        read_table(spark, sf_dir, "feature_history"),
    )
    logs = warehouse.logs.read().selectExpr(
        "'logs' AS table_name", "ingest_date", *PAIR_KEY
    )
    features = warehouse.features.read().selectExpr(
        "'features' AS table_name", "ingest_date", *PAIR_KEY
    )
    pair_counts = (
        logs.union(features).groupBy("table_name", "ingest_date", *PAIR_KEY).count()
    )
    return pair_counts.groupBy("table_name", "ingest_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("pairs"),
        F.min("dst_ip").alias("min_dst_ip"),
        F.max("dst_ip").alias("max_dst_ip"),
    )


STORED_DAYS_SQL = """
    SELECT table_name, ingest_date, count(*) AS row_count, count(DISTINCT [dst_ip, subscriber_id]) AS pairs,
           min(dst_ip) AS min_dst_ip, max(dst_ip) AS max_dst_ip
    FROM (SELECT 'logs' AS table_name, ingest_date, dst_ip, subscriber_id FROM flow_log
          UNION ALL SELECT 'features', processing_time::DATE, dst_ip, subscriber_id FROM feature_history)
    GROUP BY ALL"""


def log_value_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count archived flows that passed validation with implausible values, per ingestion date."""
    return audit_values(read_table(spark, sf_dir, "flow_log"))


VALUE_AUDIT_SQL = f"""
    SELECT ingest_date, count(*) AS flows,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in FLOW_FIELDS)}) AS with_nulls,
           count(*) FILTER (least(src_port, dst_port) < 0 OR greatest(src_port, dst_port) > 65535) AS bad_port,
           count(*) FILTER (least(tx_bytes, rx_bytes) < 0) AS negative_bytes,
           count(*) FILTER (end_time < start_time) AS reversed_times,
           count(*) FILTER (NOT (regexp_full_match(src_ip, '{sql.IPV4_PATTERN}') AND regexp_full_match(dst_ip, '{sql.IPV4_PATTERN}')))
               AS not_ipv4,
           count(*) FILTER (tcp_flag NOT IN ('SYN', 'ACK', 'FIN', 'RST', 'PSH', 'URG')) AS unknown_flag,
           count(*) FILTER (protocol_name || '/' || protocol_number NOT IN ('TCP/6', 'UDP/17', 'HTTP/80', 'HTTPS/443'))
               AS bad_protocol
    FROM flow_log GROUP BY ingest_date"""


def log_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the flow archive into a new table and read it back."""
    table = archive.rewrite_without_copies(
        read_table(spark, sf_dir, "flow_log"), create_work_dir(spark, "distinct-flows")
    )
    return table.read().select(*FLOW_FIELDS, "publish_time", "ingest_date", "copies")


DISTINCT_FLOWS_SQL = f"""
    SELECT {sql.FLOW_COLUMNS}, min(publish_time) AS publish_time, min(ingest_date) AS ingest_date, count(*) AS copies
    FROM flow_log GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many flows and feature rows the streaming job would lose at each allowed-lateness setting."""
    return compute_late_data_loss(
        filter_valid_flows(parse_flows(inputs.messages(spark, sf_dir)))
    )


LATENESS_COST_SQL = f"""
    WITH flows AS (
        SELECT subscriber_id, dst_ip, {sql.time_bucket("publish_time", 120)} AS window_start,
               max(publish_time) OVER (ORDER BY epoch_us(delivered_at)
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
        FROM {sql.MESSAGE_FLOWS}),
    allowances AS (SELECT unnest([0, 30, 120, 300, 900, 1800]) AS allowed_seconds),
    grouped AS (
        SELECT allowed_seconds, count(*) AS flows,
               count(*) FILTER (window_start + to_seconds(120 + allowed_seconds) <= high_mark) AS late
        FROM flows, allowances GROUP BY allowed_seconds, window_start, subscriber_id, dst_ip)
    SELECT allowed_seconds, coalesce(sum(flows), 0)::BIGINT AS flows, coalesce(sum(late), 0)::BIGINT AS late_flows,
           count(*) FILTER (late > 0) AS groups_hit, count(*) FILTER (late = flows) AS groups_lost
    FROM allowances LEFT JOIN grouped USING (allowed_seconds) GROUP BY allowed_seconds"""


def sink_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the recorded messages to a new topic and read them back."""
    topic = FolderTopic(spark, create_work_dir(spark, "topic"))
    topic.publish(read_table(spark, sf_dir, "flow_messages"))
    return topic.read()


PUBLISHED_MESSAGES_SQL = (
    "SELECT message_id, payload, publish_time, delivered_at FROM flow_messages"
)


def job_publish_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the archive as wire-format messages and read back each payload with its decoded fields."""
    topic_dir = create_work_dir(spark, "topic")
    publish_flows(
        ensure_min_partitions(read_table(spark, sf_dir, "flow_log")), topic_dir
    )
    return decode_flows(FolderTopic(spark, topic_dir).read()).select(
        "payload", *FLOW_FIELDS
    )


PUBLISHED_VALUES_SQL = f"""
    SELECT * REPLACE (strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,
                      strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time)
    FROM (SELECT {sql.FLOW_COLUMNS} FROM flow_log)"""
