"""Record-level queries that decode, validate, project and encode flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions import times, wire
from flowsieve.operators import parsing
from flowsieve.operators.quality import detect_schema_drift
from flowsieve.plans import inputs
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import FLOW_FIELDS
from flowsieve.sources.dataset import read_table
from flowsieve.sources.layouts import LOG_LAYOUT

_ENDPOINT_AND_BYTE_COLUMNS = (
    "subscriber_id",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "tx_bytes",
    "rx_bytes",
)


def decode_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each message payload as UTF-8, returning null for invalid byte sequences."""
    return read_table(spark, sf_dir, "flow_messages").select(
        "message_id", wire.decode_utf8("payload").alias("text")
    )


DECODED_PAYLOADS_SQL = (
    f"SELECT message_id, {sql.PAYLOAD_TEXT} AS text FROM flow_messages"
)


def parse_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse live messages into typed flows, dropping invalid records."""
    return parsing.filter_valid_flows(
        parsing.parse_flows(inputs.messages(spark, sf_dir))
    ).select("message_id", *FLOW_FIELDS)


MESSAGE_FLOWS_SQL = f"SELECT message_id, {sql.FLOW_COLUMNS} FROM {sql.MESSAGE_FLOWS}"


def parse_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid flows from archived messages. The envelope's publish time overrides any in the payload."""
    flows = parsing.filter_valid_flows(
        parsing.parse_archived_flows(inputs.messages(spark, sf_dir))
    )
    return flows.select(*FLOW_FIELDS, "publish_time")


ARCHIVED_FLOWS_SQL = (
    f"SELECT {sql.FLOW_COLUMNS}, publish_time FROM {sql.ARCHIVED_FLOWS}"
)


def project_flow_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return archived flows with a ``duration`` column."""
    return parse_envelopes(spark, sf_dir).withColumn("duration", times.flow_duration())


FLOW_ROWS_SQL = f"SELECT *, {sql.DURATION} AS duration FROM ({ARCHIVED_FLOWS_SQL})"


def parse_text_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid flows from text lines, adding the duration and keeping the source file and line number."""
    return parsing.filter_valid_flows(
        parsing.parse_flows(inputs.read_flow_lines(spark, sf_dir), "line_text")
    ).select(
        "file_name",
        "line_no",
        *_ENDPOINT_AND_BYTE_COLUMNS,
        *parsing.TIME_COLUMNS,
        times.flow_duration().alias("duration"),
        times.epoch_seconds("end_time").alias("event_seconds"),
    )


TEXT_FLOWS_SQL = f"""
    SELECT file_name, line_no, {", ".join(_ENDPOINT_AND_BYTE_COLUMNS)}, start_time, end_time,
           {sql.DURATION} AS duration, epoch_us(end_time) / 1e6 AS event_seconds
    FROM {sql.LINE_FLOWS}"""


def split_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each message to exactly one output: ``valid``, or the stage that rejects it."""
    route = F.coalesce(parsing.reject_stage(), F.lit("valid")).alias("route")
    return parsing.parse_flows(inputs.messages(spark, sf_dir)).select(
        "message_id", route, "reject_reason"
    )


MESSAGE_ROUTES_SQL = f"""
    SELECT message_id, if(reject_reason IS NULL, 'valid', {sql.REJECT_STAGE}) AS route, reject_reason
    FROM {sql.PARSED_MESSAGES}"""


def validate_flow_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the subscriber or timestamp error, if any, for each line that passes JSON validation."""
    parsed_df = parsing.parse_flows(inputs.read_flow_lines(spark, sf_dir), "line_text")
    return parsed_df.filter(~parsing.reject_stage().eqNullSafe("json")).select(
        "file_name", "line_no", "reject_reason"
    )


ROW_VALIDATION_SQL = f"""
    SELECT file_name, line_no, reject_reason FROM {sql.PARSED_LINES}
    WHERE reject_reason IS NULL OR {sql.REJECT_STAGE} = 'row'"""


def parse_flow_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the start and end timestamps of each well-formed line. Missing or malformed values become null."""
    decoded_df = parsing.decode_flows(
        inputs.read_flow_lines(spark, sf_dir), "line_text"
    ).filter("syntax_fault IS NULL")
    return decoded_df.select(
        "file_name",
        "line_no",
        *[times.parse_wire_time(name).alias(name) for name in parsing.TIME_COLUMNS],
    )


LINE_TIMES_SQL = f"""
    SELECT file_name, line_no, start_time, end_time FROM {sql.PARSED_LINES}
    WHERE reject_reason IS DISTINCT FROM 'bad_json'"""


def payload_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing and unexpected payload keys that cause ``bad_keys`` rejects, and when they were seen."""
    return detect_schema_drift(inputs.messages(spark, sf_dir))


SCHEMA_DRIFT_SQL = f"""
    WITH rejected AS (
        SELECT publish_time, coalesce(keys, []) AS keys FROM {sql.PARSED_MESSAGES} WHERE reject_reason = 'bad_keys'),
    candidates AS (SELECT *, unnest(list_distinct(keys || {sql.WIRE_KEY_LIST})) AS key_name FROM rejected)
    SELECT key_name, if(list_contains(keys, key_name), 'unexpected', 'missing') AS problem, count(*) AS messages,
           min(publish_time) AS first_seen, max(publish_time) AS last_seen
    FROM candidates WHERE list_contains(keys, key_name) <> list_contains({sql.WIRE_KEY_LIST}, key_name)
    GROUP BY ALL"""


def conform_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform live flows to the log table schema, with the delivery date as ``ingest_date`` and missing columns null."""
    flows = parsing.filter_valid_flows(
        parsing.parse_flows(inputs.messages(spark, sf_dir))
    )
    return LOG_LAYOUT.conform(
        flows.withColumn("ingest_date", times.utc_date("delivered_at"))
    )


LOG_SHAPED_FLOWS_SQL = f"""
    SELECT {sql.FLOW_COLUMNS}, NULL::DOUBLE AS duration, publish_time, NULL::TIMESTAMPTZ AS processing_time,
           delivered_at::DATE AS ingest_date
    FROM {sql.MESSAGE_FLOWS}"""


def encode_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each archived flow as a wire-format payload."""
    return read_table(spark, sf_dir, "flow_log").select(
        wire.encode_flow().alias("payload")
    )


def format_flow_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format archived timestamps as ISO strings: flow times to the microsecond, publish time to the second."""
    return read_table(spark, sf_dir, "flow_log").select(
        "subscriber_id",
        *[times.format_wire_time(name).alias(name) for name in parsing.TIME_COLUMNS],
        times.format_wire_time("publish_time", fraction=False).alias("publish_time"),
    )


FORMATTED_TIMES_SQL = """
    SELECT subscriber_id, strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,
           strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time,
           strftime(publish_time, '%Y-%m-%dT%H:%M:%S') AS publish_time
    FROM flow_log"""


def flow_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the duration of each archived flow in seconds."""
    flows = read_table(spark, sf_dir, "flow_log")
    return flows.select(
        "subscriber_id",
        "dst_ip",
        *parsing.TIME_COLUMNS,
        times.flow_duration().alias("duration"),
    )


DURATIONS_SQL = f"SELECT subscriber_id, dst_ip, start_time, end_time, {sql.DURATION} AS duration FROM flow_log"


def epoch_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each archived flow's end time to epoch seconds and back to a timestamp."""
    flows = read_table(spark, sf_dir, "flow_log")
    epoch_df = flows.select(
        "subscriber_id", times.epoch_seconds("end_time").alias("event_seconds")
    )
    return epoch_df.withColumn("event_time", times.from_epoch_seconds("event_seconds"))


EPOCH_SECONDS_SQL = """
    SELECT subscriber_id, epoch_us(end_time) / 1e6 AS event_seconds, end_time AS event_time FROM flow_log"""
