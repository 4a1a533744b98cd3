"""Schemas for the records that the library reads and writes, and shared flow constants."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def build_schema(
    columns: dict[str, DataType], required: Collection[str] = ()
) -> StructType:
    """Build a flat schema in which only the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# The TCP flags and protocols (name to number) that senders are expected to report.
TCP_FLAGS = ("SYN", "ACK", "FIN", "RST", "PSH", "URG")
PROTOCOLS = {"TCP": 6, "UDP": 17, "HTTP": 80, "HTTPS": 443}

# Reject reasons mapped to their validation stage, in the order the checks run.
REJECT_STAGES = {
    "bad_utf8": "json",
    "bad_json": "json",
    "bad_keys": "json",
    "null_required": "row",
    "bad_time": "row",
}

PAIR_KEY = ("subscriber_id", "dst_ip")
FEATURE_KEY = ("window_start", *PAIR_KEY)

FLOW_FIELDS = {
    "subscriber_id": STRING,
    "src_ip": STRING,
    "dst_ip": STRING,
    "src_port": LONG,
    "dst_port": LONG,
    "tx_bytes": LONG,
    "rx_bytes": LONG,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "tcp_flag": STRING,
    "protocol_name": STRING,
    "protocol_number": LONG,
}

# The nine input features, in the order the model expects.
INPUT_FIELDS = {
    "min_tx_bytes": LONG,
    "max_tx_bytes": LONG,
    "avg_tx_bytes": DOUBLE,
    "min_rx_bytes": LONG,
    "max_rx_bytes": LONG,
    "avg_rx_bytes": DOUBLE,
    "min_duration": DOUBLE,
    "max_duration": DOUBLE,
    "avg_duration": DOUBLE,
}
FEATURE_FIELDS = {
    "unique_ips": LONG,
    "unique_ports": LONG,
    "num_records": LONG,
    **INPUT_FIELDS,
}
WINDOW_PAIR_FIELDS = {
    "window_start": TIMESTAMP,
    "window_end": TIMESTAMP,
    "subscriber_id": STRING,
    "dst_ip": STRING,
}
KEYED_FEATURE_FIELDS = {
    "window_start": TIMESTAMP,
    "subscriber_id": STRING,
    "dst_ip": STRING,
    **FEATURE_FIELDS,
}

MESSAGE_SCHEMA = build_schema(
    {
        "message_id": LONG,
        "payload": BINARY,
        "publish_time": TIMESTAMP,
        "delivered_at": TIMESTAMP,
    }
)
AVRO_ENVELOPE_SCHEMA = build_schema({"data": BINARY, "publish_time": TIMESTAMP})
FLOW_LINE_SCHEMA = build_schema(
    {"file_name": STRING, "line_no": LONG, "line_text": STRING}
)
FLOW_LOG_SCHEMA = build_schema(
    {
        **FLOW_FIELDS,
        "publish_time": TIMESTAMP,
        "processing_time": TIMESTAMP,
        "ingest_date": DATE,
    }
)
FEATURE_HISTORY_SCHEMA = build_schema(
    {"feature_id": LONG, **KEYED_FEATURE_FIELDS, "processing_time": TIMESTAMP}
)
FEATURE_FILE_SCHEMA = build_schema(
    {
        "feature_id": LONG,
        **WINDOW_PAIR_FIELDS,
        **FEATURE_FIELDS,
        "processing_time": TIMESTAMP,
    }
)
FEATURE_LABEL_SCHEMA = build_schema({"feature_id": LONG, "traffic_type": STRING})
MODEL_TENSOR_SCHEMA = build_schema(
    {
        "model_name": STRING,
        "tensor_name": STRING,
        "dims": ArrayType(INT),
        "weights": ArrayType(DOUBLE),
    }
)
GEO_BLOCK_SCHEMA = build_schema(
    {
        "block_id": LONG,
        "first_ip": LONG,
        "last_ip": LONG,
        "geo_country": STRING,
        "geo_city": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    }
)
