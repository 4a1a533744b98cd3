"""Test data builders. All subscribers, addresses and traffic in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.functions.wire import WIRE_KEYS
from flowsieve.model.autoencoder import Autoencoder, Sizes
from flowsieve.schemas import INPUT_FIELDS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_flow(end: float = 2, lasting: float = 2, **changes) -> dict:
    """Build a flow log row whose end and publish times are ``end`` seconds after ``BASE_TIME``."""
    return {
        "subscriber_id": "s1",
        "src_ip": "198.51.100.1",
        "dst_ip": "10.0.0.1",
        "src_port": 1000,
        "dst_port": 2000,
        "tx_bytes": 100,
        "rx_bytes": 10,
        "start_time": timestamp_at(end - lasting),
        "end_time": timestamp_at(end),
        "tcp_flag": "SYN",
        "protocol_name": "TCP",
        "protocol_number": 6,
        "publish_time": timestamp_at(end),
        "ingest_date": timestamp_at(end).date(),
    } | changes


def to_wire_record(row: dict) -> dict:
    def serialize_value(value):
        return (
            value.replace(tzinfo=None).isoformat()
            if isinstance(value, datetime)
            else value
        )

    return {key: serialize_value(row[name]) for name, key in WIRE_KEYS.items()}


def make_payload(row: dict | None = None, **wire_overrides) -> bytes:
    return json.dumps(to_wire_record(row or make_flow()) | wire_overrides).encode()


def message(
    published: float,
    body: bytes | None = None,
    delay: float = 0,
    message_id: int = 0,
    **changes,
) -> dict:
    """Build a delivered message. ``body`` defaults to a valid flow that ends at the publish time."""
    return {
        "message_id": message_id,
        "payload": (
            make_payload(make_flow(published, **changes)) if body is None else body
        ),
        "publish_time": timestamp_at(published),
        "delivered_at": timestamp_at(published + delay),
    }


def make_feature_row(
    feature_id: int, start: float = 0, level: float = 100, **changes
) -> dict:
    """Build a feature row whose six byte statistics range from half to twice ``level``."""
    byte_stats = (int(level / 2), int(level * 2), float(level))
    return {
        "feature_id": feature_id,
        "window_start": timestamp_at(start),
        "subscriber_id": "s1",
        "dst_ip": "10.0.0.1",
        "unique_ips": 1,
        "unique_ports": 1,
        "num_records": 3,
        **dict(
            zip(INPUT_FIELDS, (*byte_stats, *byte_stats, 1.0, 9.0, 5.0), strict=True)
        ),
        "processing_time": timestamp_at(start + 90),
    } | changes


def make_untrained_model(
    seed: int = 0, sizes: Sizes | None = None, threshold: float = 1e6
) -> Autoencoder:
    """Build a random model in which every tensor affects the output.

    It reconstructs its input poorly, so it flags byte counts in the thousands as anomalies.
    """
    model = Autoencoder.random(sizes or Sizes(), seed)
    rng = np.random.default_rng(seed)
    ranges = {
        "weight": (0.5, 1.5),
        "bias": (-0.5, 0.5),
        "running_mean": (-1, 1),
        "running_var": (0.5, 2),
    }
    tensors = {
        f"{layer}.{param_name}": rng.uniform(*bounds, model.sizes.hidden)
        for layer in ("enc_norm", "dec_norm")
        for param_name, bounds in ranges.items()
    }
    tensors["enc_norm.running_var"] *= 1e6
    tensors["dec2.weight"] = model.tensors["dec2.weight"] * 20
    return model.updated(tensors).with_threshold(threshold)


def to_tensor_rows(model_name: str, model: Autoencoder) -> list[dict]:
    return [
        {
            "model_name": model_name,
            "tensor_name": key,
            "dims": list(tensor.shape),
            "weights": tensor.ravel().tolist(),
        }
        for key, tensor in model.tensors.items()
    ]
