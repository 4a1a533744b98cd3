"""A small synthetic dataset of edge cases: ties, window boundaries, duplicates, nulls and malformed payloads."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from flowsieve.functions.times import DAY, HOUR
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.sources.dataset import TABLE_SCHEMAS, table_path
from tests.builders import (
    BASE_TIME,
    make_arrow_table,
    timestamp_at,
    make_feature_row,
    make_flow,
    make_payload,
    to_tensor_rows,
    make_untrained_model,
)

SUBSCRIBERS = [
    *["gateway"] * 8,
    *(
        "a",
        "A",
        "a ",
        "",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *("\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", 'q"\\', "10.0.0.1", "z", "y"),
]
DESTINATIONS = ["10.0.0.1"] * 4 + ["10.0.0.2", "", None, "fe80::1"]
SOURCES = [
    *(
        f"1.0.{third_octet}.{fourth_octet}"
        for third_octet in (0, 15, 16, 17)
        for fourth_octet in (0, 7, 255)
    ),
    *(
        "0.0.0.0",
        "255.255.255.255",
        "01.0.0.1",
        "1.0.0.1 ",
        "1.0.0.256",
        "::1",
        "",
        None,
    ),
]
PRE_EPOCH_OFFSET_SECONDS = (
    datetime(1969, 12, 31, 23, 58, 59, tzinfo=UTC) - BASE_TIME
).total_seconds()
FILE_NAMES = [
    "a/one.json",
    "a/two b+c.json",
    "_hidden/.dot%41.json",
    "ü:x/[1]*.json",
    "k=v/one.json",
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset folder with two models. Tables that are not given are empty."""
    model_weights = to_tensor_rows("serving", make_untrained_model(1)) + to_tensor_rows(
        "candidate", make_untrained_model(2, threshold=2e4)
    )
    for name, schema in TABLE_SCHEMAS.items():
        rows = ({"model_weights": model_weights} | tables).get(name, [])
        pq.write_table(make_arrow_table(rows, schema), table_path(str(folder), name))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    history = [
        _random_feature_row(rng, feature_id)
        for feature_id in rng.sample(range(-1_000, 1_000), 900)
    ]
    labels = ["normal"] * 4 + ["anomaly", "Normal"]
    return write_tables(
        folder,
        {
            "flow_log": _random_flow_log(rng),
            "flow_messages": _random_messages(rng),
            "flow_lines": _random_lines(rng),
            "feature_history": history,
            "feature_labels": [
                {"feature_id": n, "traffic_type": rng.choice(labels)}
                for n in range(-900, 900, 2)
            ],
            "geo_blocks": _random_geo_blocks(rng),
            "flow_feed": _random_messages(rng),
        },
    )


def _random_flow(rng: random.Random, end_offset: float) -> dict:
    choice = rng.choice
    return make_flow(
        end_offset,
        lasting=choice([0, 0.000001, 1, 2.5, 30, 60, -5] * 6 + [4_000]),
        subscriber_id=choice(SUBSCRIBERS),
        src_ip=choice(SOURCES),
        dst_ip=choice(DESTINATIONS),
        src_port=choice([1000, 1001, 0, -1, 65535, 65536, None]),
        dst_port=choice([*range(40), None]),
        tx_bytes=choice([0, 7, 100, 100, 300, -1, None] * 4 + [9_000, 2**40]),
        rx_bytes=choice([0, 10, 10, 250, None]),
        tcp_flag=choice(["SYN"] * 12 + ["ACK", "syn", "", None]),
        protocol_name=choice(["TCP", "TCP", "UDP", "tcp", None]),
        protocol_number=choice([6, 17, None]),
    )


def _random_boundary_offset(rng: random.Random, span_seconds: int) -> float:
    return rng.randrange(0, span_seconds, 30) + rng.choice(
        [0, 0, 0, -0.000001, 0.000001, 11.5]
    )


def _random_flow_log(rng: random.Random) -> list[dict]:
    base_offsets = [
        0,
        0,
        0,
        -120,
        HOUR,
        DAY,
        3 * DAY,
        3 * DAY + HOUR,
        8 * DAY,
        PRE_EPOCH_OFFSET_SECONDS,
    ]
    rows = [
        _random_flow(rng, rng.choice(base_offsets) + _random_boundary_offset(rng, 600))
        for _ in range(1_500)
    ]
    for row in rng.sample(rows, 90):
        row[rng.choice(["start_time", "end_time", "publish_time"])] = None
    return rows + [
        row | {"ingest_date": row["ingest_date"] + timedelta(rng.randrange(2))}
        for row in rows[:80]
    ]


def _random_payload(rng: random.Random, end_offset: float) -> bytes:
    row = _random_flow(rng, end_offset)
    well_formed_payload = make_payload(row)
    edge_case_payloads = [
        b"",
        b" ",
        b"{}",
        b"null",
        well_formed_payload[:-9],
        well_formed_payload + b",0]",
        b" " + well_formed_payload + b"\t",
        b'{"txBytes": "x", ' + well_formed_payload[1:],
        json.dumps(
            json.loads(well_formed_payload), sort_keys=True, ensure_ascii=False
        ).encode(),
        make_payload(row, publishTime="now"),
        make_payload(row, vlan=None, endTime="2024-01-01 00:00:01.1234567Z"),
        make_payload(row, startTime="2024-1-1T0:0:0.5"),
        make_payload(row, startTime="2023-02-29T00:00:00"),
        make_payload(row, subscriberId=None),
        make_payload(row, subscriberId=[1, {"k": None}]),
        make_payload(row, rxBytes=2**63),
        well_formed_payload.replace(b"srcIP", b"srcIp"),
    ]
    return (
        rng.choice(edge_case_payloads) if rng.random() < 0.25 else well_formed_payload
    )


def _random_messages(rng: random.Random) -> list[dict]:
    deliveries = {}
    for _ in range(1_500):
        publish_offset = _random_boundary_offset(rng, 1_800) - 900
        end_offset = (
            PRE_EPOCH_OFFSET_SECONDS
            if rng.random() < 0.02
            else publish_offset - rng.choice([0, 1, 600, 720])
        )
        payload = b"\xff{}" if rng.random() < 0.01 else _random_payload(rng, end_offset)
        delivery_offset = min(
            publish_offset + rng.choice([0, 0, 0, 1, 30, 120, 900]), 1_799
        )
        delay = (
            rng.choice([HOUR, HOUR + 0.000001])
            if rng.random() < 0.02
            else delivery_offset - publish_offset
        )
        row = {
            "payload": payload,
            "publish_time": timestamp_at(delivery_offset - delay),
            "delivered_at": timestamp_at(delivery_offset),
        }
        message_id = rng.randrange(3_000)
        deliveries[message_id, row["delivered_at"]] = row | {"message_id": message_id}
    rows = list(deliveries.values())
    return rows + rows[:40]


def _random_lines(rng: random.Random) -> list[dict]:
    lines = [
        _random_payload(rng, _random_boundary_offset(rng, 600)).decode()
        for _ in range(400)
    ]
    return [
        {"file_name": rng.choice(FILE_NAMES), "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines + lines[:30], start=1)
    ]


def _random_feature_row(rng: random.Random, feature_id: int) -> dict:
    start_offset = rng.choice(
        [-9, -8, -6, -5, -4, -3, -2, -1, 0, 0, 0, 1, 3]
    ) * DAY + 60 * rng.randrange(-2, 6)
    row = make_feature_row(
        feature_id,
        start_offset,
        level=rng.choice([50, 100, 100, 200, rng.uniform(0, 600), 3_000, 3_000, 9_000]),
        subscriber_id=rng.choice(SUBSCRIBERS),
        dst_ip=rng.choice(DESTINATIONS),
        num_records=rng.choice([0, 1, 5]),
        processing_time=timestamp_at(
            start_offset + rng.choice([-60, 0, 60, 60.000001, 120, DAY])
        ),
    )
    if rng.random() < 0.1:
        column = rng.choice(list(INPUT_FIELDS))
        row[column] = (
            rng.choice([None, math.nan, math.inf, -math.inf])
            if isinstance(row[column], float)
            else None
        )
    return row


def _random_geo_blocks(rng: random.Random) -> list[dict]:
    ip_boundaries = [
        2**24 + offset
        for offset in (
            -5_000,
            0,
            1,
            7,
            8,
            255,
            3_840,
            4_095,
            4_096,
            4_103,
            4_352,
            4_600,
        )
    ]
    ip_ranges = [sorted(rng.choices(ip_boundaries, k=2)) for _ in range(14)] + [
        (0, 0),
        (2**32 - 9, 2**32 - 1),
        (9, 3),
    ]
    return [
        {
            "block_id": block_id,
            "first_ip": first_ip,
            "last_ip": last_ip,
            "geo_country": rng.choice(["Norland", "norland", "Östmark", None]),
            "geo_city": rng.choice(["Port", "Hill", None]),
            "latitude": rng.choice([0.0, 0.5, 45.0, -60.0, 89.0, math.nan, None]),
            "longitude": rng.choice([0.0, 179.5, -179.5, 20.0]),
        }
        for block_id, (first_ip, last_ip) in zip(
            rng.sample(range(100), 20), ip_ranges + ip_ranges[:3], strict=True
        )
    ]
