"""Tests for parsing and validating wire-format flows. All malformed payloads are synthetic."""

import json
import random

import pytest

from flowsieve.functions.wire import encode_flow
from flowsieve.operators.parsing import (
    parse_archived_flows,
    parse_flows,
    filter_rejected_records,
    repair_flows,
    filter_valid_flows,
)
from flowsieve.plans.records import encode_payloads
from flowsieve.schemas import FLOW_FIELDS, FLOW_LOG_SCHEMA, MESSAGE_SCHEMA
from flowsieve.session import overridden
from tests import plain
from tests.builders import (
    timestamp_at,
    make_flow,
    make_df,
    message,
    make_payload,
    to_wire_record,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples

VALID_PAYLOAD = make_payload()

PAYLOADS_BY_REJECT_REASON = {
    None: [
        VALID_PAYLOAD,
        VALID_PAYLOAD.replace(b": ", b":").replace(b", ", b","),
        b" \n" + VALID_PAYLOAD + b"\t\r\n",
        json.dumps(to_wire_record(make_flow()), sort_keys=True, indent=2).encode(),
        b'{"txBytes": "first", ' + VALID_PAYLOAD[1:],
        b'{"txBytes": {"a": 1, "a": 2}, ' + VALID_PAYLOAD[1:],
        VALID_PAYLOAD[:-1] + b', "txBytes": null}',
        VALID_PAYLOAD.replace(b"srcIP", rb"src\u0049P"),
        VALID_PAYLOAD.replace(b"100,", b"-0,"),
        make_payload(subscriberId=""),
        make_payload(subscriberId='a", "srcIP": "b'),
        make_payload(subscriberId="tail\\"),
        make_payload(subscriberId="é\U0001f600\x00"),
        make_payload(subscriberId="x" * 200_000),
        make_payload(srcIP=None, tcpFlag=18, protocolName=[1, {"a": True}]),
        make_payload(txBytes=2**63 - 1, rxBytes=-(2**63)),
        make_payload(startTime="2024-1-2T3:4:5.6", endTime="0001-01-01T00:00:00"),
        make_payload(
            startTime="2024-03-10T02:30:00", endTime="9999-12-31T23:59:59.999999"
        ),
    ],
    "bad_utf8": [
        b"\xff",
        VALID_PAYLOAD.replace(b"s1", b"s\xc3"),
        VALID_PAYLOAD.replace(b"s1", b"\xed\xa0\x80"),
        b"\xc0\xaf",
    ],
    "bad_json": [
        *(
            b"",
            b"  ",
            b"null",
            b"7",
            b'"text"',
            b'""',
            b"[]",
            VALID_PAYLOAD[:-1],
            b"[" + VALID_PAYLOAD + b"]",
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                b"x",
                b",",
                b",0]",
                b"]}",
                VALID_PAYLOAD,
                b"," + VALID_PAYLOAD,
                b',{"subscriberId":""}]}',
                b"\x00",
            )
        ),
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"s1", b"s\t1"),
        VALID_PAYLOAD.replace(b"s1", rb"s\x1"),
        VALID_PAYLOAD.replace(b"s1", b"s1\\"),
        VALID_PAYLOAD.replace(b"100,", b"0100,"),
        VALID_PAYLOAD.replace(b"100,", b"1e2,"),
        VALID_PAYLOAD.replace(b'"SYN"', b"NaN"),
        VALID_PAYLOAD[:-1] + b",}",
        VALID_PAYLOAD[:-1] + b", 1.5: 2}",
        VALID_PAYLOAD[:-1] + b', "note": Infinity}',
        *(
            make_payload(txBytes=value)
            for value in ("100", "", 1.5, 1.0, True, [1], {}, 2**63, -(2**63) - 1)
        ),
        b'{"txBytes": "100"}',
    ],
    "bad_keys": [
        b"{}",
        make_payload(publishTime="2024-01-01T00:00:00"),
        make_payload(unreadable=None),
        make_payload(vlan=10**2_000),
        make_payload(vlan=1, subscriberId=None),
        VALID_PAYLOAD.replace(b"srcIP", b"srcIp"),
        VALID_PAYLOAD.replace(b'"tcpFlag": "SYN", ', b""),
        VALID_PAYLOAD.replace(b"tcpFlag", b"dstIP"),
    ],
    "null_required": [
        make_payload(subscriberId=None),
        make_payload(subscriberId=None, endTime="never"),
    ],
    "bad_time": [
        make_payload(endTime=end_time)
        for end_time in (
            *(
                None,
                "",
                1704067200,
                "2024-01-01",
                "2024-01-01 00:00:00",
                "2024-01-01T00:00:00Z",
                "24-01-01T00:00:00",
            ),
            *(
                "2024-01-01T00:00:00.",
                "2024-01-01T00:00:00.1234567",
                "2024-01-01T00:00:00\n",
                " 2024-01-01T00:00:00",
            ),
            *(
                "2024-02-30T00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T23:59:60",
                "0000-01-01T00:00:00",
            ),
        )
    ],
}


def get_parse_results(spark, payloads, parser=parse_flows) -> list[dict | str]:
    messages_df = make_df(
        spark,
        [message(0, payload, message_id=n) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    rows = sorted(collect_dicts(parser(messages_df)), key=lambda row: row["message_id"])
    return [
        row["reject_reason"] or {name: row[name] for name in FLOW_FIELDS}
        for row in rows
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECT_REASON)
def test_reject_reason_is_first_failed_validation(spark, reason, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        results = get_parse_results(spark, PAYLOADS_BY_REJECT_REASON[reason])
    assert [result if isinstance(result, str) else None for result in results] == [
        reason
    ] * len(results)
    assert results == [
        plain.parse_payload(payload) for payload in PAYLOADS_BY_REJECT_REASON[reason]
    ]


def test_parser_matches_reference_on_fuzzed_payloads(spark):
    rng, fuzzed_payloads = random.Random(0), []
    fragments = [
        b"",
        b"null",
        b"\\u00e9",
        "é".encode(),
        *(bytes([byte]) for byte in b'"\\{}[],: -+.09eTZ\t\x01\xff'),
    ]
    for _ in range(20_000):
        payload = rng.choice(PAYLOADS_BY_REJECT_REASON[None][:4])
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + rng.randrange(3) :]
            )
        fuzzed_payloads.append(payload)
    for payload, result in zip(
        fuzzed_payloads, get_parse_results(spark, fuzzed_payloads), strict=True
    ):
        assert result == plain.parse_payload(payload), payload


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    json_literals = [
        b"12345678.5",
        b"0.0001",
        b"1e999",
        b'[ 1.50, {"a\\" 2": -2E+3}, "7" ]',
    ]
    results = get_parse_results(
        spark, [VALID_PAYLOAD.replace(b'"SYN"', literal) for literal in json_literals]
    )
    assert [row["tcp_flag"] for row in results] == [
        "12345678.5",
        "0.0001",
        "1e999",
        '[1.50,{"a\\" 2":-2E+3},"7"]',
    ]


def test_archived_payloads_may_include_publish_time(spark):
    results = get_parse_results(
        spark,
        [make_payload(publishTime={"any": 1}), make_payload(timestamp=1)],
        parse_archived_flows,
    )
    assert results == [plain.parse_payload(VALID_PAYLOAD), "bad_keys"]


def test_repair_only_drops_extra_keys_and_normalizes_timestamps(spark):
    repaired_row, *reject_reasons = get_parse_results(
        spark,
        [
            make_payload(vlan=7, endTime="2024-01-01 00:00:09.1234569Z"),
            VALID_PAYLOAD.replace(b"srcIP", b"srcIp"),
            make_payload(vlan=7, subscriberId=None),
            make_payload(endTime="2024-01-01  00:00:09"),
            make_payload(endTime="2024-01-01T00:00:09ZZ"),
            make_payload(vlan=7, txBytes="100"),
        ],
        repair_flows,
    )
    assert repaired_row == plain.parse_payload(VALID_PAYLOAD) | {
        "end_time": timestamp_at(9.123456)
    }
    assert reject_reasons == [
        "bad_keys",
        "null_required",
        "bad_time",
        "bad_time",
        "bad_json",
    ]


def test_every_record_is_valid_or_rejected_with_raw_payload(spark):
    parsed_df = parse_flows(
        make_df(
            spark,
            [
                message(0, payload)
                for payloads in PAYLOADS_BY_REJECT_REASON.values()
                for payload in payloads
            ],
            MESSAGE_SCHEMA,
        )
    )
    assert filter_valid_flows(parsed_df).count() == len(PAYLOADS_BY_REJECT_REASON[None])
    assert_same_rows(
        collect_tuples(filter_rejected_records(parsed_df), "stage", "payload"),
        [
            ("row" if reason in ("null_required", "bad_time") else "json", payload)
            for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
            for payload in payloads
            if reason
        ],
    )


def test_encode_flow_writes_nulls_and_can_omit_fractional_seconds(spark):
    flows_df = make_df(spark, [make_flow(2.5, dst_ip=None)], FLOW_LOG_SCHEMA)
    full_precision, truncated = map(
        json.loads, flows_df.select(encode_flow(), encode_flow(fraction=False)).first()
    )
    assert truncated == to_wire_record(make_flow(2, dst_ip=None))
    assert full_precision == truncated | {
        "startTime": "2024-01-01T00:00:00.500000",
        "endTime": "2024-01-01T00:00:02.500000",
    }


def test_flows_round_trip_through_encoding(spark, data_dir):
    decoded = [
        plain.parse_payload(row["payload"])
        for row in collect_dicts(encode_payloads(spark, data_dir))
    ]
    log_rows = plain.table(data_dir, "flow_log")
    timestamped_rows = [
        row for row in log_rows if row["start_time"] and row["end_time"]
    ]
    assert decoded.count("bad_time") == len(log_rows) - len(timestamped_rows)
    assert_same_rows(
        [[row[name] for name in FLOW_FIELDS] for row in decoded if row != "bad_time"],
        [[row[name] for name in FLOW_FIELDS] for row in timestamped_rows],
    )
