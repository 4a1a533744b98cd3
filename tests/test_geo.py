import ipaddress
import random

import pytest

from flowsieve.operators.geo import (
    disjoint_ranges,
    detect_impossible_travel,
    geolocate_flows,
)
from flowsieve.schemas import FLOW_LOG_SCHEMA, GEO_BLOCK_SCHEMA
from tests.builders import timestamp_at, make_flow, make_df
from tests.comparing import assert_same_rows, collect_tuples


def make_ip_block(
    block_id: int, first_ip: int, last_ip: int, longitude: float = 0.0
) -> dict:
    return {
        "block_id": block_id,
        "first_ip": first_ip,
        "last_ip": last_ip,
        "latitude": 0.0,
        "longitude": longitude,
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 26])
def test_geolocation_matches_narrowest_containing_block(spark, broadcast_limit):
    rng = random.Random(0)
    first_ips = [rng.randrange(-50, 60_000) for _ in range(150)]
    ip_ranges = [
        (first_ip, first_ip + rng.choice([0, 1, 255, 256, 4_096, 20_001]))
        for first_ip in first_ips
    ]
    blocks = [
        make_ip_block(n, *ip_range)
        for n, ip_range in enumerate(
            [*ip_ranges, *ip_ranges[:9], (70_000, 2**24), (2**32 - 3, 2**40), (9, 3)]
        )
    ]
    boundary_ips = {
        block[bound] + offset
        for block in blocks
        for bound in ("first_ip", "last_ip")
        for offset in (-1, 0, 1)
    }
    expected = []
    for ip in (
        ip for ip in boundary_ips | set(range(0, 100_000, 512)) if 0 <= ip < 2**32
    ):
        matching_blocks = [
            (b["last_ip"] - b["first_ip"], b["block_id"])
            for b in blocks
            if b["first_ip"] <= ip <= b["last_ip"]
        ]
        expected.append(
            (
                str(ipaddress.IPv4Address(ip)),
                min(matching_blocks)[1] if matching_blocks else None,
            )
        )
    expected += [(None, None), ("0.0.0.01", None), expected[0]]
    flows = make_df(
        spark, [make_flow(src_ip=address) for address, _ in expected], FLOW_LOG_SCHEMA
    )
    geolocated = geolocate_flows(
        flows, make_df(spark, blocks, GEO_BLOCK_SCHEMA), broadcast_limit
    )
    assert_same_rows(collect_tuples(geolocated, "src_ip", "block_id"), expected)


def test_deeply_nested_blocks_produce_linear_number_of_ranges(spark):
    nested_blocks = [make_ip_block(n, 100_000 - n, 100_000 + n) for n in range(5_000)]
    assert (
        disjoint_ranges(make_df(spark, nested_blocks, GEO_BLOCK_SCHEMA)).count()
        == 9_999
    )


def test_impossible_travel_compares_consecutive_flows_within_and_across_minutes(spark):
    blocks = make_df(
        spark,
        [
            make_ip_block(1, 1, 1),
            make_ip_block(2, 2, 2, longitude=10.0),
            make_ip_block(3, 3, 3, longitude=14.0),
        ],
        GEO_BLOCK_SCHEMA,
    )
    events = [
        (0, 1),
        (10, 1),
        (20, 2),
        (20, 2),
        (30, 2),
        (40, 3),
        (3_000, 1),
        (9_000, 2),
        (90_000, 1),
        (90_000, 2),
    ]
    flows = make_df(
        spark,
        [
            make_flow(start, 0, src_ip=f"0.0.0.{last_octet}")
            for start, last_octet in events
        ],
        FLOW_LOG_SCHEMA,
    )
    jumps = detect_impossible_travel(geolocate_flows(flows, blocks)).selectExpr(
        "flow_date", "jumps", "int(max_km) AS km", "first_jump"
    )
    assert_same_rows(
        collect_tuples(jumps),
        [
            (timestamp_at(0).date(), 2, 1_556, timestamp_at(20)),
            (timestamp_at(90_000).date(), 1, 1_111, timestamp_at(90_000)),
        ],
    )
