from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.functions import addresses, times
from flowsieve.functions.draws import SeededRandom
from flowsieve.functions.values import are_finite, double_literal
from flowsieve.session import create_small_df
from tests.comparing import collect_tuples


def test_pre_epoch_timestamps_floor_to_window_start(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    result_df = create_small_df(spark, [(timestamp,)], "t timestamp").select(
        times.floor_time("t", 120).alias("window"),
        times.period_number("t", 60).alias("minute"),
        times.utc_date("t").alias("day"),
        times.epoch_seconds("t").alias("seconds"),
        times.format_wire_time("t").alias("text"),
    )
    window_start = datetime(1969, 12, 31, 23, 58, tzinfo=UTC)
    assert collect_tuples(result_df) == [
        (window_start, -1, date(1969, 12, 31), -1e-6, "1969-12-31T23:59:59.999999")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-10T02:30:00.000001",
        "2024-11-03T01:30:00.500000",
        "0999-01-01T00:00:00.000000",
    ],
)
def test_wire_times_round_trip_across_dst_transitions(spark, text):
    parsed = spark.range(1).select(times.parse_wire_time(f"'{text}'").alias("t"))
    expected = (datetime.fromisoformat(text).replace(tzinfo=UTC), text)
    assert collect_tuples(parsed.withColumn("text", times.format_wire_time("t"))) == [
        expected
    ]


def test_ipv4_parsing_accepts_only_canonical_dotted_quads(spark):
    valid_ips = {"0.0.0.0": 0, "10.0.1.2": 0x0A000102, "255.255.255.255": 2**32 - 1}
    invalid_ips = [
        "256.0.0.1",
        "01.2.3.4",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "１.2.3.4",
        "::1",
        "",
        None,
    ]
    result_df = (
        create_small_df(
            spark, [(text,) for text in [*valid_ips, *invalid_ips]], "text string"
        )
        .withColumn("octets", addresses.ipv4_octets("text"))
        .withColumn("number", addresses.ipv4_to_long("octets"))
    )
    assert dict(
        collect_tuples(result_df, "text", "number")
    ) == valid_ips | dict.fromkeys(invalid_ips)
    assert result_df.filter(addresses.long_to_ipv4("number") == F.col("text")).filter(
        "number >= 0"
    ).count() == len(valid_ips)


def test_great_circle_distances(spark):
    def compute_distance_km(origin, destination):
        points = [
            f"named_struct('latitude', {lat}D, 'longitude', {lon}D)"
            for lat, lon in (origin, destination)
        ]
        return spark.range(1).select(addresses.haversine_km(*points)).first()[0]

    assert compute_distance_km((10, 20), (10, 20)) == 0
    assert compute_distance_km((0, 179.5), (0, -179.5)) == pytest.approx(
        6371 * np.pi / 180
    )
    assert compute_distance_km((45, 0), (-45, 180)) == pytest.approx(6371 * np.pi)


def test_double_literals_round_trip_and_non_finite_values_are_detected(spark):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, float("inf"), float("-inf")]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, values)).first()) == values
    )
    df = create_small_df(
        spark, [(value,) for value in [*values, float("nan"), None]], "x double"
    )
    assert [row[0] for row in df.select(are_finite("x")).collect()] == [True] * 3 + [
        False
    ] * 4


def test_seeded_random_depends_only_on_seed_key_and_tag(spark):
    def sample_normal(seed, tag, num_partitions):
        df = spark.range(20_000, numPartitions=num_partitions).select(
            "id", SeededRandom(seed, "id").normal(tag).alias("x")
        )
        return np.array([x for _, x in sorted(collect_tuples(df))])

    samples = sample_normal(1, "a", 1)
    assert np.array_equal(samples, sample_normal(1, "a", 7))
    assert (samples.mean(), samples.var(), np.mean(abs(samples) < 1)) == pytest.approx(
        (0, 1, 0.683), abs=0.03
    )
    assert np.corrcoef(
        [samples, sample_normal(2, "a", 1), sample_normal(1, "b", 1)]
    ) == pytest.approx(np.eye(3), abs=0.03)
