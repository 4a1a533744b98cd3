"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from flowsieve.operators import sketches
from flowsieve.plans import traffic
from tests import plain
from tests.comparing import collect_dicts, collect_tuples


def test_distinct_contacts_per_day_and_week(spark, data_dir):
    rows_by_destination = defaultdict(list)
    for row in plain.table(data_dir, "flow_log"):
        if row["dst_ip"] is not None:
            rows_by_destination[row["dst_ip"]].append(row)
    results = collect_tuples(traffic.distinct_sources_approx(spark, data_dir))
    expected_keys = {
        (destination, row["ingest_date"])
        for destination, rows in rows_by_destination.items()
        for row in rows
    }
    assert sorted(row[:2] for row in results) == sorted(expected_keys)
    for destination, day, flow_count, *estimates in results:
        week_rows = [
            row
            for row in rows_by_destination[destination]
            if 0 <= (day - row["ingest_date"]).days < 7
        ]
        day_rows = [row for row in week_rows if row["ingest_date"] == day]
        distinct_count_inputs = [
            (day_rows, "src_ip"),
            (week_rows, "src_ip"),
            (week_rows, "subscriber_id"),
        ]
        assert flow_count == len(day_rows)
        assert estimates == pytest.approx(
            [
                len({row[column] for row in rows} - {None})
                for rows, column in distinct_count_inputs
            ],
            rel=0.05,
        )


def test_sketch_size_is_bounded_for_high_cardinality_sources(spark):
    log_df = spark.range(600_000).selectExpr(
        "'busy' AS dst_ip",
        "date_from_unix_date(int(id % 2)) AS ingest_date",
        "string(id) AS src_ip",
        "'' AS subscriber_id",
    )
    sketches_df = sketches.build_daily_contact_sketches(log_df)
    assert all(len(row["sources"]) < 17_000 for row in collect_dicts(sketches_df))
    weekly_estimates = sorted(
        collect_tuples(
            sketches.estimate_weekly_contacts(sketches_df),
            "week_sources",
            "week_subscribers",
        )
    )
    assert weekly_estimates == [
        (pytest.approx(300_000, rel=0.03), 1),
        (pytest.approx(600_000, rel=0.03), 1),
    ]


def test_quantiles_are_observed_group_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in plain.table(data_dir, "flow_log"):
        has_timestamps = row["start_time"] and row["end_time"]
        row["duration"] = (
            (row["end_time"] - row["start_time"]).total_seconds()
            if has_timestamps
            else None
        )
        for metric in (
            metric for metric in sketches.QUANTILE_METRICS if row[metric] is not None
        ):
            groups[row["ingest_date"], row["protocol_name"], metric].append(row[metric])
    for day, protocol, metric, count, *estimates in collect_tuples(
        traffic.traffic_quantiles_approx(spark, data_dir)
    ):
        values = sorted(groups.pop((day, protocol, metric)))
        tolerance = 0.001 * count + 1
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, estimate) + tolerance
            )
    assert not groups


def assert_heavy_hitters(
    results: list[tuple], log_rows: list[dict], columns: list[str]
) -> None:
    exact_counts = Counter(
        (column, row[column])
        for row in log_rows
        for column in columns
        if row[column] is not None
    )
    estimates = {(column, value): flow_count for column, value, flow_count in results}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(log_rows)
    } <= set(estimates)
    for key, flow_count in estimates.items():
        assert exact_counts[key] >= 0.004 * len(log_rows) and abs(
            flow_count - exact_counts[key]
        ) <= 0.001 * len(log_rows)


def test_archive_heavy_hitters_are_within_error_bounds(spark, data_dir):
    results = collect_tuples(traffic.heavy_hitters_approx(spark, data_dir))
    assert_heavy_hitters(
        results,
        plain.table(data_dir, "flow_log"),
        ["subscriber_id", "src_ip", "dst_ip"],
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    src_ip_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 8 THEN 'rare' WHEN id % 3 > 0 THEN string(id) END"
    log_df = spark.range(400_000, numPartitions=12).selectExpr(
        f"{src_ip_expr} AS src_ip", "string(NULL) AS dst_ip"
    )
    results = collect_tuples(sketches.find_heavy_hitters(log_df, ["src_ip", "dst_ip"]))
    assert [row[:2] for row in results] == [("src_ip", "")]
    assert_heavy_hitters(results, collect_dicts(log_df), ["src_ip"])


def test_empty_archive_has_no_estimates(spark, empty_dir):
    for query in (
        traffic.distinct_sources_approx,
        traffic.traffic_quantiles_approx,
        traffic.heavy_hitters_approx,
    ):
        assert query(spark, empty_dir).collect() == []
