"""Tests for ordering, join and graph operators, forcing the code paths used for large or skewed data."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from flowsieve.operators.components import connected_components
from flowsieve.operators.joins import Lookup, join_on, salted_join, apply_bloom_filter
from flowsieve.operators.ordering import (
    MEDIAN_POSITIONS,
    SLICE_COLUMN,
    latest,
    compute_order_statistics,
    assign_range_slices,
    add_running_sums,
)
from flowsieve.plans.triage import anomaly_campaigns
from flowsieve.session import overridden, create_small_df
from tests.awkward import write_tables
from tests.builders import make_feature_row
from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def many_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = create_small_df(
        spark,
        [(None, 1, 9, 1.0), (None, 2, 1, 2.0), (None, 2, 2, None)],
        "k int, a int, b int, v double",
    )
    assert collect_tuples(latest(df, ["k"], ["a", "b"])) == [(None, 2, 2, None)]


def test_running_sums_continue_across_slices(spark, many_partitions):
    rng = random.Random(0)
    weights = {"big": [rng.randrange(9) for _ in range(3_000)], "small": [4]}
    rows = [
        (group, position, weight)
        for group, values in weights.items()
        for position, weight in enumerate(values)
    ]
    sliced_df = assign_range_slices(
        create_small_df(
            spark, rng.sample(rows, len(rows)), "g string, place int, w long"
        ),
        "g",
        "place",
    )
    assert sliced_df.select(SLICE_COLUMN).distinct().count() == 8
    assert_same_rows(
        collect_tuples(
            add_running_sums(sliced_df, ["g"], ["place"], {"so_far": "w"}),
            "g",
            "place",
            "so_far",
            "so_far_total",
        ),
        [
            (g, *indexed_sum, sum(values))
            for g, values in weights.items()
            for indexed_sum in enumerate(accumulate(values))
        ],
    )


@pytest.mark.parametrize("rows_per_task", [10, 1_000_000])
def test_order_statistics_are_exact_for_any_distribution(
    spark, many_partitions, rows_per_task
):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(1_001)
        ],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(1_000)],
        "mostly zero": [0.0] * 700 + [rng.gauss(0, 1) for _ in range(300)],
        "single": [-3.0],
    }
    df = create_small_df(
        spark,
        [(g, value) for g, values in groups.items() for value in values],
        "g string, v double",
    )
    result_df = compute_order_statistics(
        df,
        ["g"],
        "v",
        {"least": "1", **MEDIAN_POSITIONS, "greatest": "n"},
        rows_per_task,
    )
    expected = []
    for group, values in groups.items():
        n = len(values)
        expected.append(
            (
                group,
                n,
                *[sorted(values)[index] for index in (0, (n - 1) // 2, n // 2, n - 1)],
            )
        )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize(
    "limit, join", [(1_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, join):
    df = create_small_df(
        spark, [("hot",)] * 50 + [(None,), ("",), ("unknown",)], "k string"
    )
    lookup_df = create_small_df(
        spark, [("hot", "x" * 60), (None, "null")], "k string, v string"
    )
    joined_df = Lookup(lookup_df, limit).attach(df, ["k"], "left")
    assert join in get_physical_plan(joined_df)
    assert_same_rows(
        collect_tuples(joined_df),
        [("hot", "x" * 60)] * 50 + [(None, "null"), ("", None), ("unknown", None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_splits_only_skewed_keys_across_partitions(
    spark, many_partitions, how
):
    df = spark.range(0, 9_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, NULL, id % 600) AS k"
    )
    lookup_df = create_small_df(
        spark, [(None, "heavy"), (1, "light"), (1, "twice")], "k int, v string"
    )
    joined_df = salted_join(df, lookup_df, ["k"], how, rows_per_salt=300)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(join_on(df, lookup_df, ["k"], how))
    )
    partitions_per_key = Counter(
        k
        for k, _ in set(
            collect_tuples(joined_df.selectExpr("k", "spark_partition_id()"))
        )
    )
    assert how == "anti" or (
        partitions_per_key[None] > 3 and partitions_per_key[1] == 1
    )


def test_bloom_filter_keeps_all_matches_without_shuffling_input(spark):
    df = spark.range(100_000).selectExpr("nullif(string(id), '7') AS k")
    filtered_df = apply_bloom_filter(df, df.filter("k IS NULL OR k LIKE '%00'"), ["k"])
    matching_keys = {(None,), *((str(n),) for n in range(100, 100_000, 100))}
    retained_keys = set(collect_tuples(filtered_df))
    assert matching_keys <= retained_keys and len(retained_keys) < 1.01 * len(
        matching_keys
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        filtered_df
    ) and "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_anomaly_campaigns_handles_long_chain_and_star_graphs(spark, tmp_path):
    edges = [
        (f"chain{n:03d}", f"target{n + offset}")
        for n in range(150)
        for offset in (0, 1)
    ]
    edges += [(f"spoke{n:03d}", "hub") for n in range(300)]
    rows = [
        make_feature_row(n, level=9e4, subscriber_id=subscriber_id, dst_ip=dst_ip)
        for n, (subscriber_id, dst_ip) in enumerate(edges)
    ]
    campaigns_df = anomaly_campaigns(
        spark, write_tables(tmp_path, {"feature_history": rows})
    )
    assert Counter(collect_tuples(campaigns_df, "campaign", "destinations")) == {
        ("chain000", 151): 150,
        ("spoke000", 1): 300,
    }


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = [f"chain{n:03d}" for n in range(120)]
    spokes = [f"spoke{n}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((spoke, "hub") for spoke in spokes),
        ("", "é"),
        ("é", ""),
        ("z", "z"),
    ]
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(create_small_df(spark, edges, "a string, b string"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["", "é"],
        chain,
        sorted(["hub", *spokes]),
    ]
