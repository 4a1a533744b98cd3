import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.llm import queries
from flowsieve.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    plan_mix,
    word_count,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    assert_matches_corpus_sql,
    random_text,
    table,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string, grade double"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert evaluate_column(
        spark, [None, "", " a\tb\x0bc\r\n", "a b c\x1fd"], word_count()
    ) == [0, 0, 3, 1]


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 90, "b": 0, "é": 700, None: 200}
    docs_df = table(
        spark,
        [
            (n, source, "w " * size, 1.0)
            for n, (source, size) in enumerate(sizes.items())
        ],
        DOCUMENT_SCHEMA,
    )
    # The weights are 1, 2, 3, 1, 2. Sources "B" and "b" exceed the cap immediately, and
    # redistributing their excess then pushes "a" over the cap.
    expected = {"B": 30, "a": 270, "b": 0, "é": 700 / 3, None: 1400 / 3}
    assert dict(
        collect_tuples(plan_mix(docs_df, cyclic_weights([1, 2, 3])), "source", "target")
    ) == pytest.approx(expected)
    capped_plan_df = plan_mix(
        docs_df, named_weights({"B": 1, None: 1, "a": -1}), budget=10_000
    )
    assert dict(collect_tuples(capped_plan_df, "source", "copies")) == {
        "B": 3,
        "a": 0,
        "b": 0,
        "é": 0,
        None: 3,
    }


def test_allocates_full_epochs_then_fills_remainder_by_smallest_sampling_key(
    spark, small_batches
):
    rows = [
        (n, "hot" if n % 4 else "rare", random_text(1 + n % 9, n), 1.0 + n % 3)
        for n in range(600)
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    plan = collect_dicts(
        plan_mix(docs_df, named_weights({"hot": 2, "rare": 3}), F.col("grade"), seed=5)
    )
    draws = dict(
        collect_tuples(
            docs_df.select(
                "doc_id", SeededRandom(5, "doc_id", F.xxhash64("text")).uniform("mix")
            )
        )
    )
    cumulative_sizes = Counter()
    for row in sorted(
        plan, key=lambda row: -math.log(draws[row["doc_id"]]) / rows[row["doc_id"]][3]
    ):
        epochs, remainder = divmod(row["target"], row["source_size"])
        assert row["copies"] == epochs + (
            cumulative_sizes[row["source"]] + row["size"] / 2 < remainder
        )
        cumulative_sizes[row["source"]] += row["size"]
    assert {(row["source"], row["copies"]) for row in plan} == {
        ("hot", 0),
        ("hot", 1),
        ("rare", 2),
        ("rare", 3),
    }
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(5),
        named_weights({"hot": 2, "rare": 3}),
        F.col("grade"),
        seed=5,
    )
    assert_same_rows(
        collect_tuples(repartitioned_plan_df), [tuple(row.values()) for row in plan]
    )


def test_samples_documents_in_proportion_to_quality(spark):
    grades = [1.0, 4.0, None, math.nan, 0.0, -1.0]
    docs_df = table(
        spark, [(n, "s", "word", grades[n % 6]) for n in range(60_000)], DOCUMENT_SCHEMA
    )
    plan_df = plan_mix(docs_df, F.lit(1), F.col("grade"), budget=1_000)
    counts = Counter(
        doc_id % 6
        for (doc_id,) in collect_tuples(plan_df.filter("copies = 1"), "doc_id")
    )
    assert counts.total() == counts[0] + counts[1] == 1_000 and counts[1] / counts[
        0
    ] == pytest.approx(4, rel=0.2)


def test_apply_mix_replicates_edge_case_and_duplicate_rows_with_all_columns(
    spark, nothing_is_small
):
    rows = [(n, None, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "a b", 1.0)
    ] * 2
    docs_df = table(spark, [*rows, (3, None, "same id", 1.0)], DOCUMENT_SCHEMA)
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, F.lit(1), budget=10**9, max_epochs=2)
    )
    assert_same_rows(collect_tuples(mixed_df), collect_tuples(docs_df) * 2)


def test_source_mix_query_meets_reference_sql_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    rows_by_source = defaultdict(list)
    assert_matches_corpus_sql(mix_df, queries.MIX_TARGETS_SQL, sample_dir)
    for row in collect_dicts(mix_df):
        assert row["taken"] <= 3 * row["size"]
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
