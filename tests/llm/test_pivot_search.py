import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.pivot_search import (
    PivotTable,
    SearchSettings,
    quantize,
    select_farthest_pivots,
    top_inner_products,
)
from tests.comparing import collect_tuples
from tests.llm.corpus import assert_matches_corpus_sql, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = {
        n: sum(a * b for a, b in zip(vectors[query_id], v, strict=False))
        for n, v in vectors.items()
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.integers(-2, 2) | st.integers(10**9, 10**9 + 2)] * 2),
        min_size=1,
        max_size=60,
    )
)
def test_pruning_preserves_top_k_despite_ties_and_rounding(points):
    vectors = np.array(points)
    ids, scores = PivotTable(
        np.arange(len(points)), vectors, select_farthest_pivots(vectors, 4)
    ).search(vectors[0], 2, 0)
    assert list(zip(ids, scores, strict=True)) == brute_force_top_k(
        dict(enumerate(points)), 0, 2
    )


def test_search_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 32)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4_000, 32)
    )
    pivot_table = PivotTable(
        np.arange(4_000), vectors, select_farthest_pivots(vectors, 32)
    )
    for query_id in range(0, 4_000, 100):
        assert (
            pivot_table.search(vectors[query_id], 5)[1].tolist()
            == sorted(vectors @ vectors[query_id])[:-6:-1]
        )
    assert pivot_table.evaluated < 0.25 * 40 * 4_000


def test_merged_block_results_match_brute_force(spark, small_batches):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (200, 4)).tolist())
    )
    vectors |= {n: [3, 3, 3, 3] for n in range(200, 300)} | {
        -10: [0, 0, 0, 0],
        310: [],
        320: [1] * 9,
        321: [90],
    }
    invalid_rows = [(None, [9] * 4), (400, None), (410, [9, None]), (420, [2**40])]
    vectors_df = table(
        spark, [*vectors.items(), *vectors.items(), *invalid_rows], VECTOR_SCHEMA
    )
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        SearchSettings(pivots=3, block_rows=25),
    )
    assert sorted(collect_tuples(top_k_df)) == [
        (query_id, rank, *hit)
        for query_id in sorted(vectors)
        if query_id % 10 == 0
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 5), 1)
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    for rows, expected in (
        ([], []),
        ([(1, [1])], []),
        ([(1, [2]), (2, [-3])], [(1, 1, 2, -6), (2, 1, 1, -6)]),
    ):
        vectors_df = table(spark, rows, VECTOR_SCHEMA)
        assert (
            sorted(collect_tuples(top_inner_products(vectors_df, vectors_df, 5)))
            == expected
        )


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    embeddings_df = table(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert (
        collect_tuples(embeddings_df.select(quantize("embedding", 256)))
        == [([128, -1, 0],)] + [(None,)] * 5
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, sample_dir),
        queries.NEAREST_EMBEDDINGS_SQL,
        sample_dir,
    )
