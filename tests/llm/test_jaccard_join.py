import math
import random
from itertools import combinations

import numpy as np
import pytest

from flowsieve.llm import jaccard_join, queries
from flowsieve.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    duplicate_classes,
    similar_pairs,
    similarity_classes,
)
from flowsieve.llm.lsh_forest import LshForest
from flowsieve.llm.texts import random_keys
from tests import plain
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    table,
    random_words,
)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def brute_force_links(texts: dict[int, str | None]) -> dict[tuple[int, int], float]:
    sets = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text))
    }
    overlaps = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
    }
    similarities = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    classes, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in brute_force_links(texts):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        classes |= dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
    return [(doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build a shuffled corpus of deduplication cases, keyed by document ID.

    Includes a near-duplicate cluster, a chain of overlapping texts, shared boilerplate, exact
    duplicates and pairs at the similarity threshold.
    """
    rng = random.Random(0)
    base_words = random_words(120, 1)
    chain_words = random_words(400, 2)
    threshold_words = random_words(54, 3)
    long_text = random_text(30_000, 4)
    cluster = [
        " ".join(f"edit{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(110)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        random_text(60, 5) + " " + random_text(25, 100 + n) for n in range(80)
    ]
    at_threshold = [" ".join(threshold_words[:count]) for count in (54, 44, 43)]
    corpus = [
        *cluster,
        *chain,
        *boilerplate,
        *at_threshold,
        *["Two  WORDS", "two\nwords"] * 20,
        *EDGE_CASE_TEXTS * 2,
    ]
    corpus += [
        long_text,
        long_text + " more",
        long_text[: len(long_text) // 2] + random_text(15_000, 6),
    ]
    return dict(enumerate(rng.sample(corpus, len(corpus)), -5))


def test_similarity_classes_match_brute_force_with_tiling(spark, texts, small_batches):
    classes_df = similarity_classes(
        table(spark, texts.items()), JoinSettings(part_documents=16, part_ngrams=20_000)
    )
    assert_same_rows(collect_tuples(classes_df), brute_force_classes(texts))


def test_duplicate_classes_match_brute_force_with_duplicate_rows(spark, texts):
    classes_df = duplicate_classes(
        table(spark, [*texts.items()] * 2),
        JoinSettings(part_documents=4, part_ngrams=20_000),
    )
    assert_same_rows(
        collect_tuples(classes_df), [row[:2] for row in brute_force_classes(texts)]
    )


def test_counts_links_in_dense_cluster_without_tiling(spark, monkeypatch):
    original_screen = jaccard_join._screen
    tile_counts = []

    def screen_spy(tiles, forest):
        tile_counts.append(tiles.count())
        return original_screen(tiles, forest)

    monkeypatch.setattr(jaccard_join, "_screen", screen_spy)
    template = random_text(100, 1)
    classes_df = similarity_classes(
        make_documents_df(spark, [f"{template} visitor{n // 2}" for n in range(6_000)])
    )
    assert_same_rows(collect_tuples(classes_df), [(n, 0, 5_999) for n in range(6_000)])
    assert tile_counts == [0]


def test_similar_pairs_and_membership_cover_each_link_once(
    spark, texts, nothing_is_small
):
    pairs_df, members_df = similar_pairs(table(spark, texts.items()))
    canonical_ids = {}
    expected = {
        n: canonical_ids.setdefault(shingles(text), n) if shingles(text) else n
        for n, text in texts.items()
    }
    assert dict(collect_tuples(members_df)) == expected
    links = brute_force_links({n: texts[n] for n in canonical_ids.values()})
    assert_same_rows(
        collect_tuples(pairs_df),
        [(*pair, similarity) for pair, similarity in links.items()],
    )
    assert 0.8 in links.values()


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = random_text(100, 1)
    rows = [(3, text), (3, text), (4, text + " end"), (5, None), (6, None)]
    docs_df = table(spark, [*rows, (None, "a"), (None, "b"), (7, "c"), (7, "d")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "row"),
        [(doc_id, "row") for doc_id in (3, 5, 6, 7, None, None)],
    )


def test_null_and_empty_texts_have_no_links(spark):
    assert sorted(
        collect_tuples(similarity_classes(make_documents_df(spark, [None, ""])))
    ) == [(0, 0, 0), (1, 1, 0)]


def test_ascend_shortens_prefixes_to_target_recall_and_keeps_high_collision_trees_deep():
    forest = LshForest()
    collisions = {
        (tree, depth): 10.0 ** (12 - depth)
        for tree in (0, 7)
        for depth in range(1, forest.height + 1)
    }
    balanced_depths = forest.ascend({})
    skewed_depths = forest.ascend(collisions)
    assert max(balanced_depths) - min(balanced_depths) <= 1 and skewed_depths[
        0
    ] == skewed_depths[7] == forest.height > max(balanced_depths)
    for depths in (balanced_depths, skewed_depths):
        assert (
            0.5
            < math.prod(1 - 0.8**depth for depth in depths) / (1 - forest.recall)
            <= 1
        )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1)


def test_empirical_recall_at_threshold_matches_target():
    forest = LshForest(recall=0.9, trees=5)
    hashes = random_keys(4_000 * 50).reshape(4_000, 50)
    matches = forest.signatures(list(hashes[:, :45])) == forest.signatures(
        list(hashes[:, 5:])
    )
    by_tree = matches.reshape(len(hashes), forest.trees, forest.height)
    is_candidate = np.any(
        [
            by_tree[:, tree, :depth].all(axis=1)
            for tree, depth in enumerate(forest.ascend({}))
        ],
        axis=0,
    )
    assert (
        matches.mean() == pytest.approx(0.8, abs=0.01)
        and 0.89 < is_candidate.mean() < 0.94
    )
    assert np.mean(matches.sum(axis=1) >= forest.least_agreement) > 0.997


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in plain.table(sample_dir, "documents")}
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, sample_dir)),
        brute_force_classes(texts),
    )
