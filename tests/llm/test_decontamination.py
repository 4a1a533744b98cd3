import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
    local_alignment,
)
from tests import plain
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    table,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"


def smith_waterman(left: list, right: list) -> int:
    prev_row, best_score = [0] * (len(right) + 1), 0
    for a in left:
        row = [0]
        for column, b in enumerate(right):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if a == b else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=12)
)
def test_local_alignment_matches_reference_smith_waterman(passage, item):
    score, start, end = local_alignment(
        np.array(passage), np.array(item), DecontaminationSettings()
    )
    assert (
        score
        == smith_waterman(passage, item)
        == smith_waterman(passage[start:end], item)
    )


@pytest.mark.parametrize("path", ["small_batches", "nothing_is_small"])
def test_seeded_search_matches_brute_force_alignment(spark, request, path):
    request.getfixturevalue(path)
    item = random_words(40, 1)
    variants = [
        item,
        [f"{word.upper()}!! |" for word in item],
        ["other" if n % 4 == 3 else word for n, word in enumerate(item)],
        [word for n, word in enumerate(item) if n % 5],
        [f"{word} extra" if n % 4 == 0 else word for n, word in enumerate(item)],
        item[20:] + item[:20],
        item[10:23],
        item[10:20],
        item[::-1],
    ]
    texts = [
        " ".join([*random_words(50, 10 + n), *variant, *random_words(n * 9, 30 + n)])
        for n, variant in enumerate(variants)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "so very short an item",
        "very short an error",
        "ha " * 60,
    ]
    items = [
        (0, " ".join(item)),
        (1, random_text(30, 2)),
        (2, "Very short an item."),
        (3, None),
        (4, "ha " * 20),
    ]

    expected = [
        (doc_id, item_id, float(score))
        for doc_id, text in enumerate(texts)
        for item_id, item_text in items
        if item_text
        and (score := smith_waterman(split(text), split(item_text)))
        >= DecontaminationSettings().min_score(len(split(item_text)))
    ]
    assert [doc_id for doc_id, item_id, _ in expected if item_id == 0] == list(range(7))
    matches_df = find_contamination(
        make_documents_df(spark, texts), table(spark, items + items, ITEM_SCHEMA)
    )
    assert_same_rows(collect_tuples(matches_df, "doc_id", "item_id", "score"), expected)


def test_detects_contamination_without_shared_trigrams(spark):
    item = random_words(45, 1)
    variants = [
        ["other" if n % 3 == 2 else word for n, word in enumerate(item)],
        [word for n, word in enumerate(item) if n % 3],
        [f"{word} extra" if n % 2 else word for n, word in enumerate(item)],
    ]
    texts = [
        " ".join([*random_words(50, 10 + n), *variant, *random_words(n, 30 + n)])
        for n, variant in enumerate(variants)
    ]
    assert not any(
        " ".join(item[start : start + 3]) in text
        for start in range(43)
        for text in texts
    )
    matches_df = find_contamination(
        make_documents_df(spark, [*texts, random_text(200, 2)]),
        table(spark, [(0, " ".join(item))], ITEM_SCHEMA),
    )
    expected = [
        (doc_id, float(smith_waterman(split(text), item)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(matches_df, "doc_id", "score"), expected)


def test_detects_contamination_at_end_of_long_text_and_across_many_documents(spark):
    item = random_text(20, 1)
    prefix = "é\U0001f600 " + random_text(100_000, 2) + "\n"
    rows = [
        (0, prefix + item + "."),
        (None, item),
        *[(n, f"{item} {n}") for n in range(1, 2_000)],
        (1, item),
    ]
    actual = collect_tuples(
        find_contamination(
            table(spark, rows), table(spark, [(None, item)], ITEM_SCHEMA)
        )
    )
    assert_same_rows(
        actual,
        [(0, None, 40.0, 1.0, len(prefix), len(prefix + item))]
        + [(n, None, 40.0, 1.0, 0, len(item)) for n in (None, *range(1, 2_000))],
    )


def test_empty_inputs_have_no_contamination(spark):
    docs_df = make_documents_df(spark, [random_text(20, 1)])
    assert collect_tuples(
        drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA))
    ) == collect_tuples(docs_df)
    assert (
        find_contamination(
            docs_df.limit(0), table(spark, [(0, random_text(20, 1))], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_benchmark_leaks_query_finds_verbatim_matches(spark, sample_dir):
    docs, items = (
        {
            row[key]: " ".join(["", *split(row["text"]), ""])
            for row in plain.table(sample_dir, name)
        }
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    actual = collect_tuples(
        queries.benchmark_leaks(spark, sample_dir),
        "doc_id",
        "item_id",
        "score",
        "similarity",
    )
    assert (
        verbatim_pairs and {row[:2] for row in actual if row[3] == 1} == verbatim_pairs
    )
    assert all(
        score == smith_waterman(docs[doc_id].split(), items[item_id].split())
        for doc_id, item_id, score, _ in actual
    )
