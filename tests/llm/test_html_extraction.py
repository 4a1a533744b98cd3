import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.boosting import BoostingSettings, fit_boosted_trees
from flowsieve.llm.html_dom import TEXT, Dom
from flowsieve.llm.html_extraction import (
    Extractor,
    decode,
    fit_extractor,
    build_weak_labels,
)
from tests import plain
from tests.comparing import collect_tuples
from tests.llm.corpus import evaluate_column, random_text, table
from tests.llm.web_pages import PAGES

FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a href> </a> <br> <svg/> <script> <!-- <![ ]> <? < > & &# &#x ; \" ' 9 x"
NAMED_FRAGMENTS = [
    "<span class=ad>",
    "<span>",
    "</span>",
    "<site-menu>",
    "</site-menu>",
]


@pytest.fixture(scope="module")
def extractor(spark, sample_dir) -> Extractor:
    return fit_extractor(
        build_weak_labels(queries.load_corpus_table(spark, sample_dir, "pages"))
    )


def test_boosting_learns_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (5, 6_000))
    labels = (features[0] * features[1] > 0) ^ (features[2] > 0.5)
    model = fit_boosted_trees(features[:, :4_000], labels[:4_000], BoostingSettings())
    assert np.mean((model.log_odds(features[:, 4_000:]) > 0) == labels[4_000:]) > 0.95


@pytest.mark.parametrize("seed", range(10))
def test_decode_returns_highest_scoring_consistent_mask(seed):
    dom = Dom(["<div>a<p>b</p><div><p>c</p><p></p></div></div><p>d</p>"])
    log_odds = np.random.default_rng(seed).normal(0.2, 2, len(dom))

    def is_consistent(mask: np.ndarray) -> bool:
        has_selected_child = np.isin(np.arange(len(dom)), dom.parent[1:][mask[1:]])
        return (mask[dom.parent] & (dom.has(TEXT) | has_selected_child))[mask].all()

    valid_masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(dom)))
    )
    assert (
        decode(dom, log_odds)
        == max(valid_masks, key=lambda mask: log_odds[mask].sum()).tolist()
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layout(extractor, layout):
    page, expected_text = PAGES[layout]
    assert extractor.extract([page]) == [expected_text]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), *NAMED_FRAGMENTS, " "]), max_size=25
    ).map("".join)
)
def test_arbitrary_markup_parses_to_tree_with_finite_features(page):
    dom = Dom([page, page])
    assert np.isfinite(dom.features()).all() and (dom.end <= dom.end[dom.parent]).all()


def test_extracts_edge_case_deeply_nested_and_long_pages_without_truncation(
    spark, extractor
):
    lines = [random_text(30, n) for n in range(5_000)]
    nested_page = "<div>" * 5_000 + f"<article><p>{lines[0]}"
    pages = [
        None,
        "",
        "<p> </p>",
        "<article>&#" + "9" * 5_000 + ";",
        nested_page,
        "<article><p>" + "<p>".join(lines),
    ]
    assert evaluate_column(spark, pages, extractor.main_text("text")) == [
        "",
        "",
        "",
        "�",
        lines[0],
        "\n".join(lines),
    ]


def test_extractor_trains_on_explicit_labels(spark):
    pages = [
        (
            f"<aside>{random_text(9, n)}</aside><article>{random_text(9, -n)} no</article>",
            random_text(9, n),
        )
        for n in range(50)
    ]
    aside_extractor = fit_extractor(
        table(
            spark,
            [*pages, *pages, (None, "x"), ("<p>", None)],
            "html string, text string",
        )
    )
    assert aside_extractor.extract(
        ["<aside>this one</aside><article>not that</article>"]
    ) == ["this one"]


def test_untrained_extractor_keeps_all_visible_text(spark):
    untrained_extractor = fit_extractor(
        build_weak_labels(table(spark, [(None,), ("",)], "html string"))
    )
    assert evaluate_column(
        spark, ["<nav>a</nav>b<style>c</style>"], untrained_extractor.main_text("text")
    ) == ["a\nb"]


def test_page_main_text_query_returns_exact_article_text(spark, sample_dir):
    expected = []
    for page in plain.table(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_main_text(spark, sample_dir))) == sorted(
        expected
    )
