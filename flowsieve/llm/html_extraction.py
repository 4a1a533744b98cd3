"""Extract the main text of web pages: score each DOM node with boosted trees, then decode a consistent selection."""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from flowsieve.llm.html_dom import TEXT, Dom
from flowsieve.llm.html_layouts import RandomLayout, extract_semantic_main_text
from flowsieve.llm.tasks import SharedBroadcast, map_to_rows, to_matrix
from flowsieve.llm.texts import iter_texts, random_keys, text_batches
from flowsieve.operators.joins import Lookup
from flowsieve.session import materialize


@dataclass(frozen=True)
class ExtractorSettings:
    """Sample sizes: unlabelled pages to read, synthetic layouts to build from them, and pages and nodes to train on."""

    sample_pages: int = 100
    layouts: int = 900
    max_pages: int = 2_000
    max_nodes: int = 50_000
    boosting: BoostingSettings = field(default_factory=BoostingSettings)


@dataclass(frozen=True)
class Extractor:
    """Predicts the log-odds that a node contains main text. Without trees, all visible text is treated as main text."""

    trees: BoostedTrees | None

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text of a full HTML page, one block per line in document order.

        Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block.
        Malformed markup is parsed on a best-effort basis. Null HTML and pages without main text give an empty string.
        """
        broadcast = SharedBroadcast(self)

        @F.arrow_udf("string")
        def extract_main_text(column: pa.Array) -> pa.Array:
            parts = [
                pa.array(broadcast.get().extract(pages), pa.string())
                for _, pages in text_batches(column, 1 << 20)
            ]
            return pa.concat_arrays(parts)

        return extract_main_text(html)

    def extract(self, pages: Sequence[str]) -> list[str]:
        dom = Dom(pages)
        selected = decode(
            dom,
            self.trees.log_odds(dom.features()) if self.trees else np.ones(len(dom)),
        )
        blocks_by_page = [[] for _ in pages]
        page_indices = dom.page.tolist()
        for node, text in dom.texts.items():
            if selected[node]:
                blocks_by_page[page_indices[node]].append(text)
        return ["\n".join(blocks) for blocks in blocks_by_page]


def decode(dom: Dom, log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the nodes that maximise the total log-odds, subject to the tree constraints.

    A selected node requires a selected parent, and a selected element requires a selected child. A bottom-up pass sets
    ``gain`` to the best total for a node's subtree if the node is selected; a top-down pass recovers the selection.
    """
    parents = dom.parent.tolist()
    is_text = dom.has(TEXT).tolist()
    gain = log_odds.tolist()
    best_gain = [-math.inf] * len(dom)
    best_child = [-1] * len(dom)
    for node in reversed(range(len(dom))):
        if not is_text[node] and best_gain[node] < 0:
            gain[node] += best_gain[node]
        if (parent := parents[node]) != node:
            if gain[node] > 0:
                gain[parent] += gain[node]
            if gain[node] > best_gain[parent]:
                best_gain[parent], best_child[parent] = gain[node], node
    selected = [False] * len(dom)
    for node, parent in enumerate(parents):
        selected[node] = (parent == node or selected[parent]) and (
            gain[node] > 0 or best_child[parent] == node
        )
    return selected


def build_weak_labels(
    pages: DataFrame, settings: ExtractorSettings | None = None
) -> DataFrame:
    """Build examples for ``fit_extractor`` from unlabelled ``html``, using semantic markup and synthetic layouts."""
    settings = settings or ExtractorSettings()
    sample, sample_size = _sample_pages(pages.select("html"), settings.sample_pages)
    layouts_per_page = math.ceil(settings.layouts / max(sample_size, 1))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        for batch in batches:
            for key, html in zip(
                batch["key"].to_pylist(), iter_texts(batch["html"]), strict=True
            ):
                if semantic_text := extract_semantic_main_text(html):
                    yield html, semantic_text
                words = [
                    word[:40] for word in " ".join(Dom([html]).texts.values()).split()
                ]
                rng = random.Random(key)
                for _ in range(layouts_per_page if words else 0):
                    layout = RandomLayout(words, rng)
                    yield layout.html, layout.text

    return materialize(
        map_to_rows(sample, generate_examples, "html string, text string")
    )


def fit_extractor(
    labelled_pages: DataFrame, settings: ExtractorSettings | None = None
) -> Extractor:
    """Train an extractor on a bounded sample of pages with their ``html`` and main ``text``, one block per line.

    A node is labelled positive if its subtree contains one of those blocks. Null text means that a page has no main
    text. Pages without HTML are ignored and duplicate pages count once.
    """
    settings = settings or ExtractorSettings()

    def build_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for key, html, text in zip(
                keys, iter_texts(batch["html"]), iter_texts(batch["text"]), strict=True
            ):
                dom = Dom([html])
                leaves = list(dom.texts)
                is_main = np.zeros(len(dom))
                alignment = SequenceMatcher(
                    None, list(dom.texts.values()), text.split("\n")
                )
                for start, _, count in alignment.get_matching_blocks():
                    is_main[leaves[start : start + count]] = 1
                features = dom.features()
                vectors = pa.ListArray.from_arrays(
                    np.arange(len(dom) + 1) * len(features), features.T.ravel()
                )
                sort_keys = random_keys(len(dom), key).view(np.int64)
                yield pa.record_batch(
                    {
                        "order": sort_keys,
                        "features": vectors,
                        "label": dom.below(is_main) > 0,
                    }
                )

    sample, _ = _sample_pages(labelled_pages.select("html", "text"), settings.max_pages)
    nodes = sample.mapInArrow(
        build_training_rows, "order long, features array<float>, label boolean"
    )
    sampled_nodes = nodes.orderBy("order").limit(settings.max_nodes).toArrow()
    if not len(sampled_nodes):
        return Extractor(None)
    feature_matrix = np.ascontiguousarray(to_matrix(sampled_nodes["features"]).T)
    return Extractor(
        fit_boosted_trees(
            feature_matrix, sampled_nodes["label"].to_numpy(), settings.boosting
        )
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> tuple[DataFrame, int]:
    """Return the distinct non-empty pages with the lowest hash ``key``, and their count. Only the keys are sorted."""
    keyed = pages.filter("html <> ''").withColumn("key", F.xxhash64(*pages.columns))
    sampled_keys = Lookup(
        keyed.select("key").distinct().orderBy("key").limit(max_pages)
    )
    return (
        sampled_keys.attach(keyed, ["key"], "semi").dropDuplicates(["key"]),
        sampled_keys.rows.count(),
    )
