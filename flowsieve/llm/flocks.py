"""Resolve most pairs in a large group of near-duplicates with one exact comparison per document.

Each document in an oversized LSH forest node is compared with an anchor, a document that is central to the group.
Documents similar enough to the same anchor form a cluster, which needs no pairwise comparisons:

- If they meet the link threshold, they belong to the same connected component through the anchor.
- If they are within half the maximum link distance, any two of them are directly linked, because Jaccard distance
  obeys the triangle inequality. Their links can then be counted without enumerating the pairs.

Anchor selection affects how much work is saved, not what counts as a link.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.texts import iter_ngram_sets
from flowsieve.operators.joins import Lookup
from flowsieve.session import create_small_df

_MEMBERS_SCHEMA = "doc_id long, anchor long, weight long"


class AnchorClusters:
    """Document-to-anchor assignments. A document has at most one anchor; an anchor need not be in its own cluster."""

    def __init__(self, members: DataFrame):
        self._members = Lookup(members)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``anchor`` of each ``doc_id``, or null if the document is not in a cluster."""
        return self._members.attach(df, ["doc_id"], "left").drop("weight")

    def stars(self) -> DataFrame:
        """Return an edge from each member ``a`` to its anchor ``b``. ``links`` sums the other members' copy counts."""
        totals = Lookup(
            self._members.rows.groupBy("anchor").agg(F.sum("weight").alias("total"))
        )
        with_totals = totals.attach(self._members.rows, ["anchor"])
        return with_totals.selectExpr(
            "doc_id AS a", "anchor AS b", "total - weight AS links"
        )


def empty_anchor_clusters(spark: SparkSession) -> AnchorClusters:
    return AnchorClusters(create_small_df(spark, [], _MEMBERS_SCHEMA))


def build_anchor_clusters(
    node_docs: DataFrame, texts: DataFrame, ngram_words: int, threshold: float
) -> AnchorClusters:
    """Cluster the documents whose Jaccard similarity to their anchor is at least ``threshold``.

    ``node_docs`` has one row per document (``doc_id``, ``text_hash``, ``copies``) and oversized ``node``, with that
    node's ``load``. Documents are ranked by the total load of their nodes, and each is anchored to the highest-ranked
    document it shares a node with. ``texts`` (``doc_id``, ``text_hash``, ``text``) may contain duplicate rows.
    """
    doc_cols = ["doc_id", "text_hash", "copies"]
    # A document has at most one node per tree, so the collected lists stay small.
    ranked = node_docs.groupBy(*doc_cols).agg(
        F.sum(F.ceil("load")).alias("rank"), F.collect_list("node").alias("node")
    )
    ranked = ranked.withColumn("node", F.explode("node"))
    top_ranked = F.expr(
        "max(struct(rank, doc_id AS anchor, text_hash AS anchor_hash)) AS best"
    )
    anchors = Lookup(ranked.groupBy("node").agg(top_ranked).select("node", "best.*"))
    best = (
        anchors.attach(node_docs, ["node"])
        .groupBy(*doc_cols)
        .agg(F.max(F.struct("rank", "anchor")).alias("best"))
    )
    assignments = Lookup(
        best.selectExpr("doc_id", "text_hash", "best.anchor", "copies AS weight")
    )

    as_anchors = texts.selectExpr(
        "doc_id AS anchor", "text_hash AS anchor_hash", "text AS anchor_text"
    )
    anchor_texts = Lookup(
        anchors.attach(as_anchors, ["anchor", "anchor_hash"], "semi").dropDuplicates(
            ["anchor"]
        )
    )
    pairs = anchor_texts.attach(
        assignments.attach(texts, ["doc_id", "text_hash"]), ["anchor"]
    )

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, first_rows, inverse = np.unique(
                batch["anchor"].to_numpy(), return_index=True, return_inverse=True
            )
            anchor_sets = list(
                iter_ngram_sets(batch["anchor_text"].take(first_rows), ngram_words)
            )
            doc_sets = iter_ngram_sets(batch["text"], ngram_words)
            mask = [
                _jaccard(ngrams, anchor_sets[i]) >= threshold
                for ngrams, i in zip(doc_sets, inverse, strict=True)
            ]
            yield batch.select(["doc_id", "anchor", "weight"]).filter(mask)

    return AnchorClusters(
        pairs.mapInArrow(filter_by_similarity, _MEMBERS_SCHEMA).distinct()
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)
