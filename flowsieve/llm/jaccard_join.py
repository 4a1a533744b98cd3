"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents with identical n-gram sets are deduplicated to one representative.
2. An LSH forest assigns potentially similar representatives to the same nodes.
3. In nodes too large for one task, one exact comparison per document builds anchor clusters (see ``flocks``). Pairs
   within a cluster need no further comparison.
4. For the remaining pairs, a node is split into parts of bounded size and compared in tiles of two parts. This spreads
   it over many tasks, and pairs are only generated within a tile. Each pair is owned by the first tree containing it.
5. Tiles are prefiltered by signature, and the remaining candidates are verified exactly against the texts.

Words are whitespace-delimited and case-insensitive, and n-grams are compared by 64-bit hash. A text with fewer than
n words is a single n-gram. Null texts and texts without words match nothing. Rows with a null ``doc_id`` are ignored;
rows with the same ``doc_id`` are treated as one document, using the text with the lowest hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.documents import deduplicate_by_id, exclude_doc_ids
from flowsieve.llm.flocks import (
    AnchorClusters,
    build_anchor_clusters,
    empty_anchor_clusters,
)
from flowsieve.llm.lsh_forest import DIGIT, LshForest
from flowsieve.llm.tasks import map_to_rows, to_matrix, iter_groups
from flowsieve.llm.texts import iter_ngram_sets, ngram_sets, text_batches
from flowsieve.operators.components import connected_components
from flowsieve.operators.joins import Lookup, disable_broadcast
from flowsieve.session import materialize

TILE_KEY = ("tree", "node", "low", "high")

_PAIRS_PER_BATCH = 1 << 13
_NGRAMS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    Each part of a node holds at most about ``part_documents`` documents and ``part_ngrams`` n-grams. These two limits
    bound task memory and do not affect the result.
    """

    ngram_words: int = 5
    forest: LshForest = field(default_factory=LshForest)
    part_documents: int = 512
    part_ngrams: int = 200_000


class _Candidates(NamedTuple):
    """Document sketches, representatives, anchor clusters, and the tiles left to verify, joined with their texts."""

    sketches: DataFrame
    sets: DataFrame
    flocks: AnchorClusters
    tiles: DataFrame


def similarity_classes(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold with it, including exact duplicates.
    A class is a connected component of the link graph, identified by its lowest ``doc_id``.
    """
    settings = settings or JoinSettings()
    return _compute_classes(
        docs, settings, closeness=(1 + settings.forest.threshold) / 2
    )


def duplicate_classes(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return ``similarity_classes`` without ``n_links``, which avoids comparing documents linked to the same anchor."""
    settings = settings or JoinSettings()
    return _compute_classes(docs, settings, closeness=settings.forest.threshold).drop(
        "n_links"
    )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings | None = None
) -> tuple[DataFrame, DataFrame]:
    """List the linked pairs of representatives and map each document to its representative.

    Returns (``left_id``, ``right_id``, ``jaccard``) and (``doc_id``, ``representative``). A group of n distinct
    near-duplicates has up to n²/2 pairs; ``similarity_classes`` counts them without listing them.
    """
    settings = settings or JoinSettings()

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, *TILE_KEY):
            left, right, jaccard = _verify_pairs(tile, settings)
            low_ids, high_ids = np.sort(
                tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0
            )
            yield pa.record_batch(
                {"left_id": low_ids, "right_id": high_ids, "jaccard": jaccard}
            )

    sketches, representatives, _, tiles = _generate_candidates(
        docs, settings, closeness=None
    )
    duplicated = Lookup(
        representatives.filter("copies > 1").selectExpr(
            "fingerprint", "doc_id AS first"
        )
    )
    members = duplicated.attach(
        sketches.select("doc_id", "fingerprint"), ["fingerprint"], "left"
    )
    return (
        tiles.mapInArrow(list_pairs, "left_id long, right_id long, jaccard double"),
        members.selectExpr("doc_id", "coalesce(first, doc_id) AS representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest ``doc_id`` in each class. Rows with a null id are kept."""
    return deduplicate_by_id(
        exclude_doc_ids(
            docs, duplicate_classes(docs, settings).filter("doc_id <> class_id")
        )
    )


def _compute_classes(
    docs: DataFrame, settings: JoinSettings, closeness: float
) -> DataFrame:
    """Compute classes and link counts. Documents with similarity >= ``closeness`` to one anchor count as linked."""

    def compute_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for tile in iter_groups(batches, *TILE_KEY):
            left, right, _ = _verify_pairs(tile, settings)
            ids = tile["doc_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            rows = np.column_stack(
                [
                    ids,
                    ids[_label_components(len(tile), left, right)],
                    link_counts.astype(np.int64),
                ]
            )
            yield from rows[link_counts > 0].tolist()

    sketches, representatives, clusters, tiles = _generate_candidates(
        docs, settings, closeness
    )
    edges = materialize(
        map_to_rows(tiles, compute_tile_edges, "a long, b long, links long").union(
            clusters.stars()
        )
    )
    components = materialize(connected_components(edges))
    class_ids = Lookup(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    classes = class_ids.attach(components, ["component"]).selectExpr(
        "node AS doc_id", "class_id"
    )
    link_totals = edges.groupBy(F.col("a").alias("doc_id")).agg(
        F.sum("links").alias("links")
    )
    linked = Lookup(
        representatives.join(disable_broadcast(classes), "doc_id", "left")
        .join(disable_broadcast(link_totals), "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS links",
        )
        .filter("links > 0")
    )
    non_empty = linked.attach(
        sketches.filter("ngrams > 0").select("doc_id", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return non_empty.unionByName(
        sketches.filter("ngrams = 0").select("doc_id"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(links, 0) AS n_links",
    )


def _generate_candidates(
    docs: DataFrame, settings: JoinSettings, closeness: float | None
) -> _Candidates:
    """Generate join candidates. If ``closeness`` is None, skip anchor clustering so every pair falls in a tile."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    ).dropna(subset="doc_id")
    sketches = materialize(_compute_sketches(texts, settings))
    first_doc = F.min(F.struct("doc_id", "text_hash", "ngrams", "signature")).alias(
        "first"
    )
    grouped = (
        sketches.filter("ngrams > 0")
        .groupBy("fingerprint")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    deduped = materialize(grouped.select("fingerprint", "first.*", "copies"))

    node_docs = _assign_nodes(deduped.drop("fingerprint"), settings.forest)
    oversized = Lookup(
        node_docs.groupBy("node").agg(_load(settings)).filter("load > 1")
    )
    if closeness is None or oversized.is_empty:
        clusters = empty_anchor_clusters(docs.sparkSession)
    else:
        clusters = build_anchor_clusters(
            oversized.attach(node_docs, ["node"]),
            texts,
            settings.ngram_words,
            closeness,
        )

    tiles = materialize(
        _screen(_assign_tiles(clusters.mark(node_docs), settings), settings.forest)
    )
    doc_keys = Lookup(tiles.select("doc_id", "text_hash").distinct())
    tile_texts = (
        doc_keys.attach(texts, ["doc_id", "text_hash"], "semi")
        .drop("text_hash")
        .dropDuplicates(["doc_id"])
    )
    return _Candidates(
        sketches,
        deduped,
        clusters,
        _partition_by_tile(tiles.join(disable_broadcast(tile_texts), "doc_id")),
    )


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = list(
                zip(
                    batch["doc_id"].to_pylist(),
                    batch["text_hash"].to_pylist(),
                    strict=True,
                )
            )
            for row_slice, text_batch in text_batches(batch["text"]):
                doc_sets = ngram_sets(text_batch, settings.ngram_words)
                non_empty = [ngrams for ngrams in doc_sets if len(ngrams)]
                signatures = iter(
                    settings.forest.signatures(non_empty) if non_empty else ()
                )
                for key, ngrams in zip(keys[row_slice], doc_sets, strict=True):
                    signature = next(signatures).tobytes() if len(ngrams) else b""
                    yield *key, xxhash.xxh3_128_digest(ngrams), len(ngrams), signature

    df = map_to_rows(
        texts,
        sketch_batches,
        "doc_id long, text_hash long, fingerprint binary, ngrams long, signature binary",
    )
    first_sketch = F.min(F.struct(*df.columns[1:])).alias("sketch")
    return df.groupBy("doc_id").agg(first_sketch).select("doc_id", "sketch.*")


def _assign_nodes(representatives: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per representative and shared ``node``, with the representative's nodes in ``earlier`` trees."""
    leaves = forest.plant(representatives)
    depths = forest.ascend(forest.crowding(leaves))
    leaves = leaves.select("tree", forest.node_of_leaf(depths).alias("node"), "doc_id")

    # A node with the same members as a node in an earlier tree owns no pairs. Two XOR checksums identify the members.
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(salt), "doc_id")).alias(f"members_{salt}")
        for salt in (0, 1)
    ]
    nodes = leaves.groupBy("tree", "node").agg(F.count("*").alias("size"), *checksums)
    distinct = (
        nodes.filter("size > 1")
        .groupBy("members_0", "members_1")
        .agg(F.min_by("node", "tree").alias("node"))
    )

    joined = (
        Lookup(distinct)
        .attach(leaves, ["node"], "semi")
        .join(disable_broadcast(representatives), "doc_id")
    )
    return materialize(
        joined.withColumn(
            "earlier", F.slice(forest.nodes_of_signature(depths), 1, F.col("tree"))
        )
    )


def _load(settings: JoinSettings) -> Column:
    """Return an aggregate for the fractional number of parts needed to hold a group of representatives."""
    return F.greatest(
        F.count("*") / settings.part_documents, F.sum("ngrams") / settings.part_ngrams
    ).alias("load")


def _assign_tiles(node_docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per representative and tile, with its anchor cluster appended to its ``earlier`` nodes.

    The largest cluster in an oversized node gets its own parts, which are paired with the remaining parts but not with
    each other. A node that contains nothing but one cluster produces no tiles, regardless of its size.
    """
    loads = node_docs.groupBy("node", "anchor").agg(_load(settings))
    largest = F.max(
        F.when(F.col("anchor").isNotNull(), F.struct("load", "anchor"))
    ).alias("main")
    nodes = (
        loads.groupBy("node")
        .agg(largest, F.sum("load").alias("load"))
        .filter("load > 1 OR load = main.load")
    )
    layout = nodes.selectExpr(
        "node",
        "main.anchor AS main",
        "ceil(main.load) AS inner",
        "ceil(load - coalesce(main.load, 0)) AS outer",
    )
    n_inner = F.coalesce("inner", F.lit(0))
    n_outer = F.coalesce("outer", F.lit(1))
    is_inner = F.col("anchor") == F.col("main")
    id_hash = F.xxhash64("doc_id")
    n_tiles = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    cluster_key = F.xxhash64(F.col("anchor").isNull(), F.coalesce("anchor", "doc_id"))
    return (
        Lookup(layout)
        .attach(node_docs, ["node"], "left")
        .filter(n_tiles > 0)
        .withColumn("earlier", F.array_append("earlier", cluster_key))
        .withColumn(
            "part",
            F.when(is_inner, n_outer + F.pmod(id_hash, n_inner)).otherwise(
                F.pmod(id_hash, n_outer)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("anchor", "main", "inner", "outer", "other")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "doc_id")


def _screen(tiles: DataFrame, forest: LshForest) -> DataFrame:
    """Keep only the documents with at least one pair in their tile that passes the size and signature filters."""
    min_agreement = forest.least_agreement

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right = _owned_pairs(tile)
        sizes = tile["ngrams"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), DIGIT
        ).reshape(len(tile), -1)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            a = left[start : start + _PAIRS_PER_BATCH]
            b = right[start : start + _PAIRS_PER_BATCH]
            size_ok = (
                np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
                >= forest.threshold
            )
            needs_check = size_ok & ~(is_candidate[a] & is_candidate[b])
            a, b = a[needs_check], b[needs_check]
            signature_ok = (
                np.count_nonzero(signatures[a] == signatures[b], axis=1)
                >= min_agreement
            )
            is_candidate[a[signature_ok]] = is_candidate[b[signature_ok]] = True
        return tile.drop_columns("signature").filter(is_candidate)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.concat_batches,
            batched(map(filter_tile, iter_groups(batches, *TILE_KEY)), 64),
        )

    return _partition_by_tile(tiles).mapInArrow(
        filter_partition, tiles.drop("signature").schema
    )


def _owned_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that only this tile is responsible for comparing."""
    part = tile["part"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    is_owned = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    for nodes in to_matrix(tile["earlier"]).T:
        is_owned &= nodes[left, None] != nodes[right]
    rows, cols = np.nonzero(is_owned)
    return left[rows], right[cols]


def _verify_pairs(
    tile: pa.RecordBatch, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard similarities of the tile's pairs that meet the threshold."""
    doc_sets = list(iter_ngram_sets(tile["text"], settings.ngram_words))
    (left, right), sizes = _owned_pairs(tile), tile["ngrams"].to_numpy()
    intersection_sizes = _intersection_counts(doc_sets)[left, right]
    jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    is_linked = jaccard >= settings.forest.threshold
    return left[is_linked], right[is_linked], jaccard[is_linked]


def _intersection_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        is_shared[codes]
    ]
    batch_ids, cols = np.divmod(
        (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[is_shared[codes]]],
        _NGRAMS_PER_BATCH,
    )
    counts = np.zeros((len(sets), len(sets)), np.int32)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), cols[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], cols[in_batch]] = 1
        np.add(counts, incidence @ incidence.T, out=counts, casting="unsafe")
    return counts


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` rows with the lowest row index in its connected component."""
    labels = np.arange(count)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
