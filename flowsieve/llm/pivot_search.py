"""Exact top-k inner product search that prunes candidates using precomputed distances to pivots.

By the triangle inequality, d(q, x) >= |d(q, p) - d(x, p)| for every pivot p. The largest of these lower bounds gives
an upper bound on the score, because dot(q, x) = (|q|^2 + |x|^2 - d(q, x)^2) / 2. Based on Micó, Oncina and Vidal,
"A new version of the nearest-neighbour approximating and eliminating search algorithm" (1994).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.tasks import SharedBroadcast
from flowsieve.session import materialize

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
MAX_SQUARED_LENGTH = 9e18

# Relative floating-point tolerance. Bounds are relaxed by this much, so rounding can add work but never drop a result.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for pivot selection and block size.

    ``pivots`` pivots are selected from a sample of ``sample_rows`` candidates. Each task holds about ``block_rows``
    queries and ``block_rows`` candidates.
    """

    pivots: int = 32
    sample_rows: int = 2048
    block_rows: int = 4096


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Returns null if any component is null, non-finite or too large."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < 1e18),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings | None = None,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product, excluding the query's own id.

    Both inputs have ``vec_id`` and an integer ``vector``. Both are split into blocks, and each task searches one
    candidate block for one query block, so neither input has to be broadcast or held in memory in full.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped,
    as are vectors whose norm could overflow a 64-bit score. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    settings = settings or SearchSettings()
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim, candidate_dim)
    sample = (
        candidates.orderBy(F.xxhash64("vec_id")).limit(settings.sample_rows).toArrow()
    )
    broadcast_pivots = SharedBroadcast(
        select_farthest_pivots(_pad_vectors(sample["vector"], dim), settings.pivots)
    )

    def search_block(query_rows: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((0, 3), np.int64)]
        if len(query_rows) and len(block):
            table = PivotTable(
                block["vec_id"].to_numpy(),
                _pad_vectors(block["vector"], dim),
                broadcast_pivots.get(),
            )
            for query_id, query in zip(
                query_rows["vec_id"].to_numpy(),
                _pad_vectors(query_rows["vector"], dim),
                strict=True,
            ):
                ids, scores = table.search(query, k, without=query_id)
                results.append(
                    np.column_stack([np.full(len(ids), query_id), ids, scores])
                )
        return pa.table(
            list(np.concatenate(results).T), ["query_id", "vec_id", "score"]
        )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_rows: int,
        other_block_col: str,
        num_other_rows: int,
    ):
        num_blocks, num_other_blocks = (
            max(1, math.ceil(n / settings.block_rows))
            for n in (num_rows, num_other_rows)
        )
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return replicated.groupBy("query_block", "candidate_block")

    top_k_per_block = (
        group_by_block_pair(
            queries, "query_block", query_count, "candidate_block", candidate_count
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                candidate_count,
                "query_block",
                query_count,
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_k_per_block.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal: each is the sampled vector farthest from those already selected."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < num_pivots and min_distances.max(initial=0) > 0:
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, _distances(sample, sample[pivot_indices[-1]])
        )
    return sample[pivot_indices]


class PivotTable:
    """A block of integer vectors and their distances to each pivot. ``evaluated`` counts the exact scores computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._pivots = pivots
        self._squared_lengths = np.square(vectors, dtype=float).sum(axis=1)
        self._distances = np.stack([_distances(vectors, pivot) for pivot in pivots])
        self._farthest = self._distances.max()
        self.evaluated = 0

    def search(
        self, query: np.ndarray, k: int, without: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores in descending score order, excluding the id ``without``.

        Candidates are scored in growing batches, in descending order of upper bound, until the next bound is below the
        k-th score. A candidate whose bound equals that score is still evaluated, since it may win the tie-break.
        """
        bounds = self._score_bounds(query)
        pending = np.argsort(-bounds)
        pending = pending[self._ids[pending] != without]
        ids = self._ids[:0]
        scores = np.zeros(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_scores = self._vectors[rows] @ query
            self.evaluated += len(rows)
            if len(scores) == k:
                rows = rows[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self._ids[rows]])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores

    def _score_bounds(self, query: np.ndarray) -> np.ndarray:
        query_distances = _distances(self._pivots, query)
        min_dist = np.zeros(len(self._ids))
        for candidate_distances, query_distance in zip(
            self._distances, query_distances, strict=True
        ):
            np.maximum(
                min_dist, np.abs(candidate_distances - query_distance), out=min_dist
            )
        min_dist = np.maximum(
            min_dist - ROUNDING_TOLERANCE * (self._farthest + query_distances.max()), 0
        )
        return (
            (self._squared_lengths + np.square(query, dtype=float).sum())
            * (1 + ROUNDING_TOLERANCE)
            - min_dist**2
        ) / 2


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = np.subtract(vectors, point, dtype=float)
    return np.sqrt(np.einsum("ij,ij->i", difference, difference))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_length = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & (squared_length < MAX_SQUARED_LENGTH)
    )
    return materialize(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _pad_vectors(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    lists = column.combine_chunks()
    vectors = np.zeros((len(lists), dim), np.int64)
    vectors[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return vectors
