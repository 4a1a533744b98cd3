"""A MinHash LSH forest, stored as a table of sorted leaves.

Each tree is a trie over a few digits of every set's MinHash signature. Two sets with Jaccard similarity s match on a
digit with probability s, so they share a tree's node at depth k with probability s^k. Based on Bawa, Condie and
Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.texts import random_keys
from flowsieve.session import materialize

DIGIT = np.dtype("<u2")

# Only nodes with more leaves than this affect depth selection. If a single pair could affect it, the forest would
# be biased towards the trees that miss that pair.
CROWDED_LEAVES = 64


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds pairs at or above similarity ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 20
    height: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self._suffices([1] * self.trees):
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    @property
    def digits(self) -> int:
        return self.trees * self.height

    @property
    def least_depth(self) -> int:
        """The minimum tree depth: one less than the largest uniform depth that meets the recall target, at least 1.

        The extra level lets shallower trees compensate for deeper ones.
        """
        return max(
            1,
            max(
                k for k in range(1, self.height + 1) if self._suffices([k] * self.trees)
            )
            - 1,
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature digits for a candidate pair.

        A pair at the similarity threshold fails this check with probability at most 1% of the allowed miss rate.
        """
        n, s = self.digits, self.threshold
        cdf = accumulate(math.comb(n, k) * s**k * (1 - s) ** (n - k) for k in range(n))
        return sum(probability <= 0.01 * (1 - self.recall) for probability in cdf)

    def signatures(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature, one row of ``digits`` values, for each non-empty set of 64-bit hashes."""
        values = (np.concatenate(hash_sets) >> 32).astype(np.uint32)
        starts = np.cumsum([0, *map(len, hash_sets[:-1])])
        multipliers = random_keys(self.digits, self.seed).astype(np.uint32) | 1
        return np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        ).astype(DIGIT)

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build the trie leaves (``tree``, ``path``, ``doc_id``) from ``signature``, pruning those that cannot match.

        Leaves are range-partitioned and sorted by path, which spreads even the largest node across tasks and keeps a
        node's leaves adjacent. A leaf cannot match unless it shares a ``least_depth``-digit prefix with a neighbour.
        """
        path_bytes = self.height * DIGIT.itemsize
        min_prefix_bytes = self.least_depth * DIGIT.itemsize

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = pc.binary_slice(batch["path"], 0, min_prefix_bytes)
                # Always keep the first and last leaf, since each may match a neighbour outside this batch.
                same_prefix = np.r_[
                    True,
                    pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(
                        zero_copy_only=False
                    ),
                    True,
                ]
                yield batch.filter(same_prefix[:-1] | same_prefix[1:])

        paths = F.array(
            *[
                F.substring("signature", tree * path_bytes + 1, path_bytes)
                for tree in range(self.trees)
            ]
        )
        leaves = signatures.select(F.posexplode(paths).alias("tree", "path"), "doc_id")
        return materialize(
            leaves.orderBy("tree", "path", "doc_id").mapInArrow(prune, leaves.schema)
        )

    def crowding(self, leaves: DataFrame) -> dict[tuple[int, int], float]:
        """Estimate the pairwise comparison cost of nodes larger than ``CROWDED_LEAVES``, per tree and depth."""
        depths = F.explode(F.sequence(F.lit(self.least_depth), F.lit(self.height)))
        prefix = F.substring("path", 1, F.col("depth") * DIGIT.itemsize)
        nodes = (
            leaves.withColumn("depth", depths)
            .groupBy("tree", "depth", F.xxhash64(prefix))
            .count()
        )
        costs = (
            nodes.filter(F.col("count") > CROWDED_LEAVES)
            .groupBy("tree", "depth")
            .agg(F.sum(F.pow("count", 2)))
        )
        return {(tree, depth): cost for tree, depth, cost in costs.collect()}

    def ascend(self, costs: Mapping[tuple[int, int], float]) -> list[int]:
        """Choose the number of prefix digits that must match in each tree.

        Starting from full paths, greedily remove one digit from the prefix that adds the fewest comparisons until
        the recall target is met. Trees skewed by boilerplate therefore keep longer prefixes.
        """
        depths = [self.height] * self.trees

        def marginal_cost(tree: int) -> tuple[float, int]:
            return (
                costs.get((tree, depths[tree] - 1), 0)
                - costs.get((tree, depths[tree]), 0),
                -depths[tree],
            )

        while not self._suffices(depths):
            depths[
                min(
                    (
                        tree
                        for tree, depth in enumerate(depths)
                        if depth > self.least_depth
                    ),
                    key=marginal_cost,
                )
            ] -= 1
        return depths

    def node_of_leaf(self, depths: Sequence[int]) -> Column:
        """Return the hash of a leaf's ancestor node at the depth chosen for its tree."""
        prefix_bytes = F.lit(list(depths))[F.col("tree")] * DIGIT.itemsize
        return F.xxhash64("tree", F.substring("path", 1, prefix_bytes))

    def nodes_of_signature(self, depths: Sequence[int]) -> Column:
        """Return an array of a signature's ``node_of_leaf`` hashes, one per tree."""
        width = self.height * DIGIT.itemsize
        prefixes = [
            F.substring("signature", tree * width + 1, k * DIGIT.itemsize)
            for tree, k in enumerate(depths)
        ]
        return F.array(
            *[F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes)]
        )

    def _suffices(self, depths: Sequence[int]) -> bool:
        return math.prod(1 - self.threshold**depth for depth in depths) <= 0.99 * (
            1 - self.recall
        )
