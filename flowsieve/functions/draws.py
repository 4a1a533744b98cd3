"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, they give a row the same value regardless of partitioning or task retries.
Values generated with different tags are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


class SeededRandom:
    """Seeded random column generator for rows identified by the ``key`` columns."""

    def __init__(self, seed: int, *key: Column | str):
        self.seed = seed
        self.key = key

    def bits(self, tag: str) -> Column:
        """Return 64 pseudorandom bits."""
        return F.xxhash64(F.lit(self.seed).cast("long"), *self.key, F.lit(tag))

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from the open interval ``(low, high)``."""
        unit_uniform = (F.shiftrightunsigned(self.bits(tag), 12) + 0.5) / float(1 << 52)
        return low + unit_uniform * (high - low)

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return low + F.pmod(self.bits(tag), F.lit(high - low + 1))

    def choice(self, tag: str, options: list) -> Column:
        """Sample one of ``options``. The same tag selects the same index in lists of equal length."""
        return F.lit(options)[self.integer(tag, 0, len(options) - 1).cast("int")]

    def normal(self, tag: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{tag}.radius")))
        return radius * F.cos(self.uniform(f"{tag}.angle", 0.0, 2 * math.pi))
