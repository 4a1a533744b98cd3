"""Null-safe joins, and lookup tables that are broadcast only after their size has been measured."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.session import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_SALT = 500_000

# Size limits for the Bloom filter and skewed-key tables of a large lookup. They affect performance, never results.
BLOOM_FILTER_WORDS = 1 << 21
MAX_SKEWED_KEYS = 100_000

BLOOM_HASH_SHIFTS = (40, 46, 52)
_SAMPLED_ROWS_PER_SALT = 100


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional extra condition, keeping the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality hashes faster and is equivalent when the right key is not nullable.
    predicates = [
        f"{key} {'<=>' if right.schema[key].nullable else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    condition = F.expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data.

    Spark's size estimate from compressed files can be far too low.
    """
    return df.hint("merge")


def bloom_bitmask(key_hash: Column) -> Column:
    """Return the bitmask that a hash sets in its 64-bit word of a blocked Bloom filter."""
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64
        for shift in BLOOM_HASH_SHIFTS
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``lookup``, without shuffling ``df``. Matching rows are always kept."""
    key_hash = _key_hash(lookup, keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    mask = bloom_bitmask(key_hash)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run ``join_on`` as a salted shuffle join, giving each key one salt per ``rows_per_salt`` of its rows in ``df``.

    Skewed keys are detected by sampling. Only their ``lookup`` rows are replicated, once per salt.
    """
    key_hash = _key_hash(lookup, keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sampled = df.select(key_hash.alias("_heavy")).sample(fraction, seed=0)
    salt_counts = sampled.groupBy("_heavy").agg(
        F.ceil(F.count("*") / (fraction * rows_per_salt)).cast("int").alias("_salts")
    )
    skewed_keys = F.broadcast(
        checkpoint(
            salt_counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SKEWED_KEYS)
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.join(skewed_keys, key_hash == F.col("_heavy"), "left")
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_heavy", "_salts"
        )

    salted = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return join_on(
        salted, disable_broadcast(replicated_lookup), [*keys, "_salt"], how, where
    ).drop("_salt")


def _key_hash(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to their types in ``lookup``, so that both sides hash identically."""
    return F.xxhash64(
        *[F.col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    )


class Lookup:
    """A lookup table with a flat schema that is usually small but may grow with the data.

    The table is checkpointed and measured once. Up to ``broadcast_threshold`` bytes it is broadcast. Larger tables
    use a salted shuffle join to handle skewed keys, preceded by a Bloom filter for inner and semi joins.
    """

    def __init__(
        self, df: DataFrame, broadcast_threshold: int = BROADCAST_THRESHOLD_BYTES
    ):
        self.rows = checkpoint(df)
        length_exprs = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        row_bytes = " + ".join([f"{16 * len(df.columns)}L", *length_exprs])
        size_bytes = self.rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= broadcast_threshold

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Run ``join_on`` with this table as the right side of an inner, left, semi or anti join."""
        if self.is_small:
            return join_on(df, F.broadcast(self.rows), keys, how, where)
        if how == "inner" or how.endswith("semi"):
            df = apply_bloom_filter(df, self.rows, keys)
        return salted_join(df, self.rows, keys, how, where)
