"""Predicates and helpers shared across operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.schemas import INPUT_FIELDS


def double_literal(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def are_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite, and false otherwise."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
            for name in names
        )
    )


def has_complete_inputs() -> Column:
    """Check that all nine model inputs of a feature row are non-null and finite."""
    return are_finite(*INPUT_FIELDS)


def widen_to_decimal(byte_count: str) -> str:
    """Build SQL that casts a byte count to decimal, so that outliers cannot fail a job by overflowing a sum."""
    return f"cast({byte_count} AS DECIMAL(20))"


def narrow_to_long(*names: str) -> list[str]:
    """Build SQL that casts sums of ``widen_to_decimal`` values back to BIGINT, yielding null on overflow."""
    return [f"try_cast({name} AS BIGINT) AS {name}" for name in names]


def with_pushdown_barrier(**columns: Column | str) -> Column:
    """Project the named columns through a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which can evaluate
    an expensive one many times. Filters on generated columns are never pushed below the generator.
    """
    fields = []
    for name, value in columns.items():
        fields += [F.lit(name), F.expr(value) if isinstance(value, str) else value]
    return F.inline(F.array(F.named_struct(*fields)))
