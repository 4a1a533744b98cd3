"""Order-dependent operations that avoid sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.joins import Lookup
from flowsieve.session import materialize

SLICE_COLUMN = "_slice"
ROWS_PER_TASK = 5_000_000

# 1-based positions of the two middle values among n sorted values. They are equal if n is odd.
MEDIAN_POSITIONS = {"lower_middle": "(n + 1) DIV 2", "upper_middle": "n DIV 2 + 1"}


def _over_clause(partition_by: Sequence[str], order_by: str | None = None) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(version_cols)})) AS _row"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(*keys, "_row.*")
        .selectExpr(*df.columns)
    )


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition on ``order_by`` into similarly sized slices and add the partition ID as ``SLICE_COLUMN``.

    Rows with equal sort keys share a slice, so aggregate them first. The range boundaries are sampled;
    materializing the result keeps them stable across later uses and retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def add_running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """For each named SQL expression, add its inclusive running sum and its group total, ``<name>_total``.

    Sums are grouped by non-null ``keys`` and ordered by ``order_by``, which must be unique within a group and
    consistent with ``SLICE_COLUMN``. Each slice is summed independently and offset by the subtotals of the
    preceding slices, so the only window over a whole group has one row per slice.
    """
    subtotals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()]
    )
    offsets = subtotals.selectExpr(
        *keys,
        SLICE_COLUMN,
        *[
            f"sum({name}) {_over_clause(keys, SLICE_COLUMN)} - {name} AS _before_{name}"
            for name in sums
        ],
        *[f"sum({name}) {_over_clause(keys)} AS {name}_total" for name in sums],
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(F.expr(expr)).over(slice_window) + F.col(f"_before_{name}")
        for name, expr in sums.items()
    }
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN])
        .withColumns(running_sums)
        .drop(*[f"_before_{name}" for name in sums])
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute exact quantiles: each non-null group's size ``n`` and its values at the named ascending positions.

    Each position is a 1-based SQL expression in ``n``; values in ``value_col`` must be finite. The first pass builds
    a histogram with log-scale bins of width 0.001. The second sorts only the bins that contain a requested
    position, range-partitioning them if any has more than ``rows_per_task`` rows.
    """
    magnitude = f"coalesce(floor((ln(abs({value_col})) + 750) * 1000), 0)"
    binned = df.selectExpr(
        *keys, value_col, f"bigint(signum({value_col})) * {magnitude} AS _bin"
    )
    bin_keys = [*keys, "_bin"]
    target_bins = Lookup(
        binned.groupBy(*bin_keys)
        .agg(F.count("*").alias("_size"))
        .selectExpr(
            "*",
            f"sum(_size) {_over_clause(keys, '_bin')} - _size AS _below",
            f"sum(_size) {_over_clause(keys)} AS n",
        )
        .filter(
            " OR ".join(
                f"({position}) - _below BETWEEN 1 AND _size"
                for position in positions.values()
            )
        )
    )
    value_counts = (
        target_bins.attach(binned, bin_keys)
        .groupBy(*bin_keys, "_below", "n", value_col)
        .agg(F.count("*").alias("_copies"))
    )
    if target_bins.rows.filter(F.col("_size") > rows_per_task).isEmpty():
        ranked = value_counts.selectExpr(
            "*", f"sum(_copies) {_over_clause(bin_keys, value_col)} AS _rank"
        )
    else:
        ranked = add_running_sums(
            assign_range_slices(value_counts, *keys, value_col),
            bin_keys,
            [value_col],
            {"_rank": "_copies"},
        )
    quantile_exprs = [
        f"min(if(_below + _rank >= {position}, {value_col}, NULL)) AS {name}"
        for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*map(F.expr, quantile_exprs))


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's size ``n``, its two middle values and their mean, ``median``."""
    return compute_order_statistics(df, keys, value_col, MEDIAN_POSITIONS).withColumn(
        "median", F.expr("(lower_middle + upper_middle) / 2")
    )
