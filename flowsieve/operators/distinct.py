"""Exact distinct counts combined with regular aggregates, safe for groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each supported aggregate to the function that merges its partial results.
_MERGE_FUNCTIONS = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}


@dataclass(frozen=True)
class DistinctAggregation:
    """A skew-resistant, two-stage aggregation that never collects a group's values in one partition.

    The first stage produces one row per group and distinct value, so a high-cardinality group is spread
    across all partitions; the second counts those rows. Each counted column gets its own rows, indexed
    by ``lane``, and measures are computed where ``lane = 0``. Both stages use map-side partial aggregation
    and also work on streaming DataFrames, where Spark does not support ``count_distinct``.

    ``counted`` maps an output name to the column whose distinct values are counted; ``measures`` maps an output
    name to an aggregate (``min``, ``max``, ``sum`` or ``count``) and the SQL expression it applies to.
    """

    counted: dict[str, str]
    measures: dict[str, tuple[str, str]]
    null_is_a_value: bool = True

    def __call__(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.finish(self.summarize(df, keys), keys)

    def summarize(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the first-stage partial aggregates. Summaries of separate loads can be stored and merged later."""
        column_index = F.expr(f"explode(sequence(0, {len(self.counted) - 1}))")
        distinct_exprs = [
            F.expr(f"if(lane = {i}, {name}, NULL) AS {name}")
            for i, name in enumerate(self.counted.values())
        ]
        agg_exprs = [
            F.expr(f"{agg_func}(if(lane = 0, {expr}, NULL)) AS {name}")
            for name, (agg_func, expr) in self.measures.items()
        ]
        exploded_df = df.withColumn("lane", column_index)
        group_cols = [*keys, "lane", *distinct_exprs]
        return (
            exploded_df.groupBy(*group_cols).agg(*agg_exprs)
            if agg_exprs
            else exploded_df.select(*group_cols).distinct()
        )

    def merge(self, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge a union of first-stage summaries into a single summary."""
        return summaries.groupBy(*keys, "lane", *self.counted.values()).agg(
            *self._merged_measures()
        )

    def finish(self, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the final aggregates: one row per group, with the distinct counts followed by the measures."""
        count_exprs = [
            F.expr(
                f"count_if(lane = {i}) AS {name}"
                if self.null_is_a_value
                else f"count({column}) AS {name}"
            )
            for i, (name, column) in enumerate(self.counted.items())
        ]
        return summary.groupBy(*keys).agg(*count_exprs, *self._merged_measures())

    def _merged_measures(self) -> list[Column]:
        return [
            F.expr(f"{_MERGE_FUNCTIONS[agg_func]}({name}) AS {name}")
            for name, (agg_func, _) in self.measures.items()
        ]
