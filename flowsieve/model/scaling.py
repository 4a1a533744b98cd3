"""The model's nine input features, either raw or min-max scaled to the training ranges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flowsieve.functions.values import double_literal, has_complete_inputs
from flowsieve.schemas import INPUT_FIELDS


@dataclass(frozen=True)
class InputRanges:
    """The minimum and maximum value of each input.

    Min-max scaling is used instead of standardization because the decoder cannot produce negative values.
    """

    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def fit(cls, features: DataFrame) -> InputRanges:
        """Compute the ranges over complete rows. All bounds are zero if there are no such rows."""
        bound_exprs = [
            f"coalesce(double({agg_func}({name})), 0D)"
            for agg_func in ("min", "max")
            for name in INPUT_FIELDS
        ]
        bounds = tuple(
            features.filter(has_complete_inputs()).selectExpr(*bound_exprs).first()
        )
        return cls(bounds[: len(INPUT_FIELDS)], bounds[len(INPUT_FIELDS) :])

    @classmethod
    def from_tensors(cls, tensors: dict[str, np.ndarray]) -> InputRanges:
        return cls(
            tuple(tensors["input.low"].tolist()), tuple(tensors["input.high"].tolist())
        )

    def to_tensors(self) -> dict[str, np.ndarray]:
        return {"input.low": np.array(self.low), "input.high": np.array(self.high)}

    def bounds(self) -> list[tuple[str, float, float]]:
        return list(zip(INPUT_FIELDS, self.low, self.high, strict=True))


def input_values(ranges: InputRanges | None) -> dict[str, str]:
    """Build SQL for each input as a double. Scaled values are not clipped, and a zero-width range scales to 0."""
    if ranges is None:
        return {name: f"double({name})" for name in INPUT_FIELDS}
    return {
        name: (
            f"({name} - {double_literal(low)}) / {double_literal(high - low)}"
            if high > low
            else "0D"
        )
        for name, low, high in ranges.bounds()
    }


def split_input_vectors(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split features into complete rows, with an unscaled ``inputs`` array added, and incomplete rows."""
    vector_sql = f"array({', '.join(input_values(None).values())}) AS inputs"
    return features.filter(has_complete_inputs()).selectExpr(
        "*", vector_sql
    ), features.filter(~has_complete_inputs())


def normalize(features: DataFrame, ranges: InputRanges) -> DataFrame:
    """Return complete rows with scaled inputs, flagged ``out_of_range`` if any input is outside its range."""
    out_of_range_sql = " OR ".join(
        f"{name} < {double_literal(low)} OR {name} > {double_literal(high)}"
        for name, low, high in ranges.bounds()
    )
    return features.filter(has_complete_inputs()).selectExpr(
        f"* EXCEPT ({', '.join(INPUT_FIELDS)})",
        *[f"{expr} AS {name}" for name, expr in input_values(ranges).items()],
        f"{out_of_range_sql} AS out_of_range",
    )
