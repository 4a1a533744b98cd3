"""Model persistence: a Parquet table with one row per model and tensor, plus the deployment schedule."""

from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.model.autoencoder import Autoencoder
from flowsieve.schemas import MODEL_TENSOR_SCHEMA
from flowsieve.session import create_small_df
from flowsieve.sources.storage import Location

SERVING, CANDIDATE = "serving", "candidate"

# About 400 models of a few kilobytes each. A larger table has to be read one model at a time.
MAX_TENSORS = 10_000

Tensors = dict[str, np.ndarray]


def _collect_tensors(weights: DataFrame) -> dict[str, Tensors]:
    rows = weights.limit(MAX_TENSORS + 1).collect()
    if len(rows) > MAX_TENSORS:
        raise ValueError(f"more than {MAX_TENSORS} tensors; load the models by name")
    tensors_by_model = defaultdict(dict)
    for row in rows:
        tensors_by_model[row.model_name][row.tensor_name] = np.array(
            row.weights, float
        ).reshape(row.dims)
    return dict(sorted(tensors_by_model.items()))


def _get_model_tensors(weights: DataFrame, name: str) -> Tensors:
    tensors_by_model = _collect_tensors(weights.filter(F.col("model_name") == name))
    if name not in tensors_by_model:
        raise KeyError(f"no saved model is named {name}")
    return tensors_by_model[name]


def load_model(weights: DataFrame, name: str = SERVING) -> Autoencoder:
    return Autoencoder(_get_model_tensors(weights, name))


def load_models(weights: DataFrame) -> dict[str, Autoencoder]:
    return {
        name: Autoencoder(tensors)
        for name, tensors in _collect_tensors(weights).items()
    }


class Deployment(NamedTuple):
    """A model deployment for windows starting at or after ``from_micros`` (epoch microseconds), or all if None.

    ``usual_score`` is the model's median score on normal traffic, used as the baseline for drift detection.
    """

    model_name: str
    from_micros: int | None
    usual_score: float | None


class ModelStore:
    """A model weights table in a shared directory. Models are saved atomically and are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._schedule = self.root / "_deployments"
        self._deployment = cache(
            lambda name: Deployment(**(self._schedule / name).read_json())
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MODEL_TENSOR_SCHEMA)
            .parquet(self.root.path)
            .select(*MODEL_TENSOR_SCHEMA.names)
        )

    def names(self) -> list[str]:
        """Return the sorted names of the models saved through this class."""
        return [
            name.removeprefix("model_name=")
            for name in self.root.names()
            if name.startswith("model_name=")
        ]

    def load(self, name: str = SERVING) -> Autoencoder:
        return load_model(self.read(), name)

    def load_tensors(self, name: str) -> Tensors:
        return _get_model_tensors(self.read(), name)

    def loss_history(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.root / "_loss_history" / name).path)

    def save(
        self, name: str, model: Autoencoder, loss_history: DataFrame | None = None
    ) -> None:
        self.save_tensors(name, model.tensors)
        if loss_history is not None:
            (self.root / "_loss_history" / name).create(
                loss_history.coalesce(1).write.parquet
            )

    def save_tensors(self, name: str, tensors: Mapping[str, np.ndarray]) -> None:
        if not name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                "a model name consists of letters, digits, hyphens and underscores"
            )
        rows = [
            (name, key, list(tensor.shape), tensor.ravel().tolist())
            for key, tensor in tensors.items()
        ]
        tensors_df = (
            create_small_df(self.spark, rows, MODEL_TENSOR_SCHEMA)
            .drop("model_name")
            .coalesce(1)
        )
        (self.root / f"model_name={name}").create(tensors_df.write.parquet)

    def deploy(
        self,
        name: str,
        from_micros: int | None = None,
        usual_score: float | None = None,
    ) -> None:
        """Deploy a saved model. Running streams pick it up in their next micro-batch."""
        if name not in self.names():
            raise KeyError(f"no saved model is named {name}")
        entry_path = self._schedule / f"{len(self._schedule.names()):09d}"
        entry_path.create_json(Deployment(name, from_micros, usual_score)._asdict())

    def deployments(self) -> list[Deployment]:
        """Return deployments in creation order. If several cover a window, the latest takes precedence."""
        return [self._deployment(name) for name in self._schedule.names()]
