"""Shared helpers for loading query inputs from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.store import load_model, load_models
from flowsieve.session import ensure_min_partitions
from flowsieve.sources.dataset import read_table


def messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the broker messages with enough partitions to parse them on every core."""
    return ensure_min_partitions(read_table(spark, sf_dir, "flow_messages"))


def read_flow_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw collector lines with enough partitions to parse them on every core."""
    return ensure_min_partitions(read_table(spark, sf_dir, "flow_lines"))


def load_serving_model(spark: SparkSession, sf_dir: str) -> Autoencoder:
    return load_model(read_table(spark, sf_dir, "model_weights"))


def load_saved_models(spark: SparkSession, sf_dir: str) -> dict[str, Autoencoder]:
    return load_models(read_table(spark, sf_dir, "model_weights"))
