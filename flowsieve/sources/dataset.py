"""Read tables from a dataset directory, where each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve import schemas

TABLE_SCHEMAS = {
    "flow_log": schemas.FLOW_LOG_SCHEMA,
    "flow_messages": schemas.MESSAGE_SCHEMA,
    "flow_feed": schemas.MESSAGE_SCHEMA,
    "flow_lines": schemas.FLOW_LINE_SCHEMA,
    "feature_history": schemas.FEATURE_HISTORY_SCHEMA,
    "feature_labels": schemas.FEATURE_LABEL_SCHEMA,
    "model_weights": schemas.MODEL_TENSOR_SCHEMA,
    "geo_blocks": schemas.GEO_BLOCK_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
