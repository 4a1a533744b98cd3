"""Table layouts: the schema, partition column and file sort order of each stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.schemas import (
    DATE,
    DOUBLE,
    FEATURE_FIELDS,
    FLOW_FIELDS,
    INPUT_FIELDS,
    LONG,
    STRING,
    TIMESTAMP,
    WINDOW_PAIR_FIELDS,
    build_schema,
)

LOOKUP_SORT_COLUMNS = ("dst_ip", "subscriber_id")


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout. Non-nullable fields of ``schema`` are required.

    A keyed table keeps the row with the highest ``version`` per ``key``; ``removed`` names its soft-delete flag column.
    With ``buckets``, the partition column is a hash of the key, so a lookup reads a single partition.
    """

    schema: StructType
    partition: str
    order: tuple[str, ...] = LOOKUP_SORT_COLUMNS
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    removed: str | None = None
    buckets: int | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, filling missing optional columns with null.

        Parquet does not enforce NOT NULL constraints, so a null in a required column fails the query here.
        """
        if self.buckets:
            df = df.withColumn(
                self.partition, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))
            )
        input_cols, select_exprs = set(df.columns), []
        for field in self.schema:
            if field.name not in input_cols and not field.nullable:
                raise ValueError(f"the required column {field.name} is missing")
            expr = f"cast({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('null in the required column {field.name}'))"
            select_exprs.append(f"{expr} AS {field.name}")
        return df.selectExpr(*select_exprs)

    def has_required_values(self) -> Column:
        not_null_checks = [
            f"{field.name} IS NOT NULL" for field in self.schema if not field.nullable
        ]
        return F.expr(" AND ".join(not_null_checks) or "true")

    def cluster(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Range-partition by the partition and sort columns so that lookups can skip most output files.

        A hash of the row and its source partition salts the range key, so a heavily skewed pair can span many files.
        """
        salted_df = df.withColumn(
            "_tiebreak", F.xxhash64(F.spark_partition_id(), *df.columns)
        )
        range_cols = self.partition, *self.order, "_tiebreak"
        clustered_df = (
            salted_df.repartitionByRange(num_files, *range_cols)
            if num_files
            else salted_df.repartitionByRange(*range_cols)
        )
        return clustered_df.drop("_tiebreak")

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write sorted, partitioned Parquet files to a new directory."""
        sorted_df = self.conform(df).sortWithinPartitions(self.partition, *self.order)
        sorted_df.write.partitionBy(self.partition).parquet(output_dir)

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, metadata: dict) -> Layout:
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in metadata.items()
        }
        return cls(**kwargs | {"schema": StructType.fromJson(metadata["schema"])})


LOG_RECORD_FIELDS = {
    **FLOW_FIELDS,
    "duration": DOUBLE,
    "publish_time": TIMESTAMP,
    "processing_time": TIMESTAMP,
}
FEATURE_RECORD_FIELDS = {
    "feature_id": LONG,
    **WINDOW_PAIR_FIELDS,
    **FEATURE_FIELDS,
    "processing_time": TIMESTAMP,
}
ANOMALY_RECORD_FIELDS = {
    **WINDOW_PAIR_FIELDS,
    "unique_ips": LONG,
    "unique_ports": LONG,
    "records": LONG,
    **INPUT_FIELDS,
    "score": DOUBLE,
    "processing_time": STRING,
}
ANOMALY_REQUIRED_COLUMNS = ("processing_time", "subscriber_id", "dst_ip")


def build_daily_layout(date_col: str, fields: dict, *required_cols: str) -> Layout:
    """Build a layout partitioned by ``date_col`` and sorted for lookups by destination."""
    return Layout(
        build_schema({**fields, date_col: DATE}, (date_col, *required_cols)), date_col
    )


LOG_LAYOUT = build_daily_layout("ingest_date", LOG_RECORD_FIELDS, "subscriber_id")
FEATURE_LAYOUT = build_daily_layout(
    "ingest_date", FEATURE_RECORD_FIELDS, "subscriber_id"
)
ANOMALY_LAYOUT = build_daily_layout(
    "ingest_date", ANOMALY_RECORD_FIELDS, *ANOMALY_REQUIRED_COLUMNS
)
