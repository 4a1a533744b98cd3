"""Compact a log table's closed daily partitions so that it stays clustered for lookups despite small appends."""

import math
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.operators.joins import Lookup
from flowsieve.session import run_in_parallel
from flowsieve.sources.tables import REWRITES_DIR, AppendTable

TARGET_FILE_BYTES = 256 << 20
DAYS_PER_BATCH = 8


def recluster_log(
    spark: SparkSession,
    log_table: str,
    cutoff_date: date,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Rewrite partitions before ``cutoff_date`` that have new rows into sorted files, and return their dates.

    Each day's files then cover consecutive ranges of destination and subscriber. A rewrite is committed only if its row
    count and checksum match the original. Concurrent reads and appends are safe, as is a failure at any point.
    """
    table = AppendTable.open(spark, log_table)
    closed_days = [
        day for day in map(date.fromisoformat, table.partitions()) if day < cutoff_date
    ]
    changed_days = [day for day in closed_days if table.has_new_loads(day)]

    def write_clustered(rows: DataFrame, stored_bytes: int, output_dir: str) -> None:
        clustered_df = table.layout.cluster(
            rows, math.ceil(stored_bytes / target_file_bytes)
        ).drop(table.layout.partition)
        clustered_df.sortWithinPartitions(*table.layout.order).write.parquet(output_dir)
        versions = rows.drop(table.layout.partition), spark.read.schema(
            clustered_df.schema
        ).parquet(f"{output_dir}/*.parquet")
        expected, actual = run_in_parallel(
            spark, [partial(_fingerprint, version) for version in versions]
        )
        if expected != actual:
            raise OSError(
                f"the rewrite in {output_dir} does not hold the rows that it should replace"
            )

    for days in batched(changed_days, DAYS_PER_BATCH):
        run_in_parallel(
            spark, [partial(table.rewrite, day, write_clustered) for day in days]
        )
    return changed_days


def get_row_positions(table: AppendTable) -> DataFrame:
    """Return all rows with a 1-based ``file_no`` per day and ``row_no`` per file, both null for unclustered rows."""
    partition_col = table.layout.partition
    df = table.read(
        extra=["_metadata.file_path AS file", "_metadata.row_index AS place"]
    )
    files_df = (
        df.filter(F.col("file").contains(f"/{REWRITES_DIR}/"))
        .select(partition_col, "file")
        .distinct()
    )
    file_no = (
        F.row_number()
        .over(Window.partitionBy(partition_col).orderBy("file"))
        .cast("long")
    )
    numbered_df = Lookup(files_df.select("file", file_no.alias("file_no"))).attach(
        df, ["file"], "left"
    )
    return numbered_df.selectExpr(
        *table.layout.schema.names,
        "file_no",
        "if(file_no IS NULL, NULL, place + 1) AS row_no",
    )


def _fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum. Null flags are hashed too, as xxhash64 skips nulls."""
    row_hash = F.xxhash64(*rows.columns, *[F.isnull(name) for name in rows.columns])
    return tuple(rows.select(F.count("*"), F.sum(row_hash.cast("decimal(20)"))).first())
