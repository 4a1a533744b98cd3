"""The anomalies table and its quarantine table for alerts with missing required values."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.times import format_wire_time, utc_date
from flowsieve.session import cached, run_in_parallel
from flowsieve.sources.layouts import (
    ANOMALY_RECORD_FIELDS,
    ANOMALY_REQUIRED_COLUMNS,
    build_daily_layout,
)
from flowsieve.sources.tables import AppendTable, SnapshotTable


def to_alerts(flagged_df: DataFrame) -> DataFrame:
    """Filter to anomalous rows, apply the table's column names, and add the processing time and partition dates."""
    time_columns = {
        "processing_time": format_wire_time("current_timestamp()"),
        "ingest_date": utc_date("current_timestamp()"),
        "window_date": utc_date("window_start"),
    }
    return (
        flagged_df.filter("is_anomaly = 1")
        .withColumnRenamed("num_records", "records")
        .withColumns(time_columns)
    )


class _BaseAnomalyTable[Table: (AppendTable, SnapshotTable)]:
    def __init__(
        self, spark: SparkSession, path: str, kind: type[Table], partition_column: str
    ):
        self.table = kind.create(
            spark,
            path,
            build_daily_layout(
                partition_column, ANOMALY_RECORD_FIELDS, *ANOMALY_REQUIRED_COLUMNS
            ),
        )
        self.quarantine = kind.create(
            spark,
            f"{self.table.root.path}_quarantine",
            build_daily_layout(partition_column, ANOMALY_RECORD_FIELDS),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*ANOMALY_RECORD_FIELDS)

    def _store(
        self, flagged_df: DataFrame, write: Callable[[Table, DataFrame], None]
    ) -> None:
        is_valid = self.table.layout.has_required_values()
        with cached(to_alerts(flagged_df)) as alerts:
            # Alerts are sparse, so rebalance to avoid writing a small file for every input partition.
            writes = [
                partial(
                    write,
                    table,
                    alerts.filter(condition).hint("rebalance", table.layout.partition),
                )
                for table, condition in (
                    (self.table, is_valid),
                    (self.quarantine, ~is_valid),
                )
            ]
            run_in_parallel(alerts.sparkSession, writes)


class AnomalyLog(_BaseAnomalyTable[AppendTable]):
    """Append-only alert table, partitioned by ingest date. Created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, AppendTable, "ingest_date")

    def append(self, flagged_df: DataFrame, load_id: str | None = None) -> None:
        """Append the anomalous rows of ``flagged_df``. Idempotent per ``load_id``."""
        self._store(flagged_df, partial(AppendTable.append, load_id=load_id))


class AnomalySnapshot(_BaseAnomalyTable[SnapshotTable]):
    """Table of alerts from the latest run over the history, partitioned by window date. Created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SnapshotTable, "window_date")

    def replace(self, flagged_df: DataFrame) -> None:
        """Overwrite the previous snapshot with the anomalous rows of ``flagged_df``."""
        self._store(flagged_df, SnapshotTable.replace)
