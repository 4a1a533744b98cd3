"""Starting, awaiting and stopping the queries of a streaming job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.session import cached, overridden
from flowsieve.sources.storage import Location

AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Keep state off-heap, with changelog checkpointing so each micro-batch uploads only its changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so two queries must not override it concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """The running queries of one job. As a context manager, it stops them on exit."""

    queries: tuple[StreamingQuery, ...]

    @classmethod
    def of(cls, *job_factories: Callable[[], StreamJob]) -> StreamJob:
        """Start several jobs and combine them into one. If one fails to start, stop those already started."""
        job = cls(())
        try:
            for start_job in job_factories:
                job = cls(job.queries + start_job().queries)
        except BaseException:
            job.stop()
            raise
        return job

    def catch_up(self) -> None:
        """Block until all available input is processed and every window that it closes is written."""
        for query in self.queries:
            query.processAllAvailable()

    def await_termination(self) -> None:
        """Block until all queries terminate. If one fails, the others are stopped and its error is raised."""
        with self:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass

    def late_rows(self) -> int:
        """Count the pre-aggregated rows that recent micro-batches dropped for being behind the watermark."""
        progress = [batch for query in self.queries for batch in query.recentProgress]
        return sum(
            operator.numRowsDroppedByWatermark
            for batch in progress
            for operator in batch.stateOperators
        )

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.stop()


@dataclass(frozen=True)
class StreamSettings:
    """A job's checkpoint location, trigger, and Spark config overrides scoped to its queries.

    A job restarted with the same ``checkpoint_root`` resumes, open windows included, without losing
    or duplicating rows. ``trigger`` holds the arguments of ``DataStreamWriter.trigger``.
    """

    checkpoint_root: str
    trigger: Mapping[str, object] = field(default_factory=dict)
    conf: Mapping[str, str] = field(default_factory=ROCKSDB_STATE_CONF.copy)

    def to_files(
        self,
        df: DataFrame,
        name: str,
        folder: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> StreamJob:
        """Append a stream to a folder using Spark's exactly-once file sink, optionally partitioned by a column."""
        writer = df.writeStream.format(file_format).options(path=folder, **options)
        return self._start(
            df, name, writer.partitionBy(partition_by) if partition_by else writer
        )

    def for_each_load(
        self, df: DataFrame, name: str, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamJob:
        """Cache each non-empty micro-batch and pass it to ``batch_handler`` with a load id stable across retries."""
        metadata_path = (
            Location(df.sparkSession, self.checkpoint_root) / name / "metadata"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                # Counting also commits the state of a retried batch whose outputs are already stored.
                if batch.count():
                    batch_handler(
                        batch,
                        f"{name}-{metadata_path.read_json()['id']}-{batch_id:09d}",
                    )

        return self._start(df, name, df.writeStream.foreachBatch(process_batch))

    def chain(
        self, upstream: Callable[[], StreamJob], downstream: Callable[[], StreamJob]
    ) -> StreamJob:
        """Start a query and one that consumes its output. With the ``availableNow`` trigger, they run sequentially."""
        if self.trigger != AVAILABLE_NOW_TRIGGER:
            return StreamJob.of(upstream, downstream)
        upstream().await_termination()
        return downstream()

    def _start(self, df: DataFrame, name: str, writer: DataStreamWriter) -> StreamJob:
        writer = writer.outputMode("append").option(
            "checkpointLocation", f"{self.checkpoint_root}/{name}"
        )
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        with _QUERY_START_LOCK, overridden(df.sparkSession, self.conf):
            return StreamJob((writer.start(),))
