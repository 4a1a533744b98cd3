"""Shared utilities for Arrow tasks: broadcast objects, row grouping, output batching and file I/O."""

import gc
import pickle
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INPUT_BATCH_BYTES = 2 << 20
OUTPUT_BATCH_BYTES = 4 << 20
FILE_BUFFER_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Spark's default suits narrow rows. On text data it uses hundreds of MB of buffers per task with no benefit.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, INPUT_BATCH_BYTES)


class SharedBroadcast:
    """A bounded-size object that is broadcast once per executor and cached in its Python workers.

    Unlike a plain broadcast, it also serializes the object's code, so executors do not need this package installed.
    """

    def __init__(self, value: object):
        self._slot = SparkSession.active().sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self):
        cache = self._slot.value
        if "value" not in cache:
            # A reused worker may still hold broadcast objects from earlier jobs in reference cycles.
            gc.collect()
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields rows, buffering its output into size-limited batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows, strict=True)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            estimated_bytes += 64 * len(row) + sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if estimated_bytes >= OUTPUT_BATCH_BYTES:
                yield to_record_batch(rows)
                rows, estimated_bytes = [], 0
        if rows:
            yield to_record_batch(rows)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 128
) -> Iterator[dict]:
    """Yield rows as dictionaries, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def iter_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal integer ``key_cols``. The caller must keep group sizes bounded.

    For many small groups this is much cheaper than ``applyInArrow``, which opens a stream per group.
    """
    buffered, current_key = [], None
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            if buffered and (start or (keys[0] != current_key).any()):
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
        current_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def attempt_file_name() -> str:
    """Generate a file name that is unique across tasks and task attempts.

    Writers return their file names as rows, and Spark commits the output of only one attempt per task. Files from
    failed or discarded speculative attempts are therefore never listed, and no file needs renaming or overwriting.
    """
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing in an existing directory on shared storage."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=FILE_BUFFER_BYTES
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
