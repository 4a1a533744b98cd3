"""Read and write token ids as length-delimited, checksummed binary records with an offset index.

A dataset is a directory of shards plus a Parquet ``manifest`` that lists them in order. All numbers are little-endian.

    NAME.records   per record: uint64 length, uint32 length checksum, payload, uint32 payload checksum
    payload        uint8 bytes per token id (2 or 4), uint8 doc_id presence flag, int64 doc_id, token ids
    NAME.index     three int64 per record: byte offset, size including framing, token offset within the shard

Checksums are masked CRC-32 values (rotated and offset), so they stay effective on data that itself contains CRCs.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.llm.encoding import Encoder
from flowsieve.llm.tasks import (
    FILE_BUFFER_BYTES,
    SharedBroadcast,
    attempt_file_name,
    create_file,
    iter_rows,
    map_to_rows,
    open_file,
    limit_arrow_batch_size,
)
from flowsieve.sources.storage import Location

RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

MASK_OFFSET = 0xA282EAD8
SEEKS_PER_BATCH = 512

_HEAD = "<QI"
_TAIL = "<I"
_PAYLOAD_HEAD = "<B?q"
_INDEX_ENTRY = "<3q"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_OFFSET) & 0xFFFFFFFF


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write one record per row to a new directory, sorted by ``doc_id``.

    Each task streams one range partition to one shard. Spark chooses the shard count unless ``shards`` is set. Writing
    the manifest commits the dataset. Returns the manifest: ``shard, name, n_records, n_tokens, start``.

    Null or empty text produces a record containing only ``end_id``. Duplicate rows are preserved, rows with the same
    id are ordered by text hash, and null ids sort first. Empty input produces an empty manifest.
    """
    target = Location(docs.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    root = target.qualified
    encoder_broadcast = SharedBroadcast(Encoder(tokenizer_path, end_id))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = encoder_broadcast.get()
        name = attempt_file_name()
        bytes_per_id = encoder.dtype.itemsize
        n_records = 0
        n_tokens = 0
        offset = 0
        with create_file(f"{root}/{name}.records") as data_file, create_file(
            f"{root}/{name}.index"
        ) as index_file:
            while batch is not None:
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    encoder.encode(batch["text"]),
                    strict=True,
                ):
                    record = _frame_record(
                        struct.pack(
                            _PAYLOAD_HEAD, bytes_per_id, doc_id is not None, doc_id or 0
                        )
                        + ids
                    )
                    data_file.write(record)
                    index_file.write(
                        struct.pack(_INDEX_ENTRY, offset, len(record), n_tokens)
                    )
                    n_records, n_tokens, offset = (
                        n_records + 1,
                        n_tokens + len(ids) // bytes_per_id,
                        offset + len(record),
                    )
                batch = next(batches, None)
        yield TaskContext.get().partitionId(), name, n_records, n_tokens

    # The source partition id is the last sort key, so heavily duplicated rows can be spread across shards.
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    partitioned = (
        rows.repartitionByRange(shards, *sort_keys)
        if shards
        else rows.repartitionByRange(*sort_keys)
    )
    shard_stats = map_to_rows(
        partitioned.sortWithinPartitions(*sort_keys),
        write_shard,
        "shard int, name string, n_records long, n_tokens long",
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    limit_arrow_batch_size(docs.sparkSession)
    shard_stats.withColumn("start", token_offset).write.parquet(f"{root}/manifest")
    return read_manifest(docs.sparkSession, root)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest, which has one row per shard. ``start`` is the total token count of all preceding shards."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_token_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each shard sequentially. A corrupt or truncated shard fails the job.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as uint32 values.
    """
    root = Location(spark, dataset_dir).qualified

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in iter_rows(batches):
            path = f"{root}/{shard['name']}.records"
            token_offset = shard["start"]
            with pa.BufferedInputStream(open_file(path), FILE_BUFFER_BYTES) as stream:
                for _ in range(shard["n_records"]):
                    doc_id, ids = _read_record(stream, path)
                    yield doc_id, token_offset, len(ids), ids.tobytes()
                    token_offset += len(ids)

    return map_to_rows(_shard_tasks(spark, root), read_shards, RECORD_SCHEMA)


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each record's shard ``name``, ``offset`` and ``size`` in bytes, and global token offset ``start``."""
    root = Location(spark, dataset_dir).qualified
    entry_bytes = struct.calcsize(_INDEX_ENTRY)

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            with open_file(f"{root}/{shard['name']}.index") as stream:
                if stream.size() != shard["n_records"] * entry_bytes:
                    raise OSError(
                        f"the index of {shard['name']} does not match the manifest"
                    )
                while entries := stream.read(entry_bytes << 16):
                    offset, size, token_offset = (
                        np.frombuffer(entries, "<i8").reshape(-1, 3).T
                    )
                    columns = {
                        "offset": offset,
                        "size": size,
                        "start": token_offset + shard["start"],
                    }
                    yield pa.record_batch(
                        {"name": pa.repeat(shard["name"], len(offset)), **columns}
                    )

    return _shard_tasks(spark, root).mapInArrow(
        read_entries, "name string, offset long, size long, start long"
    )


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Return the rows of ``read_token_records`` in a random order determined only by ``seed``.

    Only index entries are sorted; each record is then fetched by offset.
    """
    root = Location(spark, dataset_dir).qualified

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entries = iter_rows(batches)
        while entry_batch := list(islice(entries, SEEKS_PER_BATCH)):
            records_by_start = {}
            for name, shard_entries in groupby(
                sorted(entry_batch, key=lambda row: row["start"]),
                lambda row: row["name"],
            ):
                with open_file(path := f"{root}/{name}.records") as shard:
                    for entry in shard_entries:
                        doc_id, ids = _read_record(
                            pa.BufferReader(
                                shard.read_at(entry["size"], entry["offset"])
                            ),
                            path,
                        )
                        records_by_start[entry["start"]] = (
                            doc_id,
                            entry["start"],
                            len(ids),
                            ids.tobytes(),
                        )
            yield from (records_by_start[entry["start"]] for entry in entry_batch)

    return map_to_rows(
        read_index(spark, root).orderBy(
            SeededRandom(seed, "start").bits("order"), "start"
        ),
        fetch_records,
        RECORD_SCHEMA,
    )


def _shard_tasks(spark: SparkSession, root: str) -> DataFrame:
    manifest = read_manifest(spark, root)
    return manifest.repartition(max(manifest.count(), 1))


def _frame_record(payload: bytes) -> bytes:
    header = struct.pack(
        _HEAD, len(payload), masked_checksum(struct.pack("<Q", len(payload)))
    )
    return header + payload + struct.pack(_TAIL, masked_checksum(payload))


def _read_record(stream: pa.NativeFile, path: str) -> tuple[int | None, np.ndarray]:
    def read_and_verify(size: int) -> bytes:
        data = stream.read(size)
        if stream.read(struct.calcsize(_TAIL)) != struct.pack(
            _TAIL, masked_checksum(data)
        ):
            raise OSError(f"damaged record in {path}")
        return data

    payload = read_and_verify(int.from_bytes(read_and_verify(8), "little"))
    bytes_per_id, has_doc_id, doc_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )
    return doc_id if has_doc_id else None, ids.astype("<u4")
