"""Write web pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import warc_format
from flowsieve.llm.tasks import (
    FILE_BUFFER_BYTES,
    attempt_file_name,
    create_file,
    iter_rows,
    map_to_rows,
    open_file,
)
from flowsieve.llm.warc_format import FormatError, parse_unsigned_int
from flowsieve.operators.joins import Lookup, disable_broadcast
from flowsieve.session import materialize
from flowsieve.sources.storage import Location

HEADER_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to string, content_type string"
RECORD_SCHEMA = f"{HEADER_SCHEMA}, n_segments long, payload binary, fault string"
SEGMENT_SCHEMA = f"origin string, number long, total_length long, header struct<{HEADER_SCHEMA}>, block binary"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


@dataclass(frozen=True)
class WarcSettings:
    """WARC writer settings: segment, HTTP chunk, file and minimum revisit payload sizes in bytes, plus gzip level."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 100
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    output_dir: str,
    settings: WarcSettings | None = None,
    date: datetime | None = None,
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as an HTTP response to gzipped WARC files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is written as a response
    and the rest as revisit records. Long responses are split into continuation records, which may span files.
    Returns the directory's Parquet ``manifest``, which lists the ``path`` of every file in the archive.

    Null html becomes an empty payload, a null url or id omits that header, and whitespace and control characters in
    urls are percent-encoded. Duplicate rows are written again with the same record id. Empty input produces no files.
    """
    settings, target = settings or WarcSettings(), Location(
        pages.sparkSession, output_dir
    )
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    root = target.qualified
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record
            for page in iter_rows(batches)
            for record in _encode_page_records(page, timestamp, settings)
        )
        record = next(records, None)
        while record is not None:
            with create_file(
                path := f"{root}/{attempt_file_name()}.warc.gz"
            ) as archive:
                while record is not None and archive.tell() < settings.file_bytes:
                    archive.write(
                        gzip.compress(record, settings.compression_level, mtime=0)
                    )
                    record = next(records, None)
            yield (path,)

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    dedup_candidates = payloads.filter(
        F.length("payload") >= settings.min_revisit_bytes
    )
    digest_counts = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    with_first_id = Lookup(digest_counts.filter("copies > 1").drop("copies")).attach(
        payloads, ["digest"], "left"
    )
    map_to_rows(with_first_id, write_files, "path string").write.parquet(
        f"{root}/manifest"
    )
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file matching ``pattern``, for archives that have no manifest."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files listed in ``path``, returning one ``RECORD_SCHEMA`` row per logical record.

    Files are streamed, and unsegmented records are never shuffled. Segments may appear in any file and order: they are
    grouped by origin id, sorted and deduplicated by segment number, and validated against the total length.
    ``payload`` is the de-chunked body for HTTP blocks, the raw content for other blocks, and null for revisits.

    Unrecoverable records have a ``fault`` instead of a payload: ``missing_segment``, ``wrong_length`` or
    ``bad_chunks``. A truncated or corrupt file yields the records read so far, plus one ``damaged_file`` row with the
    file path as its url.
    """
    files = archives.select("path").repartition(max(archives.count(), 1))

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path in (row["path"] for row in iter_rows(batches)):
            for fields, block in _scan(path):
                if fields is None:
                    yield *_parse_header(
                        {"warc-target-uri": path}
                    ), 0, None, "damaged_file"
                elif "warc-segment-number" not in fields:
                    yield _build_record(_parse_header(fields), [block])
                elif _segment_origin_id(fields) is None:
                    yield *_parse_header(fields), 1, None, "missing_segment"

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fields, block in (
            record for row in iter_rows(batches) for record in _scan(row["path"])
        ):
            if (
                fields
                and "warc-segment-number" in fields
                and (origin_id := _segment_origin_id(fields)) is not None
            ):
                total_length = parse_unsigned_int(
                    fields.get("warc-segment-total-length")
                )
                yield origin_id, parse_unsigned_int(
                    fields["warc-segment-number"]
                ), total_length, _parse_header(fields), block

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            _reassemble_segments(*group)
            for group in groupby(iter_rows(batches), lambda segment: segment["origin"])
        )

    sorted_segments = (
        map_to_rows(files, read_segments, SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    return map_to_rows(files, read_unsegmented, RECORD_SCHEMA).union(
        map_to_rows(sorted_segments, reassemble, RECORD_SCHEMA)
    )


def page_catalog(records: DataFrame) -> DataFrame:
    """Return the payload size and SHA-256 of each response and revisit, resolving revisits to their original response.

    Columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's
    ``page_id``), ``n_segments`` and ``fault``. Records are deduplicated, and unresolved values are null.
    """
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    metadata = records.selectExpr(
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        "n_segments",
        "fault",
        *payload_exprs,
    )
    deduplicated = materialize(metadata.distinct())
    responses, revisits = (
        deduplicated.filter(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )

    originals = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS first_id",
        "payload_bytes",
        "payload_digest",
    )
    originals = originals.join(
        disable_broadcast(revisits.select("refers_to").distinct()), "refers_to", "semi"
    )
    resolved = Lookup(originals).attach(
        revisits.drop("payload_bytes", "payload_digest"), ["refers_to"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "first_id AS refers_to",
        "n_segments",
        "fault",
    )


def _record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment_number}')}>"


def _encode_page_records(
    page: dict, date: str, settings: WarcSettings
) -> Iterator[bytes]:
    record_id = _record_id(page["page_id"], page["digest"])
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", page["url"]
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["first_id"] not in (None, page["page_id"]):
        original_id = _record_id(page["first_id"], page["digest"])
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield warc_format.encode_record(response_fields | revisit_fields, HTTP_HEAD)
        return

    block = HTTP_HEAD + warc_format.encode_chunked(
        page["payload"], settings.chunk_bytes
    )
    size = settings.segment_bytes
    yield warc_format.encode_record(
        response_fields | {"WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(
                page["page_id"], page["digest"], segment_number
            ),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield warc_format.encode_record(
            continuation_fields, block[start : start + size]
        )


def _scan(path: str) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """Yield a file's records, then a sentinel with ``None`` fields if it is corrupt. Storage errors fail the task."""
    with open_file(path) as raw:
        stream = io.BufferedReader(raw, FILE_BUFFER_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from warc_format.decode_records(stream)
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error):
            yield None, b""


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get(
        "warc-segment-origin-id"
        if fields.get("warc-type") == "continuation"
        else "warc-record-id"
    )


def _parse_header(fields: dict[str, str]) -> tuple:
    page_id = fields.get("page-id", "")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(page_id) if is_valid_id else None,
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        fields.get("content-type"),
    )


def _reassemble_segments(origin_id: str, segments: Iterable[dict]) -> tuple:
    by_number = {segment["number"]: segment for segment in segments}
    header = (
        tuple(by_number[1]["header"].values())
        if 1 in by_number
        else _parse_header({"warc-record-id": origin_id})
    )
    n_segments = len(by_number)
    blocks = [segment["block"] for segment in by_number.values()]
    if (
        list(by_number) != list(range(1, n_segments + 1))
        or by_number[n_segments]["total_length"] is None
    ):
        return *header, n_segments, None, "missing_segment"
    if sum(map(len, blocks)) != by_number[n_segments]["total_length"]:
        return *header, n_segments, None, "wrong_length"
    return _build_record(header, blocks)


def _build_record(header: tuple, blocks: list[bytes]) -> tuple:
    _, record_type, *_, content_type = header
    payload = None if record_type == "revisit" else b"".join(blocks)
    fault = None
    if payload and (content_type or "").lower().startswith("application/http"):
        try:
            payload = warc_format.http_payload(payload)
        except FormatError:
            payload, fault = None, "bad_chunks"
    return *header, len(blocks), payload, fault
