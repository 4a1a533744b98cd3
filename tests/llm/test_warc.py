"""Tests for reading and writing WARC archives. All pages and malformed records are synthetic."""

import gzip
import io
from pathlib import Path

import pytest

from flowsieve.llm import queries
from flowsieve.llm.warc import (
    WarcSettings,
    find_archives,
    page_catalog,
    read_warc,
    write_warc,
)
from flowsieve.llm.warc_format import FormatError, decode_records, http_payload
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    random_text,
    table,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nA\r\n, \r\n0\r\nyou\r\n0\r\nTrailer: x\r\n\r\n"
)
DECODED_BODY = b"hello, \r\n0\r\nyou"


def make_warc_record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(
    name: str, message: bytes = CHUNKED_RESPONSE, total: int | None = None
) -> list[bytes]:
    response_fields = (
        f"WARC-Record-ID: {name}",
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    continuation_fields = "WARC-Type: continuation", f"WARC-Segment-Origin-ID: {name}"
    return [
        make_warc_record(message[:20], *response_fields, "WARC-Segment-Number: 1"),
        make_warc_record(
            message[20:55], *continuation_fields, "WARC-Segment-Number: 2"
        ),
        make_warc_record(
            message[55:],
            *continuation_fields,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total or len(message)}",
        ),
    ]


def test_decodes_chunked_body_using_chunk_sizes():
    assert http_payload(CHUNKED_RESPONSE) == DECODED_BODY
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain") == b"5\r\nplain"


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nhello\r\n",
        b"9\r\nhello\r\n0\r\n\r\n",
        b"-1\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunked_body(body):
    with pytest.raises(FormatError):
        http_payload(CHUNKED_HEADERS + body)


def test_oversized_content_length_raises_format_error():
    with pytest.raises(FormatError):
        list(
            decode_records(
                io.BufferedReader(
                    io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % 10**17)
                )
            )
        )


def test_reassembles_out_of_order_segments_across_files_and_reports_faults(
    spark, tmp_path, small_batches
):
    complete, missing_middle, missing_first, missing_last = map(
        segments, ("good", "gap", "headless", "endless")
    )
    malformed = [
        *segments("short", total=999),
        *segments("garbled", CHUNKED_HEADERS + b"not a chunk size\r\n"),
    ]
    (tmp_path / "a b.warc").write_bytes(
        b"".join(
            [
                complete[2],
                complete[1],
                missing_middle[0],
                missing_middle[2],
                *missing_first[1:],
                *missing_last[:2],
            ]
        )
    )
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*malformed[::-1], complete[1], complete[0]]))
    )
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"as is", "WARC-Record-ID: whole")
        + make_warc_record(b"0123456789")[:-9]
    )
    assert_same_rows(
        collect_tuples(
            read_warc(find_archives(spark, f"{tmp_path}/*.warc*")),
            "record_id",
            "payload",
            "fault",
        ),
        [
            ("good", DECODED_BODY, None),
            ("whole", b"as is", None),
            *[
                (name, None, "missing_segment")
                for name in ("gap", "headless", "endless")
            ],
            ("short", None, "wrong_length"),
            ("garbled", None, "bad_chunks"),
            (None, None, "damaged_file"),
        ],
    )


def test_edge_case_pages_round_trip_with_small_chunks_segments_and_files(spark, folder):
    pages = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n",
        *(random_text(n, n) for n in range(1, 90)),
    ]
    rows = [
        (n, None if n % 2 else "http://example.org/a b\r\nX: é", html)
        for n, html in enumerate(pages)
    ]
    archives = write_warc(
        table(spark, rows, PAGE_SCHEMA),
        folder,
        WarcSettings(200, 33, file_bytes=50_000),
    )
    records = read_warc(archives)
    assert archives.count() > 3 and records.filter("n_segments > 1").count() > 50
    assert sorted(collect_tuples(records, "page_id", "url", "payload", "fault")) == [
        (n, url and "http://example.org/a%20b%0D%0AX:%20é", (html or "").encode(), None)
        for n, url, html in rows
    ]
    assert gzip.decompress(min(Path(folder).glob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: "
    )


@pytest.mark.parametrize("path", ["small_batches", "nothing_is_small"])
def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, folder, request, path
):
    request.getfixturevalue(path)
    rows = [
        (9, "u", "é" * 50),
        (4, "u", "é" * 50),
        (7, "u", "é" * 50),
        (1, "u", "x" * 99),
        (2, "u", "x" * 99),
    ]
    rows += [
        (5, None, None),
        (6, None, ""),
        (None, None, "lone"),
        (10, "u", "y" * 40_000),
        (11, "u", "y" * 40_000),
    ]
    catalog = page_catalog(
        read_warc(write_warc(table(spark, rows + rows, PAGE_SCHEMA), folder))
    )
    assert_same_rows(
        collect_tuples(catalog, "page_id", "payload_bytes", "record_type", "refers_to"),
        [
            *[
                (n, size, "response", None)
                for n, size in [(4, 100), (1, 99), (2, 99), (5, 0), (6, 0), (None, 4)]
            ],
            *[(9, 100, "revisit", 4), (7, 100, "revisit", 4)],
            *[(10, 40_000, "response", None), (11, 40_000, "revisit", 10)],
        ],
    )


def test_empty_input_produces_empty_archive(spark, folder):
    assert (
        page_catalog(
            read_warc(write_warc(table(spark, [], PAGE_SCHEMA), folder))
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.warc_round_trip(spark, sample_dir), queries.PAGE_CATALOG_SQL, sample_dir
    )
