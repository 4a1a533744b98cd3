"""Encoding and decoding of WARC 1.1 records (ISO 28500) and chunked HTTP/1.1 messages (RFC 9112)."""

import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
READ_BYTES = 1 << 24


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + CRLF
        + CRLF
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record."""
    while line := stream.readline(READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record begins here")
        fields = _read_fields(stream)
        length = parse_unsigned_int(fields.get("content-length"))
        if length is None or len(block := _read_up_to(stream, length)) < length:
            raise FormatError("the record's length is missing or wrong")
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked transfer encoding. Chunk extensions and trailers are skipped."""
    stream = io.BytesIO(message)
    stream.readline()
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while header := re.fullmatch(
        rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        if (size := int(header[1], 16)) == 0:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            break
    raise FormatError("broken chunked framing")


def parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file size."""
    chunks = []
    while chunk := stream.read(min(length, READ_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``Name: value`` headers up to the first empty line. An indented line continues the previous header."""
    fields, name = {}, ""
    while line := stream.readline(READ_BYTES).rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
