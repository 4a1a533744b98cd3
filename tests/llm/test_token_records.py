import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flowsieve.llm import queries
from flowsieve.llm.encoding import Encoder, tokenizer_file
from flowsieve.llm.token_records import (
    masked_checksum,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests import plain
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, table

TOKENIZER_PATH = tokenizer_file(queries.TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(TOKENIZER_PATH, 2)
FRAGMENTS = [*"ab1 \n\t'.é漢  　\x85\x1c", "'s", "'ll", "  ", " the", "<|endoftext|>"]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]


@settings(deadline=None, database=None, max_examples=1_000)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == list(map(ids_of, texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["It's  A test,\nreally.", " ", None, "end"]
    assert encode_texts(Encoder(path, 2), texts) == [
        ids_of(text, Tokenizer.from_file(path)) for text in texts
    ]


def test_edge_case_and_duplicate_rows_round_trip_in_order_across_shards(
    spark, folder, small_batches
):
    rows = [
        (None, "no id"),
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "again")] * 3,
    ]
    rows += [(100 + n, random_text(n, n)) for n in range(40)] + [
        (2**63 - 1, random_text(60_000, 0))
    ]
    assert (
        write_token_records(
            table(spark, rows[::-1]), folder, TOKENIZER_PATH, 2, shards=4
        ).count()
        == 4
    )
    expected = [ids_of(text) for _, text in rows]
    actual = sorted(
        collect_tuples(read_token_records(spark, folder)), key=lambda row: row[1]
    )
    assert actual == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids, offset in zip(
            rows, expected, accumulate(map(len, expected), initial=0), strict=False
        )
    ]

    shuffled = collect_tuples(read_shuffled(spark, folder, seed=1))
    assert shuffled != actual and sorted(shuffled, key=lambda row: row[1]) == actual
    assert (
        shuffled
        == collect_tuples(read_shuffled(spark, folder, seed=1))
        != collect_tuples(read_shuffled(spark, folder, 2))
    )


def test_files_match_documented_binary_layout(spark, folder):
    write_token_records(table(spark, [(7, "a")]), folder, TOKENIZER_PATH, end_id=70_000)
    payload = struct.pack("<B?q2I", 4, True, 7, ids_of("a")[0], 70_000)
    length = struct.pack("<Q", len(payload))
    record = b"".join(
        part + struct.pack("<I", masked_checksum(part)) for part in (length, payload)
    )
    assert next(Path(folder).glob("*.records")).read_bytes() == record
    assert next(Path(folder).glob("*.index")).read_bytes() == struct.pack(
        "<3q", 0, len(record), 0
    )
    # The CRC-32 of these digits is CBF43926; rotated right by 15 bits it is 724D97E8.
    assert masked_checksum(b"123456789") == (0x724D97E8 + 0xA282EAD8) % 2**32


@pytest.mark.parametrize(
    "damage",
    [lambda b: b"\x01" + b[1:], lambda b: b[:25] + b"\xff" + b[26:], lambda b: b[:-3]],
)
def test_corrupt_record_raises_on_read(spark, folder, damage):
    write_token_records(
        make_documents_df(spark, ["some words here"]), folder, TOKENIZER_PATH, 2
    )
    (shard,) = Path(folder).glob("*.records")
    shard.write_bytes(damage(shard.read_bytes()))
    with pytest.raises(PythonException, match="damaged record"):
        read_token_records(spark, folder).collect()


def test_ignores_failed_attempt_files_and_rejects_overwrite(spark, folder):
    write_token_records(make_documents_df(spark, ["a", "b"]), folder, TOKENIZER_PATH, 2)
    Path(folder, "part-000000-lost.records").write_bytes(b"half a record")
    assert read_token_records(spark, folder).count() == 2
    with pytest.raises(FileExistsError):
        write_token_records(make_documents_df(spark, ["c"]), folder, TOKENIZER_PATH, 2)


def test_empty_input_writes_no_records(spark, folder):
    assert (
        write_token_records(
            make_documents_df(spark, []), folder, TOKENIZER_PATH, 2
        ).count()
        == 0
    )
    assert (
        read_token_records(spark, folder).count()
        == read_shuffled(spark, folder, 0).count()
        == 0
    )


def test_query_returns_offset_length_and_checksum_per_document(spark, sample_dir):
    expected, offset = [], 0
    for row in sorted(
        plain.table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(collect_tuples(queries.token_records(spark, sample_dir))) == expected
