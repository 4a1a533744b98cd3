"""All keys, tokens and passwords in this module are fake test data."""

import math
import random
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.secret_scan import redact, find_secret_spans, window_entropies
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    assert_matches_corpus_sql,
    make_documents_df,
    random_text,
)

HEX = "9f86d081884c7d659a2feaa0c55ad015"
RANDOM = "q7Zp3LmX9vKd2RtB8wYc5NfH1sGj"


def collect_secrets(spark, texts, **options) -> list[list[tuple[str, str]]]:
    spans = evaluate_column(spark, texts, find_secret_spans("text", **options))
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in text_spans]
        for text, text_spans in zip(texts, spans, strict=True)
    ]


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=60), st.integers(1, 12))
def test_incremental_entropies_match_brute_force(text, window):
    window_counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_detects_known_patterns_with_code_point_offsets(spark):
    cases = {
        "\U0001f600é 'API_Key' : 'abcdefgh' passwd=seven77": [("assign", "abcdefgh")],
        f"token={HEX}": [("assign", HEX), ("hex", HEX)],
        "token=secret: longenough": [],
        "toKen=longenough ſecret=longenough token\t=longenough": [],
        "AKIA" + "A" * 11 + " xAKIA" + "A" * 12 + "b": [("access", "AKIA" + "A" * 12)],
        "a" * 31 + " g" + "a" * 32: [("hex", "a" * 32)],
        random_text(100_000, 0)
        + " password: example-value": [("assign", "example-value")],
    }
    assert collect_secrets(spark, list(cases)) == list(cases.values())


def test_entropy_scan_detects_random_keys_in_each_alphabet(spark):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(200)
    ]
    detected = collect_secrets(spark, [f"use {key}, please" for key in keys])
    assert sum(
        matches == [("entropy", key)]
        for key, matches in zip(keys, detected, strict=True)
    ) > 0.97 * len(keys)


def test_sliding_window_detects_key_in_low_entropy_text(spark):
    (((kind, span),),) = collect_secrets(spark, ["z" * 500 + RANDOM + "z" * 500])
    assert kind == "entropy" and RANDOM in span and len(span) < 100


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    harmless = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/quick-brown_fox/2024/v2/jumps/OVER/lazy",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3B7D",
        string.ascii_letters + string.digits,
        f"sha256-{RANDOM}",
    ]
    assert collect_secrets(spark, [*harmless, *EDGE_CASE_TEXTS]) == [[]] * len(
        [*harmless, *EDGE_CASE_TEXTS]
    )
    assert sum(map(bool, collect_secrets(spark, harmless, allow_list=()))) >= 4
    assert collect_secrets(spark, [f"{RANDOM} {HEX}"], allow_list=[".*"]) == [
        [("hex", HEX)]
    ]
    assert collect_secrets(spark, []) == []


def test_overlapping_spans_are_redacted_once(spark):
    texts = [f"é token={HEX} and {RANDOM}.", "clean", None]
    assert evaluate_column(
        spark, texts, redact("text", find_secret_spans("text"), "#")
    ) == ["é token=# and #.", "clean", None]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.secret_scan(spark, sample_dir), queries.SECRET_COUNTS_SQL, sample_dir
    )


def test_query_lists_and_hashes_spans_in_order(spark, folder):
    make_documents_df(spark, [f"{RANDOM} token={HEX}", None]).write.parquet(
        f"{folder}/documents.parquet"
    )
    pattern_spans = "assign:29:67,hex:35:67"
    assert sorted(collect_tuples(queries.secret_scan(spark, folder))) == [
        (
            0,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"entropy:0:28,{pattern_spans}",
            1,
        ),
        (1, 0, 0, 0, sha256(b"").hexdigest(), "", 0),
    ]


def test_query_reports_full_assignment_spans_and_checks_only_value_length(
    spark, folder
):
    cases = {
        "\U0001f600é 'API_Key' : 'abcdefgh'": (1, 0, 0, "assign:4:24"),
        "password = seven77": (0, 0, 0, ""),
        "secret:AKIA" + "A" * 12: (1, 1, 0, "assign:0:23,access:7:23"),
        "a" * 32 + "pikey=abcdefgh": (1, 0, 1, "hex:0:32,assign:31:46"),
    }
    make_documents_df(spark, cases).write.parquet(f"{folder}/documents.parquet")
    assert sorted(collect_tuples(queries.secret_scan(spark, folder))) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
