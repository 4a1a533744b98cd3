"""End-to-end tests for the corpus pipeline on synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from flowsieve.session import materialize, create_small_df
from tests.comparing import collect_tuples
from tests.llm.corpus import random_text, table, random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(30, 999)
JUNK = set(range(60, 80))
COPIES = {80, 81}
LEAKS = {82}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> str:
    texts = [random_text(100, n) for n in range(60)] + [
        "$$$ ".join(random_words(100, n)) for n in JUNK
    ]
    texts += [
        texts[0],
        texts[1] + " tail",
        f"{random_text(70, 82)} {BENCHMARK_ITEM}",
        None,
        "",
        random_text(2_000, 85),
    ]
    rows = [
        (n, text, None, ["a", "a", "b", None][n % 4], None)
        for n, text in enumerate(texts)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(spark, rows + rows[5:7], DOCUMENT_SCHEMA),
        "labels": create_small_df(
            spark,
            [(n, int(n not in JUNK)) for n in range(76)],
            "doc_id long, quality int",
        ),
        "benchmark": create_small_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, dataset):
    docs_df = spark.read.parquet(f"{dataset}/documents.parquet")
    input_rows, expected_ids = set(collect_tuples(docs_df)), set(range(86))
    *filter_stages, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, (JUNK, COPIES, LEAKS), strict=True
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, dataset)),
            expected_ids - removed_ids,
        )
        assert set(collect_tuples(docs_df)) == {
            row for row in input_rows if row[0] in expected_ids
        }
    assert docs_df.count() == len(expected_ids)

    mixed_df = materialize(mix(spark, docs_df, dataset))
    copy_counts = Counter(collect_tuples(mixed_df))
    assert (
        set(copy_counts) < set(collect_tuples(docs_df))
        and 1 < max(copy_counts.values()) <= 3
    )
    encoded_df = encode(spark, mixed_df, dataset).orderBy("start")
    assert collect_tuples(encoded_df, "doc_id") == sorted(
        collect_tuples(mixed_df, "doc_id")
    )


def test_pipeline_handles_empty_input(spark, dataset, folder):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{dataset}/{name}.parquet").limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )
