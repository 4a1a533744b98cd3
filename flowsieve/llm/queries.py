"""Predefined queries that apply each corpus operator to a full table in a dataset directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.encoding import tokenizer_file
from flowsieve.llm.html_extraction import fit_extractor, build_weak_labels
from flowsieve.llm.jaccard_join import similarity_classes
from flowsieve.llm.language_id import fit_language_model
from flowsieve.llm.mixing import cyclic_weights, plan_mix
from flowsieve.llm.pivot_search import quantize, top_inner_products
from flowsieve.llm.quality import QualityModel, fit_quality_model
from flowsieve.llm.secret_scan import ENTROPY, RULES, find_secret_spans
from flowsieve.llm.tasks import limit_arrow_batch_size
from flowsieve.llm.token_records import read_token_records, write_token_records
from flowsieve.llm.warc import page_catalog, read_warc, write_warc
from flowsieve.session import ensure_min_partitions, create_work_dir
from flowsieve.sources.dataset import table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3


def load_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a dataset table and limit the session's Arrow batch size for text processing in Python."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(sf_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write documents as token records to the shared directory, read them back and return per-record metadata."""
    output_dir = create_work_dir(docs.sparkSession, "token-records")
    write_token_records(docs, output_dir, tokenizer_file(TOKENIZER), END_ID)
    records = read_token_records(docs.sparkSession, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token offset, token count and checksum in the token files."""
    return export_tokens(load_corpus_table(spark, sf_dir, "documents"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and catalog the response and revisit records."""
    archives = write_warc(
        ensure_min_partitions(load_corpus_table(spark, sf_dir, "pages")),
        create_work_dir(spark, "warc"),
    )
    return page_catalog(read_warc(archives))


PAGE_CATALOG_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS first_id
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest, if(first_id = page_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM payloads"""


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in the documents, with their positions."""
    return find_contamination(
        ensure_min_partitions(load_corpus_table(spark, sf_dir, "documents")),
        load_corpus_table(spark, sf_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = load_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    QUALIFY rank <= 5"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a quarter of the documents from training."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    labelled = ensure_min_partitions(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return labelled.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return similarity_classes(
        ensure_min_partitions(load_corpus_table(spark, sf_dir, "documents"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3 and at most 3 epochs."""
    plan = plan_mix(
        ensure_min_partitions(load_corpus_table(spark, sf_dir, "documents")),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    exploded = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


MIX_TARGETS_SQL = r"""
    WITH RECURSIVE sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source),
    levels(level) AS (
        SELECT 0::DOUBLE
        UNION
        SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
               / sum(if(level * weight > 3 * source_size, 0, weight))
        FROM levels, sources GROUP BY level)
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of the rule spans, and all spans including entropy findings.

    Rule spans cover the whole match, so the span of an assignment starts at the key name.
    """

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings = find_secret_spans(
        "text", [replace(rule, whole_match=True) for rule in RULES]
    )
    scanned = ensure_min_partitions(
        load_corpus_table(spark, sf_dir, "documents")
    ).select("doc_id", findings.alias("found"))
    return scanned.select(
        "doc_id",
        *[count_spans(rule.kind) for rule in RULES],
        F.sha2(
            serialize_spans(F.filter("found", lambda span: span.kind != ENTROPY)), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
        count_spans(ENTROPY),
    )


SECRET_COUNTS_SQL = """
    SELECT doc_id,
           len([found FOR found IN regexp_extract_all(
                   text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1)
                IF length(found) >= 8]) AS n_assign,
           len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 16]) AS n_access,
           len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 32]) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the dataset's labels, holding out a fifth of them."""
    labels = (
        load_corpus_table(spark, sf_dir, "labels")
        .filter(~in_fold(0, 5))
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(load_corpus_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    score = quality_model(spark, sf_dir).score("text")
    docs = ensure_min_partitions(load_corpus_table(spark, sf_dir, "documents"))
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using an extractor trained on weak labels from the same pages."""
    pages = load_corpus_table(spark, sf_dir, "pages")
    text = fit_extractor(build_weak_labels(pages)).main_text("html")
    extracted = ensure_min_partitions(pages).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
