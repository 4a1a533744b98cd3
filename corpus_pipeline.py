"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory with the auxiliary tables. All
but the last return rows of ``docs`` unmodified, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.jaccard_join import drop_near_duplicates
from flowsieve.llm.mixing import apply_mix, cyclic_weights, plan_mix
from flowsieve.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    load_corpus_table,
    export_tokens,
    quality_model,
)
from flowsieve.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the dataset's labelled documents. Null text is scored as empty."""
    return docs.filter(quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group.

    Repeated rows are kept once. Texts without words never match other documents.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Each row appears zero to three times."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token record per row, including duplicates, and return their metadata. Null text is encoded as empty."""
    return export_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
