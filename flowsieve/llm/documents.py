"""Filter and deduplicate documents by id, preserving all columns regardless of their names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import Lookup


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_df``."""
    return _join_on_doc_id(
        docs_df, Lookup(excluded_df.select("doc_id").distinct()), "anti"
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``doc_id``, keeping a row with the lowest ``text`` hash. Only duplicates are shuffled."""
    counts_df = docs_df.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = Lookup(counts_df.filter("count > 1").select("doc_id"))
    if duplicate_ids.is_empty:
        return docs_df
    duplicates_df = _join_on_doc_id(docs_df, duplicate_ids, "semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduped_df = (
        duplicates_df.groupBy("doc_id")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
        .select("row.*")
    )
    return _join_on_doc_id(docs_df, duplicate_ids, "anti").union(deduped_df)


def _join_on_doc_id(docs_df: DataFrame, ids: Lookup, how: str) -> DataFrame:
    return ids.attach(
        docs_df.select("doc_id", F.struct("*").alias("row")), ["doc_id"], how
    ).select("row.*")
