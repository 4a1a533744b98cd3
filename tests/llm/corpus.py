"""Helpers for building and checking small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.session import create_small_df
from flowsieve.sources.dataset import table_path
from tests.comparing import assert_same_rows, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "x",
    "?!",
    "\x00",
    "İß ǅ é́ \U0001f600 漢字",
    "w" * 300_000,
]

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = "row rows key size copies count score label item seed node text_hash class_id _salt _right_doc_id"


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(num_words, seed, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame with extra columns to check that operators handle column name collisions."""
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def evaluate_column(spark: SparkSession, texts: Sequence[str | None], column) -> list:
    """Evaluate a column expression over ``text`` and return the values in input order."""
    return [
        value
        for _, value in sorted(
            collect_tuples(make_documents_df(spark, texts).select("doc_id", column))
        )
    ]


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        assert_same_rows(
            collect_tuples(df, *[column[0] for column in result.description]),
            result.fetchall(),
        )
