"""File I/O for Avro message archives, JSON Lines collector files and JSON Lines feature files.

Every reader uses an explicit schema and fails fast if its glob pattern matches no files.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.times import utc_date
from flowsieve.schemas import (
    AVRO_ENVELOPE_SCHEMA,
    DATE,
    FEATURE_FILE_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from flowsieve.session import create_small_df
from flowsieve.sources.loads import UNLIMITED_FILE_AGE, overwrite_load
from flowsieve.sources.storage import Location

# The class name works on every Spark 4 installation; the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

FEATURE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def has_input_files(df: DataFrame) -> bool:
    """Return whether ``df`` has any input files, without copying millions of paths from the JVM to Python."""
    return len(df._jdf.inputFiles()) > 0


def _load(reader: DataFrameReader, pattern: str) -> DataFrame:
    try:
        df = reader.option("recursiveFileLookup", "true").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no file matches {pattern}") from error
    if not has_input_files(df):
        raise FileNotFoundError(f"no file matches {pattern}")
    return df


def read_avro_messages(
    spark: SparkSession, pattern: str, with_ids: bool = False
) -> DataFrame:
    """Read archived messages as ``payload`` and ``publish_time``. ``with_ids`` adds ``message_id``, null if absent."""
    schema = StructType(
        [*AVRO_ENVELOPE_SCHEMA, *build_schema({"message_id": LONG} if with_ids else {})]
    )
    return _load(
        spark.read.format(AVRO_FORMAT).schema(schema), pattern
    ).withColumnRenamed("data", "payload")


def stream_avro_messages(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream archived messages, processing each file once regardless of its age on arrival."""
    reader = spark.readStream.format(AVRO_FORMAT).schema(AVRO_ENVELOPE_SCHEMA)
    envelopes = reader.options(
        recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
    ).load(pattern)
    return envelopes.withColumnRenamed("data", "payload")


def write_avro_messages(messages: DataFrame, output_dir: str) -> None:
    """Write messages as Avro to a new directory, including ``message_id`` if present."""
    envelopes = messages.selectExpr(
        "payload AS data",
        "publish_time",
        *{"message_id"}.intersection(messages.columns),
    )
    Location(messages.sparkSession, output_dir).create(
        envelopes.write.format(AVRO_FORMAT).save
    )


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all lines, including blank ones, as ``file_name`` and ``line_text``.

    File names are relative to the part of the pattern before its first wildcard. A byte-order mark at the
    start of a file is not included in the first line.
    """
    root = re.sub(r"/?[^/]*[*?\[{].*", "", pattern) or "."
    root_depth = Location(spark, root).depth()
    lines = _load(spark.read.format("text"), pattern)
    url_prefix = rf"^[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{root_depth}}}"
    relative_path = F.regexp_replace(F.col("_metadata.file_path"), url_prefix, "")
    return lines.select(
        url_decode_path(relative_path).alias("file_name"),
        F.col("value").alias("line_text"),
    )


def url_decode_path(url: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a query string, plus signs are literal and are preserved."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def _feature_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return (
        spark.read.format("json")
        .schema(schema)
        .options(timeZone="UTC", mode="FAILFAST")
    )


def read_feature_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read feature rows, filling missing columns with null. Malformed or legacy camelCase records fail the query."""
    df = _load(
        _feature_reader(
            spark,
            StructType([*FEATURE_FILE_SCHEMA, *build_schema({"subscriberId": STRING})]),
        ),
        pattern,
    )
    error_sql = (
        "raise_error('feature files with camel-case keys must be imported first')"
    )
    return df.filter(f"subscriberId IS NULL OR {error_sql} IS NULL").drop(
        "subscriberId"
    )


def write_feature_files(features: DataFrame, output_dir: str) -> None:
    """Write features as JSON Lines to a new directory, including null fields."""
    Location(features.sparkSession, output_dir).create(
        features.write.options(**FEATURE_JSON_OPTIONS).json
    )


def overwrite_feature_run(features: DataFrame, output_dir: str, run_id: str) -> None:
    """Write features as JSON Lines under ``window_date=<day>/run=<run_id>``, replacing all prior output of the run."""
    writer = features.withColumn("window_date", utc_date("window_start")).write.options(
        **FEATURE_JSON_OPTIONS
    )
    overwrite_load(
        Location(features.sparkSession, output_dir),
        f"run={run_id}",
        writer.partitionBy("window_date").json,
    )


def read_feature_range(
    spark: SparkSession,
    input_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read features from all runs with ``window_start`` in ``[start, end)``, including ``window_date`` and ``run``.

    Date partitions outside the range are pruned without listing their files. Both bounds must be timezone-aware.
    """
    root = Location(spark, input_dir)
    schema = StructType(
        [*FEATURE_FILE_SCHEMA, *build_schema({"window_date": DATE, "run": STRING})]
    )
    partitions, in_range = [
        name for name in root.names() if name.startswith("window_date=")
    ], F.lit(True)
    if start:
        partitions = [
            name
            for name in partitions
            if name >= f"window_date={start.astimezone(UTC).date()}"
        ]
        in_range &= F.col("window_start") >= start
    if end:
        partitions = [
            name
            for name in partitions
            if name
            <= f"window_date={(end - timedelta.resolution).astimezone(UTC).date()}"
        ]
        in_range &= F.col("window_start") < end
    if not partitions:
        return create_small_df(spark, [], schema)
    reader = _feature_reader(spark, schema).option("basePath", root.path)
    return reader.load([(root / name).path for name in partitions]).filter(in_range)
