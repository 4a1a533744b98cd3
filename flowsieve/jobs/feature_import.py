"""Import legacy feature files: JSON Lines with camel-case keys and the window bounds encoded only in the path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions import strict_json
from flowsieve.functions.times import parse_wire_time
from flowsieve.functions.values import with_pushdown_barrier
from flowsieve.jobs.detection import FEATURES_BY_DAY
from flowsieve.operators.feature_store import with_window_date
from flowsieve.schemas import BINARY, FEATURE_FIELDS, INPUT_FIELDS, STRING, build_schema
from flowsieve.session import run_in_parallel
from flowsieve.sources.files import url_decode_path
from flowsieve.sources.layouts import Layout
from flowsieve.sources.loads import UNLIMITED_FILE_AGE
from flowsieve.sources.tables import AppendTable
from flowsieve.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamSettings

# Map each column name to its JSON key in the legacy files.
TEXT_KEYS = {"subscriber_id": "subscriberId", "dst_ip": "dstIP"}
NUMBER_KEYS = {
    "unique_ips": "UniqueIPs",
    **{
        name: name.title().replace("_", "")
        for name in ("unique_ports", "num_records", *INPUT_FIELDS)
    },
}

QUARANTINE_LAYOUT = Layout(
    build_schema({"file_name": STRING, "line": BINARY, "reason": STRING}),
    "reason",
    order=("file_name",),
)

# Start and end in UTC, then shard numbers: -2024-02-19T10:25:00-2024-02-19T10:26:00-00000-of-00001
_TIME = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)"
_WINDOW_IN_PATH = rf".*{_TIME}-{_TIME}-\d+-of-\d+"


def import_feature_files(
    spark: SparkSession, pattern: str, features_table: str
) -> tuple[AppendTable, AppendTable]:
    """Incrementally import new files into a table partitioned by window date.

    Invalid lines go to a sibling quarantine table with their file name and the first applicable reason: ``bad_json``,
    ``bad_keys``, ``wrong_type``, ``null_required`` (no subscriber) or ``no_window``. Colons in a path may be
    percent-encoded. A failed run is retried on the same files without writing duplicates. Returns both tables.
    """
    features = AppendTable.create(spark, features_table, FEATURES_BY_DAY)
    quarantine = AppendTable.create(
        spark, f"{features.root.path}_quarantine", QUARANTINE_LAYOUT
    )

    def write_batch(parsed_df: DataFrame, load_id: str) -> None:
        valid_df = with_window_date(parsed_df.filter("reason IS NULL")).hint(
            "rebalance", "window_date"
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").hint("rebalance", "reason")
        run_in_parallel(
            spark,
            [
                lambda: features.append(valid_df, load_id),
                lambda: quarantine.append(invalid_df, load_id),
            ],
        )

    raw_df = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
    ).text(pattern)
    lines_df = raw_df.select(
        url_decode_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line"),
    )
    # Limit listing parallelism: there are many small files, and by default Spark would start one task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    settings = StreamSettings(
        f"{features.root.path}/_imports", AVAILABLE_NOW_TRIGGER, listing_conf
    )
    settings.for_each_load(
        parse_feature_lines(lines_df), "import", write_batch
    ).await_termination()
    return features, quarantine


def parse_feature_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``file_name`` and ``line`` into features and a rejection ``reason``. ``line`` is null for valid rows."""
    keys = [*TEXT_KEYS.values(), *NUMBER_KEYS.values()]
    numeric_fields = {
        name: (key, FEATURE_FIELDS[name].simpleString())
        for name, key in NUMBER_KEYS.items()
    }
    value_exprs = [
        f"{strict_json.as_text(key)} AS {name}" for name, key in TEXT_KEYS.items()
    ]
    value_exprs += [
        f"{strict_json.as_number(*field)} AS {name}"
        for name, field in numeric_fields.items()
    ]
    variant_schema = ", ".join(f"{key} VARIANT" for key in TEXT_KEYS.values())
    type_checks = [
        strict_json.is_number_or_null(*field) for field in numeric_fields.values()
    ] + [
        f"coalesce(schema_of_variant(from_json(text, '{variant_schema}').{key}), 'VOID') IN ('STRING', 'VOID')"
        for key in TEXT_KEYS.values()
    ]
    struct_sql = f"""struct({", ".join(value_exprs)}, {" AND ".join(type_checks)} AS typed,
        sort_array(array_distinct({strict_json.OBJECT_KEYS_SQL})) = array{tuple(sorted(keys))} AS keyed)"""

    def parse_bound(group: int) -> Column:
        return parse_wire_time(f"regexp_extract(path, r'{_WINDOW_IN_PATH}', {group})")

    decoded_path = F.regexp_replace("file_name", "%(25)*3[Aa]", ":")
    row = strict_json.parse_json_object("text", keys, struct_sql)
    parsed_df = lines_df.withColumns(
        {"text": F.try_validate_utf8("line"), "path": decoded_path}
    ).select(
        "file_name",
        "line",
        with_pushdown_barrier(
            row=row, window_start=parse_bound(1), window_end=parse_bound(2)
        ),
    )
    reason = """CASE WHEN row IS NULL THEN 'bad_json' WHEN NOT row.keyed THEN 'bad_keys'
                     WHEN NOT row.typed THEN 'wrong_type' WHEN row.subscriber_id IS NULL THEN 'null_required'
                     WHEN NOT coalesce(window_start < window_end, false) THEN 'no_window' END"""
    return parsed_df.selectExpr(
        "file_name",
        f"if(({reason}) IS NULL, NULL, line) AS line",
        f"{reason} AS reason",
        "window_start",
        "window_end",
        *[f"row.{name}" for name in (*TEXT_KEYS, *NUMBER_KEYS)],
    )
