"""Incrementally update a feature table from new archive files, including arbitrarily late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.times import HOUR, period_number
from flowsieve.operators.distinct import DistinctAggregation
from flowsieve.operators.features import (
    FLOW_MEASURES,
    FLOW_STATISTICS,
    SOURCE_COUNTS,
    with_window_start,
)
from flowsieve.operators.joins import Lookup
from flowsieve.operators.parsing import (
    parse_archived_flows,
    filter_valid_flows,
    drop_valid_payloads,
)
from flowsieve.schemas import (
    DOUBLE,
    FEATURE_KEY,
    FLOW_FIELDS,
    INT,
    KEYED_FEATURE_FIELDS,
    LONG,
    STRING,
    build_schema,
)
from flowsieve.session import run_in_parallel
from flowsieve.sources.dead_letters import DeadLetterStore
from flowsieve.sources.files import stream_avro_messages
from flowsieve.sources.layouts import Layout
from flowsieve.sources.tables import AppendTable, SnapshotTable
from flowsieve.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamSettings

_KEYS = ("window_hour", *FEATURE_KEY)
_AGGREGATION = DistinctAggregation(
    SOURCE_COUNTS | {"revisions": "load_id"}, FLOW_MEASURES
)
_SUMMARY = {
    "window_hour": LONG,
    **{name: KEYED_FEATURE_FIELDS[name] for name in FEATURE_KEY},
    "lane": INT,
    **{name: FLOW_FIELDS[name] for name in SOURCE_COUNTS.values()},
    "load_id": STRING,
    **{
        name: DOUBLE if aggregate == "sum" else LONG
        for name, (aggregate, _) in FLOW_MEASURES.items()
    },
}

SUMMARIES = Layout(build_schema(_SUMMARY), "window_hour", order=())
REVISED_FEATURES = Layout(
    build_schema({**KEYED_FEATURE_FIELDS, "revisions": LONG, "window_hour": LONG}),
    "window_hour",
)


def backfill_new_files(
    spark: SparkSession, pattern: str, output_root: str, window_seconds: int = 60
) -> SnapshotTable:
    """Merge unprocessed Avro files into the ``features`` table and return it.

    Distinct counts are not additive, so each run stores a mergeable summary of its flows. Affected rows are
    recomputed from the summaries, and other rows in the same hourly partitions are preserved.
    ``revisions`` counts the runs that contributed to a row. A failed run is retried on the same files and
    writes its summary exactly once.
    """
    summaries = AppendTable.create(spark, f"{output_root}/summaries", SUMMARIES)
    features = SnapshotTable.create(spark, f"{output_root}/features", REVISED_FEATURES)
    dead_letters = DeadLetterStore(spark, output_root)

    def update_features(batch_df: DataFrame, load_id: str) -> None:
        flows_df = with_window_start(
            filter_valid_flows(batch_df), "publish_time", window_seconds
        ).withColumns(
            {
                "window_hour": period_number("window_start", HOUR),
                "load_id": F.lit(load_id),
            }
        )
        summaries.append(_AGGREGATION.summarize(flows_df, _KEYS), load_id)
        hours = [row[0] for row in flows_df.select("window_hour").distinct().collect()]
        if hours:
            affected_keys = Lookup(flows_df.select(*FEATURE_KEY).distinct())
            merged_df = _AGGREGATION.merge(
                affected_keys.attach(summaries.read(hours), FEATURE_KEY, "semi"), _KEYS
            )
            updated_df = _AGGREGATION.finish(merged_df, _KEYS).selectExpr(
                *_KEYS, *_AGGREGATION.counted, *FLOW_STATISTICS
            )
            features.replace_partitions(
                updated_df.unionByName(
                    affected_keys.attach(features.read(hours), FEATURE_KEY, "anti")
                )
            )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        run_in_parallel(
            spark,
            [
                lambda: dead_letters.keep(batch_df, load_id),
                lambda: update_features(batch_df, load_id),
            ],
        )

    parsed_df = drop_valid_payloads(
        parse_archived_flows(stream_avro_messages(spark, pattern))
    )
    StreamSettings(f"{output_root}/progress", AVAILABLE_NOW_TRIGGER).for_each_load(
        parsed_df, "merge", process_batch
    ).await_termination()
    return features
