"""Command-line interface with one subcommand per job.

Command parameters without a default become positional arguments; the others become options.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs import (
    archive,
    backfill,
    detection,
    feature_import,
    feature_store,
    incremental,
    publish,
    recluster,
)
from flowsieve.model.drift import median_score
from flowsieve.model.evaluation import with_labels
from flowsieve.model.store import SERVING, ModelStore
from flowsieve.model.training import MAX_EPOCHS, TrainingSettings
from flowsieve.operators import hunting
from flowsieve.operators.features import aggregate_estimated_features
from flowsieve.session import build_session
from flowsieve.sources.broker import BrokerTopic
from flowsieve.sources.files import read_avro_messages, read_feature_files
from flowsieve.sources.tables import KeyedTable, read_rows
from flowsieve.sources.topic import FolderTopic
from flowsieve.streaming import (
    alerts,
    deduplication,
    ingest,
    monitoring,
    online_store,
    reconciliation,
    serving,
    windows,
)
from flowsieve.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamJob, StreamSettings

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def create_tables(spark: SparkSession, root: str):
    """Create the logs, features and anomalies tables under a root path."""
    archive.create_tables(spark, root)


@command
def load_history(spark: SparkSession, flows_table: str, features_table: str, root: str):
    """Bulk-load flows and feature rows into the tables under a root path, clustered for lookups."""
    flows = read_rows(spark, flows_table)
    features = read_rows(spark, features_table)
    archive.load_history(archive.create_tables(spark, root), flows, features)


@command
def backfill_avro(
    spark: SparkSession,
    pattern: str,
    output_root: str,
    window_seconds: int = 60,
    run: str = "",
):
    """Backfill JSON feature files and dead letters from archived Avro messages, overwriting the same run's output."""
    backfill.backfill_avro(spark, pattern, output_root, window_seconds, run)


@command
def backfill_text(
    spark: SparkSession,
    pattern: str,
    output_root: str,
    window_seconds: int = 120,
    run: str = "",
):
    """Backfill JSON feature files and dead letters from JSON-lines flow files, overwriting the same run's output."""
    backfill.backfill_text(spark, pattern, output_root, window_seconds, run)


@command
def backfill_new_files(
    spark: SparkSession, pattern: str, output_root: str, window_seconds: int = 60
):
    """Incrementally merge unprocessed Avro files into a feature table."""
    incremental.backfill_new_files(spark, pattern, output_root, window_seconds)


@command
def archive_avro(
    spark: SparkSession,
    pattern: str,
    log_table: str,
    output_root: str,
    load_id: str | None = None,
):
    """Append archived Avro messages to an existing log table."""
    archive.archive_messages(
        read_avro_messages(spark, pattern), log_table, output_root, load_id
    )


@command
def replay_dead_letters(
    spark: SparkSession, source_root: str, log_table: str, output_root: str
):
    """Repair stored dead letters and append the recovered flows to the log table."""
    archive.replay_dead_letters(spark, source_root, log_table, output_root)


@command
def deduplicate_log(spark: SparkSession, log_table: str, output_table: str):
    """Write a deduplicated copy of a log table."""
    archive.rewrite_without_copies(read_rows(spark, log_table), output_table)


@command
def recluster_log(
    spark: SparkSession,
    log_table: str,
    first_unfinished_day: str,
    file_bytes: int = recluster.TARGET_FILE_BYTES,
):
    """Rewrite a log table's completed daily partitions that have new rows into files sorted for lookups."""
    recluster.recluster_log(
        spark, log_table, date.fromisoformat(first_unfinished_day), file_bytes
    )


@command
def publish_flows(
    spark: SparkSession,
    source_table: str,
    topic: str,
    segment: str | None = None,
    kafka: str = "",
):
    """Publish a table of flows to a topic folder, or to a topic on the given Kafka servers."""
    publish.publish_flows(
        read_rows(spark, source_table),
        BrokerTopic(topic, kafka) if kafka else topic,
        segment,
    )


@command
def replay_archive(
    spark: SparkSession,
    pattern: str,
    topic: str,
    kafka: str | None = None,
    folder: str | None = None,
):
    """Replay Avro archives to Kafka or to a folder, preserving their original ids and timestamps."""
    publish.replay_archive(spark, pattern, BrokerTopic(topic, kafka, folder))


@command
def publish_heartbeat(spark: SparkSession, topic: str):
    """Publish a heartbeat to an idle topic so that consumers advance event time and close their windows."""
    publish.publish_heartbeat(spark, topic)


@command
def merge_features(spark: SparkSession, pattern: str, table: str):
    """Upsert JSON feature files into the table keyed by window and pair."""
    feature_store.merge_features(read_feature_files(spark, pattern), table)


@command
def import_feature_files(spark: SparkSession, pattern: str, features_table: str):
    """Import feature files with camel-case keys and the window in the file name into a feature table."""
    feature_import.import_feature_files(spark, pattern, features_table)


@command
def export_latest(
    spark: SparkSession,
    features_table: str,
    output_table: str,
    buckets: int = feature_store.BUCKETS,
):
    """Export the latest complete feature row for each pair."""
    feature_store.export_latest(read_rows(spark, features_table), output_table, buckets)


@command
def load_online_store(
    spark: SparkSession,
    features_table: str,
    store: str,
    buckets: int = feature_store.BUCKETS,
):
    """Populate the online feature store from a feature table."""
    online_store.OnlineStore.load(read_rows(spark, features_table), store, buckets)


@command
def compact(spark: SparkSession, table: str):
    """Compact the online store or a correctable table by merging its updates into its base files."""
    KeyedTable.open(spark, table).compact()


@command
def train(
    spark: SparkSession,
    pattern: str,
    models: str,
    anomalies_table: str,
    name: str = SERVING,
    epochs: int = MAX_EPOCHS,
    until_converged: bool = False,
    seed: int = 0,
    scaled: bool = False,
    state_folder: str | None = None,
):
    """Train and save a model on JSON feature files or a feature table, and write the detected anomalies."""
    checkpoint_store = ModelStore(spark, state_folder) if state_folder else None
    settings = TrainingSettings(epochs, seed, until_converged=until_converged)
    detection.detect_anomalies(
        spark,
        pattern,
        models,
        anomalies_table,
        name,
        settings,
        scaled,
        checkpoint_store,
    )


@command
def deploy(
    spark: SparkSession,
    models: str,
    name: str,
    from_utc: str | None = None,
    baseline_table: str | None = None,
):
    """Deploy a saved model. Providing a baseline feature table enables drift monitoring."""
    store = ModelStore(spark, models)
    from_micros = None
    if from_utc:
        since_epoch = datetime.fromisoformat(from_utc).replace(
            tzinfo=UTC
        ) - datetime.fromtimestamp(0, UTC)
        from_micros = since_epoch // timedelta(microseconds=1)
    baseline_score = (
        median_score(read_rows(spark, baseline_table), store.load(name))
        if baseline_table
        else None
    )
    store.deploy(name, from_micros, baseline_score)


@command
def backfill_detection(
    spark: SparkSession,
    log_table: str,
    models: str,
    features_table: str,
    anomalies_table: str,
    name: str = SERVING,
):
    """Compute and score features for an entire log table."""
    model = ModelStore(spark, models).load(name)
    detection.backfill_detection(
        read_rows(spark, log_table), model, features_table, anomalies_table
    )


@command
def retrain_on_drift(
    spark: SparkSession,
    features_table: str,
    models: str,
    new_name: str,
    name: str = SERVING,
    drift_limit: float = detection.DRIFT_THRESHOLD,
):
    """Retrain and save the model if scores have drifted in the most recent days, and print the result."""
    store = ModelStore(spark, models)
    print(
        detection.retrain_on_drift(
            read_rows(spark, features_table),
            store.load(name),
            store,
            new_name,
            drift_limit,
        )
    )


@command
def reconcile_alerts(
    spark: SparkSession,
    log_table: str,
    models: str,
    features_table: str,
    anomalies_table: str,
    name: str = SERVING,
):
    """Reconcile the features and alerts written by stream-correctable with late-arriving flows."""
    tables = reconciliation.CorrectableTables(spark, features_table, anomalies_table)
    reconciliation.correct_closed_windows(
        read_rows(spark, log_table), ModelStore(spark, models).load(name), tables
    )


@command
def retro_hunt(
    spark: SparkSession,
    log_table: str,
    features_table: str,
    labels_table: str,
    output: str,
    margin_hours: int = 24,
):
    """Write all subscribers that contacted a destination around the time of a confirmed anomaly to Parquet."""
    labelled_features = with_labels(
        read_rows(spark, features_table), read_rows(spark, labels_table)
    )
    hunting.retro_hunt(
        read_rows(spark, log_table), labelled_features, 3_600 * margin_hours
    ).write.parquet(output)


@command
def query(spark: SparkSession, name: str, dataset: str, output: str | None = None):
    """Run a predefined query, such as traffic.byte_spikes, and show its first rows or write the result as Parquet."""
    result = pkgutil.resolve_name(f"flowsieve.plans.{name}")(spark, dataset)
    if output:
        result.write.parquet(output)
    else:
        result.show()


@command
def stream_features(
    messages: DataFrame,
    output_root: str,
    log_table: str,
    settings: StreamSettings,
    window_seconds: int = windows.WINDOW_SECONDS,
    delay_seconds: int = 0,
    enriched: bool = False,
):
    """Validate and archive streaming messages, and write their features."""
    return ingest.start_feature_job(
        messages,
        output_root,
        log_table,
        settings,
        window_seconds,
        delay_seconds,
        enriched,
    )


@command
def stream_detect(
    messages: DataFrame,
    models: str,
    anomalies_table: str,
    output_root: str,
    settings: StreamSettings,
    name: str = SERVING,
    delay_seconds: int = 0,
):
    """Score streaming features with a saved model and append flagged rows to the anomalies table."""
    model = ModelStore(messages.sparkSession, models).load(name)
    return alerts.start_detection(
        messages,
        model,
        anomalies_table,
        output_root,
        settings,
        delay_seconds=delay_seconds,
    )


@command
def stream_correctable(
    messages: DataFrame,
    models: str,
    log_table: str,
    features_table: str,
    anomalies_table: str,
    output_root: str,
    settings: StreamSettings,
    name: str = SERVING,
):
    """Archive streaming flows, and write features and alerts that reconcile-alerts can correct."""
    spark = messages.sparkSession
    tables = reconciliation.CorrectableTables(spark, features_table, anomalies_table)
    model = ModelStore(spark, models).load(name)
    return reconciliation.start_correctable_detection(
        messages, model, tables, log_table, output_root, settings
    )


@command
def stream_deduplicated(
    messages: DataFrame,
    output_root: str,
    settings: StreamSettings,
    remember_days: int | None = None,
):
    """Deduplicate streaming messages by message id and write their features."""
    return deduplication.start_deduplicated_features(
        messages, output_root, settings, remember_days=remember_days
    )


@command
def stream_alerts(
    messages: DataFrame,
    models: str,
    output_root: str,
    settings: StreamSettings,
    name: str = SERVING,
    quiet_seconds: int = alerts.COOLDOWN_SECONDS,
    delay_seconds: int = 0,
):
    """Emit streaming alerts, throttled to one per subscriber per cooldown period."""
    model = ModelStore(messages.sparkSession, models).load(name)
    return alerts.start_throttled_alerts(
        messages,
        model,
        output_root,
        settings,
        quiet_seconds,
        delay_seconds=delay_seconds,
    )


@command
def stream_serve(
    messages: DataFrame,
    models: str,
    output_root: str,
    settings: StreamSettings,
    delay_seconds: int = 0,
):
    """Score streaming features with the deployed model, and retrain it on drift."""
    store = ModelStore(messages.sparkSession, models)
    return serving.start_serve_and_retrain(
        messages, store, output_root, settings, delay_seconds=delay_seconds
    )


@command
def stream_drift(
    messages: DataFrame,
    models: str,
    history_table: str,
    output: str,
    settings: StreamSettings,
    name: str = SERVING,
    delay_seconds: int = 0,
):
    """Check streaming scores for drift against a historical feature table every ten minutes."""
    spark = messages.sparkSession
    model = ModelStore(spark, models).load(name)
    history = read_rows(spark, history_table)
    return monitoring.start_drift_monitor(
        messages, model, history, output, settings, delay_seconds
    )


@command
def stream_online_store(
    messages: DataFrame, store: str, settings: StreamSettings, delay_seconds: int = 0
):
    """Update the online feature store from the message stream."""
    return online_store.start_online_store(
        messages, store, settings, delay_seconds=delay_seconds
    )


@command
def stream_view(
    messages: DataFrame,
    view: Literal["health", "fan-in", "estimated", "by-end-time"],
    output: str,
    settings: StreamSettings,
):
    """Append a monitoring view of the stream, or a variant of its features, to a Parquet folder."""
    views = {
        "health": monitoring.ingest_health,
        "fan-in": monitoring.destination_fan_in,
        "estimated": lambda stream: windows.compute_live_features(
            stream, aggregate=aggregate_estimated_features
        ),
        "by-end-time": windows.end_time_features,
    }
    return settings.to_files(views[view](messages), view, output)


@command
def stream_geo(
    messages: DataFrame,
    blocks_table: str,
    output: str,
    settings: StreamSettings,
    delay_seconds: int = 0,
):
    """Aggregate streaming traffic by source city and append it to a Parquet folder."""
    blocks = read_rows(messages.sparkSession, blocks_table)
    return settings.to_files(
        monitoring.aggregate_geo_traffic(messages, blocks, delay_seconds=delay_seconds),
        "geo",
        output,
    )


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    annotation = parameter.annotation
    option = f"--{name.replace('_', '-')}"
    if annotation is DataFrame:
        parser.add_argument(
            name, metavar="topic", help="a topic folder, or a Kafka topic with --kafka"
        )
        parser.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        parser.add_argument(
            "--segments-per-step", type=int, help="work a folder's backlog off in steps"
        )
    elif annotation is StreamSettings:
        parser.add_argument(
            "--checkpoint",
            dest=name,
            metavar="FOLDER",
            required=True,
            help="where progress is kept",
        )
        parser.add_argument(
            "--every",
            default="10 seconds",
            help="time between micro-batches (default: %(default)s)",
        )
        parser.add_argument(
            "--until-caught-up",
            action="store_true",
            help="stop when the backlog is worked off",
        )
    elif get_origin(annotation) is Literal:
        parser.add_argument(name, choices=get_args(annotation))
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is not parameter.empty:
        value_type = (get_args(annotation) or [annotation])[0]
        parser.add_argument(
            option,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    elif annotation is not SparkSession:
        parser.add_argument(name, type=annotation)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsieve", description="Network flow analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            _add_cli_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    spark = spark or build_session()
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = spark
    if "messages" in arguments:
        _run_stream(spark, function, **arguments)
    else:
        function(**arguments)


def _run_stream(
    spark: SparkSession,
    start: Callable[..., StreamJob],
    messages: str,
    kafka: str | None,
    segments_per_step: int | None,
    settings: str,
    every: str,
    until_caught_up: bool,
    **kwargs: object,
) -> None:
    def run(source: DataFrame, trigger: dict) -> None:
        start(
            messages=source, settings=StreamSettings(settings, trigger), **kwargs
        ).await_termination()

    if segments_per_step and kafka:
        raise ValueError("only a topic folder has segments")
    for backlog_stream in (
        FolderTopic(spark, messages).backlog(segments_per_step)
        if segments_per_step
        else ()
    ):
        run(backlog_stream, AVAILABLE_NOW_TRIGGER)
    source = (
        BrokerTopic(messages, kafka).stream(spark)
        if kafka
        else FolderTopic(spark, messages).stream()
    )
    run(source, AVAILABLE_NOW_TRIGGER if until_caught_up else {"processingTime": every})
