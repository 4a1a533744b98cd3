"""Dead-letter storage for the raw bytes of rejected records, under ``badletters/json`` and ``badletters/row``."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from flowsieve.operators.parsing import reject_stage, filter_rejected_records
from flowsieve.schemas import BINARY, LONG, STRING, TIMESTAMP, build_schema
from flowsieve.sources.layouts import Layout
from flowsieve.sources.loads import UNLIMITED_FILE_AGE, append_load, overwrite_load
from flowsieve.sources.storage import Location

# Messages have an ID and publish time; text lines have a file name. Fields that do not apply to a source are null.
_DEAD_LETTER_FIELDS = {
    "message_id": LONG,
    "publish_time": TIMESTAMP,
    "file_name": STRING,
    "reject_reason": STRING,
    "payload": BINARY,
}
_LAYOUT = Layout(
    build_schema({**_DEAD_LETTER_FIELDS, "stage": STRING}), "stage", order=()
)


class DeadLetterStore:
    """The dead-letter store under a job's output root."""

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = spark
        self.folder = Location(spark, output_root) / "badletters"
        self.folder.make_folder()

    def keep(self, parsed: DataFrame, load_id: str | None = None) -> None:
        """Append the rejected records in ``parsed``. Idempotent per ``load_id``."""
        load_id = load_id or f"batch-{uuid.uuid4().hex}"
        append_load(
            self.folder,
            load_id,
            partial(_write_dead_letters, parsed),
            lambda partition: f"{_parse_partition_stage(partition)}/{load_id}",
        )

    def replace(self, parsed: DataFrame, load_id: str) -> None:
        """Overwrite the dead letters for ``load_id`` with the rejected records in ``parsed``."""
        overwrite_load(
            self.folder,
            load_id,
            partial(_write_dead_letters, parsed),
            _parse_partition_stage,
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream the dead letters, processing each load once regardless of file age."""
        return self._load(
            self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = (
            reader.schema(build_schema(_DEAD_LETTER_FIELDS))
            .option("recursiveFileLookup", "true")
            .parquet(self.folder.path)
        )
        return df.withColumn("stage", reject_stage())


def _write_dead_letters(parsed: DataFrame, folder: str) -> None:
    # Rejected records are sparse, so rebalance to avoid writing small files for every input split.
    _LAYOUT.write(filter_rejected_records(parsed).hint("rebalance", "stage"), folder)


def _parse_partition_stage(partition: str) -> str:
    return partition.removeprefix("stage=")
