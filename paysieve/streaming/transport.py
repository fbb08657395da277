"""Streaming sources and query configuration.

A message source is either a directory of Parquet files or ``kafka://servers/topic``. Kafka requires Spark's
``spark-sql-kafka`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.runtime import session_settings
from paysieve.schema import MESSAGE_DDL
from paysieve.sources import files

DEFAULT_TOPIC = "transactions"

# By default Spark ignores subdirectories and files over a week older than the newest one, which can skip backfills.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}

_KAFKA = "kafka://"
_BATCH_BYTES_PER_CORE = 256 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000

# Keep state on local disk instead of the heap, and upload only the changelog after each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against chained stateful operators dropping late rows, but no query here uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and Spark settings for a streaming query.

    ``checkpoint`` is the checkpoint directory on shared storage. If ``every`` is set to a trigger interval such as
    ``"10 seconds"``, the query runs until stopped; otherwise it processes the available data and terminates.
    ``settings`` apply to this query only. For a stateful query, the number of shuffle partitions cannot be changed
    after the first start.
    """

    checkpoint: str
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session settings at startup, so they only need to be overridden temporarily.
        with session_settings(spark, {**_STATE_SETTINGS, **self.settings}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Return ``(servers, topic)`` for a Kafka location, or None for a filesystem path."""
    if not location.startswith(_KAFKA):
        return None
    servers, _, topic = location.removeprefix(_KAFKA).partition("/")
    return servers, topic or DEFAULT_TOPIC


def get_topic(location: str) -> str:
    address = parse_kafka_address(location)
    return address[1] if address else DEFAULT_TOPIC


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the per-trigger byte limit for file sources, which splits a backlog into recoverable batches."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession, location: str, ddl: str, keep_order: bool = False
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    Files that arrive together have no defined order, so ``keep_order`` reads the whole backlog in one batch.
    """
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    options = {} if keep_order else {"maxBytesPerTrigger": max_batch_bytes(spark)}
    return (
        spark.readStream.schema(ddl)
        .options(**ALL_FILES_OPTIONS, **options)
        .parquet(location)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS received_at",
        "string(value) AS payload",
    )


def read_messages(
    spark: SparkSession, source: str, keep_order: bool = False
) -> DataFrame:
    """Read a message stream with columns ``msg_partition``, ``msg_offset``, ``received_at`` and ``payload``."""
    if not (address := parse_kafka_address(source)):
        return read_parquet_stream(spark, source, MESSAGE_DDL, keep_order)
    options = {
        "kafka.bootstrap.servers": address[0],
        "subscribe": address[1],
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
        "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
