"""Publish transactions as unkeyed JSON messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.values import missing_last_sort_key
from paysieve.operators.ordering import with_row_numbers
from paysieve.schema import FIELDS
from paysieve.sources import files
from paysieve.sources.json_bodies import encode_transaction
from paysieve.streaming.transport import StreamRunConfig, parse_kafka_address

N_PARTITIONS = 3
_LOT, _RECEIPT = "lot", "_receipt"


def _partition(n_partitions: int) -> Column:
    return F.pmod(F.hash("tx_id"), F.lit(n_partitions)).alias("msg_partition")


def to_messages(
    transactions: DataFrame, next_offsets: Sequence[int] = (0,) * N_PARTITIONS
) -> DataFrame:
    """Serialize each transaction as a message, keeping its ``tx_id`` alongside the payload.

    Each partition's offsets are contiguous, start at ``next_offsets`` and are assigned by time, then by id.
    """
    keyed = transactions.select(
        "tx_id",
        *FIELDS,
        _partition(len(next_offsets)),
        missing_last_sort_key("tx_time").alias("due"),
    )
    return with_row_numbers(keyed, ["msg_partition"], ["due", "tx_id"]).select(
        "tx_id",
        "msg_partition",
        (F.lit(list(next_offsets))[F.col("msg_partition")] + F.col("row_no") - 1).alias(
            "msg_offset"
        ),
        F.current_timestamp().alias("received_at"),
        encode_transaction().alias("payload"),
    )


def start_publisher(
    transactions: DataFrame, destination: str, config: StreamRunConfig
) -> StreamingQuery:
    """Publish a stream of transactions to a directory (exactly once) or to Kafka (at least once).

    A directory supports one publisher at a time. A new publisher with its own checkpoint resumes from the
    directory's offsets.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(batch.sparkSession, f"{config.checkpoint}/metadata")[
            "id"
        ]
        _publish_batch(batch, destination, f"{query_id}/{batch_id}")

    if address := parse_kafka_address(destination):
        options = {"kafka.bootstrap.servers": address[0], "topic": address[1]}
        writer = (
            transactions.select(encode_transaction().alias("value"))
            .writeStream.format("kafka")
            .options(**options)
        )
    else:
        writer = transactions.writeStream.foreachBatch(publish)
    return config.start(transactions.sparkSession, writer)


def _publish_batch(
    transactions: DataFrame, destination: str, idempotency_key: str
) -> None:
    """Atomically publish a batch as a subdirectory, with a manifest that lets a replay skip the write."""
    spark = transactions.sparkSession
    batch_dirs = files.list_matching_names(spark, destination, f"{_LOT}=*")
    manifest = _read_last_manifest(spark, destination, batch_dirs)
    if manifest["origin"] == idempotency_key:
        return
    offsets = manifest["next_offsets"]
    staging_dir = f"{destination}/_{uuid.uuid4().hex}"
    counts = dict(transactions.groupBy(_partition(len(offsets))).count().collect())
    to_messages(transactions, offsets).write.parquet(staging_dir)
    next_offsets = [
        offset + counts.get(partition, 0) for partition, offset in enumerate(offsets)
    ]
    files.write_json(
        spark,
        staging_dir,
        _RECEIPT,
        {"origin": idempotency_key, "next_offsets": next_offsets},
    )
    sequence_number = int(batch_dirs[-1].partition("=")[2]) + 1 if batch_dirs else 0
    files.rename(spark, staging_dir, f"{destination}/{_LOT}={sequence_number:012d}")


def _read_last_manifest(
    spark: SparkSession, destination: str, batch_dirs: list[str]
) -> dict:
    for batch_dir in reversed(batch_dirs):
        if files.exists(spark, f"{destination}/{batch_dir}/{_RECEIPT}"):
            return files.read_json(spark, f"{destination}/{batch_dir}/{_RECEIPT}")
    if files.file_sizes(spark, destination):
        raise FileExistsError(
            f"{destination} holds messages from another writer, whose offsets might be reused."
        )
    return {"origin": None, "next_offsets": [0] * N_PARTITIONS}
