"""Helpers for reading and writing Parquet tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.runtime import create_local_df
from paysieve.sources import files

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10


def repartition_if_small(frame: DataFrame, location: str) -> DataFrame:
    """Repartition a small batch or streaming DataFrame read from ``location`` before expensive per-row work.

    Each row group is read by a single task, so a small table needs a shuffle to use all cores. A table large
    enough to provide that parallelism on its own is never shuffled.
    """
    spark = frame.sparkSession
    size = files.size_in_bytes(spark, location)
    n_tasks = min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES)
    return (
        frame.repartition(n_tasks)
        if n_tasks > max(1, size // _ROW_GROUP_BYTES)
        else frame
    )


def read_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, location):
        return spark.read.schema(schema).parquet(location)
    return create_local_df(
        spark, [], schema if isinstance(schema, str) else schema.toNullable().toDDL()
    )


def overwrite(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite a table and read it back, which also truncates the lineage of ``frame``."""
    frame.write.mode("overwrite").parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def append(frame: DataFrame, location: str) -> None:
    """Append to an unpartitioned table through a unique staging directory.

    With plain appends, concurrent writers would share one temporary directory.
    """
    spark = frame.sparkSession
    staging_dir = f"{location}/_{uuid.uuid4().hex}"
    frame.write.parquet(staging_dir)
    for name in files.list_visible_names(spark, staging_dir):
        files.rename(spark, f"{staging_dir}/{name}", f"{location}/{name}")
    fs, staging_path = files.get_fs_and_path(spark, staging_dir)
    fs.delete(staging_path, True)


def overwrite_partitions(frame: DataFrame, location: str, column: str) -> DataFrame:
    """Overwrite only the ``column`` partitions present in ``frame`` and return the full table."""
    frame.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).parquet(location)
    return read_or_empty(frame.sparkSession, location, frame.schema).selectExpr(
        *frame.columns
    )


def batch_path(location: str, batch_id: int) -> str:
    return f"{location}/batch_id={batch_id}"


def write_batch(frame: DataFrame, location: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. A replay overwrites that partition, so the write is idempotent."""
    frame.write.mode("overwrite").parquet(batch_path(location, batch_id))
