"""Transaction ingestion: CSV parsing, JSON validation and online table loads."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.values import missing_as_null
from paysieve.jobs.online import insert_attempts
from paysieve.operators.dedup import find_duplicates
from paysieve.plans.inputs import read_repartitioned, read_table
from paysieve.runtime import new_scratch_dir
from paysieve.schema import ATTEMPT_DDL, FIELDS, POSITION
from paysieve.sources.csv_exports import type_lines
from paysieve.sources.database import OnlineDatabase, embedded_url
from paysieve.sources.json_bodies import decode_messages, decode_requests
from paysieve.sources.tables import overwrite

__all__ = [
    "csv_typed_scan",
    "insert_if_absent",
    "message_validation",
    "online_duplicate_audit",
    "online_table_database_load",
    "request_validation",
]

DATABASE_SETTING = "spark.paysieve.database.url"


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported CSV line, returning its status and, if valid, its typed values."""
    return type_lines(read_repartitioned(spark, data_dir, "export_lines")).drop(
        "line_text"
    )


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stream messages and return each with its status and, if valid, its decoded fields."""
    messages_df = (
        read_table(spark, data_dir, "tx_messages")
        .drop("received_at")
        .dropDuplicates(list(POSITION))
    )
    return decode_messages(messages_df).selectExpr(*POSITION, "status", *FIELDS)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request, returning its status and the names of any missing or invalid fields."""
    validated_df = decode_requests(
        read_repartitioned(spark, data_dir, "score_requests")
    )
    return validated_df.select(
        "request_id", "status", "absent_fields", "invalid_fields"
    )


def copy_online_table(spark: SparkSession, data_dir: str, target_path: str) -> None:
    """Copy the online table to ``target_path`` so queries can insert rows without modifying the data directory."""
    overwrite(missing_as_null(read_table(spark, data_dir, "online_tx")), target_path)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts to a copy of the online table, keeping existing rows and the earliest attempt per new ID."""
    scratch_dir = new_scratch_dir(spark, "inserts")
    copy_online_table(spark, data_dir, f"{scratch_dir}/online")
    insert_attempts(
        read_table(spark, data_dir, "online_inserts"),
        f"{scratch_dir}/online",
        f"{scratch_dir}/refused",
    )
    return spark.read.schema(ATTEMPT_DDL).parquet(f"{scratch_dir}/online")


def get_database_url(spark: SparkSession) -> str:
    """Return the database URL from the session config, falling back to the embedded database."""
    return spark.conf.get(DATABASE_SETTING, None) or embedded_url(spark)


def load_online_database(
    spark: SparkSession, data_dir: str, table: str = "online_tx"
) -> OnlineDatabase:
    """Run a full reload of the online table into the session's database."""
    database = OnlineDatabase(spark, get_database_url(spark), table)
    database.create(reset=True)
    database.insert_absent(read_table(spark, data_dir, "online_tx"))
    return database


def online_table_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the online table into a relational database and read it back."""
    return load_online_database(spark, data_dir).read()


def online_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions stored under different IDs in the online table."""
    return find_duplicates(read_table(spark, data_dir, "online_tx"))
