"""Insert transactions with caller-supplied ids into the online table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.identity import is_uuid
from paysieve.functions.values import missing_as_null
from paysieve.operators.dedup import append_absent, deduplicate_by_key
from paysieve.runtime import run_concurrently
from paysieve.schema import FIELDS


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempt with the smallest ``insert_seq`` for each valid id, after lowercasing the ids."""
    valid = attempts.filter(is_uuid("tx_uid")).selectExpr(
        "lower(tx_uid) AS tx_uid", "insert_seq", *FIELDS
    )
    return deduplicate_by_key(valid, ["tx_uid"], ["insert_seq"])


def set_refused_aside(attempts: DataFrame, refused_table: str) -> None:
    """Quarantine attempts with a null or malformed id in ``refused_table``, skipping those already there."""
    reason = F.when(F.col("tx_uid").isNull(), "null_id").otherwise("malformed_id")
    refused = attempts.filter(~is_uuid("tx_uid")).withColumn("reason", reason)
    n_refused, min_seq = refused.selectExpr(
        "count(*)", "ifnull(min(insert_seq), 0)"
    ).first()
    deduplicated = refused.dropDuplicates(["insert_seq"])
    append_absent(
        deduplicated,
        refused_table,
        ["insert_seq"],
        n_refused,
        f"insert_seq >= {min_seq}",
    )


def insert_attempts(attempts: DataFrame, online_table: str, refused_table: str) -> None:
    """Append the first attempt for each new id and quarantine attempts with an invalid id.

    Both writes are append-only and idempotent: replaying the same attempts adds nothing to either table.
    """
    accepted = missing_as_null(deduplicate_attempts(attempts))
    run_concurrently(
        attempts.sparkSession,
        [
            lambda: append_absent(accepted, online_table, ["tx_uid"], attempts.count()),
            lambda: set_refused_aside(attempts, refused_table),
        ],
    )
