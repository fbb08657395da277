"""Reconcile the online table against the message log and restore missing transactions."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.identity import content_key, position_uid
from paysieve.operators.ordering import with_row_numbers
from paysieve.schema import FIELDS, FIELDS_DDL, POSITION
from paysieve.sources import files
from paysieve.sources.appended import read_appended
from paysieve.sources.json_bodies import decode_valid_messages
from paysieve.sources.scratch import materialize, workspace
from paysieve.streaming.consumer import SEGMENT


def reconcile(messages: DataFrame, online_table: str) -> DataFrame:
    """Backfill valid messages that have no stored row, under new ids. Stop the consumer while this runs.

    Stored ids may be random, so messages and rows are matched on their 30 fields. Among identical messages, the
    earliest are marked ``found``, one per matching row, and the rest are marked ``restored``. Only missing rows
    are appended, so the job is safe to rerun after either an interrupted or a completed run.

    Returns each message with its ``outcome`` and ``n_stored``, the number of matching rows in the repaired table.
    """
    spark = messages.sparkSession
    digest = F.sha2(content_key().cast("string"), 256).alias("digest")
    with workspace(spark, "reconciliation") as work:

        def count_stored_by_digest() -> DataFrame:
            rows = read_appended(spark, online_table, FIELDS_DDL)
            return work.store(rows.groupBy(digest).agg(F.count("*").alias("n_stored")))

        accepted = decode_valid_messages(messages.dropDuplicates(list(POSITION)))
        logged = work.store(
            accepted.select(
                *POSITION,
                *FIELDS,
                digest,
                F.unix_micros("received_at").alias("arrival"),
            )
        )
        ranked = with_row_numbers(logged, ["digest"], ["arrival", *POSITION]).join(
            count_stored_by_digest(), "digest", "left"
        )
        outcome = "if(row_no <= n_stored, 'found', 'restored') AS outcome"
        classified = work.store(
            ranked.selectExpr(*POSITION, *FIELDS, "digest", outcome)
        )
        _append_missing_rows(classified.filter("outcome = 'restored'"), online_table)
        repaired = classified.join(count_stored_by_digest(), "digest")
        return materialize(
            repaired.select(*POSITION, "tx_time", "amount", "outcome", "n_stored"),
            "reconciliation",
        )


def _append_missing_rows(missing_rows: DataFrame, online_table: str) -> None:
    """Append rows in the table's existing layout: the consumer's (partitioned, with positions) or ids and fields."""
    rows = missing_rows.withColumn("tx_uid", position_uid(uuid.uuid4().hex))
    if files.list_matching_names(missing_rows.sparkSession, online_table, "segment=*"):
        rows = rows.selectExpr(*POSITION, "tx_uid", *FIELDS, f"{SEGMENT} AS segment")
        rows.write.parquet(online_table, mode="append", partitionBy="segment")
    else:
        rows.select("tx_uid", *FIELDS).write.parquet(online_table, mode="append")
