"""Deduplication by key, idempotent appends and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.identity import content_key
from paysieve.operators.skew import salt_column, explode_salts
from paysieve.runtime import MAX_BROADCAST_ROWS
from paysieve.sources.appended import read_appended


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Spark applies the limit before the shuffle, so a hot key sends one row per task."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. ``max_rows`` is an upper bound on the size of ``rows``.

    An anti join cannot broadcast its left side and would shuffle every existing key. For a small batch, a
    broadcast semi join first filters the existing keys down to those in the batch.
    """
    existing_keys = existing.select(*key)
    if max_rows <= MAX_BROADCAST_ROWS:
        existing_keys = existing_keys.join(
            F.broadcast(rows.select(*key)), list(key), "left_semi"
        )
    return rows.join(existing_keys, list(key), "left_anti").selectExpr(*rows.columns)


def append_absent(
    rows: DataFrame,
    location: str,
    key: Sequence[str],
    max_rows: int,
    within: str = "true",
) -> None:
    """Append the rows whose key is not yet in the Parquet table. ``rows`` must be unique by ``key``.

    Existing rows are never updated, and a retry after any failure adds only the missing rows. Concurrent writers
    are not supported. ``within`` is a predicate that prunes the table scan; all incoming keys must satisfy it.
    """
    existing = read_appended(
        rows.sparkSession, location, rows.select(*key).schema
    ).filter(within)
    filter_new_rows(rows, existing, key, max_rows).write.mode("append").parquet(
        location
    )


def find_duplicates(transactions: DataFrame) -> DataFrame:
    """Return each transaction that matches another on all 30 fields, with its group's size and smallest id."""
    salted = transactions.select(
        "tx_uid", content_key().alias("content"), salt_column(transactions, "tx_uid")
    )
    duplicate_groups = (
        salted.groupBy("content")
        .agg(
            F.min("tx_uid").alias("first_uid"),
            F.count("*").alias("n_copies"),
            F.collect_set("salt").alias("salts"),
        )
        .filter("n_copies > 1")
    )
    return salted.join(explode_salts(duplicate_groups), ["content", "salt"]).selectExpr(
        "tx_uid", "first_uid", "n_copies", "tx_uid != first_uid AS is_surplus"
    )
