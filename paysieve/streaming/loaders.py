"""Streaming ingestion into transaction tables from insert attempts, deduplicated messages and CSV files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.identity import content_key, is_uuid
from paysieve.functions.values import day_number, missing_as_null
from paysieve.jobs.online import deduplicate_attempts, set_refused_aside
from paysieve.operators.dedup import filter_new_rows, append_absent, deduplicate_by_key
from paysieve.runtime import (
    broadcast_if_small,
    cached,
    run_concurrently,
    create_local_df,
)
from paysieve.schema import FIELDS_DDL, POSITION, POSITION_DDL
from paysieve.sources import files
from paysieve.sources.appended import data_files, read_partitions
from paysieve.sources.csv_exports import (
    EXPORT_SCHEMA,
    NOTICES_DDL,
    select_bad_lines,
    header_notices,
    hidden_file_notices,
    with_line_numbers,
    drop_valid_line_text,
    type_lines,
    type_lines_by_header,
    with_file_metadata,
)
from paysieve.sources.json_bodies import decode_valid_messages
from paysieve.sources.tables import read_or_empty, write_batch
from paysieve.streaming.transport import (
    ALL_FILES_OPTIONS,
    StreamRunConfig,
    max_batch_bytes,
    read_parquet_stream,
)

DEDUPLICATED_TRANSACTIONS_DDL = (
    f"{POSITION_DDL}, received_at TIMESTAMP, {FIELDS_DDL}, digest BIGINT"
)
LOADED_DDL = f"file_name STRING, line_no BIGINT, {FIELDS_DDL}, tx_class BIGINT"
BAD_LINES_DDL = "file_name STRING, line_no BIGINT, line_text STRING"

# Partition by day modulo this value so that invalid timestamps cannot create an unbounded number of partitions.
_DAY_BUCKETS = 366


def start_inserter(
    attempts: DataFrame, online_table: str, rejected_table: str, config: StreamRunConfig
) -> StreamingQuery:
    """Apply a stream of insert attempts, which must arrive in ``insert_seq`` order, to the online table.

    Keyed state, seeded with the existing ids, counts the attempts per id. An id is new if all of its attempts are in
    the current batch, so no table scan is needed. Only a replayed batch reads the table, because
    its previous run may already have appended some rows.
    """
    spark = attempts.sparkSession
    stored_ids = _stream_stored_ids(spark, online_table, f"{config.checkpoint}/stored")
    all_ids = (
        _valid_ids(attempts)
        .selectExpr("*", "false AS is_stored")
        .union(stored_ids.selectExpr("*", "true"))
    )
    totals = all_ids.groupBy("tx_uid").agg(
        F.count("*").alias("n_attempts"), F.max("is_stored").alias("is_stored")
    )

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        is_replay = files.exists(spark, f"{config.checkpoint}/begun/{batch_id}")
        if not is_replay:
            files.create_file_atomically(
                spark, f"{config.checkpoint}/begun", str(batch_id), b""
            )
        with cached(batch):
            n_rows = batch.count()
            batch_attempts = batch.filter("n_attempts IS NULL").drop("n_attempts")
            batch_counts = (
                _valid_ids(batch_attempts)
                .groupBy("tx_uid")
                .agg(F.count("*").alias("n_attempts"))
            )
            new_ids = batch_counts.join(batch, ["tx_uid", "n_attempts"], "left_semi")
            new_rows = missing_as_null(
                deduplicate_attempts(batch_attempts).join(
                    new_ids, "tx_uid", "left_semi"
                )
            )
            if is_replay:
                write_fn = partial(
                    append_absent, new_rows, online_table, ["tx_uid"], n_rows
                )
            else:
                write_fn = partial(new_rows.write.parquet, online_table, "append")
            run_concurrently(
                batch.sparkSession,
                [write_fn, partial(set_refused_aside, batch_attempts, rejected_table)],
            )

    with_totals = attempts.unionByName(
        totals.filter("NOT is_stored").drop("is_stored"), allowMissingColumns=True
    )
    return config.start(
        spark, with_totals.writeStream.outputMode("update").foreachBatch(insert_batch)
    )


def _valid_ids(attempts: DataFrame) -> DataFrame:
    return attempts.filter(is_uuid("tx_uid")).selectExpr("lower(tx_uid) AS tx_uid")


def _stream_stored_ids(
    spark: SparkSession, online_table: str, state_dir: str
) -> DataFrame:
    """Stream the table's existing ids. Each start picks up the files that any writer has added since the last start."""
    seen_files = {
        row.file
        for row in read_or_empty(spark, f"{state_dir}/files", "file STRING").collect()
    }
    new_files = [
        file for file in data_files(spark, online_table) if file not in seen_files
    ]
    spark.read.schema("tx_uid STRING").parquet(*new_files).write.parquet(
        f"{state_dir}/ids", "append"
    )
    create_local_df(spark, zip(new_files), "file STRING").coalesce(1).write.parquet(
        f"{state_dir}/files", "append"
    )
    return read_parquet_stream(
        spark, f"{state_dir}/ids", "tx_uid STRING", keep_order=True
    )


def start_transaction_dedup(
    messages: DataFrame, location: str, config: StreamRunConfig
) -> StreamingQuery:
    """Append transactions deduplicated by content, regardless of how often or how late they are republished."""

    def append_new_transactions(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_valid_messages(
            batch.dropDuplicates(list(POSITION))
        ).withColumn("content", content_key())
        deduped = deduplicate_by_key(decoded, ["content"], ["received_at", *POSITION])
        with cached(
            deduped.withColumns(
                {"digest": F.xxhash64("content"), "day_slot": _day_bucket()}
            )
        ) as deduped:
            n_rows = deduped.count()
            existing_keys = _read_duplicate_candidates(
                deduped, n_rows, location
            ).select(content_key().alias("content"))
            new_rows = filter_new_rows(
                deduped, existing_keys, ["content"], n_rows
            ).drop("content")
            new_rows.sortWithinPartitions("day_slot", "tx_time").write.parquet(
                location, "append", "day_slot"
            )

    return config.start(
        messages.sparkSession,
        messages.writeStream.foreachBatch(append_new_transactions),
    )


def _day_bucket() -> Column:
    return F.coalesce(
        F.pmod(day_number("tx_time"), F.lit(_DAY_BUCKETS)), F.lit(-1)
    ).cast("int")


def _read_duplicate_candidates(
    batch: DataFrame, n_rows: int, location: str
) -> DataFrame:
    """Read stored rows that ``batch`` may duplicate, comparing digests first and reading fields only for matches."""
    digests = broadcast_if_small(batch.select("digest"), n_rows)
    candidates = _read_overlapping_time_ranges(batch, location).join(
        digests, "digest", "left_semi"
    )
    return _read_overlapping_time_ranges(candidates, location).join(
        digests, "digest", "left_semi"
    )


def _read_overlapping_time_ranges(df: DataFrame, location: str) -> DataFrame:
    """Read only the day partitions and time ranges covered by ``df``, since duplicates share the same event time."""
    ranges = df.groupBy(_day_bucket()).agg(F.min("tx_time"), F.max("tx_time")).collect()
    stored = read_partitions(
        df.sparkSession,
        location,
        DEDUPLICATED_TRANSACTIONS_DDL,
        "day_slot",
        [row[0] for row in ranges],
    )
    filters = (
        f"tx_time BETWEEN {low}D AND {high}D" if bucket >= 0 else "tx_time IS NULL"
        for bucket, low, high in ranges
    )
    return stored.filter(" OR ".join(filters) or "false")


def start_csv_loader(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: StreamRunConfig,
    by_header: bool = False,
) -> StreamingQuery:
    """Ingest each CSV export that lands under ``input_dir`` once, mapping columns by position or ``by_header``.

    Writes four tables under ``output_dir``: typed ``transactions``, malformed lines in ``quarantine``, processed
    ``files`` (including header-only files), and ``notices`` about headers that differ from the declared schema.
    Files that Spark treats as hidden because of their names also get a notice, at the next start or batch. With
    ``by_header``, all lines of a file with a missing column are quarantined.
    """
    parse_lines = type_lines_by_header if by_header else type_lines

    def report_hidden_files() -> None:
        notices = hidden_file_notices(spark, input_dir)
        if n_hidden := notices.count():
            append_absent(
                notices, f"{output_dir}/notices/batch_id=-1", ["file_name"], n_hidden
            )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = with_line_numbers(batch)
        with cached(drop_valid_line_text(parse_lines(lines))) as parsed:
            valid_rows = parsed.filter("status = 'ok'").selectExpr(
                "file_name", "line_no", *EXPORT_SCHEMA
            )
            write_batch(valid_rows, f"{output_dir}/transactions", batch_id)
            write_batch(select_bad_lines(parsed), f"{output_dir}/quarantine", batch_id)
            write_batch(
                parsed.select("file_name").distinct(), f"{output_dir}/files", batch_id
            )
        write_batch(header_notices(lines), f"{output_dir}/notices", batch_id)
        report_hidden_files()

    report_hidden_files()
    lines = with_file_metadata(
        spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes(spark), **ALL_FILES_OPTIONS
        ).text(input_dir)
    )
    return config.start(spark, lines.writeStream.foreachBatch(load_batch))


def read_load_notices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the file-level notices written by the CSV loader."""
    return read_or_empty(spark, f"{output_dir}/notices", NOTICES_DDL).drop("batch_id")


def build_load_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the loaded and quarantined rows currently stored for each file the CSV loader has processed."""
    load_stats = (
        read_or_empty(spark, f"{output_dir}/transactions", LOADED_DDL)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_loaded"),
            F.expr("count_if(tx_class = 1) AS n_fraud"),
            F.sum("amount").alias("amount_sum"),
            F.min("tx_time").alias("first_time"),
            F.max("tx_time").alias("last_time"),
        )
    )
    quarantined = read_or_empty(spark, f"{output_dir}/quarantine", BAD_LINES_DDL)
    metric_cols = ["n_loaded", "n_quarantined", "n_fraud", "amount_sum"]
    return (
        read_or_empty(spark, f"{output_dir}/files", "file_name STRING")
        .join(load_stats, "file_name", "left")
        .join(
            quarantined.groupBy("file_name").agg(F.count("*").alias("n_quarantined")),
            "file_name",
            "left",
        )
        .select("file_name", *metric_cols, "first_time", "last_time")
        .fillna(0, metric_cols)
    )
