"""Queries that run the streaming jobs to completion over recorded tables and return their stored output.

Jobs that do not depend on arrival order read the recorded table directly. For the others, the table is replayed in
ordered chunks, with a restart from the checkpoint between chunks.
"""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.values import SECONDS_PER_DAY, missing_last_sort_key
from paysieve.jobs.end_to_end import train_and_serve
from paysieve.jobs.scoring import score_latest
from paysieve.plans.ingest import get_database_url, copy_online_table
from paysieve.plans.inputs import (
    TABLES,
    read_repartitioned,
    read_table,
    load_saved_ensemble,
    load_saved_network,
    table_path,
)
from paysieve.runtime import new_scratch_dir, task_count
from paysieve.schema import ATTEMPT_DDL, FIELDS, MESSAGE_DDL, POSITION
from paysieve.sources.database import OnlineDatabase
from paysieve.sources.json_bodies import decode_messages
from paysieve.sources.tables import read_or_empty, repartition_if_small
from paysieve.streaming import history, loaders, monitors
from paysieve.streaming.consumer import Consumer, ConsumerTables
from paysieve.streaming.publisher import start_publisher
from paysieve.streaming.replay import deliver, in_waves, replay
from paysieve.streaming.transport import (
    StreamRunConfig,
    read_messages,
    read_parquet_stream,
)

__all__ = [
    "csv_to_served_model",
    "stream_anomaly_scores",
    "stream_database_serving",
    "stream_history_scores",
    "stream_hourly_alerts",
    "stream_insert_if_absent",
    "stream_latest_score",
    "stream_model_switch",
    "stream_network_updates",
    "stream_publish",
    "stream_publish_and_score",
    "stream_reject_monitor",
    "stream_resend_filter",
    "stream_score_and_store",
    "stream_sliding_volume",
    "stream_store_restart",
]

_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 2_000_000

# With artifact isolation, each query start gets its own class loader and Python workers and recompiles all its code.
_FAST_RESTART_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


class _StreamReplay:
    """Harness for running a streaming job over a recorded table in a new scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._path = table_path(data_dir, name)
        self._ddl = TABLES[name]
        self.table = read_table(spark, data_dir, name)
        self.folder = new_scratch_dir(spark, "stream")
        self.inbox, self.output = f"{self.folder}/inbox", f"{self.folder}/output"
        n_partitions = task_count(
            spark, self.table.count(), _MIN_PARTITION_ROWS, _MAX_PARTITION_ROWS
        )
        settings = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            **_FAST_RESTART_SETTINGS,
        }
        self.run = StreamRunConfig(f"{self.folder}/checkpoint", settings=settings)

    def in_place(self) -> DataFrame:
        return read_parquet_stream(self._spark, self._path, self._ddl)

    def spread_in_place(self) -> DataFrame:
        return repartition_if_small(self.in_place(), self._path)

    def from_inbox(self) -> DataFrame:
        return read_parquet_stream(self._spark, self.inbox, self._ddl, keep_order=True)

    def monitored(self, monitor: monitors.Monitor) -> DataFrame:
        monitor.start(self.output, self.run).awaitTermination()
        return monitor.read(self.output)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical transactions as JSON messages, then read and decode them as the consumer would."""
    harness = _StreamReplay(spark, data_dir, "card_transactions")
    start_publisher(harness.in_place(), harness.output, harness.run).awaitTermination()
    published_df = read_or_empty(spark, harness.output, f"tx_id BIGINT, {MESSAGE_DDL}")
    return decode_messages(published_df).selectExpr(
        "tx_id", *POSITION, "payload", *FIELDS
    )


def stream_score_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and return each accepted message as stored, with its score."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    tables = ConsumerTables.under(harness.output)
    consumer = Consumer(spark, tables, load_saved_ensemble(spark, data_dir))
    consumer.start(harness.in_place(), harness.run, reset=True).awaitTermination()
    scored_df = tables.read_scored_transactions(spark)
    return scored_df.selectExpr(
        *POSITION, "tx_uid", *FIELDS, "fraud_risk_score", "fraud_label"
    )


def stream_publish_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end: publish, consume and score every historical transaction."""
    harness = _StreamReplay(spark, data_dir, "card_transactions")
    start_publisher(harness.in_place(), harness.inbox, harness.run).awaitTermination()
    tables = ConsumerTables.under(harness.output)
    run_config = replace(harness.run, checkpoint=f"{harness.folder}/consumer")
    consumer = Consumer(spark, tables, load_saved_ensemble(spark, data_dir))
    consumer.start(read_messages(spark, harness.inbox), run_config).awaitTermination()
    published_df = read_or_empty(spark, harness.inbox, f"tx_id BIGINT, {MESSAGE_DDL}")
    return (
        tables.read_scores(spark)
        .join(published_df, list(POSITION))
        .select("tx_id", "fraud_risk_score", "fraud_label")
    )


def csv_to_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the CSV exports and use it to score every accepted message."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    lines = read_repartitioned(spark, data_dir, "export_lines")
    train_and_serve(
        lines, harness.in_place(), harness.output, harness.run
    ).awaitTermination()
    scored_df = ConsumerTables.under(harness.output).read_scored_transactions(spark)
    return scored_df.selectExpr(
        *POSITION, "tx_time", "amount", "probability AS fraud_risk_score", "fraud_label"
    )


class _CrashingConsumer(Consumer):
    """Consumer that simulates a crash after a batch is written but before it is committed to the checkpoint."""

    REASON = "planned stop for the recovery drill"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        raise InterruptedError(self.REASON)

    def run_until_stop(self, messages: DataFrame, run_config: StreamRunConfig) -> None:
        try:
            self.start(messages, run_config, reset=True).awaitTermination()
        except StreamingQueryException as error:
            if self.REASON not in str(error):
                raise


def stream_store_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery: return the online and quarantined rows after a mid-batch crash and three restarts."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    tables = ConsumerTables.under(harness.output)
    first_chunk, second_chunk, third_chunk = in_waves(
        harness.table, F.col("_metadata.row_index"), 3
    )

    def start_consumer():
        return Consumer(spark, tables, model=None).start(
            harness.from_inbox(), harness.run
        )

    replay([first_chunk], harness.inbox, start_consumer)
    deliver(second_chunk, harness.inbox)
    _CrashingConsumer(spark, tables, model=None).run_until_stop(
        harness.from_inbox(), harness.run
    )
    replay([third_chunk], harness.inbox, start_consumer)
    start_consumer().awaitTermination()

    stored_df = tables.read_online(spark).selectExpr(
        *POSITION, "'ok' AS status", "tx_uid", "tx_time", "amount"
    )
    return stored_df.unionByName(
        tables.read_quarantine(spark).select(*POSITION, "status"),
        allowMissingColumns=True,
    )


def stream_database_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database table after the consumer recovers from a mid-batch crash, with the latest row's score."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    tables = ConsumerTables.under(harness.output)
    database = OnlineDatabase(spark, get_database_url(spark), "live_tx")
    first_chunk, second_chunk = in_waves(harness.table, F.col("_metadata.row_index"), 2)
    deliver(first_chunk, harness.inbox)
    _CrashingConsumer(spark, tables, None, database=database).run_until_stop(
        harness.from_inbox(), harness.run
    )
    consumer = Consumer(spark, tables, None, database=database)
    replay(
        [second_chunk],
        harness.inbox,
        lambda: consumer.start(harness.from_inbox(), harness.run, reset=True),
    )

    latest_df = score_latest(
        database.read_latest(), load_saved_ensemble(spark, data_dir)
    )
    stored_df = database.read().join(
        tables.read_online(spark).select(*POSITION, "tx_uid"), "tx_uid", "left"
    )
    scored_df = stored_df.join(
        F.broadcast(latest_df.select("tx_uid", "fraud_risk_score")), "tx_uid", "left"
    )
    return scored_df.selectExpr(
        *POSITION, "tx_uid", *FIELDS, "fraud_risk_score AS latest_score"
    )


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first day's messages with the served model, then restart and score the rest with the challenger."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    tables = ConsumerTables.under(harness.output)
    arrival_day = F.floor(F.unix_seconds("received_at") / SECONDS_PER_DAY)
    is_first_day = arrival_day.eqNullSafe(
        harness.table.agg(F.min(arrival_day)).first()[0]
    )
    for model_name, arrival_filter in (
        ("served", is_first_day),
        ("challenger", ~is_first_day),
    ):
        deliver(harness.table.filter(arrival_filter), harness.inbox)
        consumer = Consumer(
            spark, tables, load_saved_ensemble(spark, data_dir, model_name)
        )
        consumer.start(harness.from_inbox(), harness.run).awaitTermination()
    return tables.read_scores(spark).select(
        *POSITION, "model_name", "fraud_risk_score", "fraud_label"
    )


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the insert attempts in order and return the resulting online table."""
    harness = _StreamReplay(spark, data_dir, "online_inserts")
    online_path = f"{harness.output}/online"
    rejected_path = f"{harness.output}/refused"
    copy_online_table(spark, data_dir, online_path)
    replay(
        in_waves(harness.table, F.col("insert_seq"), 3),
        harness.inbox,
        lambda: loaders.start_inserter(
            harness.from_inbox(), online_path, rejected_path, harness.run
        ),
    )
    return spark.read.schema(ATTEMPT_DDL).parquet(online_path)


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live transactions, keeping the first message for each."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    replay(
        in_waves(harness.table, F.unix_micros("received_at"), 2),
        harness.inbox,
        lambda: loaders.start_transaction_dedup(
            harness.from_inbox(), harness.output, harness.run
        ),
    )
    return read_or_empty(
        spark, harness.output, loaders.DEDUPLICATED_TRANSACTIONS_DDL
    ).select(*POSITION, "tx_time", "amount")


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest live transaction with its score."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    monitor = monitors.latest_score(
        harness.spread_in_place(), load_saved_ensemble(spark, data_dir)
    )
    return harness.monitored(monitor).drop(*monitor.key)


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live volume, alerts and scores by event-time hour."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    return harness.monitored(
        monitors.hourly_alerts(harness.in_place(), load_saved_ensemble(spark, data_dir))
    )


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live transaction amounts over five-minute windows that slide by one minute."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    return harness.monitored(monitors.sliding_volume(harness.in_place()))


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, rejections by reason and late events per partition and arrival hour."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    return harness.monitored(monitors.stream_health(harness.in_place()))


def stream_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted message using the rolling history of its message partition."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    model = load_saved_ensemble(spark, data_dir)
    replay(
        in_waves(harness.table, F.col("msg_offset"), 2),
        harness.inbox,
        lambda: history.start_history_scores(
            harness.from_inbox(), model, harness.output, harness.run
        ),
    )
    return read_or_empty(spark, harness.output, history.HISTORY_SCORES_DDL).drop(
        "batch_id"
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each accepted message using the saved autoencoder."""
    harness = _StreamReplay(spark, data_dir, "tx_messages")
    model = load_saved_network(spark, data_dir, "autoencoder")
    replay(
        in_waves(harness.table, F.col("msg_offset"), 2),
        harness.inbox,
        lambda: history.start_anomaly_scores(
            harness.from_inbox(), model, harness.output, harness.run
        ),
    )
    return read_or_empty(spark, harness.output, history.ANOMALY_SCORES_DDL).drop(
        "batch_id"
    )


def stream_network_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with the saved classifier, incrementally trained on all earlier batches."""
    harness = _StreamReplay(spark, data_dir, "card_transactions")
    model = load_saved_network(spark, data_dir, "classifier")
    scores_path = f"{harness.output}/scores"
    models_path = f"{harness.output}/models"
    replay(
        in_waves(harness.table, missing_last_sort_key("tx_time"), 3),
        harness.inbox,
        lambda: history.start_online_learning(
            harness.from_inbox(), model, scores_path, models_path, harness.run
        ),
    )
    return read_or_empty(spark, scores_path, history.LEARNING_SCORES_DDL)
