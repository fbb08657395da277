"""Running aggregates of the message stream, stored in upsert tables.

Each monitor is a streaming aggregation in update mode, so a batch writes only the rows it changed. There is no
event-time watermark: late payments must still count toward their event hour, and a single invalid future
timestamp must not close every window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.values import SECONDS_PER_HOUR, as_array, sum_or_zero
from paysieve.models.scoring import Model, RiskScorer
from paysieve.schema import FIELDS, POSITION
from paysieve.sources.json_bodies import (
    MESSAGE_STATUSES,
    decode_valid_messages,
    decode_messages,
)
from paysieve.sources.upserts import UpsertTable
from paysieve.streaming.deliveries import deduplicate_deliveries
from paysieve.streaming.transport import StreamRunConfig


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation and its upsert key."""

    rows: DataFrame
    key: Sequence[str]

    def table(self, location: str) -> UpsertTable:
        return UpsertTable(
            self.rows.sparkSession,
            location,
            self.key,
            self.rows.schema.toNullable().toDDL(),
        )

    def start(self, location: str, config: StreamRunConfig) -> StreamingQuery:
        """Start a query that upserts changed aggregates into the table at ``location``."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self.table(location).upsert
        )
        return config.start(self.rows.sparkSession, writer)

    def read(self, location: str) -> DataFrame:
        return self.table(location).read().drop("version")


def _period_start(seconds: int, periods_back: Column | int = 0) -> Column:
    """Return the start of an event-time period, or null if the time is missing or the result overflows."""
    return F.try_multiply(
        F.try_subtract(F.floor(F.col("tx_time") / seconds), F.lit(periods_back)),
        F.lit(seconds),
    )


def hourly_alerts(messages: DataFrame, model: Model) -> Monitor:
    """Aggregate message counts, alerts, amounts and risk scores by event-time hour."""
    decoded = decode_valid_messages(deduplicate_deliveries(messages))
    with_hour = decoded.withColumn(
        "hour_start", _period_start(SECONDS_PER_HOUR)
    ).filter("hour_start IS NOT NULL")
    hourly_stats = (
        RiskScorer(messages.sparkSession, model)
        .score_alone(with_hour)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_messages"),
            F.expr("count_if(fraud_label = 1) AS n_alerts"),
            sum_or_zero("amount").alias("amount_sum"),
            sum_or_zero(F.expr("if(fraud_label = 1, amount, NULL)")).alias(
                "alert_amount"
            ),
            F.avg("fraud_risk_score").alias("mean_score"),
            F.max("fraud_risk_score").alias("max_score"),
        )
    )
    return Monitor(hourly_stats, ["hour_start"])


def sliding_volume(messages: DataFrame, length: int = 300, slide: int = 60) -> Monitor:
    """Compute the count, sum and maximum of amounts over ``length``-second windows that slide by ``slide`` seconds."""
    if length % slide:
        raise ValueError("The window length must be a multiple of the slide.")
    decoded = decode_valid_messages(deduplicate_deliveries(messages))
    window_stats = (
        decoded.selectExpr(
            "tx_time",
            "amount",
            f"explode(sequence(0, {length // slide - 1})) AS slides_back",
        )
        .withColumn("window_start", _period_start(slide, F.col("slides_back")))
        .filter("window_start IS NOT NULL")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("n_messages"),
            F.count("amount").alias("n_amounts"),
            sum_or_zero("amount").alias("amount_sum"),
            F.max("amount").alias("max_amount"),
        )
    )
    return Monitor(window_stats, ["window_start"])


def stream_health(messages: DataFrame) -> Monitor:
    """Count deliveries, distinct messages by status, and late events per partition and arrival hour."""
    arrival_cols = ["msg_partition", "unix_seconds(received_at) AS arrival"]
    deliveries = messages.selectExpr(
        *arrival_cols, "string(NULL) AS status", "double(NULL) AS tx_time"
    )
    decoded = decode_messages(deduplicate_deliveries(messages)).selectExpr(
        *arrival_cols, "status", "tx_time"
    )
    hourly_stats = (
        deliveries.union(decoded)
        .withColumn(
            "hour_start", F.expr(f"arrival - pmod(arrival, {SECONDS_PER_HOUR})")
        )
        .groupBy("msg_partition", "hour_start")
        .agg(
            F.expr("count_if(status IS NULL) AS n_deliveries"),
            F.count("status").alias("n_messages"),
            *(
                F.expr(f"count_if(status = '{status}') AS n_{status}")
                for status in MESSAGE_STATUSES
            ),
            F.expr("count_if(tx_time < hour_start) AS n_late"),
        )
    )
    return Monitor(hourly_stats, ["msg_partition", "hour_start"])


def latest_score(messages: DataFrame, model: Model) -> Monitor:
    """Track the latest transaction by event time and its score. Only that row is kept in state and scored."""
    latest_agg = F.min(
        F.struct(
            (-F.col("tx_time")).alias("age"),
            *POSITION,
            as_array(FIELDS).alias("fields"),
        )
    )
    timestamped = decode_valid_messages(messages).filter("tx_time IS NOT NULL")
    latest = timestamped.groupBy(F.lit("latest").alias("slot")).agg(
        latest_agg.alias("newest")
    )
    field_exprs = (f"newest.fields[{i}] AS {name}" for i, name in enumerate(FIELDS))
    transaction = latest.selectExpr(
        "slot", *(f"newest.{name}" for name in POSITION), *field_exprs
    )
    scored = RiskScorer(messages.sparkSession, model).score_alone(transaction)
    return Monitor(
        scored.select(
            "slot", *POSITION, "tx_time", "amount", "fraud_risk_score", "fraud_label"
        ),
        ["slot"],
    )
