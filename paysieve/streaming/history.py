"""Streaming jobs that use the same rolling history features as training.

Keyed streaming state would route each source partition through a single task. Instead, each micro-batch is appended
to the trailing rows of the previous one and processed with the same block windows as the feature table, so
parallelism is not limited by the three source partitions.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.scores import AT_LEAST_HALF
from paysieve.functions.values import missing_last_sort_key
from paysieve.models.networks import DenseNetwork
from paysieve.models.scoring import Model, RiskScorer, anomaly_score, with_scores
from paysieve.models.store import save_network
from paysieve.operators.features import LOOKBACK, with_history_features
from paysieve.runtime import cached_wide, run_concurrently
from paysieve.schema import DERIVED, DERIVED_DDL, FIELDS, INPUTS, POSITION, POSITION_DDL
from paysieve.sources.json_bodies import decode_valid_messages
from paysieve.sources.tables import batch_path, write_batch
from paysieve.streaming.deliveries import deduplicate_deliveries
from paysieve.streaming.transport import StreamRunConfig
from paysieve.training.networks import (
    CLASSIFIER,
    TrainingState,
    fit_network,
    load_state,
    trainable,
)

HISTORY_SCORES_DDL = (
    f"{POSITION_DDL}, {DERIVED_DDL}, fraud_risk_score DOUBLE, fraud_label INT"
)
ANOMALY_SCORES_DDL = f"{POSITION_DDL}, anomaly_score FLOAT, warmed_up BOOLEAN"
LEARNING_SCORES_DDL = (
    "tx_id BIGINT, tx_class BIGINT, probability DOUBLE, predicted INT, batch_id BIGINT"
)

# Online learning is a single unbounded training run in which each micro-batch is an epoch.
ONLINE_LEARNING = replace(CLASSIFIER, epochs=sys.maxsize)


@dataclass(frozen=True)
class HistoryStateStore:
    """The trailing rows of each partition, checkpointed per batch so that a replay sees the same history."""

    location: str
    partition_by: Sequence[str]
    order_by: Sequence[str]

    def before(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read the history saved by the previous batch, using the schema of ``df``."""
        if batch_id == 0:
            return df.limit(0)
        return df.sparkSession.read.schema(df.schema).parquet(
            batch_path(self.location, batch_id - 1)
        )

    @contextmanager
    def features(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield ``df`` with history features, then save the lookback rows for the next batch."""
        history = self.before(df, batch_id).withColumn("_is_new", F.lit(False))
        keys = [*self.partition_by, *self.order_by]
        with cached_wide(
            history.union(df.withColumn("_is_new", F.lit(True))), keys
        ) as combined:
            yield with_history_features(
                combined, self.order_by, self.partition_by
            ).filter("_is_new")
            rank = F.row_number().over(
                Window.partitionBy(*self.partition_by).orderBy(
                    *map(F.desc, self.order_by)
                )
            )
            lookback_rows = combined.withColumn("_age", rank).filter(
                F.col("_age") <= LOOKBACK
            )
            write_batch(lookback_rows.drop("_age", "_is_new"), self.location, batch_id)


def _start_with_history(
    messages: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    location: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Start a query that appends ``score_fn(features)`` for each batch of valid, deduplicated messages.

    Each partition's history is ordered by batch, then by offset. A late message is therefore placed after any higher
    offsets that have already been scored, and previously emitted results never change.
    """
    history = HistoryStateStore(
        f"{config.checkpoint}/history", ["msg_partition"], ["arrival", "msg_offset"]
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        valid_messages = decode_valid_messages(batch).selectExpr(
            *POSITION, f"bigint({batch_id}) AS arrival", *FIELDS
        )
        with history.features(valid_messages, batch_id) as features:
            write_batch(score_fn(features), location, batch_id)

    return config.start(
        messages.sparkSession,
        deduplicate_deliveries(messages).writeStream.foreachBatch(score_batch),
    )


def start_history_scores(
    messages: DataFrame, model: Model, location: str, config: StreamRunConfig
) -> StreamingQuery:
    """Append each valid message's derived features and fraud score, based on its partition's history."""
    scorer = RiskScorer(messages.sparkSession, model)

    def score(features: DataFrame) -> DataFrame:
        return scorer.score_features(features).selectExpr(
            *POSITION, *DERIVED, "fraud_risk_score", "fraud_label"
        )

    return _start_with_history(messages, score, location, config)


def start_anomaly_scores(
    messages: DataFrame,
    autoencoder: DenseNetwork,
    location: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Append each valid message's anomaly score and a flag for whether its partition's rolling windows were full."""
    score_col = (
        anomaly_score(messages.sparkSession, autoencoder)
        .cast("float")
        .alias("anomaly_score")
    )
    return _start_with_history(
        messages,
        lambda df: df.select(*POSITION, score_col, "warmed_up"),
        location,
        config,
    )


def start_online_learning(
    transactions: DataFrame,
    network: DenseNetwork,
    score_table: str,
    model_dir: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Incrementally train a classifier on labelled transactions that arrive in time order.

    Each batch is scored before the network trains on it (prequential evaluation), which avoids label leakage.
    The network after batch N is saved under ``model_dir`` as ``batch_id=N``.
    """
    history = HistoryStateStore(
        f"{config.checkpoint}/history", [], ["time_key", "tx_id"]
    )
    state_dir = f"{config.checkpoint}/training"
    input_cols = dict.fromkeys([*INPUTS, *network.inputs])

    def score_and_train(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state, next_state = (
            load_state(spark, state_dir, ONLINE_LEARNING, batch_id + step)
            for step in (0, 1)
        )
        if batch_id == 0:
            state = TrainingState.starting_from(network, ONLINE_LEARNING)
        with history.features(
            batch.withColumn("time_key", missing_last_sort_key("tx_time")), batch_id
        ) as features:
            with cached_wide(
                features.selectExpr("tx_id", "tx_class", *input_cols), ["tx_class"]
            ) as features:
                next_state = next_state or fit_network(
                    trainable(features), state, state_dir, 1
                )
                scored = with_scores(features, state.network).withColumn(
                    "predicted", AT_LEAST_HALF.label()
                )
                scores = scored.select("tx_id", "tx_class", "probability", "predicted")
                run_concurrently(
                    spark,
                    [
                        lambda: write_batch(scores, score_table, batch_id),
                        lambda: save_network(
                            spark, next_state.network, batch_path(model_dir, batch_id)
                        ),
                    ],
                )

    return config.start(
        transactions.sparkSession,
        transactions.writeStream.foreachBatch(score_and_train),
    )
