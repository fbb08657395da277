"""Anomaly reports based on autoencoder reconstruction error."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.evaluation.metrics import ranking_aggregates, aggregate_by_threshold
from paysieve.functions.values import as_array, is_labelled, name_at
from paysieve.models.networks import DenseNetwork
from paysieve.models.scoring import anomaly_score, model_column, nan_as_null, to_matrix
from paysieve.operators.quantiles import weighted_median_sql
from paysieve.runtime import broadcast_model, checkpoint, create_local_df


def _get_labelled_scores(features: DataFrame, autoencoder: DenseNetwork) -> DataFrame:
    score = anomaly_score(features.sparkSession, autoencoder)
    return (
        features.filter(is_labelled())
        .select("tx_class", score.alias("score"))
        .filter("score IS NOT NULL")
    )


def top_anomalies(
    features: DataFrame, autoencoder: DenseNetwork, limit: int = 100
) -> DataFrame:
    """Return the transactions with the highest reconstruction error, each with its top contributing feature.

    Rows that are not ``warmed_up`` are excluded because their incomplete windows produce spurious anomalies.
    """

    def summarize_errors(model: DenseNetwork, inputs: np.ndarray) -> pa.Array:
        errors = model.squared_errors(inputs)
        fields = [
            nan_as_null(errors.mean(axis=1)),
            errors.argmax(axis=1).astype(np.int32),
            errors.max(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["mean", "worst_at", "worst"])

    error = model_column(
        features.sparkSession,
        autoencoder,
        "mean DOUBLE, worst_at INT, worst DOUBLE",
        summarize_errors,
    )
    scored = features.filter("warmed_up").select(
        "tx_id", "tx_class", error.alias("error")
    )
    return (
        scored.filter("error.mean IS NOT NULL")
        .select(
            "tx_id",
            "tx_class",
            F.col("error.mean").alias("anomaly_score"),
            name_at(autoencoder.inputs, F.col("error.worst_at")).alias("worst_feature"),
            F.expr(
                f"try_divide(error.worst, error.mean * {len(autoencoder.inputs)}) AS worst_share"
            ),
        )
        .orderBy(F.desc("anomaly_score"), "tx_id")
        .limit(limit)
    )


def compute_class_separation(
    features: DataFrame, autoencoder: DenseNetwork
) -> DataFrame:
    """Return one row with each class's count, mean and exact median anomaly score, plus ROC AUC and PR AUC."""
    class_aggs = []
    for class_name, count_col in (("normal", "normals"), ("fraud", "frauds")):
        class_aggs.append(
            F.expr(
                f"try_divide(sum(threshold * {count_col}), sum({count_col})) AS {class_name}_mean"
            )
        )
        class_aggs.append(
            F.expr(
                f"{weighted_median_sql('threshold', count_col, descending=True)} AS {class_name}_median"
            )
        )
    summary = aggregate_by_threshold(
        _get_labelled_scores(features, autoencoder), []
    ).agg(*class_aggs, *ranking_aggregates())
    return summary.select(
        "n_normal",
        "n_fraud",
        "normal_mean",
        "fraud_mean",
        "normal_median",
        "fraud_median",
        "roc_auc",
        "pr_auc",
    )


def compute_error_by_input(features: DataFrame, autoencoder: DenseNetwork) -> DataFrame:
    """Compute the mean squared error per class and input feature, and its share of the class's total error."""
    model_broadcast = broadcast_model(features.sparkSession, autoencoder)

    def sum_batch_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_names = list(model_broadcast.value.inputs)
        for batch in batches:
            inputs = to_matrix(batch["inputs"], len(feature_names))
            labels = batch["tx_class"].to_numpy()
            is_complete = ~np.isnan(inputs).any(axis=1)
            for tx_class in np.unique(labels[is_complete]):
                errors = model_broadcast.value.squared_errors(
                    inputs[is_complete & (labels == tx_class)]
                )
                yield pa.record_batch(
                    {
                        "tx_class": np.full(
                            len(feature_names), tx_class, dtype=np.int64
                        ),
                        "feature_name": feature_names,
                        "n_rows": np.full(len(feature_names), len(errors)),
                        "error": errors.sum(axis=0),
                    }
                )

    mean_errors = (
        features.filter(is_labelled())
        .select("tx_class", as_array(autoencoder.inputs).alias("inputs"))
        .mapInArrow(
            sum_batch_errors,
            "tx_class BIGINT, feature_name STRING, n_rows BIGINT, error DOUBLE",
        )
        .groupBy("tx_class", "feature_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(error) / sum(n_rows) AS mean_squared_error"),
        )
    )
    class_error = F.sum("mean_squared_error").over(Window.partitionBy("tx_class"))
    return mean_errors.withColumn(
        "error_share", F.try_divide("mean_squared_error", class_error)
    )


def compute_alarm_thresholds(
    features: DataFrame,
    autoencoder: DenseNetwork,
    alarms_per_thousand: Sequence[int] = (1, 10, 50),
    relative_error: float = 0.00005,
) -> DataFrame:
    """Estimate a score cutoff for each target false positive rate using approximate quantiles.

    The false positive and true positive counts at each cutoff are exact.
    """
    scores = checkpoint(_get_labelled_scores(features, autoencoder))
    quantile_probs = [1 - alarm_rate / 1000 for alarm_rate in alarms_per_thousand]
    cutoffs = scores.filter("tx_class = 0").approxQuantile(
        "score", quantile_probs, relative_error
    )
    if not cutoffs:
        return create_local_df(
            features.sparkSession,
            [],
            "alarms_per_thousand INT, n_normal BIGINT, n_fraud BIGINT, cutoff DOUBLE, false_alarms BIGINT, "
            "frauds_caught BIGINT",
        )
    is_normal = F.col("tx_class") == 0
    is_fraud = F.col("tx_class") == 1
    outcomes = (
        F.struct(
            F.lit(alarm_rate).alias("alarms_per_thousand"),
            F.count_if(is_normal).alias("n_normal"),
            F.count_if(is_fraud).alias("n_fraud"),
            F.lit(cutoff).alias("cutoff"),
            F.count_if(is_normal & (F.col("score") > cutoff)).alias("false_alarms"),
            F.count_if(is_fraud & (F.col("score") > cutoff)).alias("frauds_caught"),
        )
        for alarm_rate, cutoff in zip(alarms_per_thousand, cutoffs)
    )
    return scores.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
