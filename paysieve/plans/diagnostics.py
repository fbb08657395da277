"""Model evaluation on historical transactions, data profiling and drift detection."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.evaluation import anomalies, profiles, serving, trees
from paysieve.functions.scores import ABOVE_HALF, AT_LEAST_HALF, MARGIN_HALF
from paysieve.models.scoring import RiskScorer
from paysieve.plans.ingest import message_validation
from paysieve.plans.inputs import (
    build_history_features,
    read_table,
    load_saved_ensemble,
    load_saved_ensembles,
    load_saved_network,
)

__all__ = [
    "anomaly_separation",
    "approx_anomaly_cutoffs",
    "boosting_round_curve",
    "hourly_fraud_profile",
    "input_profile",
    "live_traffic_drift",
    "permutation_importance",
    "reconstruction_error_by_feature",
    "saved_model_evaluation",
    "serving_feature_skew",
    "serving_label_skew",
    "top_anomalies",
]


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven evaluation metrics for the three saved classifiers on the same labelled history."""
    ensembles = load_saved_ensembles(spark, data_dir)
    candidates = [
        (ensembles["served"], MARGIN_HALF),
        (ensembles["challenger"], ABOVE_HALF),
        (load_saved_network(spark, data_dir, "classifier"), AT_LEAST_HALF),
    ]
    return serving.compare_classifiers(
        build_history_features(spark, data_dir), candidates
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew in each derived feature between training (with history) and serving (without)."""
    return serving.compute_feature_skew(build_history_features(spark, data_dir))


def serving_label_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changed predictions and missed fraud caused by serving without history."""
    return serving.compute_label_skew(
        build_history_features(spark, data_dir),
        RiskScorer(spark, load_saved_ensemble(spark, data_dir)),
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved ensemble's loss and alert counts per boosting round, to help choose the number of trees."""
    return trees.loss_by_tree(
        build_history_features(spark, data_dir),
        load_saved_ensembles(spark, data_dir).values(),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the challenger model's loss when each feature is permuted."""
    n_rows = read_table(spark, data_dir, "card_transactions").count()
    challenger = load_saved_ensemble(spark, data_dir, "challenger")
    return trees.permutation_importance(
        build_history_features(spark, data_dir), challenger, n_rows
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 transactions with the highest reconstruction error under the saved autoencoder."""
    return anomalies.top_anomalies(
        build_history_features(spark, data_dir),
        load_saved_network(spark, data_dir, "autoencoder"),
    )


def anomaly_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the saved autoencoder's reconstruction error separates fraud from normal transactions."""
    return anomalies.compute_class_separation(
        build_history_features(spark, data_dir),
        load_saved_network(spark, data_dir, "autoencoder"),
    )


def reconstruction_error_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved autoencoder's reconstruction error by class and feature."""
    return anomalies.compute_error_by_input(
        build_history_features(spark, data_dir),
        load_saved_network(spark, data_dir, "autoencoder"),
    )


def approx_anomaly_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate anomaly thresholds for false positive rates of 0.1%, 1% and 5%, and the fraud detected at each."""
    return anomalies.compute_alarm_thresholds(
        build_history_features(spark, data_dir),
        load_saved_network(spark, data_dir, "autoencoder"),
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for the 30 raw fields in the history and online tables."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("card_transactions", "online_tx")
    }
    return profiles.profile_fields(tables)


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical transaction volume, amounts and fraud rate by hour of day."""
    return profiles.hourly_fraud_profile(
        read_table(spark, data_dir, "card_transactions")
    )


def live_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each raw field between historical transactions and valid live messages."""
    live_df = message_validation(spark, data_dir).filter("status = 'ok'")
    return profiles.compute_field_drift(
        read_table(spark, data_dir, "card_transactions"), live_df
    )
