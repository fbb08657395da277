"""Evaluation reports built from training run logs."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.evaluation import estimates, metrics, runs
from paysieve.plans.inputs import read_table
from paysieve.runtime import new_scratch_dir
from paysieve.sources.tables import overwrite_partitions
from paysieve.training.calibration import calibrate

__all__ = [
    "approx_ranking_metrics",
    "auc_bootstrap_interval",
    "best_f2_threshold",
    "binary_cross_entropy",
    "calibrate_run_scores",
    "epoch_loss",
    "metrics_report",
    "precision_recall_curve",
    "ranking_metrics",
    "run_errors_by_hour",
    "run_leaderboard",
    "score_reliability",
    "threshold_rule_metrics",
]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven holdout metrics per run, overwriting each run's partition, and return the stored table."""
    report_df = runs.metrics_report(
        _read_scores(spark, data_dir), _read_runs(spark, data_dir)
    )
    return overwrite_partitions(report_df, new_scratch_dir(spark, "metrics"), "run_id")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each run."""
    return metrics.ranking_metrics(_read_scores(spark, data_dir), ["run_id"])


def threshold_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and rates per run under each of the four decision rules."""
    return runs.compare_decision_rules(
        _read_scores(spark, data_dir), _read_runs(spark, data_dir)
    )


def binary_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy, clamping losses to stay finite for scores of exactly 0 or 1."""
    return runs.compute_cross_entropy(
        _read_scores(spark, data_dir), _read_runs(spark, data_dir)
    )


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mini-batch losses into a per-epoch loss curve for each run."""
    return runs.compute_epoch_losses(
        read_table(spark, data_dir, "batch_losses"), _read_runs(spark, data_dir)
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall and ROC curves, with one point per distinct score."""
    return metrics.precision_recall_curve(_read_scores(spark, data_dir), ["run_id"])


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes the F2 score for each run."""
    return metrics.find_best_threshold(_read_scores(spark, data_dir), ["run_id"])


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by average precision and report their ROC AUC and final training loss."""
    losses_df = read_table(spark, data_dir, "batch_losses")
    return runs.build_leaderboard(
        _read_scores(spark, data_dir), losses_df, _read_runs(spark, data_dir)
    )


def run_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confusion matrix counts and the associated amounts by run and hour of day."""
    transactions_df = read_table(spark, data_dir, "card_transactions")
    return runs.compute_errors_by_hour(
        _read_scores(spark, data_dir), _read_runs(spark, data_dir), transactions_df
    )


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve: mean predicted probability versus observed fraud rate in ten bins."""
    return runs.compute_calibration_curve(
        _read_scores(spark, data_dir), _read_runs(spark, data_dir)
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and average precision from a bounded-size summary of its scores."""
    return estimates.approximate_ranking_metrics(
        _read_scores(spark, data_dir), ["run_id"], spread_by="tx_id"
    )


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC with a 95% bootstrap confidence interval."""
    return estimates.bootstrap_auc_interval(_read_scores(spark, data_dir), ["run_id"])


def calibrate_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve for each run that maps its scores to calibrated probabilities."""
    return calibrate(_read_scores(spark, data_dir), _read_runs(spark, data_dir))
