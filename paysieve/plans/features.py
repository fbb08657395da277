"""Feature engineering, scaling and sampling for the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.values import missing_last_sort_key, finite_or_null
from paysieve.jobs.features import (
    merge_attempts,
    merge_online_features,
    store_export_features,
)
from paysieve.operators import clock_windows, sampling
from paysieve.operators.features import feature_table, with_serving_features
from paysieve.operators.ordering import with_row_numbers
from paysieve.operators.quantiles import approximate_percentiles
from paysieve.operators.scaling import fit_scaling, fit_scaling_on_normal
from paysieve.plans.inputs import read_repartitioned, read_table
from paysieve.runtime import checkpoint, new_scratch_dir
from paysieve.schema import INPUTS
from paysieve.training.networks import CLASSIFIER

__all__ = [
    "approx_feature_quantiles",
    "build_features",
    "clock_window_features",
    "csv_to_feature_table",
    "feature_table_late_merge",
    "minibatch_assign",
    "standardize_all",
    "standardize_on_normal",
    "stateless_features",
    "stratified_split",
    "time_order",
]


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 42 model features for each historical transaction, using windows ordered globally by time."""
    return feature_table(read_table(spark, data_dir, "card_transactions"))


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for the CSV exports, quarantining invalid lines."""
    lines_df = read_repartitioned(spark, data_dir, "export_lines")
    scratch_dir = new_scratch_dir(spark, "export-features")
    return store_export_features(
        lines_df, f"{scratch_dir}/features", f"{scratch_dir}/bad_lines"
    )


def stateless_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 42 model features for each online transaction in serving mode (without history)."""
    return with_serving_features(read_table(spark, data_dir, "online_tx")).selectExpr(
        "tx_uid", *INPUTS
    )


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a 1-based row number in the order used by the feature windows."""
    sort_keys_df = read_table(spark, data_dir, "card_transactions").select(
        "tx_id", missing_last_sort_key("tx_time").alias("time_key")
    )
    numbered_df = with_row_numbers(sort_keys_df, [], ["time_key", "tx_id"])
    return numbered_df.select(
        "tx_id", finite_or_null("time_key").alias("tx_time"), "row_no"
    )


def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling counts and sums of amounts over the 30, 60 and 300 seconds up to each transaction."""
    return clock_windows.clock_window_features(
        read_table(spark, data_dir, "card_transactions")
    )


def feature_table_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving transactions into the online feature table and return each row with its action."""
    features_path = new_scratch_dir(spark, "online-features")
    merge_online_features(read_table(spark, data_dir, "online_tx"), features_path)
    return merge_attempts(read_table(spark, data_dir, "online_inserts"), features_path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 split of the labelled transactions, stratified by class."""
    return sampling.stratified_split(
        read_table(spark, data_dir, "card_transactions").select("tx_id", "tx_class")
    )


def minibatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled transactions to mini-batches for each classifier training epoch."""
    return sampling.assign_minibatches(
        stratified_split(spark, data_dir), CLASSIFIER.epochs
    )


def standardize_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all 42 features to zero mean and unit variance for the neural classifier."""
    features_df = checkpoint(build_features(spark, data_dir))
    return fit_scaling(features_df).apply(features_df)


def standardize_on_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize twelve of the features for the autoencoder, fitting the scaler on normal transactions only."""
    features_df = checkpoint(build_features(spark, data_dir))
    return fit_scaling_on_normal(features_df).apply(features_df)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles 1 to 99 for each model feature."""
    return approximate_percentiles(build_features(spark, data_dir), INPUTS)
