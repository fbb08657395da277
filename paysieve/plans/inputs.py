"""Schemas and loaders for the tables and saved models that the named queries read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models.networks import DenseNetwork
from paysieve.models.store import (
    NODES_DDL,
    ensembles_from_nodes,
    load_ensemble,
    network_from_tables,
)
from paysieve.models.trees import TreeEnsemble
from paysieve.operators.features import with_time_features
from paysieve.schema import ATTEMPT_DDL, FIELDS_DDL, HISTORY_DDL, MESSAGE_DDL, RUN_LOGS
from paysieve.sources.tables import repartition_if_small

# Explicit schemas avoid a schema inference job (reading Parquet footers) on every query.
TABLES = {
    "card_transactions": HISTORY_DDL,
    "export_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING",
    "tx_messages": MESSAGE_DDL,
    "score_requests": "request_id BIGINT, received_at TIMESTAMP, request_body STRING",
    "online_tx": f"tx_uid STRING, {FIELDS_DDL}",
    "online_inserts": ATTEMPT_DDL,
    **RUN_LOGS,
    "model_inputs": (
        "feature_name STRING, input_no INT, classifier_center DOUBLE, classifier_spread DOUBLE, "
        "autoencoder_center DOUBLE, autoencoder_spread DOUBLE"
    ),
    "network_units": (
        "model_name STRING, layer_no INT, unit_no INT, activation STRING, bias FLOAT, weights ARRAY<FLOAT>"
    ),
    "tree_nodes": NODES_DDL,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and, if it is small, repartition it to parallelize row-level parsing or scoring."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def build_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transaction history and add the derived features."""
    return with_time_features(read_table(spark, data_dir, "card_transactions"))


def load_saved_ensemble(
    spark: SparkSession, data_dir: str, model_name: str = "served"
) -> TreeEnsemble:
    return load_ensemble(spark, table_path(data_dir, "tree_nodes"), model_name)


def load_saved_ensembles(spark: SparkSession, data_dir: str) -> dict[str, TreeEnsemble]:
    return ensembles_from_nodes(read_table(spark, data_dir, "tree_nodes"))


def load_saved_network(
    spark: SparkSession, data_dir: str, model_name: str
) -> DenseNetwork:
    """Load the ``classifier`` or ``autoencoder`` network with its feature scaling parameters."""
    units_df = read_table(spark, data_dir, "network_units").filter(
        F.col("model_name") == model_name
    )
    scaling_df = read_table(spark, data_dir, "model_inputs").selectExpr(
        "feature_name",
        "input_no",
        f"{model_name}_center AS center",
        f"{model_name}_spread AS spread",
    )
    return network_from_tables(units_df, scaling_df)
