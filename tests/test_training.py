"""Test distributed fitting against single-machine results, and training jobs on holdout accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pytest import approx
from paysieve.functions.values import as_array
from paysieve.models.scoring import to_matrix
from paysieve.models.store import ensembles_from_nodes, load_model
from paysieve.operators.sampling import stratified_split
from paysieve.schema import INPUTS
from paysieve.training import shards
from tests.support import make_history, random_transactions, roc_auc


@pytest.fixture(scope="module")
def transactions(spark):
    return make_history(spark, random_transactions(2500, dirt=0.002))


def labelled_matrix(features_df) -> tuple[np.ndarray, np.ndarray]:
    table = features_df.select("tx_class", as_array(INPUTS).alias("inputs")).toArrow()
    return to_matrix(table["inputs"], len(INPUTS)), table["tx_class"].to_numpy()


def read_report(spark, output_dir, table_name: str, *columns: str) -> dict:
    return dict(
        spark.read.parquet(str(output_dir / "report" / table_name))
        .select(*columns)
        .collect()
    )


def output_paths(output_dir) -> tuple[str, str]:
    return str(output_dir / "model"), str(output_dir / "report")


def test_shard_totals_are_correct_with_tree_aggregation_and_task_retries(
    spark, monkeypatch
):
    def sum_shard(state, shard_no, blocks):
        if shard_no == 3 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor failure")
        return sum(
            np.array([len(labels), labels.sum(), state * inputs.sum(), 1])
            for inputs, labels in blocks
        )

    monkeypatch.setattr(shards, "FAN_IN", 2)
    monkeypatch.setattr(shards, "BLOCK_ROWS", 50)
    df = spark.range(1000).selectExpr("id AS tx_id", "id % 2 AS tx_class")
    with shards.sharded(
        df, ["tx_id"], lambda inputs: inputs, expected_rows=1000, n_shards=7
    ) as sharded_data:
        assert sharded_data.total(sum_shard, 2).tolist() == [1000, 500, 999_000, 7 * 3]
