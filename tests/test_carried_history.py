"""Tests for the data a streaming micro-batch caches on the executors during feature computation."""

import re

from paysieve.functions.values import missing_last_sort_key
from paysieve.operators.features import with_time_features
from paysieve.schema import INPUTS
from paysieve.streaming.history import HistoryStateStore
from tests.support import assert_same_rows, make_history, random_transactions


def test_micro_batch_caches_non_key_fields_in_one_column_and_preserves_features(
    spark, tmp_path, capsys
):
    transactions_df = make_history(spark, random_transactions(400))
    columns = ["tx_id", "tx_class", *INPUTS]
    state_store = HistoryStateStore(
        str(tmp_path / "history"), [], ["time_key", "tx_id"]
    )
    with state_store.features(
        transactions_df.withColumn("time_key", missing_last_sort_key("tx_time")), 0
    ) as features_df:
        features_df.explain()
        (cached_columns,) = re.findall(
            r"InMemoryRelation \[(.*?)\]", capsys.readouterr().out
        )
        assert re.findall(r"(\w+)#", cached_columns) == ["time_key", "tx_id", "_rest"]
        assert_same_rows(
            features_df.select(columns),
            with_time_features(transactions_df).select(columns),
        )
