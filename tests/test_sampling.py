"""Test splits, folds and mini-batches for exact sizes and independence from partitioning and row order."""

from collections import Counter

import numpy as np
import pytest

from paysieve.operators.sampling import (
    assign_minibatches,
    assign_stratified_folds,
    stratified_split,
)


def make_labelled_rows(spark, n_normal: int, n_fraud: int):
    """Build the requested normal and fraud rows, plus ten rows with null or invalid labels."""
    label_expr = f"CASE WHEN id < {n_fraud} THEN 1 WHEN id < {n_fraud + n_normal} THEN 0 WHEN id % 2 = 0 THEN 2 END"
    return spark.range(n_normal + n_fraud + 10).selectExpr(
        "id AS tx_id", f"bigint({label_expr}) AS tx_class"
    )


@pytest.mark.parametrize(
    "sizes, held_out",
    [((90, 10), (18, 2)), ((1003, 2), (201, 0)), ((0, 3), (0, 1)), ((0, 0), (0, 0))],
)
def test_split_has_exact_holdout_count_per_class(spark, sizes, held_out):
    counts = Counter(
        (row.tx_class, row.subset)
        for row in stratified_split(make_labelled_rows(spark, *sizes)).collect()
    )
    assert counts.total() == sum(sizes)
    assert (counts[0, "holdout"], counts[1, "holdout"]) == held_out


def test_split_depends_only_on_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            row.tx_id
            for row in stratified_split(df, seed).where("subset = 'holdout'").collect()
        }

    labelled_df = make_labelled_rows(spark, 4000, 0)
    holdout_ids = get_holdout_ids(labelled_df, 42)
    assert holdout_ids == get_holdout_ids(
        labelled_df.repartition(5).sortWithinPartitions("tx_id", ascending=False), 42
    )
    assert 110 < len(holdout_ids & get_holdout_ids(labelled_df, 43)) < 210
    assert all(
        150 < n < 250 for n in Counter(tx_id // 1000 for tx_id in holdout_ids).values()
    )


def test_folds_are_balanced_within_each_class(spark):
    counts = Counter(
        (row.tx_class, row.fold_no)
        for row in assign_stratified_folds(
            make_labelled_rows(spark, 503, 3), 5
        ).collect()
    )
    assert sorted(counts[0, fold] for fold in range(5)) == [100, 100, 101, 101, 101]
    assert sorted(counts[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_minibatches_are_full_and_only_training_rows_are_reshuffled(spark):
    assignments = (
        assign_minibatches(
            stratified_split(make_labelled_rows(spark, 1400, 100)), epochs=3
        )
        .toArrow()
        .to_pandas()
    )
    for (_, subset), rows in assignments.groupby(["epoch_no", "subset"]):
        assert np.bincount(rows.batch_no).tolist() == (
            [256] * 4 + [176] if subset == "train" else [256, 44]
        )
    batch_by_epoch = assignments.pivot(
        index=["subset", "tx_id"], columns="epoch_no", values="batch_no"
    )
    assert (batch_by_epoch.loc["holdout"].nunique(axis=1) == 1).all()
    correlations = batch_by_epoch.loc["train"].reset_index().corr().to_numpy() - np.eye(
        4
    )
    assert np.abs(correlations).max() < 0.12
