"""Test model computations against naive reference implementations, and persistence with save/load round trips."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from paysieve import runtime
from paysieve.evaluation.anomalies import compute_alarm_thresholds
from paysieve.functions.values import as_array
from paysieve.models import store
from paysieve.models.networks import DenseNetwork
from paysieve.models.scoring import margin, to_matrix
from paysieve.models.trees import TreeEnsemble
from paysieve.operators.features import with_serving_features
from paysieve.plans.inputs import read_table
from paysieve.schema import INPUTS
from tests.support import collect_by_key, make_history, random_transactions


def random_ensemble(
    rng: np.random.Generator, leaves_per_tree: list[int]
) -> TreeEnsemble:
    """Build unbalanced trees that split on three features, with duplicate thresholds and unreachable branches."""
    nodes = []
    for tree_no, n_leaves in enumerate(leaves_per_tree, 1):
        queue = [(n_leaves, 0)]
        while queue:
            size, depth = queue.pop(0)
            children, feature = (len(nodes), len(nodes)), -1
            if size > 1:
                left_child = len(nodes) + len(queue) + 1
                children = (left_child, left_child + 1)
                feature = rng.integers(3)
                left_size = rng.integers(1, size)
                queue += [(left_size, depth + 1), (size - left_size, depth + 1)]
            split = (feature, rng.integers(-4, 5) / 2, rng.random() < 0.5)
            nodes.append((len(nodes), tree_no, depth, *split, *children, rng.normal()))
    return TreeEnsemble(
        "random", ("a", "b", "c", "unused"), *map(np.array, zip(*nodes))
    )


def traverse_trees(ensemble: TreeEnsemble, row: np.ndarray) -> tuple[float, np.ndarray]:
    total, contributions = 0.0, np.zeros(len(row))
    for node in ensemble.roots:
        while (feature := ensemble.feature[node]) >= 0:
            goes_left = (
                ensemble.missing_left[node]
                if np.isnan(row[feature])
                else row[feature] <= ensemble.threshold[node]
            )
            child = ensemble.left[node] if goes_left else ensemble.right[node]
            contributions[feature] += ensemble.value[child] - ensemble.value[node]
            node = child
        total += ensemble.value[node]
    return total, contributions


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    leaves_per_tree=st.lists(
        st.sampled_from([1, 2, 7, 64, 65, 200]), min_size=1, max_size=4
    ),
    repeats=st.sampled_from([1, 17]),
)
def test_leaf_masks_match_tree_traversal(seed, leaves_per_tree, repeats):
    rng = np.random.default_rng(seed)
    ensemble = random_ensemble(rng, leaves_per_tree * repeats)
    rows, replacement_rows = np.where(
        rng.random((2, 12, 4)) < 0.2, np.nan, rng.integers(-10, 11, (2, 12, 4)) / 4
    )
    margins, contributions = zip(*(traverse_trees(ensemble, row) for row in rows))
    np.testing.assert_allclose(ensemble.margins(rows), margins, atol=1e-10)
    np.testing.assert_allclose(ensemble.contributions(rows), contributions, atol=1e-10)
    swapped_margins = [
        ensemble.margins(np.where(np.arange(4) == feature, replacement_rows, rows))
        for feature in range(4)
    ]
    actual = ensemble.margins_with_swaps(rows, np.stack([rows, replacement_rows]))
    np.testing.assert_allclose(actual, [[margins] * 4, swapped_margins], atol=1e-10)


@pytest.mark.parametrize(
    "widths, activations",
    [
        ((4, 3, 1), ("relu", "tanh", "sigmoid")),
        ((4, 5, 2), ("tanh", "sigmoid", "identity")),
    ],
)
def test_gradients_match_finite_differences(widths, activations):
    rng = np.random.default_rng(0)
    n_params = sum(n_out * (n_in + 1) for n_in, n_out in zip((2, *widths), widths))
    network = DenseNetwork(
        "n",
        ("a", "b"),
        np.zeros(2),
        np.ones(2),
        widths,
        activations,
        rng.normal(size=n_params),
    )
    batch = (
        rng.normal(size=(9, 2)),
        rng.integers(2, size=9),
        rng.integers(2, size=(9, 4)) * 1.25,
    )

    def compute_loss(delta):
        return network.with_parameters(network.parameters + delta).loss_and_gradient(
            *batch
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(n_params) * 1e-6
    ]
    np.testing.assert_allclose(
        network.loss_and_gradient(*batch)[1], numerical_gradient, atol=1e-7
    )


def test_row_score_is_independent_of_batch_composition(classifier, autoencoder):
    rows = np.random.default_rng(0).normal(size=(500, len(INPUTS)))
    rows[7, 3] = np.nan
    for score_fn in (
        classifier.margins,
        lambda batch: autoencoder.squared_errors(batch).mean(axis=1),
    ):
        batch_scores = score_fn(rows)
        assert np.flatnonzero(np.isnan(batch_scores)).tolist() == [7]
        np.testing.assert_array_equal(score_fn(rows[:0:-1])[::-1], batch_scores[1:])
        assert score_fn(rows[499:])[0] == batch_scores[499]


def test_save_load_round_trip_preserves_models(spark, tmp_path, challenger, classifier):
    store.save_ensemble(spark, challenger, str(tmp_path / "trees"))
    store.save_network(spark, classifier, str(tmp_path / "network"))
    for subdir, model in (("trees", challenger), ("network", classifier)):
        np.testing.assert_equal(
            vars(store.load_model(spark, str(tmp_path / subdir))), vars(replace(model))
        )


def test_rejects_malformed_ambiguous_and_oversized_models(
    spark, small_tables, challenger, monkeypatch
):
    nodes_df = read_table(spark, small_tables, "tree_nodes").filter(
        "model_name = 'challenger'"
    )
    with pytest.raises(store.InvalidModelError, match="whole trees"):
        store.ensembles_from_nodes(
            nodes_df.filter(F.col("node_id") != int(challenger.node_id[-1]))
        )
    with pytest.raises(store.InvalidModelError, match="one ensemble"):
        store.load_model(spark, f"{small_tables}/tree_nodes.parquet")

    units_df = read_table(spark, small_tables, "network_units").filter(
        "model_name = 'classifier' AND unit_no != 5"
    )
    scaling_df = read_table(spark, small_tables, "model_inputs").selectExpr(
        "*", "0D AS center", "1D AS spread"
    )
    with pytest.raises(store.InvalidModelError, match="does not fit"):
        store.network_from_tables(units_df, scaling_df)

    monkeypatch.setattr(store, "MAX_TREE_NODES", 100)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(runtime.TooLargeError):
        store.ensembles_from_nodes(nodes_df)
    with pytest.raises(runtime.TooLargeError):
        margin(spark, challenger)


def labelled_matrix(features_df) -> tuple[np.ndarray, np.ndarray]:
    table = (
        features_df.filter("tx_class IN (0, 1)")
        .select("tx_class", as_array(INPUTS).alias("inputs"))
        .toArrow()
    )
    return to_matrix(table["inputs"], len(INPUTS)), table["tx_class"].to_numpy()


def test_alarm_thresholds_match_target_false_alarm_rates(spark, autoencoder):
    features_df = with_serving_features(
        make_history(spark, random_transactions(3000, dirt=0.002))
    )
    inputs, labels = labelled_matrix(features_df)
    errors = autoencoder.squared_errors(inputs).mean(axis=1)
    normal_errors, fraud_errors = (
        errors[(labels == label) & ~np.isnan(errors)] for label in (0, 1)
    )
    thresholds = collect_by_key(
        compute_alarm_thresholds(features_df, autoencoder), "alarms_per_thousand"
    )
    assert sorted(thresholds) == [1, 10, 50]
    for alarms_per_thousand, row in thresholds.items():
        assert (row.n_normal, row.n_fraud) == (len(normal_errors), len(fraud_errors))
        padded_cutoff = row.cutoff * (1 + 1e-12)
        assert (row.false_alarms, row.frauds_caught) == (
            (normal_errors > padded_cutoff).sum(),
            (fraud_errors > padded_cutoff).sum(),
        )
        assert row.false_alarms == approx(
            alarms_per_thousand / 1000 * len(normal_errors),
            abs=1 + 0.0002 * len(normal_errors),
        )
    assert (
        compute_alarm_thresholds(
            features_df.filter("tx_class = 1"), autoencoder
        ).count()
        == 0
    )
