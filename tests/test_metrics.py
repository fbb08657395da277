"""Test metrics against hand-computed values, and approximations against exact or brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from paysieve.evaluation import estimates, runs
from paysieve.evaluation.estimates import (
    approximate_ranking_metrics,
    bootstrap_auc_interval,
)
from paysieve.evaluation.metrics import (
    METRICS,
    compute_classification_metrics,
    ranking_metrics,
)
from paysieve.models.networks import logistic_loss, sigmoid
from paysieve.runtime import create_local_df
from paysieve.training.calibration import calibrate
from tests.support import INF, NAN, assert_same_rows, collect_by_key, roc_auc

EXAMPLE_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.7),
    (0, 0.7),
    (1, 0.5),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]
INVALID_SCORES = [(None, 0.9), (2, 0.9), (1, None), (1, NAN), (0, INF)]


def make_scores(spark, scores_by_run: dict[int, list[tuple]]):
    rows = [
        (run_id, *row) for run_id, run_rows in scores_by_run.items() for row in run_rows
    ]
    return create_local_df(spark, rows, "run_id BIGINT, tx_class BIGINT, score DOUBLE")


def make_runs(spark, *model_kinds: str):
    return create_local_df(
        spark, enumerate(model_kinds), "run_id BIGINT, model_kind STRING"
    )


def make_separated_scores(
    n_normal: int, n_fraud: int, gap: float = 2.0, decimals: int = 12
) -> list[tuple]:
    rng = np.random.default_rng(n_normal)
    labels = np.repeat([0, 1], [n_normal, n_fraud])
    return list(
        zip(
            labels.tolist(),
            (rng.normal(size=len(labels)) + gap * labels).round(decimals).tolist(),
        )
    )


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("score > 0.7", [4, 1, 2, 1, 0.333333, 0.5, 0.357143, 0.2, 0.666667]),
        ("score >= 0.5", [3, 2, 0, 3, 1, 0.6, 0.882353, 0.4, 0]),
        ("score > 0.95", [5, 0, 3, 0, 0, 0, 0, 0, 1]),
    ],
)
def test_classification_metrics_match_hand_computed_values(spark, rule, expected):
    row = compute_classification_metrics(
        make_scores(spark, {0: EXAMPLE_SCORES + INVALID_SCORES}),
        [],
        "score",
        F.expr(rule),
    ).first()
    assert [row[name] for name in METRICS] == approx(
        [*expected, 0.766667, 0.7], abs=1e-6
    )


def test_ranking_metrics_handle_single_class_and_constant_scores(spark):
    constant_scores = [(1, 0.0), (0, -0.0), (0, 0.0), (0, -0.0)]
    scores_df = make_scores(
        spark,
        {
            0: [(0, 0.1), (0, 0.2)],
            1: [(1, 0.1), (1, 0.2)],
            2: constant_scores,
            3: INVALID_SCORES,
        },
    )
    auc_by_run = {
        row.run_id: (row.roc_auc, row.pr_auc)
        for row in ranking_metrics(scores_df, ["run_id"]).collect()
    }
    assert auc_by_run == {0: (None, None), 1: (None, 1.0), 2: (0.5, 0.25)}


def test_cross_entropy_is_exact_for_extreme_scores(spark):
    scores_by_run = {
        0: EXAMPLE_SCORES,
        1: [(1, 0.0), (0, 1.0), (1, 1.0), (0, 0.0), (0, 1.5)],
        2: [(0, 60.0), (1, -900.0)],
    }
    runs_df = make_runs(spark, "network", "network", "boosted_large")
    loss_by_run = collect_by_key(
        runs.compute_cross_entropy(make_scores(spark, scores_by_run), runs_df), "run_id"
    )
    assert loss_by_run[0].log_loss == approx(0.581722)
    assert (loss_by_run[1][1:], loss_by_run[2][1:]) == ((4, 50.0, 2), (2, 80.0, 1))


def test_approximate_metrics_match_exact_for_typical_imbalanced_tied_and_clustered_scores(
    spark,
):
    noise_expr = "(pmod(hash(id, 1), 100000) + pmod(hash(id, 2), 100000) + pmod(hash(id, 3), 100000)) / 50000"
    scores_df = (
        spark.range(200_000)
        .selectExpr(
            "id % 4 AS run_id",
            "bigint(pmod(hash(id), 1000) < if(run_id = 1, 2, 200)) AS tx_class",
            "id",
        )
        .selectExpr("run_id", "tx_class", f"{noise_expr} + 2 * tx_class AS raw")
        .selectExpr(
            "*",
            "CASE run_id WHEN 2 THEN round(raw) WHEN 3 THEN 0.5 + raw * 1e-9 ELSE raw END AS score",
        )
        .drop("raw")
        .union(make_scores(spark, {4: [(0, 1.0)], 5: [(1, 1.0)], 6: INVALID_SCORES}))
    )
    exact = collect_by_key(ranking_metrics(scores_df, ["run_id"]), "run_id")
    estimated = collect_by_key(
        approximate_ranking_metrics(scores_df, ["run_id"]), "run_id"
    )
    assert estimated.keys() == exact.keys()
    for run_id, row in exact.items():
        assert tuple(estimated[run_id]) == approx(tuple(row), abs=0.002)


def test_approximate_metrics_are_unchanged_when_bin_edges_exceed_broadcast_limit(
    spark, monkeypatch
):
    columns = (
        "least(id % 9, 3) AS run_id",
        "bigint(id % 5 = 0 AND run_id > 0) AS tx_class",
        "id % 37 / 37D AS score",
    )
    scores_df = spark.range(3000).selectExpr("id", *columns)
    broadcast_result = approximate_ranking_metrics(scores_df, ["run_id"]).toArrow()
    monkeypatch.setattr(estimates, "MAX_BROADCAST_ROWS", 0)
    assert broadcast_result.num_rows == 4
    assert_same_rows(
        approximate_ranking_metrics(scores_df, ["run_id"], spread_by="id"),
        broadcast_result,
    )


def test_bootstrap_intervals_match_row_level_resampling(spark):
    scores_by_run = {
        0: make_separated_scores(300, 15),
        1: make_separated_scores(200, 120, gap=1),
        2: make_separated_scores(250, 30, decimals=0),
    }
    scores_df = make_scores(
        spark,
        scores_by_run
        | {3: make_separated_scores(50, 9), 4: make_separated_scores(50, 0)},
    )
    intervals = collect_by_key(
        bootstrap_auc_interval(scores_df, ["run_id"], n_steps=40), "run_id"
    )
    assert intervals == collect_by_key(
        bootstrap_auc_interval(scores_df.repartition(3), ["run_id"], n_steps=40),
        "run_id",
    )
    assert sorted(intervals) == [0, 1, 2, 3] and (
        intervals[3].auc_low,
        intervals[3].auc_high,
    ) == (None, None)

    rng = np.random.default_rng(1)
    for run_id, run_rows in scores_by_run.items():
        labels, scores = np.array(run_rows).T
        scores_by_class = [scores[labels == label] for label in (0, 1)]
        resampled_aucs = [
            roc_auc(
                labels, np.concatenate([rng.choice(c, len(c)) for c in scores_by_class])
            )
            for _ in range(2000)
        ]
        low, high = np.quantile(resampled_aucs, [0.025, 0.975])
        assert intervals[run_id].roc_auc == approx(roc_auc(labels, scores))
        assert (intervals[run_id].auc_low, intervals[run_id].auc_high) == approx(
            (low, high), abs=(high - low) / 8
        )


def test_calibration_minimizes_smoothed_loss(spark):
    scores_by_run = {
        0: make_separated_scores(2000, 20),
        1: make_separated_scores(40, 10, gap=50),
        2: [*make_separated_scores(100, 30, gap=-1), (0, 1e5), (1, -800.0)],
        3: [*EXAMPLE_SCORES, (0, 0.0), (1, 1.0), (0, 1.5)],
        6: [*make_separated_scores(3000, 3000), (1, 1e6), (0, -3e5)],
        7: [*make_separated_scores(100, 30), (0, 1e15)],
    }
    scores_df = make_scores(
        spark,
        scores_by_run
        | {4: [(0, 0.5), (1, 0.5)], 5: [(0, 0.1), (0, 0.2)], 9: EXAMPLE_SCORES},
    )
    model_kinds = [
        "network" if run_id in (3, 4, 5) else "boosted_large" for run_id in range(8)
    ]
    fits = collect_by_key(
        calibrate(scores_df, make_runs(spark, *model_kinds)), "run_id"
    )
    assert sorted(fits) == sorted(scores_by_run)
    for run_id, fit in fits.items():
        labels, x = np.array(scores_by_run[run_id]).T
        if run_id == 3:
            x = np.log(x.clip(1e-6, 1 - 1e-6) / (1 - x.clip(1e-6, 1 - 1e-6)))
        targets = np.where(
            labels == 1, (fit.n_fraud + 1) / (fit.n_fraud + 2), 1 / (fit.n_normal + 2)
        )
        margins = fit.slope * x + fit.intercept
        design = np.c_[x, np.ones(len(x))]
        p = sigmoid(margins)
        newton_step = np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (p - targets)
        )
        assert np.abs(newton_step).max() < 1e-7
        assert fit.fitted_loss == approx(
            logistic_loss(margins, targets).mean(), abs=1e-9
        )
