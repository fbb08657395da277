"""Platt scaling: fit a logistic curve per run to convert its scores into calibrated probabilities."""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paysieve.evaluation.metrics import class_counts
from paysieve.evaluation.runs import get_registered_run_scores, is_margin_model
from paysieve.functions.scores import sigmoid, softplus
from paysieve.runtime import checkpoint, collect_small, create_local_df

MAX_RUNS = 100_000
MAX_PASSES = 200
PROBABILITY_FLOOR = 1e-6

# A solver converges when its next step would change the margins by less than TOLERANCE; that step is still applied.
TOLERANCE = 1e-6
LOSS_NOISE = 1e-9


@dataclass
class _NewtonSolver:
    """Newton's method with step halving for one run.

    ``point`` holds the slope and the margin at ``middle``. ``middle`` tracks the curvature-weighted mean of
    the log-odds, which keeps the steps numerically accurate when a few scores are outliers.
    """

    run: Row
    middle: float
    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    done: bool = False

    def candidate(self) -> tuple:
        targets = (self.run.n_fraud + 1) / (self.run.n_fraud + 2), 1 / (
            self.run.n_normal + 2
        )
        return (
            self.run.run_id,
            self.middle,
            *targets,
            *(self.point + self.step).tolist(),
        )

    def advance(self, sums: Row) -> None:
        determinant = sums.w * sums.w_zz - sums.w_z**2
        if not (sums.loss <= self.loss * (1 + LOSS_NOISE) and determinant > 0):
            self.step /= 2
            return
        (slope, offset), shift = self.point + self.step, sums.w_z / sums.w
        self.middle, self.point, self.loss = (
            self.middle + shift,
            np.array([slope, offset + slope * shift]),
            sums.loss,
        )
        gradient = np.array([sums.r_z - shift * sums.r, sums.r])
        curvature = np.array([determinant / sums.w, sums.w])
        self.step = -gradient / curvature
        self.done = bool(curvature @ self.step**2 < sums.w * TOLERANCE**2)

    def result(self) -> tuple:
        run, (slope, offset) = self.run, (self.point + self.step).tolist()
        mean_loss = self.loss / (run.n_fraud + run.n_normal)
        return (
            run.run_id,
            run.n_fraud,
            run.n_normal,
            slope,
            offset - slope * self.middle,
            mean_loss,
        )


def calibrate(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` of sigmoid(slope * log-odds + intercept) for each run.

    Targets are smoothed by class size (Platt, 1999), so the fit is finite even for perfectly separated
    classes. Each iteration aggregates the distinct scores of all unconverged runs at once.
    """
    spark = scores.sparkSession
    clipped = F.least(
        F.greatest("score", F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR)
    )
    log_odds = F.when(is_margin_model(), F.col("score")).otherwise(
        F.log(clipped / (1 - clipped))
    )
    score_counts = checkpoint(
        get_registered_run_scores(scores, runs)
        .groupBy("run_id", log_odds.alias("x"))
        .agg(*class_counts())
    )
    run_stats = score_counts.groupBy("run_id").agg(
        F.sum("frauds").alias("n_fraud"),
        F.sum("normals").alias("n_normal"),
        F.expr("sum(x * (frauds + normals)) / sum(frauds + normals) AS middle"),
        F.expr("max(x) > min(x) AS varies"),
    )
    solvers = {
        run.run_id: _NewtonSolver(
            run,
            run.middle,
            np.array([0.0, math.log((run.n_fraud + 1) / (run.n_normal + 1))]),
        )
        for run in collect_small(
            run_stats.filter("n_fraud > 0 AND n_normal > 0 AND varies"),
            MAX_RUNS,
            "runs",
        )
    }

    for _ in range(MAX_PASSES):
        pending = [solver for solver in solvers.values() if not solver.done]
        if not pending:
            return create_local_df(
                spark,
                [solver.result() for solver in solvers.values()],
                "run_id BIGINT, n_fraud BIGINT, n_normal BIGINT, slope DOUBLE, intercept DOUBLE, fitted_loss DOUBLE",
            )
        for sums in _compute_loss_and_derivatives(
            score_counts, [solver.candidate() for solver in pending]
        ).collect():
            solvers[sums.run_id].advance(sums)
    raise ArithmeticError(
        f"Calibration did not converge for runs {[solver.run.run_id for solver in pending]}."
    )


def _compute_loss_and_derivatives(
    score_counts: DataFrame, candidates: list[tuple]
) -> DataFrame:
    """Compute the loss, gradient (``r_z``, ``r``) and Hessian (``w_zz``, ``w_z``, ``w``) of each run's candidate."""
    candidates_df = create_local_df(
        score_counts.sparkSession,
        candidates,
        "run_id BIGINT, middle DOUBLE, fraud_target DOUBLE, normal_target DOUBLE, slope DOUBLE, offset DOUBLE",
    )
    terms = score_counts.join(F.broadcast(candidates_df), "run_id").selectExpr(
        "run_id",
        "frauds + normals AS n",
        "frauds * fraud_target + normals * normal_target AS target",
        "x - middle AS z",
        "slope * z + offset AS margin",
    )
    terms = terms.withColumns(
        {"p": sigmoid(F.col("margin")), "softplus": softplus(F.col("margin"))}
    )
    sum_exprs = {
        "loss": "n * softplus - target * margin",
        "r_z": "(n * p - target) * z",
        "r": "n * p - target",
        "w_zz": "n * p * (1 - p) * z * z",
        "w_z": "n * p * (1 - p) * z",
        "w": "n * p * (1 - p)",
    }
    return terms.groupBy("run_id").agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items())
    )
