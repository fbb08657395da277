"""Approximate ranking metrics and bootstrap confidence intervals, computed from bounded-size summaries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.evaluation.metrics import (
    CONCORDANT_PAIRS,
    PRECISION,
    ROC_AUC,
    class_counts,
    aggregate_by_threshold,
    filter_evaluable_rows,
)
from paysieve.operators.sampling import SEED
from paysieve.operators.skew import salt_column, explode_salts
from paysieve.runtime import MAX_BROADCAST_ROWS, checkpoint

MIN_BOOTSTRAP_CLASS_ROWS = 10

_MAX_RESAMPLED_BINS = 800_000

# Number of doubles in an array that take up as much space as one typical broadcast row.
_QUANTILES_PER_BROADCAST_ROW = 32


def approximate_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    n_quantiles: int = 1023,
    spread_by: str = "score",
) -> DataFrame:
    """Estimate ROC AUC and average precision without sorting or shuffling the scores.

    Computes ``n_quantiles`` approximate quantiles of each group's *fraud* scores, which preserves resolution
    regardless of class imbalance, then counts rows at and between the quantiles. Each bin between two quantiles
    holds at most about 1 / ``n_quantiles`` of the frauds, and only the order within these bins is unknown.

    If there are too many groups to broadcast their quantiles, falls back to a shuffle join, salted on the
    ``spread_by`` column to distribute large groups across all tasks.
    """
    rows = filter_evaluable_rows(scored_df).select(
        *group_cols,
        "tx_class",
        F.expr("score + 0D AS score"),
        salt_column(scored_df, spread_by),
    )
    probabilities_sql = (
        f"from_json('{np.linspace(0, 1, n_quantiles).tolist()}', 'array<double>')"
    )
    quantiles_expr = F.expr(
        f"array_distinct(percentile_approx(score, {probabilities_sql}, {10 * n_quantiles})) AS cuts"
    )
    quantiles_df = checkpoint(
        rows.filter("tx_class = 1").groupBy(*group_cols).agg(quantiles_expr)
    )

    search_steps, position_sql = [], "0"
    for bit in reversed(range(n_quantiles.bit_length())):
        search_steps.append(
            f"{position_sql} + if(get(cuts, {position_sql} + {(1 << bit) - 1}) <= score, {1 << bit}, 0) AS step{bit}"
        )
        position_sql = f"step{bit}"
    bins_df = (
        _with_quantiles(rows, quantiles_df, list(group_cols), n_quantiles)
        .selectExpr("*", *search_steps)
        .groupBy(
            *group_cols,
            F.expr(
                f"2 * {position_sql} - if(get(cuts, {position_sql} - 1) = score, 1, 0)"
            ).alias("bin"),
        )
        .agg(*class_counts())
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    cumulative_df = bins_df.withColumns(
        {
            f"running_{name}": F.sum(name).over(descending_window)
            for name in ("frauds", "normals")
        }
    )

    # Rows at a quantile are tied. Between quantiles, a fraud outranks half of the bin's other rows on average.
    precision_sql = f"""if(bin % 2 = 1, {PRECISION},
        (running_frauds - (frauds - 1) / 2) / (running_frauds + running_normals - (frauds + normals - 1) / 2))"""
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("frauds").alias("n_fraud"),
        F.sum("normals").alias("n_normal"),
        F.expr(f"{ROC_AUC} AS roc_auc"),
        F.expr(f"try_divide(sum(frauds * {precision_sql}), sum(frauds)) AS pr_auc"),
    )


def _with_quantiles(
    rows: DataFrame, quantiles_df: DataFrame, group_cols: list[str], n_quantiles: int
) -> DataFrame:
    if (
        quantiles_df.count() * n_quantiles // _QUANTILES_PER_BROADCAST_ROW
        <= MAX_BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(quantiles_df), group_cols, "left")
    salts_df = rows.groupBy(*group_cols).agg(F.collect_set("salt").alias("salts"))
    return rows.join(
        explode_salts(quantiles_df.join(salts_df, group_cols)).hint("merge"),
        [*group_cols, "salt"],
        "left",
    )


def bootstrap_auc_interval(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    n_steps: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ROC AUC and its 95% stratified bootstrap interval for each group with both classes.

    Resampling only changes the row count in each segment of the ranking. The ranking is therefore split into bins
    wherever recall crosses a multiple of 1 / ``n_steps``, and each resample is two multinomial draws over those
    bins. Binning is lossless for groups with at most ``n_steps`` frauds.
    """
    bin_index_sql = f"running_frauds * {n_steps} DIV total_frauds + (running_frauds - frauds) * {n_steps} DIV total_frauds"
    bins_df = (
        aggregate_by_threshold(scored_df, group_cols)
        .filter("total_frauds > 0 AND total_normals > 0")
        .groupBy(*group_cols, F.expr(bin_index_sql).alias("bin"))
        .agg(
            F.sum("frauds").alias("frauds"),
            F.sum("normals").alias("normals"),
            F.expr(f"sum({CONCORDANT_PAIRS}) AS wins"),
        )
    )

    def compute_intervals(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_bootstrap_group_interval(group.values, seed) for group in groups],
            pa.list_(pa.float64()),
        )

    summary_df = bins_df.groupBy(*group_cols).agg(
        F.sum("frauds").alias("n_fraud"),
        F.sum("normals").alias("n_normal"),
        F.expr("sum(wins) / (double(sum(frauds)) * sum(normals)) AS roc_auc"),
        F.expr("sort_array(collect_list(struct(bin, frauds, normals, wins))) AS bins"),
    )
    return summary_df.withColumn(
        "ends", F.arrow_udf(compute_intervals, "array<double>")("bins")
    ).selectExpr(
        *group_cols,
        "n_fraud",
        "n_normal",
        "roc_auc",
        "ends[0] AS auc_low",
        "ends[1] AS auc_high",
    )


def _bootstrap_group_interval(bins: pa.StructArray, seed: int) -> list[float] | None:
    """Compute one group's bootstrap confidence interval from its bins, ordered by descending score."""
    frauds, normals, concordant_pairs = (
        bins.field(name).to_numpy() for name in ("frauds", "normals", "wins")
    )
    if min(frauds.sum(), normals.sum()) < MIN_BOOTSTRAP_CLASS_ROWS:
        return None
    frauds_above = np.cumsum(frauds) - frauds
    within_bin_auc = np.clip(
        (concordant_pairs / np.maximum(normals, 1) - frauds_above)
        / np.maximum(frauds, 1),
        0,
        1,
    )

    # Fewer bins give a coarser distribution whose percentiles need more resamples, but each resample is cheaper.
    rng = np.random.default_rng(seed)
    n_resamples = _MAX_RESAMPLED_BINS // max(len(bins), 20)
    fraud_fraction, normal_fraction = (
        rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples) / counts.sum()
        for counts in (frauds, normals)
    )
    fraud_fraction_above = (
        np.cumsum(fraud_fraction, axis=1) - (1 - within_bin_auc) * fraud_fraction
    )
    return (
        np.quantile(
            (normal_fraction * fraud_fraction_above).sum(axis=1), [0.025, 0.975]
        )
        .clip(0, 1)
        .tolist()
    )
