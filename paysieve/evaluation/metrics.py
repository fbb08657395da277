"""Exact classification metrics for any number of groups of scored rows.

Spark ML's evaluator bins the scores, interpolates the precision-recall curve and handles one group at a time.
This module aggregates to one row per distinct score (*threshold*), then computes distributed cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import is_labelled, is_finite
from paysieve.operators.ordering import with_running_totals
from paysieve.runtime import checkpoint

# Maps each confusion matrix cell to (actual class, flagged as fraud).
CONFUSION_CELLS = {
    "true_negatives": (0, False),
    "false_positives": (0, True),
    "false_negatives": (1, False),
    "true_positives": (1, True),
}
RATES = (
    "recall",
    "precision",
    "fbeta_score",
    "false_positive_rate",
    "false_negative_rate",
)
METRICS = (*CONFUSION_CELLS, *RATES, "roc_auc", "pr_auc")

# Recall is weighted BETA times as much as precision. EPSILON makes a rate 0 when its denominator is zero.
BETA = 2
EPSILON = 1e-9

# SQL over per-threshold counts: precision, concordant (fraud, normal) pairs for a threshold's normal rows, and ROC AUC.
PRECISION = "(running_frauds / (running_frauds + running_normals))"
CONCORDANT_PAIRS = "(normals * (running_frauds - frauds / 2))"
ROC_AUC = f"try_divide(sum({CONCORDANT_PAIRS}), double(sum(frauds)) * sum(normals))"


def filter_evaluable_rows(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Keep labelled rows with a finite score."""
    return scored.filter(is_labelled() & is_finite(score_col))


def in_confusion_cell(cell: str, flagged: Column) -> Column:
    """Return a predicate matching rows in the given confusion matrix cell."""
    tx_class, is_flagged = CONFUSION_CELLS[cell]
    return (F.col("tx_class") == tx_class) & (flagged if is_flagged else ~flagged)


def confusion_counts(flagged: Column) -> list[Column]:
    """Return count aggregates for the four confusion matrix cells; an empty cell counts as 0."""
    return [
        F.count_if(in_confusion_cell(cell, flagged)).alias(cell)
        for cell in CONFUSION_CELLS
    ]


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add the five :data:`RATES` columns, computed from the confusion matrix counts."""

    def rate_sql(numerator_col: str, complement_col: str) -> str:
        return f"{numerator_col} / ({numerator_col} + {complement_col} + {EPSILON}D)"

    return confusion.selectExpr(
        "*",
        f"{rate_sql('true_positives', 'false_negatives')} AS recall",
        f"{rate_sql('true_positives', 'false_positives')} AS precision",
        f"{1 + BETA**2} * precision * recall / ({BETA**2} * precision + recall + {EPSILON}D) AS fbeta_score",
        f"{rate_sql('false_positives', 'true_negatives')} AS false_positive_rate",
        f"{rate_sql('false_negatives', 'true_positives')} AS false_negative_rate",
    )


def class_counts() -> list[Column]:
    """Return aggregates that count labelled rows per class, as ``frauds`` and ``normals``."""
    return [
        F.expr("count_if(tx_class = 1) AS frauds"),
        F.expr("count_if(tx_class = 0) AS normals"),
    ]


def aggregate_by_threshold(
    scored: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "score",
    *extra_aggs: Column,
    n_blocks: int | None = None,
) -> DataFrame:
    """Aggregate evaluable rows by group and distinct score (``threshold``), including any ``extra_aggs``.

    ``frauds`` and ``normals`` count the rows at the threshold, ``running_*`` those at or above it, and
    ``total_*`` all rows in the group.
    """
    threshold_counts = (
        filter_evaluable_rows(scored, score_col)
        .groupBy(*group_cols, (F.col(score_col) + 0.0).alias("threshold"))
        .agg(*class_counts(), *extra_aggs)
    )
    return with_cumulative_counts(threshold_counts, group_cols, n_blocks)


def with_cumulative_counts(
    threshold_counts: DataFrame, group_cols: Sequence[str], n_blocks: int | None = None
) -> DataFrame:
    """Add running and total counts of ``frauds`` and ``normals``. Expects one row per group and ``threshold``."""
    with_sort_key = checkpoint(threshold_counts).withColumn(
        "_descent", -F.col("threshold")
    )
    return with_running_totals(
        with_sort_key, group_cols, ["_descent"], ["frauds", "normals"], n_blocks
    ).drop("_descent")


def ranking_aggregates() -> list[Column]:
    """Return aggregates over per-threshold counts: class sizes, ROC AUC and step-wise average precision.

    Tied pairs count as half in ROC AUC.
    """
    return [
        F.expr("coalesce(sum(frauds), 0) AS n_fraud"),
        F.expr("coalesce(sum(normals), 0) AS n_normal"),
        F.expr(f"{ROC_AUC} AS roc_auc"),
        F.expr(f"try_divide(sum(frauds * {PRECISION}), sum(frauds)) AS pr_auc"),
    ]


def ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute ``n_fraud``, ``n_normal``, ``roc_auc`` and ``pr_auc`` per group.

    ``roc_auc`` is null unless both classes are present, and ``pr_auc`` is null if there are no fraud rows.
    """
    return (
        aggregate_by_threshold(scored, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(*ranking_aggregates())
    )


def compute_classification_metrics(
    scored: DataFrame, group_cols: Sequence[str], score_col: str, flagged: Column
) -> DataFrame:
    """Compute all :data:`METRICS` per group in a single pass over the scored rows."""
    threshold_counts = aggregate_by_threshold(
        scored, group_cols, score_col, *confusion_counts(flagged)
    )
    confusion_aggs = (
        F.expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in CONFUSION_CELLS
    )
    return with_rates(
        threshold_counts.groupBy(*group_cols).agg(
            *confusion_aggs, *ranking_aggregates()
        )
    ).selectExpr(*group_cols, *METRICS)


def unpivot_metrics(
    metrics: DataFrame, group_cols: Sequence[str], prefix: Column
) -> DataFrame:
    """Unpivot to one row per group and metric.

    A non-empty ``prefix`` is prepended to each metric name and stored in ``metrics_logged`` (default ``final``).
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in METRICS)
    unpivoted = metrics.select(
        *group_cols,
        F.nullif(prefix, F.lit("")).alias("prefix"),
        F.expr(f"stack({len(METRICS)}, {stack_args}) AS (name, metric_value)"),
    )
    return unpivoted.selectExpr(
        *group_cols,
        "concat_ws('_', prefix, name) AS metric",
        "metric_value",
        "coalesce(prefix, 'final') AS metrics_logged",
    )


def precision_recall_curve(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute the precision-recall and ROC curve points for each distinct score, flagging rows at or above it."""
    return aggregate_by_threshold(scored, group_cols, score_col).selectExpr(
        *group_cols,
        "threshold",
        "running_frauds AS true_positives",
        "running_normals AS false_positives",
        f"{PRECISION} AS precision",
        "try_divide(running_frauds, total_frauds) AS recall",
        "try_divide(running_normals, total_normals) AS false_positive_rate",
    )


def find_best_threshold(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Find the threshold that maximizes F2 for each group with fraud rows, breaking ties by highest threshold."""
    best = F.expr(f"""max(struct(
            {1 + BETA**2} * running_frauds / ({BETA**2} * total_frauds + running_frauds + running_normals) AS fbeta,
            threshold, running_frauds AS caught, running_normals AS blocked, total_frauds AS frauds
        )) AS best""")
    candidates = aggregate_by_threshold(scored, group_cols, score_col).filter(
        "frauds > 0"
    )
    return (
        candidates.groupBy(*group_cols)
        .agg(best)
        .selectExpr(
            *group_cols,
            "best.threshold",
            "best.caught AS true_positives",
            "best.blocked AS false_positives",
            "best.frauds - best.caught AS false_negatives",
            "best.caught / (best.caught + best.blocked) AS precision",
            "best.caught / best.frauds AS recall",
            "best.fbeta AS fbeta_score",
        )
    )
