"""Reports built from training logs: ``runs`` (one row per run), holdout scores and batch losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.evaluation import metrics
from paysieve.functions.scores import (
    ABOVE_HALF,
    AT_LEAST_HALF,
    MARGIN_HALF,
    RULES,
    DecisionRule,
    sigmoid,
    softplus,
)
from paysieve.functions.values import hour_of_day, finite_or_null, sum_or_zero

MAX_ROW_LOSS = 100.0
N_CALIBRATION_BINS = 10


def is_margin_model() -> Column:
    """Return true for the large boosted model, which logs log-odds; all other models log probabilities."""
    return F.col("model_kind") == "boosted_large"


def get_registered_run_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the evaluable scores of registered runs, joined with their ``model_kind``."""
    return metrics.filter_evaluable_rows(scores).join(
        runs.select("run_id", "model_kind"), "run_id"
    )


def _flagged_by_rule(rule: DecisionRule) -> Column:
    score = F.col("score")
    return F.when(is_margin_model(), rule.flags_margin(score)).otherwise(
        rule.flags_probability(score)
    )


def _flagged_by_model_rule() -> Column:
    score = F.col("score")
    return (
        F.when(is_margin_model(), MARGIN_HALF.flags_margin(score))
        .when(F.col("model_kind") == "network", AT_LEAST_HALF.flags_probability(score))
        .otherwise(ABOVE_HALF.flags_probability(score))
    )


def _with_probability(scores: DataFrame, runs: DataFrame) -> DataFrame:
    probability = F.when(is_margin_model(), sigmoid(F.col("score"))).otherwise(
        F.col("score")
    )
    return (
        get_registered_run_scores(scores, runs)
        .withColumn("probability", probability)
        .filter("probability BETWEEN 0 AND 1")
    )


def metrics_report(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Report all classification metrics for each run, using its own decision rule and metric name prefix."""
    run_metrics = metrics.compute_classification_metrics(
        get_registered_run_scores(scores, runs),
        ["run_id"],
        "score",
        _flagged_by_model_rule(),
    )
    return metrics.unpivot_metrics(
        run_metrics.join(runs, "run_id"), ["run_id", "run_name"], F.col("log_prefix")
    )


def compare_decision_rules(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute confusion counts and rates per run and decision rule in a single aggregation."""
    rule_aggs = (
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            *metrics.confusion_counts(F.col(rule.name)),
        )
        for rule in RULES
    )
    predictions = get_registered_run_scores(scores, runs).withColumns(
        {rule.name: _flagged_by_rule(rule) for rule in RULES}
    )
    confusion = predictions.groupBy("run_id").agg(F.array(*rule_aggs).alias("outcomes"))
    return metrics.with_rates(confusion.select("run_id", F.inline("outcomes")))


def compute_cross_entropy(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean binary cross-entropy per run.

    Each row's loss is clamped to ``MAX_ROW_LOSS``, so it stays finite for a fully confident wrong prediction.
    """
    score = F.col("score")
    is_fraud = F.col("tx_class") == 1
    unclamped_loss = (
        F.when(is_margin_model(), softplus(F.when(is_fraud, -score).otherwise(score)))
        .when(is_fraud, -F.log(score))
        .otherwise(-F.log1p(-score))
    )
    # log(0) is null in Spark and least() skips nulls, so those rows get MAX_ROW_LOSS.
    losses = _with_probability(scores, runs).withColumn(
        "loss", F.least(unclamped_loss, F.lit(MAX_ROW_LOSS))
    )
    return losses.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("loss").alias("log_loss"),
        F.count_if(F.col("loss") == MAX_ROW_LOSS).alias("n_clamped"),
    )


def compute_calibration_curve(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's predicted and observed fraud rates in ten equal-width probability bins."""
    bin_index = F.least(
        F.floor(F.col("probability") * N_CALIBRATION_BINS),
        F.lit(N_CALIBRATION_BINS - 1),
    ).cast("int")
    return (
        _with_probability(scores, runs)
        .groupBy("run_id", bin_index.alias("band_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("tx_class").alias("n_fraud"),
            F.avg("probability").alias("mean_probability"),
            F.avg("tx_class").alias("fraud_rate"),
        )
    )


def compute_errors_by_hour(
    scores: DataFrame, runs: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute confusion counts and their transaction amounts per run and hour of day (-1 if unknown)."""
    # Pre-aggregate duplicates so each transaction contributes at most four rows per run to the join.
    outcome_counts = (
        get_registered_run_scores(scores, runs)
        .groupBy(
            "tx_id", "run_id", "tx_class", _flagged_by_model_rule().alias("flagged")
        )
        .agg(F.count("*").alias("times"))
    )
    tx_details = transactions.select(
        "tx_id",
        hour_of_day("tx_time").alias("hour"),
        finite_or_null("amount").alias("amount"),
    )
    amount_cells = {
        "caught_amount": "true_positives",
        "missed_amount": "false_negatives",
        "blocked_amount": "false_positives",
    }
    row_count = F.col("times")
    in_cell = {
        cell: metrics.in_confusion_cell(cell, F.col("flagged"))
        for cell in metrics.CONFUSION_CELLS
    }
    return (
        outcome_counts.join(tx_details, "tx_id", "left")
        .groupBy("run_id", F.coalesce("hour", F.lit(-1)).alias("hour"))
        .agg(
            *(
                F.sum(F.when(in_cell[cell], row_count).otherwise(0)).alias(cell)
                for cell in metrics.CONFUSION_CELLS
            ),
            *(
                sum_or_zero(F.when(in_cell[cell], row_count * F.col("amount"))).alias(
                    name
                )
                for name, cell in amount_cells.items()
            ),
        )
    )


def compute_epoch_losses(batch_losses: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the unweighted mean batch loss per epoch; null if any loss is missing, which indicates divergence."""
    batches = batch_losses.groupBy("run_id", "epoch_no", "batch_no").agg(
        F.max("batch_rows").alias("batch_rows"),
        F.max(finite_or_null("loss")).alias("loss"),
    )
    epochs = batches.groupBy("run_id", "epoch_no").agg(
        F.count("*").alias("n_batches"),
        F.sum("batch_rows").alias("n_rows"),
        F.expr("if(count(loss) = count(*), avg(loss), NULL) AS mean_loss"),
    )
    return epochs.join(
        runs.select("run_id", "model_kind"), "run_id", "left"
    ).selectExpr(
        "run_id",
        "epoch_no",
        "if(model_kind = 'autoencoder', 'train_mse', 'train_loss') AS metric",
        "n_batches",
        "n_rows",
        "mean_loss",
    )


def build_leaderboard(
    scores: DataFrame, batch_losses: DataFrame, runs: DataFrame
) -> DataFrame:
    """List all runs with their ranking metrics and final loss.

    Runs evaluated on both classes are ranked by average precision; the rest have a null rank.
    """
    run_metrics = metrics.ranking_metrics(scores, ["run_id"])
    last_epoch = (
        compute_epoch_losses(batch_losses, runs)
        .groupBy("run_id")
        .agg(
            F.max("epoch_no").alias("last_epoch"),
            F.max_by("mean_loss", "epoch_no").alias("last_loss"),
        )
    )
    has_both_classes = F.col("roc_auc").isNotNull()
    # The window input is only one row per registered run, regardless of how many scores were logged.
    rank_window = Window.partitionBy(has_both_classes).orderBy(
        F.round("pr_auc", 6).desc(), "run_id"
    )
    return (
        runs.join(run_metrics, "run_id", "left")
        .join(last_epoch, "run_id", "left")
        .select(
            "run_id",
            "run_name",
            "model_kind",
            F.expr("coalesce(n_fraud + n_normal, 0) AS n_scored"),
            "roc_auc",
            "pr_auc",
            "last_epoch",
            "last_loss",
            F.when(has_both_classes, F.row_number().over(rank_window)).alias(
                "run_rank"
            ),
        )
    )
