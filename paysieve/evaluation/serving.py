"""Classifier comparison and training-serving skew reports. Training has transaction history; serving does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.evaluation.metrics import (
    CONFUSION_CELLS,
    RATES,
    compute_classification_metrics,
)
from paysieve.functions.scores import SERVING, DecisionRule, sigmoid
from paysieve.functions.values import as_array, is_labelled, is_finite, sum_or_zero
from paysieve.models.scoring import Model, RiskScorer, margin
from paysieve.operators.features import with_serving_features
from paysieve.runtime import create_local_df
from paysieve.schema import DERIVED

SKEW_TOLERANCE = 1e-6


def compare_classifiers(
    features: DataFrame, candidates: Sequence[tuple[Model, DecisionRule]]
) -> DataFrame:
    """Evaluate each model with its own decision rule on the labelled rows that all models can score.

    Ranking metrics use log-odds, because probabilities saturate near 1 and create spurious ties.
    """
    spark = features.sparkSession
    margins = F.array(*(margin(spark, model) for model, _ in candidates))
    scored = features.filter(is_labelled()).select("tx_class", margins.alias("margins"))
    fully_scored = scored.filter(F.forall("margins", lambda value: value.isNotNull()))
    model_margins = fully_scored.select(
        "tx_class", F.posexplode("margins").alias("model_no", "margin")
    )
    flagged = F.array(*(rule.flags() for _, rule in candidates))[F.col("model_no")]
    model_metrics = compute_classification_metrics(
        model_margins.withColumn("probability", sigmoid(F.col("margin"))),
        ["model_no"],
        "margin",
        flagged,
    )
    model_lookup = create_local_df(
        spark,
        enumerate(model.name for model, _ in candidates),
        "model_no INT, model_name STRING",
    )
    return (
        model_lookup.join(model_metrics, "model_no", "left")
        .drop("model_no")
        .fillna(0, [*CONFUSION_CELLS, *RATES])
    )


def with_history_and_serving_scores(
    features: DataFrame, scorer: RiskScorer
) -> DataFrame:
    """Add ``history_score`` and ``history_label`` from the given features, plus the serving score and label.

    Both scores are computed in one projection, so each task needs only one Python worker and one model copy.
    """
    base_cols = features.drop(*DERIVED).columns
    combined_features = with_serving_features(
        features.select(*base_cols, scorer.inputs.alias("_history")),
        clean_components=False,
    )
    history_score = scorer.probability(F.col("_history"))
    serving_score = scorer.probability(scorer.inputs)
    return combined_features.select(
        *base_cols,
        history_score.alias("history_score"),
        serving_score.alias("fraud_risk_score"),
    ).select(
        *base_cols,
        "history_score",
        SERVING.flags_probability(F.col("history_score"))
        .cast("int")
        .alias("history_label"),
        "fraud_risk_score",
        SERVING.flags_probability(F.col("fraud_risk_score"))
        .cast("int")
        .alias("fraud_label"),
    )


def compute_feature_skew(features: DataFrame) -> DataFrame:
    """Measure training-serving skew per derived feature. ``features`` must still include time and amount."""
    combined_features = with_serving_features(
        features.withColumn("_training", as_array(DERIVED))
    )
    pairs = combined_features.select(
        as_array(DERIVED).alias("_serving"), "_training"
    ).selectExpr("_serving", "posexplode_outer(_training) AS (position, training)")
    abs_diff = F.abs(F.col("training") - F.col("serving"))
    skew_stats = (
        pairs.selectExpr("position", "training", "_serving[position] AS serving")
        .filter(is_finite("training") & is_finite("serving"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(abs_diff > SKEW_TOLERANCE).alias("n_different"),
            F.avg("training").alias("training_mean"),
            F.avg("serving").alias("serving_mean"),
            F.avg(abs_diff).alias("mean_abs_diff"),
        )
    )
    feature_lookup = create_local_df(
        features.sparkSession, enumerate(DERIVED), "position INT, feature_name STRING"
    )
    return (
        feature_lookup.join(skew_stats, "position", "left")
        .drop("position")
        .fillna(0, ["n_compared", "n_different"])
    )


def compute_label_skew(features: DataFrame, scorer: RiskScorer) -> DataFrame:
    """Summarize labelled transactions and amounts by class, history-based prediction and serving prediction."""
    return (
        with_history_and_serving_scores(features.filter(is_labelled()), scorer)
        .groupBy(
            "tx_class", "history_label", F.col("fraud_label").alias("serving_label")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("history_score").alias("mean_history_score"),
            F.avg("fraud_risk_score").alias("mean_serving_score"),
            sum_or_zero("amount").alias("amount_sum"),
        )
    )
