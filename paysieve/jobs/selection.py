"""Model selection and evaluation jobs that fit several boosted models.

A single fit spends much of its time idle between short Spark jobs, so the fits in a job share passes over the data.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.evaluation.metrics import ranking_metrics
from paysieve.functions.scores import ABOVE_HALF, sigmoid
from paysieve.functions.values import day_number, is_labelled, is_finite
from paysieve.jobs.reports import RunLogs
from paysieve.jobs.training import holdout_rows, report_boosted, training_rows
from paysieve.models.scoring import margin, margin_by_key, with_scores
from paysieve.models.store import save_ensemble
from paysieve.operators.features import with_time_features
from paysieve.operators.sampling import assign_stratified_folds, stratified_split
from paysieve.runtime import (
    checkpoint,
    collect_small,
    run_concurrently,
    new_scratch_dir,
    create_local_df,
)
from paysieve.schema import INPUTS
from paysieve.sources.tables import overwrite
from paysieve.training.boosting import (
    QUICK,
    SUBSAMPLED,
    BoostingSettings,
    fit_boosted_mixes,
    fit_boosted_nested,
    fit_boosted_subsets,
    training_set,
)

MAX_BACKTEST_DAYS = 10_000
_MODELS_PER_BROADCAST = 32


def cross_validate(
    spark: SparkSession,
    feature_table: str,
    report_dir: str,
    settings: BoostingSettings = QUICK,
    n_folds: int = 5,
) -> DataFrame:
    """Compute the out-of-fold ``probability`` of every labelled row and report per-fold metrics."""
    with_folds = assign_stratified_folds(
        spark.read.parquet(feature_table), n_folds, settings.seed
    )
    vectors = training_set(with_folds, keep=["fold_no"])
    models = fit_boosted_subsets(
        vectors, settings, [F.col("fold_no") != fold for fold in range(n_folds)]
    )
    out_of_fold_margin = margin_by_key(spark, dict(enumerate(models)), "fold_no")
    scored = checkpoint(
        with_folds.select(
            "tx_id",
            "tx_class",
            "fold_no",
            sigmoid(out_of_fold_margin).alias("probability"),
        )
    )

    report = RunLogs(spark, report_dir).new_run("cross_validation")
    report.parameters({**asdict(settings), "n_folds": n_folds})
    report.write("fold_metrics", ranking_metrics(scored, ["fold_no"], "probability"))
    return scored


def search_parameters(
    spark: SparkSession,
    feature_table: str,
    model_dir: str,
    report_dir: str,
    settings: BoostingSettings = SUBSAMPLED,
    learning_rates: Sequence[float] = (0.05, 0.1),
    row_shares: Sequence[float] = (0.8, 1.0),
) -> DataFrame:
    """Grid-search learning rate and row share on one holdout, and save the model with the best average precision.

    Ties go to the lower rate, then the lower share. The best model is logged as a run.
    """
    report = RunLogs(spark, report_dir).new_run("parameter_search")
    split = stratified_split(spark.read.parquet(feature_table), settings.seed)
    vectors = training_set(training_rows(split))
    holdout = holdout_rows(split)
    grid = sorted(product(learning_rates, row_shares))
    candidate_settings = [
        replace(settings, learning_rate=rate, row_share=share) for rate, share in grid
    ]
    models = fit_boosted_mixes(vectors, settings, grid)

    margins = holdout.select(
        "tx_class",
        F.array(*(margin(spark, model) for model in models)).alias("margins"),
    )
    scored = margins.select(
        "tx_class", F.posexplode("margins").alias("candidate", "score")
    )
    metrics = {
        row.candidate: (row.roc_auc, row.pr_auc)
        for row in ranking_metrics(scored, ["candidate"]).collect()
    }
    aucs = [metrics.get(candidate, (None, None)) for candidate in range(len(grid))]
    best = max(range(len(grid)), key=lambda candidate: aucs[candidate][1] or 0.0)
    for location in (model_dir, report.model_location):
        save_ensemble(spark, models[best], location)

    split_sizes = vectors.count(), holdout.count()
    candidates = create_local_df(
        spark,
        [
            (*params, *split_sizes, *aucs[candidate], candidate == best)
            for candidate, params in enumerate(grid)
        ],
        "learning_rate DOUBLE, row_share DOUBLE, n_train BIGINT, n_holdout BIGINT, roc_auc DOUBLE, pr_auc DOUBLE, "
        "is_best BOOLEAN",
    )
    report.parameters(
        {
            **asdict(candidate_settings[best]),
            "learning_rates": learning_rates,
            "row_shares": row_shares,
        }
    )
    report.holdout(with_scores(holdout, models[best]), ABOVE_HALF)
    report.finish("boosted_subsampled")
    return report.write("candidates", candidates.coalesce(1))


def train_with_anomaly_score(
    spark: SparkSession,
    anomaly_table: str,
    model_dir: str,
    report_dir: str,
    settings: BoostingSettings = SUBSAMPLED,
) -> DataFrame:
    """Fit one model with ``anomaly_score`` as an extra feature and one without, report on both and save the first."""
    split = stratified_split(spark.read.parquet(anomaly_table), settings.seed)
    inputs = (*INPUTS, "anomaly_score")
    logs = RunLogs(spark, report_dir)
    model_dirs = {"base": new_scratch_dir(spark, "base-model"), "stacked": model_dir}
    reports = {name: logs.new_run(name) for name in model_dirs}
    vectors = training_set(training_rows(split), inputs)
    models = dict(
        zip(
            model_dirs,
            fit_boosted_nested(vectors, settings, [len(INPUTS), len(inputs)], inputs),
        )
    )

    def save_and_report(name: str):
        model = replace(models[name], name=name)
        model_settings = replace(settings, name=name)
        return report_boosted(
            reports[name], model, split, model_dirs[name], model_settings
        )

    base, stacked = run_concurrently(
        spark, [partial(save_and_report, name) for name in model_dirs]
    )
    probabilities = (
        sigmoid(margin(spark, model)).alias(f"{model.name}_probability")
        for model in (base, stacked)
    )
    return split.select("tx_id", "tx_class", "anomaly_score", "subset", *probabilities)


def backtest_daily_retraining(
    transactions: DataFrame, report_dir: str, settings: BoostingSettings = QUICK
) -> DataFrame:
    """Score each day with a model fitted on all earlier days, once those contain both classes, and report per day."""
    spark = transactions.sparkSession
    features = with_time_features(transactions).withColumn(
        "day_no", day_number("tx_time")
    )
    labelled = overwrite(
        features.filter(is_labelled() & is_finite("tx_time")),
        new_scratch_dir(spark, "dated-features"),
    )
    daily_counts = collect_small(
        labelled.groupBy("day_no").agg(F.count("*"), F.sum("tx_class")),
        MAX_BACKTEST_DAYS,
        "days",
    )

    n_train_by_day, n_rows, n_fraud = {}, 0, 0
    for day_no, day_rows, day_frauds in sorted(daily_counts):
        if 0 < n_fraud < n_rows:
            n_train_by_day[day_no] = n_rows
        n_rows = n_rows + day_rows
        n_fraud = n_fraud + day_frauds

    vectors = training_set(labelled, keep=["day_no"])

    def score_days(days: tuple[int, ...]) -> DataFrame:
        models = fit_boosted_subsets(
            vectors, settings, [F.col("day_no") < day_no for day_no in days]
        )
        next_day_margin = margin_by_key(spark, dict(zip(days, models)), "day_no")
        train_sizes = create_local_df(
            spark,
            [(day_no, n_train_by_day[day_no]) for day_no in days],
            "day_no BIGINT, n_train BIGINT",
        )
        rows = labelled.filter(F.col("day_no").isin(*days)).join(
            F.broadcast(train_sizes), "day_no"
        )
        return rows.select(
            "tx_id",
            "tx_class",
            "day_no",
            "n_train",
            sigmoid(next_day_margin).alias("probability"),
        )

    day_batches = list(batched(n_train_by_day, _MODELS_PER_BROADCAST)) or [()]
    scored = checkpoint(reduce(DataFrame.union, map(score_days, day_batches)))
    report = RunLogs(spark, report_dir).new_run("daily_backtest")
    report.parameters(asdict(settings))
    report.write("day_metrics", ranking_metrics(scored, ["day_no"], "probability"))
    return scored
