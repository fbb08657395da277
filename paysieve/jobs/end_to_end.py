"""End-to-end pipeline, from CSV exports to scoring the live stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.scores import MARGIN_HALF
from paysieve.jobs.features import store_export_features
from paysieve.jobs.training import fit_and_report_boosted
from paysieve.models.store import load_ensemble
from paysieve.operators.sampling import stratified_split
from paysieve.streaming.consumer import Consumer, ConsumerTables
from paysieve.streaming.transport import StreamRunConfig
from paysieve.training.boosting import LARGE, BoostingSettings


def train_and_serve(
    lines: DataFrame,
    messages: DataFrame,
    output_dir: str,
    run_config: StreamRunConfig,
    settings: BoostingSettings = LARGE,
) -> StreamingQuery:
    """Build features from numbered CSV lines, train and save a model, and start the consumer with it.

    Writes ``features``, ``bad_lines``, ``model``, ``report`` and the consumer's tables under ``output_dir``. The
    model is reloaded and validated as in serving, so an invalid artifact fails the job before any message is read.
    """
    spark = lines.sparkSession
    model_dir = f"{output_dir}/model"
    features = store_export_features(
        lines, f"{output_dir}/features", f"{output_dir}/bad_lines"
    )
    split = stratified_split(features, settings.seed)
    fit_and_report_boosted(
        split, model_dir, f"{output_dir}/report", settings, MARGIN_HALF
    )
    return Consumer(
        spark, ConsumerTables.under(output_dir), load_ensemble(spark, model_dir)
    ).start(messages, run_config)
