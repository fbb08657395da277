"""Scoring columns for batch and streaming. Models are broadcast once and applied to Arrow batches without a shuffle."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.scores import SERVING, sigmoid
from paysieve.functions.values import as_array
from paysieve.models.networks import DenseNetwork
from paysieve.models.trees import TreeEnsemble
from paysieve.operators.features import with_serving_features
from paysieve.runtime import broadcast_model

Model = TreeEnsemble | DenseNetwork


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column built by ``as_array`` to a matrix, with NaN for every missing value."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.where(np.isfinite(values), values, np.nan)


def nan_as_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=np.isnan(values))


def _make_model_udf(
    spark: SparkSession,
    model: Model,
    result_type: str,
    predict_fn: Callable[[Model, np.ndarray], pa.Array],
) -> Callable[[Column], Column]:
    """Wrap ``predict_fn(model, inputs)`` in a UDF over an array of the model's inputs. Null arrays yield null."""
    model_bc = broadcast_model(spark, model)

    def apply_model(arrays: pa.Array) -> pa.Array:
        results = predict_fn(
            model_bc.value, to_matrix(arrays, len(model_bc.value.inputs))
        )
        is_valid = arrays.is_valid().to_numpy(zero_copy_only=False)
        return (
            results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
            if arrays.null_count
            else results
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate the model in every filter on its result.
    return F.arrow_udf(apply_model, result_type).asNondeterministic()


def model_column(
    spark: SparkSession,
    model: Model,
    result_type: str,
    predict_fn: Callable[[Model, np.ndarray], pa.Array],
    condition: str = "true",
) -> Column:
    """Apply ``predict_fn(model, inputs)`` to input batches. Rows that fail ``condition`` are skipped and get null."""
    return _make_model_udf(spark, model, result_type, predict_fn)(
        F.when(F.expr(condition), as_array(model.inputs))
    )


def _predict_margins(model: Model, rows: np.ndarray) -> pa.Array:
    return nan_as_null(model.margins(rows))


def margin(spark: SparkSession, model: Model, condition: str = "true") -> Column:
    """Return a classifier's log-odds. Tree ensembles handle missing inputs; networks return null for them."""
    return model_column(spark, model, "double", _predict_margins, condition)


def margin_by_key(
    spark: SparkSession, models: Mapping[int, TreeEnsemble], key_col: str
) -> Column:
    """Return each row's log-odds from the model selected by ``key_col``. All models must have the same inputs."""
    if not models:
        return F.lit(None).cast("double")
    inputs = next(iter(models.values())).inputs
    models_bc = broadcast_model(spark, dict(models))

    def apply_models(keys: pa.Array, arrays: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        rows = to_matrix(arrays, len(inputs))
        margins = np.empty(len(rows))
        for model_key in np.unique(keys):
            margins[keys == model_key] = models_bc.value[model_key].margins(
                rows[keys == model_key]
            )
        return pa.array(margins)

    return F.arrow_udf(apply_models, "double").asNondeterministic()(
        key_col, as_array(inputs)
    )


def anomaly_score(spark: SparkSession, autoencoder: DenseNetwork) -> Column:
    """Return the mean squared reconstruction error as a double, or null if an input is missing."""
    return model_column(
        spark,
        autoencoder,
        "double",
        lambda model, rows: nan_as_null(model.squared_errors(rows).mean(axis=1)),
    )


def with_anomaly_score(features: DataFrame, autoencoder: DenseNetwork) -> DataFrame:
    """Build the anomaly table by adding a single-precision ``anomaly_score`` to the unscaled features."""
    return features.withColumn(
        "anomaly_score", anomaly_score(features.sparkSession, autoencoder).cast("float")
    )


def with_scores(features: DataFrame, model: Model) -> DataFrame:
    """Add a classifier's ``margin`` and ``probability``."""
    scored = features.withColumn("margin", margin(features.sparkSession, model))
    return scored.withColumn("probability", sigmoid(F.col("margin")))


class RiskScorer:
    """Adds ``fraud_risk_score`` and ``fraud_label`` to transactions. Create once and reuse across batches.

    Rows that do not satisfy ``condition`` are not scored and get nulls.
    """

    def __init__(self, spark: SparkSession, model: Model, condition: str = "true"):
        self.model_name = model.name
        self.inputs = F.when(F.expr(condition), as_array(model.inputs))
        self._margin = _make_model_udf(spark, model, "double", _predict_margins)

    def probability(self, inputs: Column) -> Column:
        """Score an array column like ``self.inputs``. All such columns in one projection share a Python worker."""
        return sigmoid(self._margin(inputs))

    def score_features(self, features: DataFrame) -> DataFrame:
        """Score rows that already contain the model's input columns."""
        scored = features.withColumn("fraud_risk_score", self.probability(self.inputs))
        return scored.withColumn(
            "fraud_label",
            SERVING.flags_probability(F.col("fraud_risk_score")).cast("int"),
        )

    def score_alone(self, transactions: DataFrame) -> DataFrame:
        """Score each raw transaction independently and without history, as at serving time."""
        scored = self.score_features(
            with_serving_features(transactions, clean_components=False)
        )
        return scored.selectExpr(
            *transactions.columns, "fraud_risk_score", "fraud_label"
        )
