"""Helpers for collecting Spark job I/O metrics in tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from paysieve.schema import INPUTS


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics populated on exit: the number of ``jobs`` and the bytes ``read``, ``shuffled`` and ``written``."""
    spark_context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    status_store = spark_context._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.jobs = len(job_ids)
    metrics.read = sum(stage.inputBytes() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputBytes() for stage in stages)


def random_features(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate a synthetic table of uniform, incompressible features and a label that depends on two of them."""
    feature_exprs = (
        f"xxhash64(id, '{name}') / pow(2, 63) AS {name}" for name in INPUTS
    )
    label_expr = "bigint(v1 * v2 + xxhash64(id) / pow(2, 65) > 0.3) AS tx_class"
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS tx_id", *feature_exprs, label_expr
    )
