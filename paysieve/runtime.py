"""Session helpers: shared scratch space, task sizing and size-checked collects and broadcasts."""

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 512 << 20
MAX_BROADCAST_ROWS = 200_000


class TooLargeError(ValueError):
    """Raised when an object such as a model or a collected summary exceeds its size limit."""


def create_session(
    app_name: str = "paysieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the web UI disabled; master and memory come from spark-submit or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory from ``spark.checkpoint.dir`` or the context; only local mode may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="paysieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/paysieve-{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_wide(frame: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Like :func:`cached`, but for a wide DataFrame where only the ``keys`` are ever read on their own.

    Non-key columns are packed into one struct, which Spark copies as a whole instead of encoding each value.
    """
    with cached(
        frame.select(*keys, F.struct(*frame.drop(*keys).columns).alias("_rest"))
    ) as packed_df:
        yield packed_df.selectExpr(
            *(
                f"`{name}`" if name in keys else f"_rest.`{name}`"
                for name in frame.columns
            )
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count: one per ``min_rows`` rows up to the core count, or more to stay within ``max_rows`` each."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / max_rows))


def collect_small(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver; raise rather than truncate if there are more than ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"Expected at most {max_rows} {description}.")
    return rows


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; leave larger DataFrames to a shuffle join."""
    return F.broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


class _CloudpickleWrapper:
    """Serializes a broadcast value with cloudpickle so that it includes its class definitions, as task closures do."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors after checking its serialized size."""
    wrapper = _CloudpickleWrapper(model)
    if len(wrapper.pickled) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"A model of {len(wrapper.pickled)} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(wrapper)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_threads: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
