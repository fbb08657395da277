"""Intermediate tables on shared storage that survive executor loss and truncate the lineage of long plans."""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import new_scratch_dir, session_settings
from paysieve.sources.files import get_fs_and_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCK = threading.Lock()


def _write_and_read(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Downstream steps read the table, so Spark can clean up the shuffle files as soon as the write completes.
    Only one thread at a time changes that setting; otherwise the last to finish could restore another thread's value.
    """
    with ExitStack() as stack:
        if _SETTINGS_LOCK.acquire(blocking=False):
            stack.callback(_SETTINGS_LOCK.release)
            stack.enter_context(
                session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS)
            )
        df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table, which is retained because results returned to the caller read from it."""
    return _write_and_read(df, new_scratch_dir(df.sparkSession, label))


class Workspace:
    """Temporary tables scoped to a :func:`workspace` context."""

    def __init__(self, scratch_dir: str):
        self._locations = (f"{scratch_dir}/{table_id}" for table_id in count())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the context exits."""
        return _write_and_read(df, next(self._locations))

    def store_by(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Like :meth:`store`, but partition by ``partition_col`` to enable partition pruning."""
        return _write_and_read(df, next(self._locations), partition_col)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Create a scratch directory for a job's intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_dir(spark, label)
    fs, path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield Workspace(scratch_dir)
    finally:
        fs.delete(path, True)
