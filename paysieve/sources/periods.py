"""A versioned Parquet table partitioned by period, with partition-level reads and overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import create_local_df
from paysieve.sources import files


@dataclass(frozen=True)
class PeriodTable:
    """A table snapshot that tracks each period's row count and the version that last wrote it.

    An update writes complete periods to a new version directory, then commits by writing a new index. An
    interrupted update therefore has no effect, and unchanged periods are never rewritten.
    """

    spark: SparkSession
    location: str
    ddl: str
    version: int
    n_rows: dict[int, int]
    written_by: dict[int, int]

    @staticmethod
    def latest(spark: SparkSession, location: str, ddl: str) -> "PeriodTable":
        """Return the latest committed version, or an empty table at version -1 if there is none."""
        names = files.list_visible_names(spark, f"{location}/index")
        index = files.read_json(spark, f"{location}/index/{names[-1]}") if names else []
        n_rows, written_by = (
            {entry[0]: entry[field] for entry in index} for field in (1, 2)
        )
        return PeriodTable(
            spark, location, ddl, int(names[-1]) if names else -1, n_rows, written_by
        )

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (all by default) without listing the files of other partitions."""
        selected_periods = (
            self.written_by
            if periods is None
            else sorted(self.written_by.keys() & periods)
        )
        paths = [
            f"{self.location}/v{self.written_by[period]}/period={period}"
            for period in selected_periods
        ]
        if not paths:
            return create_local_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(self, df: DataFrame, n_rows: dict[int, int]) -> "PeriodTable":
        """Overwrite the ``period`` partitions listed in ``n_rows`` with ``df`` and return the new version."""
        version = self.version + 1
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            "period"
        )
        writer.parquet(f"{self.location}/v{version}", mode="overwrite")
        written_by = self.written_by | dict.fromkeys(n_rows, version)
        index = [
            (period, count, written_by[period])
            for period, count in sorted((self.n_rows | n_rows).items())
        ]
        files.write_json(self.spark, f"{self.location}/index", f"{version:09d}", index)
        return PeriodTable(
            self.spark,
            self.location,
            self.ddl,
            version,
            self.n_rows | n_rows,
            written_by,
        )
