"""A merge-on-read Parquet table that supports upserts without rewriting existing files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.dedup import deduplicate_by_key
from paysieve.runtime import create_local_df
from paysieve.sources import files


@dataclass(frozen=True)
class UpsertTable:
    """A table that writes each upsert's changed rows to a ``vN`` directory and reads the latest row per key.

    A version is committed only when its write completes, so an interrupted upsert has no effect and is safe to
    retry. Every ``snapshot_every``-th version is a full snapshot, which bounds the read cost;
    earlier version directories can then be expired.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]
    ddl: str
    snapshot_every: int = 32

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = files.list_visible_names(self.spark, self.location)
        versions = sorted((int(name.removeprefix("v")) for name in names), reverse=True)
        return next(
            (
                v
                for v in versions
                if files.exists(self.spark, f"{self._folder(v)}/_SUCCESS")
            ),
            -1,
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Write ``changes`` (one row per key) as the next version, or as ``version`` when replaying a batch."""
        version = self.latest_version() + 1 if version is None else version
        changes = changes.withColumn("version", F.lit(version).cast("bigint"))
        if version and version % self.snapshot_every == 0:
            changes = deduplicate_by_key(
                self.read(version - 1).unionByName(changes),
                self.key,
                [F.desc("version")],
            )
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(version))
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (latest by default), including the version that last changed each row."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return self._read_versions([])
        snapshot_version = version - version % self.snapshot_every
        snapshot = self._read_versions([snapshot_version])
        if snapshot_version == version:
            return snapshot
        changes = self._read_versions(range(snapshot_version + 1, version + 1))
        if version > snapshot_version + 1:
            changes = deduplicate_by_key(changes, self.key, [F.desc("version")])
        return self._overlay(snapshot, changes)

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot.join(changes, list(self.key), "left_anti").unionByName(changes)

    def _folder(self, version: int) -> str:
        return f"{self.location}/v{version}"

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        ddl = f"{self.ddl}, version BIGINT"
        if not versions:
            return create_local_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(*map(self._folder, versions))
