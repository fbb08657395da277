"""Key salting, for joining per-group aggregates back to rows when the join key is skewed.

Add a :func:`salt_column` to each row, collect each group's salts into a ``salts`` array while aggregating,
then call :func:`explode_salts` and join on the group key and ``salt``. A hot key is distributed across
all tasks, and a small group's aggregate is replicated at most once per row in the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SALTS = 4096


def salt_column(df: DataFrame, id_column: str) -> Column:
    """Return a deterministic ``salt`` column with a few distinct values per core."""
    n_salts = min(4 * df.sparkSession.sparkContext.defaultParallelism, MAX_SALTS)
    return F.pmod(F.hash(id_column), F.lit(n_salts)).alias("salt")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once per value in its ``salts`` array."""
    return groups.withColumn("salt", F.explode("salts")).drop("salts")
