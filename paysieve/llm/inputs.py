"""Input tables that the corpus queries expect in a data directory, and their holdout splits.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``quality`` and ``toxic``
labels (0 or 1) for some of the documents, and ``benchmark`` has an ``item_id`` and a ``text`` for each test item.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.inputs import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Holdout:
    """One of ``n_folds`` folds, held out from training. Rows are assigned by the CRC-32 of the id as a string."""

    n_folds: int
    fold: int

    def contains(self) -> Column:
        """Return whether a row is held out; always false for a null id."""
        row_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.n_folds
        return row_fold.eqNullSafe(self.fold)


TOXICITY_HOLDOUT = Holdout(4, 2)
LANGUAGE_HOLDOUT = Holdout(3, 1)
QUALITY_HOLDOUT = Holdout(5, 0)


def load_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout: Holdout
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents outside the holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~holdout.contains())
    return labels.select("doc_id", F.col(column).alias("label"))
