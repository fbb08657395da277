"""Deterministic sampling: holdout splits, folds and mini-batches.

Random values are hashes of the seed and ``tx_id``, so results do not depend on row order or partitioning,
and a retried task produces the same output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import is_labelled
from paysieve.operators.ordering import with_row_numbers

SEED = 42
HOLDOUT_FRACTION = 0.2
BATCH_ROWS = 256


def deterministic_random(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a pseudo-random number per transaction. Values in different namespaces are independent."""
    return F.xxhash64(F.lit(seed), F.lit(namespace), *columns, "tx_id")


def _stratified_bucket(labelled: DataFrame, seed: int, bucket_sql: str) -> Column:
    """Rank each class in random order and bucket it by ``bucket_sql``, which must be non-decreasing in ``{rank}``.

    Only ids are ranked. The first row of each bucket then becomes a literal boundary to compare against, so the
    wide rows are neither shuffled nor joined.
    """
    rand = deterministic_random(seed, "split")
    ranked = with_row_numbers(
        labelled.select("tx_class", rand.alias("lot"), "tx_id"),
        ["tx_class"],
        ["lot", "tx_id"],
    )
    current, previous = (
        bucket_sql.format(rank=rank) for rank in ("row_no", "(row_no - 1)")
    )
    boundaries = ranked.filter(f"row_no = 1 OR {current} != {previous}").selectExpr(
        "tx_class", "lot", "tx_id", current
    )

    bucket = F.lit(None).cast("int")
    for tx_class, start_rand, start_id, bucket_no in sorted(boundaries.collect()):
        at_or_after_start = (rand > start_rand) | (
            (rand == start_rand) & (F.col("tx_id") >= start_id)
        )
        bucket = F.when(
            (F.col("tx_class") == tx_class) & at_or_after_start, bucket_no
        ).otherwise(bucket)
    return bucket


def stratified_split(
    df: DataFrame, seed: int = SEED, holdout_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Return the labelled rows with ``subset``, holding out exactly floor(fraction * n + 0.5) of a class's n rows."""
    labelled = df.filter(is_labelled())
    bucket = _stratified_bucket(
        labelled, seed, f"int({{rank}} > floor({holdout_fraction} * group_rows + 0.5))"
    )
    return labelled.withColumn(
        "subset", F.when(bucket == 0, "holdout").otherwise("train")
    )


def assign_stratified_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with a 0-based ``fold_no``. Within a class, fold sizes differ by at most 1."""
    labelled = df.filter(is_labelled())
    return labelled.withColumn(
        "fold_no",
        _stratified_bucket(
            labelled, seed, f"int(({{rank}} - 1) * {n_folds} DIV group_rows)"
        ),
    )


def assign_minibatches(
    split_df: DataFrame, epochs: int, batch_size: int = BATCH_ROWS, seed: int = SEED
) -> DataFrame:
    """Return one row per transaction and epoch with its ``batch_no``. Only a subset's last batch may be partial.

    Training rows are reshuffled in each epoch. Holdout rows are batched once, in id order.
    """
    all_epochs = F.sequence(F.lit(0), F.lit(epochs - 1))
    is_train = F.col("subset") == "train"
    epoch_rows = split_df.select(
        "tx_id",
        "tx_class",
        "subset",
        F.explode(F.when(is_train, all_epochs).otherwise(F.array(F.lit(-1)))).alias(
            "deal"
        ),
    ).withColumn(
        "lot",
        F.when(is_train, deterministic_random(seed, "batch", "deal")).otherwise(0),
    )
    return with_row_numbers(epoch_rows, ["deal"], ["lot", "tx_id"]).select(
        "tx_id",
        F.explode(F.when(is_train, F.array("deal")).otherwise(all_epochs)).alias(
            "epoch_no"
        ),
        "tx_class",
        "subset",
        F.expr(f"(row_no - 1) DIV {batch_size}").alias("batch_no"),
    )
