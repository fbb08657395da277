"""Medians and percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import as_array, is_finite, name_at


def weighted_median_sql(
    value_col: str, count_col: str, descending: bool = False
) -> str:
    """Build a SQL aggregate for the exact median, over distinct values with running totals of ``count_col``.

    Set ``descending`` if the totals were accumulated in descending order of value. Spark's built-in ``median``
    holds all distinct values of a group in the memory of one task.
    """
    agg_func = "max" if descending else "min"

    def value_at_rank(rank: str) -> str:
        return f"{agg_func}({value_col}) FILTER (WHERE {count_col} > 0 AND running_{count_col} >= {rank})"

    return f"{value_at_rank(f'(total_{count_col} + 1) DIV 2')} / 2 + {value_at_rank(f'total_{count_col} DIV 2 + 1')} / 2"


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's finite values, using one mergeable sketch per column."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    percentiles = (
        df.select(F.posexplode(as_array(columns)).alias("position", "value"))
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_present"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {round(1 / rank_error)})"
            ).alias("values"),
        )
    )
    return percentiles.select(
        "*", F.posexplode("values").alias("at", "quantile_value")
    ).select(
        name_at(columns, F.col("position")).alias("feature_name"),
        (F.col("at") + 1).alias("percentile_no"),
        "n_present",
        "quantile_value",
    )
