"""Column helpers for missing values, labels and time arithmetic.

A number is *missing* if it is null, NaN or infinite. Spark includes NaN in counts and sums and sorts it
above all other values, so jobs normalize missing values to null on input.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.schema import FIELDS

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
LAST_NIGHT_HOUR = 5


def _is_finite_sql(col_name: str) -> str:
    return f"abs(`{col_name}`) < double('inf')"


def _finite_or_null_sql(col_name: str) -> str:
    return f"if({_is_finite_sql(col_name)}, double(`{col_name}`), NULL)"


def is_finite(col_name: str) -> Column:
    """Return true for a finite number, and false or null otherwise."""
    return F.expr(_is_finite_sql(col_name))


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_or_null_sql(col_name))


def missing_as_null(df: DataFrame, col_names: Iterable[str] = FIELDS) -> DataFrame:
    """Apply :func:`finite_or_null` to the given columns, leaving the others unchanged."""
    col_names = set(col_names)
    return df.selectExpr(
        *(
            (
                f"{_finite_or_null_sql(name)} AS `{name}`"
                if name in col_names
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def as_array(col_names: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in col_names))
    )


def name_at(names: Iterable[str], position: Column) -> Column:
    """Look up the name at a zero-based ``position``, to label rows produced by exploding :func:`as_array`."""
    return F.split(F.lit(",".join(names)), ",")[position]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters reuse it instead of inlining the expression."""
    return F.explode(F.array(value))


def drop_incomplete_rows(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns.

    The filter uses a single computed column. With one predicate over many columns, as ``dropna`` builds, the
    optimizer derives a constraint for every subset of their aliases and runs out of memory.
    """
    zero_if_complete = F.expr(" + ".join(f"`{name}` * 0D" for name in col_names))
    return (
        df.withColumn("_probe", prevent_inlining(zero_if_complete))
        .filter("_probe = 0")
        .drop("_probe")
    )


def is_labelled() -> Column:
    """Return true for transactions labelled normal (0) or fraud (1)."""
    return F.expr("tx_class IN (0, 1)")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def hour_of_day(seconds_col: str) -> Column:
    """Return the hour (0 to 23) relative to time zero, or null for a missing time. Supports negative times."""
    return F.expr(
        f"int(pmod(floor({_finite_or_null_sql(seconds_col)} / {SECONDS_PER_HOUR} % 24), 24))"
    )


def is_night(hour: Column) -> Column:
    """Return 1 for hours 0 to 5, and 0 for any other or unknown hour."""
    return F.when(hour.between(0, LAST_NIGHT_HOUR), 1).otherwise(0).cast("bigint")


def day_number(seconds_col: str) -> Column:
    """Return the number of whole days since time zero, or null for a missing time."""
    return F.expr(f"floor({_finite_or_null_sql(seconds_col)} / {SECONDS_PER_DAY})")


def missing_last_sort_key(col_name: str) -> Column:
    """Return a non-null sort key that treats all missing values as equal and orders them last."""
    return F.expr(f"coalesce({_finite_or_null_sql(col_name)}, double('inf'))")
