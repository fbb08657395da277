"""The 14 derived features, computed with history (training) or without (serving).

The windows named after seconds and minutes are *row-based*: they cover the last 30, 60 and 300 transactions.
Saved models depend on these semantics; see :mod:`paysieve.operators.clock_windows` for time-based windows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import (
    hour_of_day,
    is_night,
    missing_as_null,
    missing_last_sort_key,
)
from paysieve.operators.ordering import apply_trailing_windows
from paysieve.schema import COMPONENTS, DERIVED, FIELDS, INPUTS

# Window lengths in rows, and the epsilon that keeps the z-score of a constant amount finite.
COUNT_WINDOWS = {"tx_count_30s": 30, "tx_count_1min": 60, "tx_count_5min": 300}
SUM_WINDOWS = {"amt_sum_1min": 60, "amt_sum_5min": 300}
SHORT_WINDOW = 5
ZSCORE_EPSILON = 1e-6

# The number of preceding rows that can affect a row's features.
LOOKBACK = max(*COUNT_WINDOWS.values(), *SUM_WINDOWS.values()) - 1

_STRIDE = math.gcd(*COUNT_WINDOWS.values(), *SUM_WINDOWS.values())


def _with_row_level_features(transactions: DataFrame) -> DataFrame:
    """Add the three features that do not depend on other rows."""
    hour = hour_of_day("tx_time")
    return transactions.withColumns(
        {
            "hour": hour.cast("double"),
            "is_night": is_night(hour),
            "amount_log": F.expr("log1p(if(amount < 0, 0D, amount))"),
        }
    )


def with_serving_features(
    transactions: DataFrame, clean_components: bool = True
) -> DataFrame:
    """Add features without using transaction history. Works on streams and needs no shuffle.

    Models handle missing values themselves, so components that only a model will read need no cleaning.
    """
    df = _with_row_level_features(
        missing_as_null(
            transactions, FIELDS if clean_components else ("tx_time", "amount")
        )
    )
    zero_or_null = F.expr("amount - amount")
    defaults = dict.fromkeys(
        ["delta_t", *COUNT_WINDOWS, *SUM_WINDOWS, "amt_std_5", "v_std_5"], F.lit(0.0)
    )
    return df.withColumns(
        {
            **defaults,
            "amt_mean_5": F.col("amount"),
            "amt_dev": zero_or_null,
            "amt_zscore": zero_or_null,
        }
    )


def with_history_features(
    transactions: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    flag_column: str | None = None,
    n_blocks: int | None = None,
) -> DataFrame:
    """Add features based on preceding transactions, plus ``warmed_up``, which is true once all windows are full.

    If ``flag_column`` names a boolean column, ``follows_watched`` indicates whether it is true for any of the
    preceding ``LOOKBACK`` rows.
    """

    def add_windows(df: DataFrame, window_spec: str) -> DataFrame:
        windowed = _with_long_windows(
            _with_short_windows(_pack_fields(df), window_spec), window_spec
        )
        if not flag_column:
            return windowed
        count_sql = f"count_if({flag_column}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}} PRECEDING)"
        return windowed.selectExpr(
            "*",
            f"{count_sql.format(1)} > {count_sql.format(LOOKBACK + 1)} AS follows_watched",
        )

    windowed = apply_trailing_windows(
        transactions, partition_by, order_by, LOOKBACK, add_windows, n_blocks
    )
    unpacked = windowed.selectExpr(
        "*", *(f"nanvl(_now.{name}, NULL) AS {name}" for name in FIELDS)
    )
    derived = _with_row_level_features(unpacked).selectExpr(
        "*",
        "amount - amt_dev AS amt_mean_5",
        f"amt_dev / (amt_std_5 + {ZSCORE_EPSILON}D) AS amt_zscore",
    )
    output_flags = ["warmed_up", "follows_watched"] if flag_column else ["warmed_up"]
    return derived.selectExpr(*transactions.columns, *DERIVED, *output_flags)


def _pack_fields(df: DataFrame) -> DataFrame:
    """Pack the fields into one struct, ``_now``, converting nulls and infinities to NaN (infinity times 0 is NaN).

    NaN propagates through arithmetic, so the generated code needs no null checks and is much shorter.
    """
    struct_fields = ", ".join(
        f"coalesce({name} + {name} * 0D, double('nan')) AS {name}" for name in FIELDS
    )
    return df.selectExpr(
        f"* EXCEPT ({', '.join(FIELDS)})", f"struct({struct_fields}) AS _now"
    )


def _with_short_windows(df: DataFrame, window_spec: str) -> DataFrame:
    """Add the five-row rolling statistics, which default to 0 if a value is missing or the window is incomplete.

    They are computed from the differences between a row and its lagged values. That is several times
    faster than 29 sliding aggregates, and gives exactly 0 within a run of equal amounts, where the z-score
    would amplify any rounding error by a factor of a million.
    """
    lags = range(1, SHORT_WINDOW)

    def diff_sum_sql(name: str) -> str:
        return " + ".join(f"(_now.{name} - _back{lag}.{name})" for lag in lags)

    def stddev_sql(name: str) -> str:
        squares = " + ".join(
            f"pow(_back{lag}.{name} - _now.{name}, 2D)" for lag in lags
        )
        return f"pow(({squares} - pow({diff_sum_sql(name)}, 2D) * {1 / SHORT_WINDOW}D) * {1 / len(lags)}D, 0.5D)"

    nan_struct = "struct({})".format(
        ", ".join(f"double('nan') AS {name}" for name in FIELDS)
    )
    stride_window = f"OVER ({window_spec} ROWS {_STRIDE - 1} PRECEDING)"
    lagged = df.selectExpr(
        "*",
        *(
            f"lag(_now, {lag}, {nan_struct}) OVER ({window_spec}) AS _back{lag}"
            for lag in lags
        ),
        f"row_number() OVER ({window_spec}) AS _seen",
        f"count(nanvl(_now.amount, NULL)) {stride_window} AS _stride_count",
        f"sum(_now.amount) {stride_window} AS _stride_sum",
    )
    stats = lagged.selectExpr(
        f"* EXCEPT ({', '.join(f'_back{lag}' for lag in lags)})",
        "nanvl(_now.tx_time - _back1.tx_time, 0D) AS delta_t",
        f"if(isnan(_now.amount), NULL, nanvl(({diff_sum_sql('amount')}) / {SHORT_WINDOW}, 0D)) AS amt_dev",
        f"nanvl({stddev_sql('amount')}, 0D) AS amt_std_5",
        *(f"{stddev_sql(name)} AS _spread_{name}" for name in COMPONENTS),
    )
    stddev_columns = [f"_spread_{name}" for name in COMPONENTS]
    total = " + ".join(f"nanvl({name}, 0D)" for name in stddev_columns)
    count = " + ".join(f"if(isnan({name}), 0D, 1D)" for name in stddev_columns)
    return stats.selectExpr(
        f"* EXCEPT ({', '.join(stddev_columns)})",
        f"({total}) / greatest({count}, 1D) AS v_std_5",
    )


def _with_long_windows(df: DataFrame, window_spec: str) -> DataFrame:
    """Add rolling counts and sums from per-stride aggregates, as Spark recomputes a sliding frame for every row.

    A count is 0 until its frame is full, and a sum is 0 unless its frame is full and has no missing amounts.
    """

    def sum_strides_sql(column: str, n_rows: int) -> str:
        lagged = (
            f"lag({column}, {offset}) OVER ({window_spec})"
            for offset in range(_STRIDE, n_rows, _STRIDE)
        )
        return " + ".join([column, *lagged])

    lengths = sorted({*COUNT_WINDOWS.values(), *SUM_WINDOWS.values()})
    return df.selectExpr(
        "*",
        *(
            f"{sum_strides_sql('_stride_count', n_rows)} AS _count{n_rows}"
            for n_rows in lengths
        ),
        *(
            f"{sum_strides_sql('_stride_sum', n_rows)} AS _sum{n_rows}"
            for n_rows in SUM_WINDOWS.values()
        ),
    ).selectExpr(
        "*",
        *(
            f"if(_seen >= {n_rows}, _count{n_rows}, 0D) AS {name}"
            for name, n_rows in COUNT_WINDOWS.items()
        ),
        *(
            f"if(_count{n_rows} = {n_rows}, _sum{n_rows}, 0D) AS {name}"
            for name, n_rows in SUM_WINDOWS.items()
        ),
        f"_seen > {LOOKBACK} AS warmed_up",
    )


def with_time_features(
    transactions: DataFrame,
    id_column: str = "tx_id",
    flag_column: str | None = None,
    n_blocks: int | None = None,
) -> DataFrame:
    """Apply :func:`with_history_features` in global order: by time (missing last), then by unique id."""
    keyed = transactions.withColumn("_time_key", missing_last_sort_key("tx_time"))
    return with_history_features(
        keyed, ["_time_key", id_column], (), flag_column, n_blocks
    ).drop("_time_key")


def feature_table(transactions: DataFrame) -> DataFrame:
    """Build the training table: id, class and the 42 model inputs, without raw time and amount."""
    return with_time_features(transactions).selectExpr("tx_id", "tx_class", *INPUTS)
