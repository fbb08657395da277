"""Data profiling for raw transactions: missing values, hourly fraud patterns and drift in live traffic."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import (
    as_array,
    hour_of_day,
    is_night,
    is_finite,
    missing_last_sort_key,
    finite_or_null,
    sum_or_zero,
)
from paysieve.operators.ordering import with_running_totals
from paysieve.operators.quantiles import weighted_median_sql
from paysieve.runtime import checkpoint, create_local_df
from paysieve.schema import COMPONENTS, FIELDS

# Time is excluded from drift checks because historical and live data measure it from different origins.
DRIFT_FIELDS = (*COMPONENTS, "amount")


def profile_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, NaN, infinite and finite value counts and summary statistics per table and raw field."""
    field_values = reduce(
        DataFrame.union,
        (
            table.select(
                F.lit(table_index).alias("table_no"),
                F.posexplode(as_array(FIELDS)).alias("position", "raw"),
            )
            for table_index, table in enumerate(tables.values())
        ),
    )
    count_conditions = {
        "n_null": "raw IS NULL",
        "n_nan": "isnan(raw)",
        "n_infinite": "abs(raw) = double('inf')",
        "n_present": "value IS NOT NULL",
    }
    field_stats = (
        field_values.withColumn("value", finite_or_null("raw"))
        .groupBy("table_no", "position")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )
    field_lookup = create_local_df(
        field_values.sparkSession,
        [
            (*table, *field)
            for table in enumerate(tables)
            for field in enumerate(FIELDS)
        ],
        "table_no INT, source_table STRING, position INT, field_name STRING",
    )
    return (
        field_lookup.join(field_stats, ["table_no", "position"], "left")
        .drop("table_no", "position")
        .fillna(0, list(count_conditions))
    )


def hourly_fraud_profile(transactions: DataFrame) -> DataFrame:
    """Compute volume, fraud rate, total amounts and exact median amount per hour of day (-1 if unknown)."""
    amount_counts = transactions.groupBy(
        F.coalesce(hour_of_day("tx_time"), F.lit(-1)).alias("hour"),
        missing_last_sort_key("amount").alias("level"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_or_null("amount")).alias("n_amounts"),
        F.expr("count_if(tx_class IN (0, 1)) AS n_labelled"),
        F.expr("count_if(tx_class = 1) AS n_fraud"),
    )
    return (
        with_running_totals(
            checkpoint(amount_counts), ["hour"], ["level"], ["n_amounts"]
        )
        .groupBy("hour")
        .agg(
            is_night(F.col("hour")).alias("is_night"),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_rows", "n_labelled", "n_fraud")
            ),
            F.expr("try_divide(sum(n_fraud), sum(n_labelled)) AS fraud_rate"),
            sum_or_zero(finite_or_null("level") * F.col("n_rows")).alias("amount_sum"),
            sum_or_zero(finite_or_null("level") * F.col("n_fraud")).alias(
                "fraud_amount"
            ),
            F.expr(weighted_median_sql("level", "n_amounts")).alias("median_amount"),
        )
    )


def compute_field_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between historical and live data for each raw field."""

    def unpivot_fields(df: DataFrame, is_live: bool) -> DataFrame:
        exploded = F.posexplode(as_array(DRIFT_FIELDS)).alias("position", "value")
        return df.select(F.lit(is_live).alias("is_live"), exploded).filter(
            is_finite("value")
        )

    value_counts = (
        unpivot_fields(history, False)
        .union(unpivot_fields(live, True))
        .groupBy("position", "value")
        .agg(
            F.expr("count_if(NOT is_live) AS history"),
            F.expr("count_if(is_live) AS live"),
        )
    )
    cdf_diff_sql = "abs(try_divide(running_history, total_history) - try_divide(running_live, total_live))"
    drift_stats = (
        with_running_totals(
            checkpoint(value_counts), ["position"], ["value"], ["history", "live"]
        )
        .groupBy("position")
        .agg(
            F.sum("history").alias("n_history"),
            F.sum("live").alias("n_live"),
            F.expr("try_divide(sum(value * history), sum(history)) AS history_mean"),
            F.expr("try_divide(sum(value * live), sum(live)) AS live_mean"),
            F.expr(f"max({cdf_diff_sql}) AS ks_distance"),
        )
    )
    field_lookup = create_local_df(
        history.sparkSession, enumerate(DRIFT_FIELDS), "position INT, field_name STRING"
    )
    return (
        field_lookup.join(drift_stats, "position", "left")
        .drop("position")
        .fillna(0, ["n_history", "n_live"])
    )
