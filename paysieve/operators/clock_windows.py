"""Counts and sums of amounts over event-time windows that end at each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import missing_last_sort_key, finite_or_null, sum_or_zero
from paysieve.operators.ordering import with_running_totals
from paysieve.operators.skew import salt_column, explode_salts
from paysieve.runtime import checkpoint

COUNT_WINDOW_SECONDS = (30, 60, 300)
SUM_WINDOW_SECONDS = (60, 300)


def clock_window_features(
    transactions: DataFrame, n_blocks: int | None = None
) -> DataFrame:
    """Count and sum the non-missing amounts in (t - window length, t] for each transaction at time t.

    Transactions are pre-aggregated to one row per timestamp, and the results are joined back on a salted
    key, so a hot timestamp does not cause skew. Rows without a timestamp belong to no window and get
    nulls.
    """
    salted = transactions.select(
        "tx_id",
        missing_last_sort_key("tx_time").alias("time"),
        finite_or_null("amount").alias("amount"),
        salt_column(transactions, "tx_id"),
    )
    per_timestamp = checkpoint(
        salted.filter("time < double('inf')")
        .groupBy("time", "salt")
        .agg(F.count("amount").alias("amounts"), sum_or_zero("amount").alias("money"))
        .groupBy("time")
        .agg(
            F.sum("amounts").alias("amounts"),
            F.sum("money").alias("money"),
            F.collect_list("salt").alias("salts"),
        )
    )
    totals = _compute_window_totals(per_timestamp, n_blocks)
    salted_totals = explode_salts(
        totals.join(per_timestamp.select("time", "salts"), "time")
    )
    return salted.join(salted_totals, ["time", "salt"], "left").select(
        "tx_id", *totals.columns[1:]
    )


def _compute_window_totals(per_timestamp: DataFrame, n_blocks: int | None) -> DataFrame:
    """Return one row per distinct timestamp with its sliding window totals.

    Time is split into buckets (``tile``) of the window length (``span``). A window is then a prefix (``head``) of
    its own bucket plus a suffix (``tail``) of the previous one, computed as forward and backward running totals.
    The work per timestamp is constant regardless of traffic, and nothing is subtracted, so a very large amount
    affects only the windows that contain it.
    """
    window_lengths = ", ".join(
        map(str, sorted({*COUNT_WINDOW_SECONDS, *SUM_WINDOW_SECONDS}))
    )
    bucketed = per_timestamp.selectExpr(
        "time", "amounts", "money", f"explode(array({window_lengths})) AS span"
    ).selectExpr(
        "*",
        "if(abs(time / span) < pow(2, 53), floor(time / span), time / span) AS own_tile",
    )
    entries = bucketed.selectExpr(
        "time",
        "span",
        """stack(3,
            'head', own_tile,     time,        true,  amounts, money,
            'tail', own_tile,     -time,       false, amounts, money,
            'tail', own_tile - 1, span - time, true,  0L,      0D
        ) AS (side, tile, place, is_read, amounts, money)""",
    )
    # The window start is exclusive, so a suffix total is read before the amounts at exactly that time are added.
    with_tiebreaker = entries.withColumn("is_only_added", ~F.col("is_read"))
    running_totals = with_running_totals(
        with_tiebreaker,
        ["span", "side", "tile"],
        ["place", "is_only_added"],
        ["amounts", "money"],
        n_blocks,
    )
    return (
        running_totals.filter("is_read")
        .groupBy("time")
        .agg(
            *(
                F.expr(
                    f"sum(running_amounts) FILTER (WHERE span = {span}) AS count_{span}s"
                )
                for span in COUNT_WINDOW_SECONDS
            ),
            *(
                F.expr(
                    f"sum(running_money) FILTER (WHERE span = {span}) AS sum_{span}s"
                )
                for span in SUM_WINDOW_SECONDS
            ),
        )
    )
