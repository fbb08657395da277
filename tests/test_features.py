"""Tests for derived features against hand-computed values and a brute-force implementation."""

import re

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from paysieve.operators.clock_windows import clock_window_features
from paysieve.operators.features import (
    with_history_features,
    with_serving_features,
    with_time_features,
)
from paysieve.operators.quantiles import approximate_percentiles
from paysieve.schema import COMPONENTS, DERIVED, FIELDS, INPUTS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    make_history,
    random_transactions,
)


def make_linear_transactions(n_rows: int = 305) -> list[dict]:
    """Return transactions newest first, where row i has time 10 * (i - 1), amount i and component j equal to j * i."""
    return [
        {"tx_id": i, "tx_time": 10.0 * (i - 1), "amount": float(i)}
        | {name: float(j * i) for j, name in enumerate(COMPONENTS, 1)}
        for i in range(n_rows, 0, -1)
    ]


def test_windows_are_row_based_and_zero_until_full(spark):
    rows = collect_by_key(
        with_time_features(make_history(spark, make_linear_transactions())), "tx_id"
    )
    columns = [
        "tx_count_30s",
        "tx_count_1min",
        "tx_count_5min",
        "amt_sum_1min",
        "amt_sum_5min",
        "amt_mean_5",
    ]
    expected = {
        1: [0, 0, 0, 0, 0, 1],
        4: [0, 0, 0, 0, 0, 4],
        5: [0, 0, 0, 0, 0, 3],
        29: [0, 0, 0, 0, 0, 27],
        30: [30, 0, 0, 0, 0, 28],
        59: [30, 0, 0, 0, 0, 57],
        60: [30, 60, 0, 1830, 0, 58],
        299: [30, 60, 0, 16170, 0, 297],
        300: [30, 60, 300, 16230, 45150, 298],
        305: [30, 60, 300, 16530, 46650, 303],
    }
    assert {i: [rows[i][name] for name in columns] for i in expected} == expected
    short_window_columns = ["delta_t", "amt_std_5", "amt_dev", "amt_zscore", "v_std_5"]
    assert [rows[1][name] for name in short_window_columns] == [0, 0, 0, 0, 0]
    assert [rows[4][name] for name in short_window_columns] == [10, 0, 0, 0, 0]
    assert [rows[5][name] for name in short_window_columns] == approx(
        [10, 1.581139, 2, 1.264910, 22.926513]
    )
    assert (rows[299].warmed_up, rows[300].warmed_up) == (False, True)


def test_missing_amount_reduces_counts_and_zeroes_sums(spark):
    incomplete_rows = [
        row | {"v28": None} | ({"amount": INF} if row["tx_id"] == 100 else {})
        for row in make_linear_transactions()
    ]
    rows = collect_by_key(
        with_time_features(make_history(spark, incomplete_rows)), "tx_id"
    )
    expected = {
        99: (30, 60, 4170, 97),
        100: (29, 59, 0, None),
        104: (29, 59, 0, 104),
        105: (29, 59, 0, 103),
        130: (30, 59, 0, 128),
        160: (30, 60, 7830, 158),
    }
    columns = ("tx_count_30s", "tx_count_1min", "amt_sum_1min", "amt_mean_5")
    assert {i: tuple(rows[i][name] for name in columns) for i in expected} == expected
    assert rows[200].v_std_5 == approx(22.135944)


def test_constant_amounts_have_exactly_zero_deviation_after_outlier(spark):
    rows = [
        row | {"amount": 1e18 if row["tx_id"] == 1 else 987654.31}
        for row in make_linear_transactions()
    ]
    last_row = collect_by_key(with_time_features(make_history(spark, rows)), "tx_id")[
        305
    ]
    assert (
        last_row.amt_dev,
        last_row.amt_std_5,
        last_row.amt_zscore,
        last_row.amt_mean_5,
    ) == (0, 0, 0, 987654.31)
    assert last_row.amt_sum_5min == approx(300 * 987654.31, abs=1e-6)


def brute_force(rows: list[dict]) -> pd.DataFrame:
    """Compute reference features by slicing and aggregating each window independently."""
    pdf = (
        pd.DataFrame(rows)
        .astype(dict.fromkeys(FIELDS, float))
        .replace([INF, -INF], NAN)
    )
    pdf = pdf.sort_values(["tx_time", "tx_id"]).set_index("tx_id")
    times = pdf.tx_time.to_numpy()
    amounts = pdf.amount.to_numpy()
    components = pdf[list(COMPONENTS)].to_numpy()
    features = []
    for i, (time, amount) in enumerate(zip(times, amounts)):
        windows = {
            n: amounts[i + 1 - n : i + 1] if i + 1 >= n else np.array([NAN, NAN])
            for n in (5, 30, 60, 300)
        }
        mean = amount if np.isnan(windows[5]).any() else windows[5].mean()
        amount_std = np.nan_to_num(windows[5].std(ddof=1))
        component_stds = (
            components[i - 4 : i + 1].std(axis=0, ddof=1) if i >= 4 else np.array([NAN])
        )
        hour = time // 3600 % 24
        features.append(
            [
                hour,
                hour <= 5,
                np.log1p(np.maximum(amount, 0)),
                np.nan_to_num(time - times[max(i - 1, 0)]),
            ]
            + [np.isfinite(windows[n]).sum() for n in (30, 60, 300)]
            + [np.nan_to_num(windows[n].sum()) for n in (60, 300)]
            + [mean, amount_std, amount - mean, (amount - mean) / (amount_std + 1e-6)]
            + [np.nansum(component_stds) / max(np.isfinite(component_stds).sum(), 1)]
        )
    return pd.DataFrame(features, pdf.index, list(DERIVED), float).sort_index()


@pytest.mark.parametrize("n_blocks", [1, 2, 25])
def test_features_are_independent_of_block_count(spark, n_blocks):
    rows = random_transactions(1200, dirt=0.003)
    result = (
        with_time_features(make_history(spark, rows).repartition(3), n_blocks=n_blocks)
        .toArrow()
        .to_pandas()
    )
    actual = result.set_index("tx_id").sort_index()[list(DERIVED)].astype(float)
    pd.testing.assert_frame_equal(actual, brute_force(rows), rtol=1e-10, atol=1e-9)


def make_payments(spark, *times_and_amounts: tuple):
    rows = enumerate(times_and_amounts)
    return make_history(
        spark,
        [{"tx_id": i, "tx_time": time, "amount": amount} for i, (time, amount) in rows],
    )


def test_serving_features_match_single_row_history_features(spark):
    far_future_time = 3600 * 2.0**70
    payments_df = make_payments(
        spark,
        (0, 0),
        (21599.9, 100),
        (21600, -5),
        (86400, 1),
        (-1e-20, 1),
        (None, NAN),
        (far_future_time, 1),
    )
    serving_df = with_serving_features(payments_df).select("tx_id", *INPUTS)
    rows = serving_df.orderBy("tx_id").collect()
    assert [row.hour for row in rows] == [0, 5, 6, 0, 23, None, 2**70 % 24]
    assert [row.is_night for row in rows] == [1, 1, 0, 1, 0, 0, 0]
    assert [row.amount_log for row in rows[:4]] == approx([0, 4.615121, 0, 0.693147])
    assert_same_rows(
        serving_df,
        with_history_features(payments_df, ["tx_id"], ["tx_id"], n_blocks=1).select(
            "tx_id", *INPUTS
        ),
    )


def test_time_windows_exclude_start_and_keep_precision_after_outliers(spark):
    regular_payments = (
        (-300, 1e20),
        (0, 0.1),
        (0, None),
        (0.5, 0.2),
        (30, 0.4),
        (60.25, -1),
    )
    payments_df = make_payments(
        spark, *regular_payments, (NAN, 5), (1e200, 6), (1e300, 7), (-0.0, None)
    )
    rows = {
        row.tx_id: row[1:]
        for row in clock_window_features(payments_df, n_blocks=5).collect()
    }
    assert rows[1] == rows[2] == rows[9] == (1, 1, 1, 0.1, 0.1)
    assert rows[4] == approx((2, 3, 3, 0.7, 0.7))
    assert rows[5] == approx((1, 3, 4, -0.4, -0.3))
    assert rows[6] == (None,) * 5
    assert rows[8] == (1, 1, 1, 7, 7)


def test_percentiles_are_within_rank_error_bound(spark):
    df = spark.range(40_000, numPartitions=7).selectExpr(
        "if(id % 50 = 0, double('nan'), pow(pmod(hash(id), 100000), 2)) AS wide",
        "double(id % 3) AS tied",
        "double(NULL) AS none",
    )
    table = df.toArrow()
    estimates = approximate_percentiles(df, df.columns).collect()
    assert len(estimates) == 2 * 99
    for name, percentile, n_present, estimate in estimates:
        values = table[name].to_numpy()
        assert n_present == np.isfinite(values).sum() and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n_present
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n_present
