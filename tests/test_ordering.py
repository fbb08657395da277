"""Test that block-partitioned windows match standard windows and distribute hot keys evenly."""

from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.operators.ordering import (
    _assign_ranges_to_blocks,
    apply_trailing_windows,
    with_running_totals,
    with_row_numbers,
)
from paysieve.runtime import create_local_df


@pytest.mark.parametrize("n_blocks", [1, 3, 40])
def test_running_totals_match_cumulative_sum(spark, n_blocks):
    rng = np.random.default_rng(0)
    groups = rng.choice([0, 1, 1, 1, 1, 2, 3], 300).tolist() + list(range(10, 30))
    rows = [
        (group, position, int(rng.integers(-5, 9)))
        for position, group in enumerate(groups)
    ]
    result_df = with_running_totals(
        create_local_df(spark, rows, "g INT, o INT, x BIGINT"),
        ["g"],
        ["o"],
        ["x"],
        n_blocks,
    )

    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        running_totals = list(accumulate(x for *_, x in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_range_boundaries_support_special_characters_and_extreme_numbers(spark):
    texts = [
        "it's",
        'say "x"',
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "ねこ",
        "\U0001f600",
        "￿",
        "",
    ]
    numbers = [float("-inf"), -1e300, 5e-324, 0.1 + 0.2, float("inf")]
    rows = [(text, number) for text in texts for number in numbers]
    numbered_df = with_row_numbers(
        create_local_df(spark, rows, "text STRING, number DOUBLE"),
        [],
        ["text", "number"],
        20,
    )
    assert [
        (row.text, row.number) for row in numbered_df.orderBy("row_no").collect()
    ] == sorted(rows)


def test_hot_key_is_split_evenly_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 < 8, 5, id) AS time")

    def add_windows(df, window_spec):
        return df.selectExpr(
            "*", f"count(*) OVER ({window_spec} ROWS 9 PRECEDING) AS n"
        )

    for result_df in (
        with_row_numbers(skewed_df, [], ["time", "id"], n_blocks=8),
        apply_trailing_windows(
            skewed_df, [], ["time", "id"], 9, add_windows, n_blocks=8
        ),
    ):
        partition_sizes = [
            row["count"]
            for row in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 20_000 and max(partition_sizes) < 1.6 * 20_000 / 8
        )


@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=30),
    st.integers(1, 9),
    st.integers(1, 20),
)
def test_each_block_contains_required_lookback_rows(range_sizes, n_blocks, lookback):
    owner_block, last_block = _assign_ranges_to_blocks(
        np.array(range_sizes), n_blocks, lookback
    )
    assert 0 <= owner_block.min() and last_block.max() < n_blocks
    range_ids = np.repeat(np.arange(len(range_sizes)), range_sizes)
    for row_idx, range_id in enumerate(range_ids):
        window_ranges = range_ids[max(0, row_idx - lookback) : row_idx + 1]
        assert np.all(
            (owner_block[window_ranges] <= owner_block[range_id])
            & (owner_block[range_id] <= last_block[window_ranges])
        )
