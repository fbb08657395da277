"""Window functions over partitions that are too large for one task.

Spark runs a window in one task per partition key, and in a single task if there is no key. Payments have
no key, and a training run or a stream partition can hold a third of all rows. These operators range-partition
the data into *blocks* of consecutive rows, run ordinary windows in each block, and carry over what a block
needs from the preceding ones: their totals, or copies of their last rows.

Block boundaries use the full sort key, including tie-breakers, so a hot timestamp or group is split like
any other range. Key columns sort ascending and must not contain null or NaN. The input is scanned more
than once, mostly for its keys alone: pass a materialized table or a checkpoint, not an expensive plan.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from paysieve.runtime import task_count

MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_ROWS = 1_000_000
MAX_BLOCKS = 1 << 15
BOUNDARIES_PER_BLOCK = 28
MAX_BOUNDARIES = 1 << 18


def _sample_range_boundaries(
    rows: DataFrame, keys: Sequence[str], n_blocks: int | None
) -> tuple[list[Row], int]:
    """Return a sorted sample of boundary keys (up to roughly ``MAX_BOUNDARIES``) and the number of blocks."""
    keys_df = rows.select(*keys)
    n_rows = keys_df.count()
    if n_blocks is None:
        n_blocks = min(
            task_count(rows.sparkSession, n_rows, MIN_BLOCK_ROWS, MAX_BLOCK_ROWS),
            MAX_BLOCKS,
        )
    if n_blocks == 1 or n_rows == 0:
        return [], 1
    fraction = min(1.0, min(n_blocks * BOUNDARIES_PER_BLOCK, MAX_BOUNDARIES) / n_rows)
    return sorted(keys_df.sample(fraction, seed=0).collect()), n_blocks


def _array_literal(values: list, element_type: str) -> str:
    """Build SQL for a constant array. Encoding it as JSON keeps it a single plan node regardless of length."""
    escaped_json = (
        json.dumps(values)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("$", "\\u0024")
    )
    return f"from_json('{escaped_json}', 'array<{element_type}>')"


def _with_range_id(
    rows: DataFrame, name: str, keys: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add a range id column: the number of ``boundaries`` less than or equal to each row's key.

    This is a binary search, unrolled into one column per step so that it stays in generated code. Each step
    contains only the boundaries that it can compare against.
    """
    key_type = rows.select(*keys).schema.simpleString()
    steps, index = [], "0"
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _array_literal(
            [boundary.asDict() for boundary in boundaries[(1 << bit) - 1 :: 2 << bit]],
            key_type,
        )
        steps.append(
            f"{index} * 2 + if(get({midpoints}, {index}) <= struct({', '.join(keys)}), 1, 0) AS _step{bit}"
        )
        index = f"_step{bit}"
    return rows.selectExpr("*", *steps).selectExpr(*rows.columns, f"{index} AS {name}")


def with_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    n_blocks: int | None = None,
) -> DataFrame:
    """Add ``running_<value>``, the sum up to and including the row, and ``total_<value>``, its group's sum.

    The ``values`` must not be null. Totals use addition only, so one very large value cannot cause
    precision loss in rows whose sums do not include it.
    """
    keys = [*partition_by, *order_by]
    samples, n_blocks = _sample_range_boundaries(rows, keys, n_blocks)
    boundaries = (
        [samples[len(samples) * block // n_blocks] for block in range(1, n_blocks)]
        if samples
        else []
    )
    with_block_id = _with_range_id(rows, "_block", keys, boundaries)

    block_keys = ["_block", *partition_by]
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"running_{value}": F.sum(value).over(running_window) for value in values}
    sums |= {f"total_{value}": F.sum(value).over(total_window) for value in values}
    local_totals = with_block_id.repartitionById(n_blocks, "_block").withColumns(sums)
    if not boundaries:
        return local_totals.drop("_block")

    # Safe to broadcast: each boundary splits at most one group, so there are fewer than 2 * MAX_BLOCKS rows.
    offsets = F.broadcast(_compute_block_offsets(with_block_id, partition_by, values))
    return local_totals.join(offsets, block_keys, "left").select(
        *rows.columns,
        *(F.expr(f"{name} + coalesce(_other_{name}, 0) AS {name}") for name in sums),
    )


def _compute_block_offsets(
    df: DataFrame, partition_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each block of a multi-block group, compute the group's sums over preceding blocks and all other blocks."""
    block_totals = df.groupBy("_block", *partition_by).agg(
        *(F.sum(value).alias(value) for value in values)
    )
    group_window = Window.partitionBy(*partition_by)
    preceding = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = group_window.orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = []
    for value in values:
        before, after = (
            F.coalesce(F.sum(value).over(window), F.lit(0))
            for window in (preceding, following)
        )
        offsets += [
            before.alias(f"_other_running_{value}"),
            (before + after).alias(f"_other_total_{value}"),
        ]
    n_other_blocks = (
        F.count("*").over(preceding) + F.count("*").over(following)
    ).alias("_n_others")
    return block_totals.select(
        "_block", *partition_by, n_other_blocks, *offsets
    ).filter("_n_others > 0")


def with_row_numbers(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    n_blocks: int | None = None,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the size of the group."""
    counted = with_running_totals(
        rows.withColumn("one", F.lit(1)), partition_by, order_by, ["one"], n_blocks
    )
    return counted.withColumnsRenamed(
        {"running_one": "row_no", "total_one": "group_rows"}
    ).drop("one")


def apply_trailing_windows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    add_windows: Callable[[DataFrame, str], DataFrame],
    n_blocks: int | None = None,
) -> DataFrame:
    """Apply window functions over at most ``lookback`` preceding rows, with a single shuffle of the rows.

    ``add_windows(df, window_spec)`` adds its columns to ``df``; ``window_spec`` is the ``PARTITION BY ...
    ORDER BY ...`` SQL for its ``OVER`` clauses.

    Sampled keys split the data into small ranges, whose rows are counted exactly. The counts determine which
    ranges form evenly sized blocks, and which must also be replicated to following blocks as lookback rows.
    """
    keys = [*partition_by, *order_by]
    boundaries, n_blocks = _sample_range_boundaries(rows, keys, n_blocks)
    with_ranges = _with_range_id(rows, "_cell", keys, boundaries)
    range_counts = np.zeros(len(boundaries) + 1, dtype=np.int64)
    if boundaries:
        for range_id, count in with_ranges.groupBy("_cell").count().collect():
            range_counts[range_id] = count
    primary_block, last_block = (
        f"get({_array_literal(blocks.tolist(), 'int')}, _cell)"
        for blocks in _assign_ranges_to_blocks(range_counts, n_blocks, lookback)
    )

    replicated = with_ranges.selectExpr(
        "*",
        f"posexplode(sequence({primary_block}, {last_block}, 1)) AS (_copy, _block)",
    )
    window_spec = f"PARTITION BY {', '.join(['_block', *partition_by])} ORDER BY {', '.join(order_by)}"
    windowed = add_windows(replicated.repartitionById(n_blocks, "_block"), window_spec)
    return windowed.filter("_copy = 0").drop("_cell", "_copy", "_block")


def _assign_ranges_to_blocks(
    range_counts: np.ndarray, n_blocks: int, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's primary block, and the block of the last row whose window overlaps the range."""
    ends = np.cumsum(range_counts)
    starts = ends - range_counts
    primary_block = starts * n_blocks // (ends[-1] + 1)
    last_dependent_range = np.searchsorted(starts, ends + lookback, side="left") - 1
    return primary_block, np.maximum(
        primary_block, primary_block[np.maximum(last_dependent_range, 0)]
    )
