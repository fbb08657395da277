"""Training data sharded and serialized for fast iterative fitting.

Each iteration broadcasts the model, computes a partial result per task, and sums the partial results.
The rows are shuffled and converted to matrices once, so an iteration transfers only models.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import as_array
from paysieve.models.scoring import to_matrix
from paysieve.operators.sampling import SEED, deterministic_random
from paysieve.runtime import broadcast_model, cached, checkpoint, task_count

MIN_SHARD_ROWS = 4_096
MAX_SHARD_ROWS = 4_000_000
BLOCK_ROWS = 100_000

# Maximum number of partial results merged by one task or collected to the driver.
FAN_IN = 32

PACKED_DDL = "shard INT, data BINARY"

Block = tuple[np.ndarray, ...]


def pack(shard: int, *arrays: np.ndarray) -> pa.Table:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return pa.table(
        {"shard": pa.array([shard], pa.int32()), "data": [buffer.getvalue()]}
    )


def _unpack(data: bytes) -> Block:
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return tuple(arrays)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        yield from zip(
            batch["shard"].to_pylist(),
            (_unpack(data.as_py()) for data in batch["data"]),
        )


def _sum_in_shard_order(partials: pa.Table) -> np.ndarray:
    sorted_partials = partials["data"].take(np.argsort(partials["shard"].to_numpy()))
    return sum(_unpack(data.as_py())[0].astype(np.float64) for data in sorted_partials)


def tree_sum(results: DataFrame, n_shards: int) -> np.ndarray | None:
    """Sum one packed array per shard using tree aggregation. Return None if there are no arrays.

    Arrays are added in shard order, so the result is bitwise reproducible regardless of task scheduling or retries.
    """

    def sum_group(key: tuple, partials: pa.Table) -> pa.Table:
        return pack(key[0].as_py(), _sum_in_shard_order(partials))

    while n_shards > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        grouped = results.withColumn("sum_no", F.expr(f"int(shard DIV {FAN_IN})"))
        results = (
            grouped.repartitionById(n_shards, "sum_no")
            .groupBy("sum_no")
            .applyInArrow(sum_group, PACKED_DDL)
        )
    partials = results.toArrow()
    return _sum_in_shard_order(partials) if partials.num_rows else None


@dataclass(frozen=True)
class Shards:
    """Random shards of labelled rows, one per task. Each shard is a sequence of blocks, initially (inputs, labels)."""

    blocks: DataFrame
    count: int

    def total(
        self, func: Callable[[object, int, Iterator[Block]], np.ndarray], state: object
    ) -> np.ndarray | None:
        """Sum ``func(state, shard_no, blocks)`` over all shards. Return None if there are no rows."""
        broadcast_state = broadcast_model(self.blocks.sparkSession, state)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_unpack_batches(batches), key=itemgetter(0)):
                yield from pack(
                    shard,
                    func(broadcast_state.value, shard, (block for _, block in rows)),
                ).to_batches()

        try:
            return tree_sum(
                self.blocks.mapInArrow(process_partition, PACKED_DDL), self.count
            )
        finally:
            broadcast_state.destroy()


@contextmanager
def sharded(
    rows: DataFrame,
    inputs: Sequence[str],
    prepare: Callable[[np.ndarray], np.ndarray],
    expected_rows: int,
    n_shards: int | None = None,
    seed: int = SEED,
) -> Iterator[Shards]:
    """Randomly partition labelled ``rows`` into shards, storing ``prepare(input matrix)`` for each block.

    ``expected_rows`` is used only to size shards and blocks. The blocks are checkpointed, so after an executor
    failure they are re-read rather than recomputed.
    """
    n_shards = n_shards or task_count(
        rows.sparkSession, expected_rows, MIN_SHARD_ROWS, MAX_SHARD_ROWS
    )
    blocks_per_shard = max(1, math.ceil(expected_rows / n_shards / BLOCK_ROWS))
    n_features = len(inputs)

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("tx_id")
        labels = block["tx_class"].to_numpy().astype(np.int8)
        return pack(
            key[0].as_py(), prepare(to_matrix(block["inputs"], n_features)), labels
        )

    assigned = rows.select(
        F.pmod(deterministic_random(seed, "shard"), F.lit(n_shards))
        .cast("int")
        .alias("shard"),
        F.pmod(deterministic_random(seed, "block"), F.lit(blocks_per_shard)).alias(
            "block"
        ),
        "tx_id",
        "tx_class",
        as_array(inputs).alias("inputs"),
    )
    packed = (
        assigned.repartitionById(n_shards, "shard")
        .groupBy("shard", "block")
        .applyInArrow(pack_block, PACKED_DDL)
    )
    with cached(checkpoint(packed)) as blocks:
        yield Shards(blocks, n_shards)
