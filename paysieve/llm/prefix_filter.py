"""Prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Each set's shingles are sorted by ascending frequency. The overlap of two sets is bounded by the number of shingles
remaining in either from their first common shingle onward. Sets therefore only need to be joined on prefix shingles,
and sets whose prefixes hold only unique shingles are never paired, even if they share a template. The filter has no
false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from paysieve.llm.batches import rebatch_by_group
from paysieve.sources.scratch import Workspace

BLOCK_MEMBERS = 256
_PAIRS_PER_BATCH = 16_384
_TILE_KEY = ("shingle", "first_block", "second_block")


def build_prefix_tiles(
    shingles: DataFrame, percent: int, scratch: Workspace
) -> DataFrame:
    """Assign sets to bounded-size tiles so every cross-component pair reaching ``percent`` similarity shares a tile.

    ``shingles`` has columns ``node``, ``component``, ``n_shingles`` and ``shingle``, and is scanned twice.
    """
    prefixes = scratch.store(_select_prefix_shingles(shingles, percent, scratch))
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"), F.max("max_partner").alias("largest")
    )
    candidates = prefixes.join(scratch.store(size_bounds), "shingle").filter(
        "max_partner >= smallest AND n_shingles <= largest"
    )
    return _assign_tiles(scratch.store(candidates.select(*prefixes.columns)), scratch)


def _select_prefix_shingles(
    shingles: DataFrame, percent: int, scratch: Workspace
) -> DataFrame:
    """Return each set's prefix shingles with ``max_partner``, the largest set size that can first match on each."""
    spans_components = F.min("component") < F.max("component")
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"), spans_components.alias("is_shared")
    )
    shared_shingles = shingles.join(
        scratch.store(frequencies.filter("is_shared")), "shingle"
    )
    n_left = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), F.desc("shingle"))
    )
    prefixes = shared_shingles.withColumn("n_left", n_left).filter(
        f"100L * n_left >= {percent}L * n_shingles"
    )
    return prefixes.selectExpr(
        *shingles.columns,
        f"n_left * {100 + percent}L DIV {percent} - n_shingles AS max_partner",
    )


def _assign_tiles(members: DataFrame, scratch: Workspace) -> DataFrame:
    """Hash the sets sharing a shingle into blocks, and replicate each to one tile per block it must be compared with.

    The shingle's largest component occupies the last blocks, which need not be compared with each other.
    """
    component_counts = members.groupBy("shingle", "component").count()
    totals = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    )
    block_counts = totals.filter("size > largest.count").selectExpr(
        "shingle",
        "largest.component AS main",
        f"ceil((size - largest.count) / {BLOCK_MEMBERS}) AS n_rest",
        f"ceil(largest.count / {BLOCK_MEMBERS}) AS n_main",
    )
    block_expr = "if(component = main, n_rest + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_rest)) AS block"
    other_block_expr = (
        "explode(sequence(0, if(component = main, n_rest, n_rest + n_main) - 1)) AS met"
    )
    replicated = members.join(scratch.store(block_counts), "shingle").selectExpr(
        *members.columns, block_expr, other_block_expr
    )
    return replicated.selectExpr(
        "* EXCEPT (met)",
        "least(block, met) first_block",
        "greatest(block, met) second_block",
    )


def colocate_tiles(tiles: DataFrame) -> DataFrame:
    """Repartition and sort so each tile's rows are contiguous, as required by :func:`iter_candidate_pairs`."""
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block")


def iter_candidate_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles, each with a chunk of cross-component row index pairs that pass the filter."""
    for tiles in rebatch_by_group(batches, _TILE_KEY):
        component, size, max_partner = (
            tiles[name].to_numpy()
            for name in ("component", "n_shingles", "max_partner")
        )
        row_indices = np.arange(tiles.num_rows)
        is_same_block = (
            tiles["first_block"].to_numpy() == tiles["second_block"].to_numpy()
        )
        starts = np.where(
            is_same_block, row_indices + 1, _run_ends(tiles, *_TILE_KEY, "block")
        )
        counts = _run_ends(tiles, *_TILE_KEY) - starts
        for chunk in iter_bounded_slices(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    np.repeat(row_indices[chunk], counts[chunk]),
                    concat_ranges(starts[chunk], counts[chunk]),
                ]
            )
            is_candidate = np.not_equal(*component[pairs]) & (
                size[pairs] <= max_partner[pairs[::-1]]
            ).all(axis=0)
            yield tiles, pairs[:, is_candidate]


def _run_ends(rows: pa.RecordBatch, *keys: str) -> np.ndarray:
    is_run_start = run_start_mask(*(rows[key].to_numpy() for key in keys))
    return run_offsets(is_run_start)[np.cumsum(is_run_start)]
