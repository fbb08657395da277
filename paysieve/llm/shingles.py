"""Word shingle sets and exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    TokenizedTexts,
    mix64,
    factorize_rows,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
    split_words,
)
from paysieve.llm.batches import rebatch_by_group
from paysieve.llm.components import EDGE_DDL

TILE_BYTES = 4 << 20


def _shingle_columns(
    words: TokenizedTexts, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one column of word ids per shingle position, and each text's offset. Short texts are padded with -1."""
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    columns = (
        np.where(starts + k < text_ends, words.ids.take(starts + k, mode="clip"), -1)
        for k in range(width)
    )
    return columns, lengths_to_offsets(shingle_counts)


def _distinct_by_text(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
    return [values[run_start_mask(values)] for values in sorted_shingles]


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    words = split_words(texts, lower=True)
    word_hashes = np.array(
        [*map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), 1], np.uint64
    )
    columns, offsets = _shingle_columns(words, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + word_hashes[column])
    return _distinct_by_text(hashes.view(np.int64), offsets)


def factorize_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as dense, collision-free integer codes, valid only within this call."""
    columns, offsets = _shingle_columns(split_words(texts, lower=True), width)
    return _distinct_by_text(factorize_rows(np.column_stack(list(columns))), offsets)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return edges spanning the connected components of the ``pairs`` with exact similarity of at least ``percent``.

    ``pairs`` has ``node`` and ``other``, and ``texts`` has ``node``, ``n_bytes`` and ``text``; both must be
    materialized. Pairs are partitioned into a grid of tiles by the hashes of their endpoints, so a text is shuffled
    once per tile rather than once per pair. This also limits skew: the pairs of a text with millions of candidates
    are spread over a whole row of the grid.
    """
    grid_size = _compute_grid_size(pairs, texts)
    tiled_pairs = pairs.withColumn(
        "tile",
        F.expr(
            f"pmod(xxhash64(node), {grid_size}) * {grid_size} + pmod(xxhash64(other), {grid_size})"
        ),
    )
    endpoints = tiled_pairs.selectExpr(
        "tile", "stack(2, node, other, other, CAST(NULL AS BIGINT)) AS (node, partner)"
    )
    adjacency = endpoints.groupBy("tile", "node").agg(
        F.array_sort(F.collect_set("partner")).alias("partners")
    )
    tiled_texts = (
        adjacency.join(texts.select("node", "text"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return tiled_texts.mapInArrow(partial(_verify_tiles, width, percent), EDGE_DDL)


def _compute_grid_size(pairs: DataFrame, texts: DataFrame) -> int:
    """Return the smallest grid side length that uses all cores and limits tiles to about :data:`TILE_BYTES` of text."""
    degrees = (
        pairs.selectExpr("explode(array(node, other)) AS node").groupBy("node").count()
    )
    node_sizes = degrees.join(texts.select("node", "n_bytes"), "node")
    unique_bytes, pair_bytes = node_sizes.selectExpr(
        "ifnull(sum(n_bytes), 0)", "ifnull(sum(n_bytes * double(count)), 0)"
    ).first()
    size_for_memory = min(
        2 * unique_bytes / TILE_BYTES, math.sqrt(pair_bytes / TILE_BYTES)
    )
    return math.ceil(
        max(
            size_for_memory,
            2 * math.sqrt(pairs.sparkSession.sparkContext.defaultParallelism),
        )
    )


def _verify_tiles(
    width: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, ["tile"]):
        for start, end in pairwise(
            run_offsets(run_start_mask(tiles["tile"].to_numpy()))
        ):
            edges = np.array(
                list(_iter_spanning_edges(tiles[start:end], width, percent)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})


def _iter_spanning_edges(
    tile: pa.RecordBatch, width: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a tile's similar pairs, using union-find to skip pairs that are already connected."""
    nodes = tile["node"].to_pylist()
    shingle_sets = dict(zip(nodes, factorize_shingle_sets(tile["text"], width)))
    shingle_mask = np.zeros(sum(map(len, shingle_sets.values())), dtype=bool)
    parents = dict(zip(nodes, nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for node, candidates in zip(nodes, tile["partners"]):
        shingle_mask[shingle_sets[node]] = True
        for other in candidates.values.to_numpy().tolist():
            if find_root(node) != find_root(other):
                n_shared = np.count_nonzero(shingle_mask[shingle_sets[other]])
                if 100 * n_shared >= percent * (
                    len(shingle_sets[node]) + len(shingle_sets[other]) - n_shared
                ):
                    parents[find_root(node)] = find_root(other)
                    yield node, other
        shingle_mask[shingle_sets[node]] = False
