"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and verification on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, one per band of
registers. Buckets are never expanded into all pairs, and their size is not capped:

1. Each member is compared only with its bucket's most central member. This resolves close duplicates in linear time.
2. For buckets that still span several components, an exact :mod:`prefix filter <paysieve.llm.prefix_filter>` generates
   the cross-component candidate pairs.

In both steps a pair must pass the likelihood test on its sketches before its texts are fetched and compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import binary_array, flatten_binary_array, lengths_to_offsets
from paysieve.llm.batches import apply_text_kernel, text_bytes
from paysieve.llm.components import EDGE_DDL, connected_components
from paysieve.llm.prefix_filter import (
    colocate_tiles,
    iter_candidate_pairs,
    build_prefix_tiles,
)
from paysieve.llm.setsketch import REGISTER_DTYPE, SetSketch
from paysieve.llm.shingles import verify_candidate_pairs, hash_shingle_sets
from paysieve.operators.dedup import deduplicate_by_key
from paysieve.runtime import broadcast_if_small
from paysieve.sources.scratch import Workspace, materialize, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    A pair with similarity s shares no band with probability (1 - s ** band_registers) ** bands. By default that is
    3 in 10 million at the threshold and 2 in 10 billion at 0.8; a lower threshold requires shorter bands.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 56
    band_registers: int = 5

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def registers(self, column: pa.Array) -> np.ndarray:
        return (
            flatten_binary_array(column)[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, self.sketch.n_registers)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms one shingle.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Null texts and texts without words have no shingles or edges. Rows with a null id cannot be identified and are
    dropped. Rows that share an id count as one document, represented by the text with the smallest hash.
    Other columns are ignored; empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession, "near-duplicates") as scratch:
        text_nodes = _prepare_text_nodes(docs)
        sketch_cols = apply_text_kernel(
            partial(_sketch_texts, similarity),
            "n_shingles BIGINT, digest BINARY, registers BINARY",
        )
        sketches = scratch.store(
            deduplicate_by_key(
                text_nodes.withColumns(sketch_cols).drop("text"),
                ["node"],
                ["text_hash"],
            )
        )
        distinct_sets = scratch.store(
            deduplicate_by_key(sketches.filter("n_shingles > 0"), ["digest"], ["node"])
        )

        components = _cluster_shingle_sets(
            distinct_sets, text_nodes, similarity, scratch
        )
        digest_components = _with_component(
            distinct_sets.select("node", "digest"), components
        ).drop("node")
        grouped = sketches.join(digest_components, "digest", "left").selectExpr(
            "node AS doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )
        return materialize(
            grouped.withColumn("kept", F.expr("doc_id = component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of ``docs`` per id kept by :func:`group_near_duplicates`, plus all rows with a null id."""
    rows_per_id = docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    groups = group_near_duplicates(docs, similarity).join(rows_per_id, "doc_id")
    duplicate_ids = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"),
        "surplus-documents",
    )
    n_duplicate_ids, n_repeated = duplicate_ids.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids, n_duplicate_ids), "doc_id", "left_anti"
    )
    if n_repeated:
        repeated_rows = rows.join(
            broadcast_if_small(duplicate_ids.filter("kept"), n_repeated),
            "doc_id",
            "left_semi",
        )
        order_by = [F.xxhash64(text_bytes("row.text")), F.col("row").cast("string")]
        deduplicated = deduplicated.union(
            deduplicate_by_key(repeated_rows, ["doc_id"], order_by)
        )
    return deduplicated.select("row.*")


def _prepare_text_nodes(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"), text_bytes().alias("text")
    )
    return texts.filter("node IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    shingle_sets = hash_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    registers = similarity.sketch.of_sets(
        np.concatenate(shingle_sets).view(np.uint64), lengths_to_offsets(sizes)
    )
    digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
    return (
        sizes,
        digests,
        binary_array(registers, np.arange(len(shingle_sets) + 1) * registers[0].nbytes),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("component", F.coalesce("other", "node"))
        .drop("other")
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame,
    text_nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: Workspace,
) -> DataFrame:
    """Return the connected components of the similarity graph over distinct shingle sets."""
    members = scratch.store(_assign_lsh_buckets(distinct_sets, similarity, scratch))
    pivot_pairs = scratch.store(members.selectExpr("node", "pivot AS other").distinct())
    candidate_ids = scratch.store(
        pivot_pairs.selectExpr("explode(array(node, other)) AS node").distinct()
    )
    n_candidates = candidate_ids.count()
    candidates = scratch.store(
        distinct_sets.join(
            broadcast_if_small(candidate_ids, n_candidates), "node", "left_semi"
        )
    )
    candidate_keys = broadcast_if_small(
        candidates.select("node", "text_hash"), n_candidates
    )
    texts = text_nodes.join(
        candidate_keys, ["node", "text_hash"], "left_semi"
    ).withColumn("n_bytes", F.length("text"))
    texts = scratch.store(deduplicate_by_key(texts, ["node"], ["text_hash"]))
    sketches = candidates.select("node", "n_shingles", "registers")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return scratch.store(
            verify_candidate_pairs(
                pairs, texts, similarity.shingle_words, similarity.percent
            )
        )

    components = connected_components(
        verify_pairs(
            scratch.store(_filter_candidate_pairs(pivot_pairs, sketches, similarity))
        ),
        scratch,
    )
    unresolved = scratch.store(
        _filter_unresolved_buckets(
            scratch.store(_with_component(members.drop("pivot"), components)), scratch
        )
    )
    tiles = build_prefix_tiles(
        _explode_shingles(unresolved.join(texts, "node"), similarity, scratch),
        similarity.percent,
        scratch,
    )
    tiles = colocate_tiles(tiles.join(sketches.drop("n_shingles"), "node"))
    remaining_pairs = scratch.store(
        tiles.mapInArrow(partial(_filter_tile_pairs, similarity), EDGE_DDL).distinct()
    )
    if remaining_pairs.isEmpty():
        return components
    return connected_components(
        components.union(verify_pairs(remaining_pairs)), scratch
    )


def _assign_lsh_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: Workspace
) -> DataFrame:
    """Return one row per LSH bucket and non-pivot member, where ``pivot`` is the bucket's most central set.

    A set's centrality is the total size of its shared buckets. Among variants of a text, the least edited ranks highest.
    """
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bands = sketches.selectExpr(
        "node", "registers", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = scratch.store(bands.groupBy("bucket").count().filter("count > 1"))
    members = bands.join(
        broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
    )
    members = scratch.store(
        members.selectExpr(
            "bucket", "node", "sum(count) OVER (PARTITION BY node) AS centrality"
        )
    )
    pivots = scratch.store(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("pivot")
        )
    )
    return members.join(pivots, "bucket").filter("node != pivot").drop("centrality")


def _filter_unresolved_buckets(members: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the distinct nodes, with their components, in buckets that span more than one component."""
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    mixed_buckets = scratch.store(bucket_flags.filter("is_mixed"))
    return (
        members.join(mixed_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _explode_shingles(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Workspace
) -> DataFrame:
    """Explode each text into one row per distinct shingle."""
    shingle_cols = apply_text_kernel(
        lambda batch: [hash_shingle_sets(batch, similarity.shingle_words)],
        "shingles ARRAY<BIGINT>",
    )
    shingle_sets = scratch.store(
        texts.withColumns(shingle_cols).select("node", "component", "shingles")
    )
    return shingle_sets.selectExpr(
        "node",
        "component",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose sketches indicate that they may reach the similarity threshold."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (
                similarity.registers(batch[name])
                for name in ("registers", "other_registers")
            )
            sizes = (
                batch[name].to_numpy() for name in ("n_shingles", "other_shingles")
            )
            estimate = similarity.sketch.compare(*registers, *sizes)
            yield batch.select(["node", "other"]).filter(
                estimate.may_reach(similarity.percent / 100)
            )

    other_sketches = sketches.toDF("other", "other_shingles", "other_registers")
    return (
        pairs.join(sketches, "node")
        .join(other_sketches, "other")
        .mapInArrow(filter_batches, EDGE_DDL)
    )


def _filter_tile_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix filter's candidate pairs that share an LSH band and pass the likelihood test."""
    for tiles, pairs in iter_candidate_pairs(batches):
        registers = similarity.registers(tiles["registers"])
        sizes = tiles["n_shingles"].to_numpy()
        register_matches = np.equal(*registers[pairs]).reshape(
            -1, similarity.bands, similarity.band_registers
        )
        pairs = pairs[:, register_matches.all(axis=2).any(axis=1)]
        estimate = similarity.sketch.compare(*registers[pairs], *sizes[pairs])
        endpoints = tiles["node"].to_numpy()[
            pairs[:, estimate.may_reach(similarity.percent / 100)]
        ]
        yield pa.record_batch(
            {"node": endpoints.max(axis=0), "other": endpoints.min(axis=0)}
        )
