"""Best-fit packing of documents into training sequences, with per-bin limits on duplicates and sources."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import text_bytes
from paysieve.llm.tokenizing import Encoder, with_token_counts
from paysieve.sources.scratch import materialize

SHARD_PIECES = 8_192
COPIES_PER_LOT = 100_000
_PIECE_DDL = (
    "doc_id BIGINT, token_start BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    per_source: int = 1,
    cluster_col: str | None = None,
) -> DataFrame:
    """Count the tokens in each text, including the end token, and :func:`pack` the documents.

    ``cluster_col`` names an integer column of duplicate cluster ids, such as near-duplicate components; by default
    identical texts form a cluster. A null or empty text has one token and, by default, no cluster.
    """
    text_hash = F.when(F.length(text_bytes()) > 0, F.xxhash64(text_bytes()))
    df = docs.select(
        "doc_id",
        "text",
        "source",
        (F.col(cluster_col) if cluster_col else text_hash).alias("cluster"),
    )
    return pack(with_token_counts(df, encoder), capacity, per_source)


def pack(items: DataFrame, capacity: int = 2048, per_source: int = 1) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins of ``capacity`` tokens.

    Only documents longer than a bin are split, into full-size pieces and a remainder. Returns one row per piece: the
    four input columns (``n_tokens`` is now the piece length), its ``token_start`` in the document, ``bin_id`` and
    ``bin_offset``. A bin holds at most one piece per cluster and ``per_source`` pieces per source, so a corpus
    dominated by one source needs a higher ``per_source`` to fill its bins.

    Pieces are hash-partitioned into shards of about :data:`SHARD_PIECES`, which distributes sources and clusters evenly
    regardless of the executor count. Each shard is packed by descending length, with ties broken by id. Its most
    frequent source is packed first; otherwise its short pieces would hit the source limit in every bin with free space.

    Null sources and clusters never conflict. Null or negative lengths are treated as 0. These rows are still packed,
    as are rows with null or duplicate ids. Other columns are ignored; empty input returns an empty DataFrame.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("A bin holds at least one token and one piece of a source.")
    normalized = items.selectExpr(
        "bigint(doc_id) AS doc_id",
        "greatest(bigint(n_tokens), 0) AS length",
        "string(source) AS source",
        "bigint(cluster) AS cluster",
    )
    row_counts = normalized.groupBy(*normalized.columns).agg(
        F.count("*").alias("n_copies")
    )
    piece_counts = materialize(
        row_counts.withColumn(
            "n_pieces", F.expr(f"greatest(length - 1, 0) DIV {capacity} + 1")
        ),
        "lengths",
    )
    n_shards = math.ceil(
        (piece_counts.selectExpr("sum(n_pieces * n_copies)").first()[0] or 1)
        / SHARD_PIECES
    )

    pieces = (
        _explode_copies(piece_counts)
        .selectExpr("*", "explode(sequence(0, n_pieces - 1)) AS piece")
        .selectExpr(
            "doc_id",
            f"piece * {capacity} AS token_start",
            f"least(length - piece * {capacity}, {capacity}) AS n_tokens",
            "source",
            "cluster",
            f"pmod(xxhash64(doc_id, length, source, cluster, copy, piece), {n_shards}) AS shard",
        )
    )
    pack_shard = partial(_pack_shard, capacity, per_source, n_shards)
    output_schema = f"bin_id BIGINT, bin_offset BIGINT, {_PIECE_DDL}"
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: pack_shard(shard), output_schema
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times with a 1-based ``copy`` index, splitting large counts across tasks."""
    overflow_expr = f"explode(sequence(1, (n_copies - 1) DIV {COPIES_PER_LOT})) AS lot"
    overflow = row_counts.filter(f"n_copies > {COPIES_PER_LOT}").selectExpr(
        "*", overflow_expr
    )
    overflow = overflow.repartition(
        row_counts.sparkSession.sparkContext.defaultParallelism, "doc_id", "lot"
    )
    copy_range = f"sequence(lot * {COPIES_PER_LOT} + 1, least((lot + 1) * {COPIES_PER_LOT}, n_copies))"
    return (
        row_counts.selectExpr("*", "0L AS lot")
        .union(overflow)
        .selectExpr("*", f"explode({copy_range}) AS copy")
    )


@dataclass
class _Bin:
    """A bin's conflict state. ``sources[k]`` is a bitmask of the sources with more than ``k`` pieces in the bin."""

    number: int
    sources: list[int]
    clusters: int = 0

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.clusters |= cluster_bit
        level = next(
            level for level, mask in enumerate(self.sources) if not mask & source_bit
        )
        self.sources[level] |= source_bit


class _OpenBins:
    """Bins indexed by remaining capacity. Bit ``r`` of ``rooms`` is set if any bin has ``r`` tokens free."""

    def __init__(self):
        self.by_room: dict[int, list[_Bin]] = defaultdict(list)
        self.rooms = 0

    def put(self, target_bin: _Bin, free_space: int) -> None:
        self.by_room[free_space].append(target_bin)
        self.rooms |= 1 << free_space

    def take_tightest(
        self, length: int, source_bit: int, cluster_bit: int
    ) -> tuple[_Bin, int] | None:
        """Pop the best-fit non-conflicting bin for ``length`` and return it with its free space, or return None."""
        free_space = length
        while fit_mask := self.rooms >> free_space:
            free_space += (fit_mask & -fit_mask).bit_length() - 1
            bins = self.by_room[free_space]
            for index, candidate in enumerate(bins):
                if not (
                    candidate.sources[-1] & source_bit
                    or candidate.clusters & cluster_bit
                ):
                    if len(bins) == 1:
                        self.rooms ^= 1 << free_space
                    return bins.pop(index), free_space
            free_space += 1
        return None


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (length, source bit, cluster bit), in input order."""
    bins = _OpenBins()
    n_bins = 0
    n_bins_at_limit = Counter()
    for length, source_bit, cluster_bit in pieces:
        best_fit = (
            bins.take_tightest(length, source_bit, cluster_bit)
            if n_bins_at_limit[source_bit] < n_bins
            else None
        )
        target_bin, free_space = best_fit or (_Bin(n_bins, [0] * per_source), capacity)
        n_bins = max(n_bins, target_bin.number + 1)
        target_bin.add(source_bit, cluster_bit)
        n_bins_at_limit[source_bit] += bool(target_bin.sources[-1] & source_bit)
        bins.put(target_bin, free_space - length)
        yield target_bin.number, capacity - free_space


def _conflict_bits(column: pa.ChunkedArray) -> list[int]:
    """Assign a bit to each repeated value in the shard. Others cannot conflict and get 0 to keep bitmasks small."""
    values, counts = pc.value_counts(column.drop_null()).flatten()
    bit_indices = pc.index_in(column, values.filter(pc.greater(counts, 1)))
    return [0 if index is None else 1 << index for index in bit_indices.to_pylist()]


def _pack_shard(
    capacity: int, per_source: int, n_shards: int, pieces: pa.Table
) -> pa.Table:
    shard_id = pieces["shard"][0].as_py()
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    pieces = pieces.drop_columns("shard").sort_by(
        [("n_tokens", "descending"), *tiebreakers]
    )
    for source, _ in Counter(pieces["source"].drop_null().to_pylist()).most_common(1):
        pieces = pieces.take(
            pc.sort_indices(pc.not_equal(pieces["source"], source).fill_null(True))
        )
    piece_specs = zip(
        pieces["n_tokens"].to_pylist(),
        _conflict_bits(pieces["source"]),
        _conflict_bits(pieces["cluster"]),
    )
    bin_numbers, offsets = np.array(
        list(pack_best_fit(piece_specs, capacity, per_source))
    ).T
    return pieces.add_column(0, "bin_offset", [offsets]).add_column(
        0, "bin_id", [bin_numbers * n_shards + shard_id]
    )
