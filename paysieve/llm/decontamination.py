"""Detect benchmark contamination in training documents using suffix arrays.

A word-level suffix array is built for each corpus shard in the task that reads it, and every benchmark suffix is
binary-searched in every shard. The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size,
with one pass over the corpus for each block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    ASCII_DIGITS,
    ASCII_LETTERS,
    NON_ASCII,
    TokenizedTexts,
    concat_ranges,
    run_start_mask,
    split_words,
)
from paysieve.llm.batches import apply_text_kernel, text_bytes
from paysieve.llm.suffixes import SuffixArray
from paysieve.runtime import broadcast_model
from paysieve.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
_WORD_BYTES = ASCII_LETTERS | ASCII_DIGITS | NON_ASCII
_SEARCH_DDL = "n_words BIGINT, matches ARRAY<STRUCT<start: BIGINT, end: BIGINT, item_id: STRING, item_start: BIGINT>>"

# Count the words covered by at least one match. The matches must be sorted by start.
_COVERED_WORDS_SQL = """
aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (so_far, next) -> named_struct(
        'words', so_far.words + greatest(next.end - greatest(next.start, so_far.reach), 0),
        'reach', greatest(next.end, so_far.reach)),
    total -> total.words)
"""


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``matches`` and ``n_hit``, the number of words covered by a match.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and any non-ASCII characters,
    with ASCII letters lowercased. A match is a maximal run of words shared with an item: at least ``window`` words,
    or the whole of a shorter item. It has ``start`` and ``end`` word offsets in the document, the ``item_id`` as a
    string and the ``item_start``. A match contained in another match of the same item is omitted.

    Null texts and texts without words match nothing, on either side, and a null item id becomes the empty string.
    Rows are processed independently, so null and duplicate document ids pass through. Other columns are ignored;
    either table may be empty.
    """
    with_matches = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window
    )
    return with_matches.selectExpr(
        "doc_id", "n_words", "matches", f"{_COVERED_WORDS_SQL} AS n_hit"
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the longest match across all shards for each matched item; ties go to the earliest position."""
    matches = find_benchmark_matches(docs, benchmark, window).selectExpr(
        "doc_id", "inline(matches)"
    )
    best = F.min(
        F.struct(F.expr("start - end AS shortness"), "doc_id", "start", "item_start")
    ).alias("best")
    by_item = matches.groupBy("item_id").agg(best)
    return by_item.selectExpr(
        "item_id",
        "-best.shortness AS n_words",
        "best.doc_id",
        "best.start",
        "best.item_start",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_benchmark_matches` finds a match, preserving all columns."""
    with_matches = _with_benchmark_matches(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return with_matches.filter("size(matches) = 0").select("row.*")


@dataclass(frozen=True)
class _BenchmarkBlock:
    ids: pa.Array
    words: TokenizedTexts


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_bytes().alias("text"))
    n_bytes = items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    for block_no in range(n_blocks):
        block = (
            items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_no}")
            .distinct()
            .toArrow()
        )
        ids, texts = (column.combine_chunks() for column in block.columns)
        yield _BenchmarkBlock(ids, split_words(texts, _WORD_BYTES, lower=True))


def _with_benchmark_matches(
    rows: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Add ``n_words`` and the sorted ``matches`` against all benchmark blocks."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    for block_no, block in enumerate(_iter_benchmark_blocks(benchmark)):
        match_columns = apply_text_kernel(
            partial(_search_shard, broadcast_model(rows.sparkSession, block), window),
            _SEARCH_DDL,
        )
        if block_no:
            rows = materialize(rows, "benchmark-matches")
            match_columns["matches"] = F.array_union(
                "matches", match_columns["matches"]
            )
        rows = rows.withColumns(match_columns)
    return rows.withColumn("matches", F.sort_array("matches"))


def _search_shard(block: Broadcast, window: int, texts: pa.Array) -> tuple:
    items = block.value.words
    words = split_words(texts, _WORD_BYTES, lower=True)
    tokens, doc_starts = _append_sentinels(words.ids + 1, words.offsets, 0)
    shard_token_ids = (
        pc.index_in(items.vocabulary, words.vocabulary).fill_null(-2).to_numpy() + 1
    )
    query, item_starts = _append_sentinels(
        shard_token_ids[items.ids], items.offsets, -1
    )

    min_lengths = np.minimum(items.counts, window)
    n_suffixes = np.where(min_lengths > 0, items.counts - min_lengths + 1, 0)
    index = SuffixArray(tokens, items.counts.max(initial=0) + 1)
    match_batches = index.matches(
        query,
        concat_ranges(item_starts[:-1], n_suffixes),
        np.repeat(min_lengths, n_suffixes),
    )
    # A match that extends to the left is a suffix of a longer one. Repetitive texts have quadratically many of those.
    left_maximal = (
        batch[:, query[batch[0] - 1] != tokens[batch[1] - 1]] for batch in match_batches
    )
    query_starts, starts, lengths = np.hstack(
        [np.zeros((3, 0), np.int64), *left_maximal]
    )
    item_indices = np.searchsorted(item_starts, query_starts, side="right") - 1

    maximal = _maximal_span_indices(
        item_indices, starts, starts + lengths, query_starts
    )
    query_starts = query_starts[maximal]
    starts = starts[maximal]
    lengths = lengths[maximal]
    item_indices = item_indices[maximal]
    starts_in_doc = (
        starts - doc_starts[np.searchsorted(doc_starts, starts, side="right") - 1]
    )
    fields = [
        starts_in_doc,
        starts_in_doc + lengths,
        block.value.ids.take(item_indices),
        query_starts - item_starts[item_indices],
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["start", "end", "item_id", "item_start"]
    )
    return words.counts, pa.ListArray.from_arrays(
        np.searchsorted(starts, doc_starts), matches
    )


def _append_sentinels(
    tokens: np.ndarray, offsets: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``sentinel`` to each text and return the new tokens and offsets."""
    return np.insert(tokens, offsets[1:], sentinel), offsets + np.arange(len(offsets))


def _maximal_span_indices(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, tie_breaks: np.ndarray
) -> np.ndarray:
    """Return the indices of the spans not contained in another span of the same item, ordered by start."""
    order = np.lexsort((tie_breaks, -ends, starts, items))
    maximal = order[
        run_start_mask(np.maximum.accumulate(items[order] << 32 | ends[order]))
    ]
    return maximal[np.argsort(starts[maximal], kind="stable")]
