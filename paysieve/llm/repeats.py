"""Exact substring deduplication by a depth-limited radix sort of all suffixes of the corpus.

Suffixes are sorted only up to the threshold length, so groups of tied suffixes are the duplicate windows.
They are partitioned as :mod:`segments <paysieve.llm.segments>` into progressively finer key ranges, first across tasks
and then within each task, until a range is small enough to sort in memory. Each stage deduplicates locally and
forwards only the segments that may still contain a first occurrence. This prevents skew: even a passage shared by a
third of all documents is reduced at every stage instead of accumulating in one task.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    binary_array,
    flatten_binary_array,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
)
from paysieve.llm.batches import apply_text_kernel, text_bytes
from paysieve.llm.segments import MAX_WINDOW_BYTES, Segments, split_into_segments
from paysieve.runtime import broadcast_if_small, broadcast_model
from paysieve.sources.scratch import materialize

TASK_BYTES = 32 << 20
FAN_OUT = 2048
RANGES_PER_TASK = 16
BUFFER_SEGMENTS = 1 << 18
HOT_SEGMENTS = 1 << 17
HOT_PROBE_EVERY = 256
MAX_HOT_KEYS = 1 << 20

_FOUND_SPANS_KEY_RANGE = -1
_BLOCK_DDL = "key_range BIGINT, block BINARY"
_TEXT_KEY = ["doc_id", "variant"]
_SPAN_DDL = "doc_id BIGINT, variant BIGINT, start BIGINT, end BIGINT"
_RESULT_DDL = "n_bytes BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept_bytes`` for each
    row. A span may split a multi-byte character, so decode ``kept_bytes`` leniently. Substrings are matched against
    the original input and never cross document boundaries. Repeats within a single document are kept.

    Null text is treated as empty. Rows with a null id are excluded from matching and returned intact. Rows that share
    an id do not match each other, and each gets the spans for its own text. Other columns are ignored, and empty input
    gives an empty result. ``docs`` is scanned several times and must be deterministic, e.g. a materialized table.
    """
    texts = _with_variants(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
        )
    )
    spans = find_duplicate_spans(texts.filter("doc_id IS NOT NULL"), window)
    spans_by_text = spans.groupBy(_TEXT_KEY).agg(
        F.collect_set(F.expr("shiftleft(start, 32) + end")).alias("spans")
    )
    joined = texts.join(materialize(spans_by_text, "repeats"), _TEXT_KEY, "left")
    return joined.withColumns(
        apply_text_kernel(_remove_spans, _RESULT_DDL, F.col("spans"))
    ).drop("variant", "text", "spans")


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add ``variant``: the text hash if the id is null or has multiple texts, otherwise 0, which compresses well."""
    text_hash = F.xxhash64("text")
    id_flags = texts.groupBy("doc_id").agg(
        (F.min(text_hash) < F.max(text_hash)).alias("is_ambiguous")
    )
    ambiguous_ids = materialize(id_flags.filter("is_ambiguous"), "ambiguous-ids")
    flagged_texts = texts.join(
        broadcast_if_small(ambiguous_ids, ambiguous_ids.count()), "doc_id", "left"
    )
    return flagged_texts.selectExpr(
        "doc_id",
        "if(is_ambiguous OR doc_id IS NULL, xxhash64(text), 0) AS variant",
        "text",
    )


def find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return byte ranges (``doc_id``, ``variant``, ``start``, ``end``) covering duplicate windows; they may overlap."""
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window has 1 to {MAX_WINDOW_BYTES} bytes.")
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_BYTES)
    )
    ranges_per_stage = [n_tasks]
    while ranges_per_stage[0] > FAN_OUT:
        ranges_per_stage.insert(0, math.ceil(ranges_per_stage[0] / FAN_OUT))

    hot_keys = broadcast_model(spark, _detect_hot_keys(texts, window))
    blocks = texts.mapInArrow(
        partial(_partition_text_batches, window, hot_keys, ranges_per_stage[0]),
        _BLOCK_DDL,
    )
    for n_ranges, n_next_ranges in zip(ranges_per_stage, ranges_per_stage[1:]):
        # The duplicates a stage resolves depend on block order, so sort to make task retries deterministic.
        sorted_blocks = _repartition_blocks(
            blocks, n_ranges, n_tasks
        ).sortWithinPartitions("key_range", "block")
        blocks = sorted_blocks.mapInArrow(
            partial(_repartition_block_batches, window, n_next_ranges), _BLOCK_DDL
        )
    reduce_partition = partial(_reduce_key_ranges, window, n_tasks * RANGES_PER_TASK)
    return _repartition_blocks(blocks, n_tasks, n_tasks).mapInArrow(
        reduce_partition, _SPAN_DDL
    )


def _detect_hot_keys(texts: DataFrame, window: int) -> np.ndarray:
    """Find anchor keys that would skew a key range. They only affect partitioning, so a sample is sufficient."""

    def iter_document_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in _buffer_segments(
            _iter_segments(batches, window, np.zeros(0, np.uint64))
        ):
            remaining = segments.settle()[1]
            keys, _ = np.unique(
                [remaining.keys().view(np.int64), remaining.headers["doc_id"]], axis=1
            )
            yield pa.record_batch({"key": keys})

    sampled_keys = texts.filter(
        f"pmod(xxhash64(doc_id), {HOT_PROBE_EVERY}) = 0"
    ).mapInArrow(iter_document_keys, "key BIGINT")
    hot_key_counts = (
        sampled_keys.groupBy("key")
        .count()
        .filter(F.col("count") * HOT_PROBE_EVERY >= HOT_SEGMENTS)
    )
    top_keys = (
        hot_key_counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS).toArrow()
    )
    return np.sort(top_keys["key"].to_numpy().view(np.uint64))


def _repartition_blocks(blocks: DataFrame, n_ranges: int, n_tasks: int) -> DataFrame:
    """Assign each key range an equal number of partitions, and spread resolved spans across all partitions."""
    tasks_per_range = n_tasks // n_ranges
    task_expr = (
        f"key_range * {tasks_per_range} + spark_partition_id() % {tasks_per_range}"
    )
    routed_blocks = blocks.selectExpr(
        "*",
        f"int(if(key_range = {_FOUND_SPANS_KEY_RANGE}, spark_partition_id() % {n_tasks}, {task_expr})) AS task",
    )
    return routed_blocks.repartitionById(n_tasks, "task").drop("task")


def _iter_segments(
    batches: Iterable[pa.RecordBatch], window: int, hot_keys: np.ndarray
) -> Iterator[Segments]:
    for batch in batches:
        yield from split_into_segments(batch, window, hot_keys)


def _buffer_segments(chunks: Iterable[Segments]) -> Iterator[Segments]:
    """Coalesce small chunks into batches of about :data:`BUFFER_SEGMENTS` segments."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= BUFFER_SEGMENTS:
            batch = Segments.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        yield Segments.concatenate(buffer)


def _partition_segments(
    chunks: Iterable[Segments], n_ranges: int
) -> Iterator[tuple[int, bytes]]:
    """Deduplicate each batch; yield its duplicate spans, then the remaining segments as one block per key range."""
    for segments in _buffer_segments(chunks):
        spans, segments = segments.distinct().settle()
        yield _FOUND_SPANS_KEY_RANGE, spans.tobytes()
        key_ranges = ((segments.keys() >> 32) * np.uint64(n_ranges)) >> 32
        order = np.argsort(key_ranges, kind="stable")
        for rows in np.split(
            order, np.flatnonzero(run_start_mask(key_ranges[order]))[1:]
        ):
            yield int(key_ranges[rows[0]]), segments.take(rows).pack()


def _repartition_segments(
    batches: Iterable[pa.RecordBatch], window: int, n_ranges: int
) -> Iterator[tuple[int, bytes]]:
    span_blocks = []

    def unpack_segments() -> Iterator[Segments]:
        for batch in batches:
            for key_range, block in zip(batch["key_range"].to_pylist(), batch["block"]):
                if key_range == _FOUND_SPANS_KEY_RANGE:
                    span_blocks.append((_FOUND_SPANS_KEY_RANGE, block.as_py()))
                else:
                    yield Segments.unpack(window, block.as_py())

    yield from _partition_segments(unpack_segments(), n_ranges)
    yield from span_blocks


def _to_record_batches(blocks: Iterable[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"key_range": [key_range], "block": [block]})
        for key_range, block in blocks
    )


def _partition_text_batches(
    window: int, hot_keys: Broadcast, n_ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _partition_segments(_iter_segments(batches, window, hot_keys.value), n_ranges)
    )


def _repartition_block_batches(
    window: int, n_ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(_repartition_segments(batches, window, n_ranges))


def _reduce_key_ranges(
    window: int, n_ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition into finer key ranges, buffered as compressed blocks, then sort each to find duplicates."""
    column_names = [*_TEXT_KEY, "start", "end"]
    blocks_by_range = defaultdict(list)
    for key_range, block in _repartition_segments(batches, window, n_ranges):
        if key_range == _FOUND_SPANS_KEY_RANGE:
            yield pa.record_batch(
                list(np.frombuffer(block, np.int64).reshape(len(column_names), -1)),
                column_names,
            )
        else:
            blocks_by_range[key_range].append(block)
    while blocks_by_range:
        segments = Segments.concatenate(
            [Segments.unpack(window, block) for block in blocks_by_range.popitem()[1]]
        )
        yield pa.record_batch(list(segments.settle()[0]), column_names)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    data, offsets = flatten_binary_array(texts)
    text_lengths = np.diff(offsets)
    packed_spans = spans.flatten().to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts = packed_spans >> 32
    ends = np.minimum(packed_spans & 0xFFFFFFFF, text_lengths[text_indices])
    text_indices, starts, ends = merge_spans(
        *np.stack([text_indices, starts, ends])[:, starts < ends]
    )

    boundaries = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + offsets[text_indices, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    removed_spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return (
        text_lengths,
        removed_spans,
        binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    )
