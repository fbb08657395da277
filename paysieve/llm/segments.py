"""Segments: a compact shuffle format for all fixed-length windows of a corpus.

A window's *anchor* is its minimizer: the lowest-hashing substring one third of the window long. Equal windows have
equal anchors, so the anchor serves as the partition key. Adjacent windows usually share an anchor and are shuffled as
one segment that stores their bytes once, taking under 4 bytes per window before compression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from paysieve.llm.arrays import (
    GOLDEN_RATIO,
    iter_bounded_slices,
    flatten_binary_array,
    merge_spans,
    mix64,
    factorize_rows,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
    sum_by_item,
)
from paysieve.llm.suffixes import DIGIT_BYTES, iter_radix_digits, group_by_prefix

# The variant distinguishes different texts that share a doc_id.
HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i2"),
        ("anchor", "<i2"),
    ]
)
MAX_WINDOW_BYTES = 4096
WHOLE_WINDOW = -1
_POSITION_BITS = 13
_BYTES_AT_ONCE = 1 << 17
_WINDOWS_PER_BATCH = 1 << 18


def _anchor_bytes(window: int) -> int:
    return max(1, window // 3)


def _row_bytes(window: int) -> int:
    return 2 * window - _anchor_bytes(window) + DIGIT_BYTES


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each of ``starts``, clearing the low bits so they can store a position."""
    hashes = np.uint64(0)
    for digit in iter_radix_digits(data, starts, length):
        hashes = (hashes ^ (hashes >> 29) ^ digit) * GOLDEN_RATIO
    return hashes >> _POSITION_BITS << _POSITION_BITS


def _first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence."""
    codes = factorize_rows(matrix)
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Segments:
    """A batch of segments. Row ``i`` of ``text`` starts with the bytes of the windows described by ``headers[i]``.

    ``anchor`` is the anchor's offset in that row, or :data:`WHOLE_WINDOW` for a single window keyed by all its bytes.
    """

    window: int
    headers: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.headers)

    def take(self, rows: np.ndarray) -> "Segments":
        return Segments(
            self.window, self.headers.take(rows), self.text.take(rows, axis=0)
        )

    @staticmethod
    def concatenate(chunks: Sequence["Segments"]) -> "Segments":
        headers = np.concatenate([chunk.headers for chunk in chunks])
        text = np.concatenate([chunk.text for chunk in chunks])
        return Segments(chunks[0].window, headers, text)

    def distinct(self) -> "Segments":
        """Drop segments duplicated by repeated input rows; they share an id, so they never eliminate each other."""
        position_hashes = mix64(
            self.headers["doc_id"].astype(np.uint64)
        ) + self.headers["start"].astype(np.uint64)
        if run_start_mask(np.sort(position_hashes)).all():
            return self
        first_indices = _first_occurrence_indices(
            self.headers.view(np.uint8).reshape(len(self), -1)
        )
        return self.take(np.flatnonzero(first_indices == np.arange(len(self))))

    def keys(self) -> np.ndarray:
        """Return uniformly distributed 64-bit partition keys; segments that share a window get the same key."""
        row_offsets = np.arange(len(self)) * self.text.shape[1]
        anchors = self.headers["anchor"]
        keys = _hash_substrings(
            self.text.ravel(),
            row_offsets + np.maximum(anchors, 0),
            _anchor_bytes(self.window),
        )
        is_whole_window = anchors == WHOLE_WINDOW
        keys[is_whole_window] = _hash_substrings(
            self.text.ravel(), row_offsets[is_whole_window], self.window
        )
        return mix64(keys)

    def _used_bytes(self) -> np.ndarray:
        prefix_masks = np.tri(
            self.text.shape[1] + 1, self.text.shape[1], -1, dtype=bool
        )
        return prefix_masks.take(self.headers["n_windows"] + (self.window - 1), axis=0)

    def pack(self) -> bytes:
        """Serialize to a compressed block, with the headers byte-shuffled in a separate zstd frame."""
        compressor = zstandard.ZstdCompressor(level=1)
        headers = compressor.compress(
            self.headers.view(np.uint8).reshape(len(self), -1).T.tobytes()
        )
        return (
            len(headers).to_bytes(4)
            + headers
            + compressor.compress(self.text[self._used_bytes()])
        )

    @staticmethod
    def unpack(window: int, block: bytes) -> "Segments":
        header_end = 4 + int.from_bytes(block[:4])
        byte_planes = np.frombuffer(
            zstandard.decompress(block[4:header_end]), np.uint8
        ).reshape(HEADER_DTYPE.itemsize, -1)
        headers = np.frombuffer(byte_planes.T.tobytes(), HEADER_DTYPE)
        segments = Segments(
            window, headers, np.zeros((len(headers), _row_bytes(window)), np.uint8)
        )
        segments.text[segments._used_bytes()] = np.frombuffer(
            zstandard.decompress(block[header_end:]), np.uint8
        )
        return segments

    def settle(self) -> tuple[np.ndarray, "Segments"]:
        """Find the windows that also occur under a smaller ``doc_id`` within these segments.

        Returns the duplicate byte spans, as rows of ids, variants, starts and ends, and the segments that still have
        unresolved windows. The first occurrence of every window is retained, so deduplicating any subset early keeps
        the result exact.
        """
        text_keys = np.column_stack([self.headers["doc_id"], self.headers["variant"]])
        segment_text_ids = _first_occurrence_indices(text_keys)
        spans = [np.zeros((3, 0), np.int64)]
        is_unresolved = np.ones(len(self), dtype=bool)
        for rows in self._contested_rows():
            headers = self.headers.take(rows)
            window_counts = headers["n_windows"]
            doc_ids = np.repeat(headers["doc_id"], window_counts)
            positions = concat_ranges(rows * self.text.shape[1], window_counts)
            members, is_group_start = group_by_prefix(
                self.text.ravel(), positions, self.window
            )
            min_doc_ids = np.minimum.reduceat(
                doc_ids[members], np.flatnonzero(is_group_start)
            )
            is_duplicate = np.zeros(len(positions), dtype=bool)
            is_duplicate[members] = (
                doc_ids[members] > min_doc_ids[np.cumsum(is_group_start) - 1]
            )
            is_unresolved[rows] = (
                sum_by_item(is_duplicate, lengths_to_offsets(window_counts))
                < window_counts
            )

            text_ids = np.repeat(segment_text_ids[rows], window_counts)[is_duplicate]
            starts = concat_ranges(headers["start"], window_counts)[is_duplicate]
            run_bounds = run_offsets(
                run_start_mask(text_ids, starts - np.arange(len(starts)))
            )
            spans.append(
                np.stack(
                    [
                        text_ids[run_bounds[:-1]],
                        starts[run_bounds[:-1]],
                        starts[run_bounds[1:] - 1] + self.window,
                    ]
                )
            )
        text_ids, starts, ends = merge_spans(*np.hstack(spans))
        return np.stack([*text_keys[text_ids].T, starts, ends]), self.take(
            np.flatnonzero(is_unresolved)
        )

    def _contested_rows(self) -> Iterator[np.ndarray]:
        """Yield batches of row indices for keys shared by multiple documents, never splitting a key across batches."""
        keys = self.keys()
        order = np.argsort(keys)
        is_group_start = run_start_mask(keys[order])
        bounds = run_offsets(is_group_start)
        is_shared = (
            sum_by_item(
                run_start_mask(self.headers["doc_id"][order]) & ~is_group_start, bounds
            )
            > 0
        )
        order = order[np.repeat(is_shared, np.diff(bounds))]
        bounds = lengths_to_offsets(np.diff(bounds)[is_shared])
        for key_slice in iter_bounded_slices(
            lengths_to_offsets(self.headers["n_windows"][order])[bounds],
            _WINDOWS_PER_BATCH,
        ):
            yield order[bounds[key_slice.start] : bounds[key_slice.stop]]


def split_into_segments(
    texts: pa.RecordBatch, window: int, hot_keys: np.ndarray
) -> Iterator[Segments]:
    """Assign every window of the texts (``doc_id``, ``variant``, ``text``) to exactly one segment.

    A window whose anchor key is in ``hot_keys``, which must be sorted, gets its own segment keyed by all its bytes.
    This avoids skew from a phrase that occurs in many different contexts.
    """
    doc_ids = texts["doc_id"].to_numpy()
    variants = texts["variant"].to_numpy()
    data, offsets = flatten_binary_array(texts["text"])
    window_start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    n_anchor_positions = window - _anchor_bytes(window) + 1
    row_width = _row_bytes(window)
    position_mask = (1 << _POSITION_BITS) - 1
    for chunk_start in range(0, len(data), _BYTES_AT_ONCE):
        chunk_size = min(_BYTES_AT_ONCE, len(data) - chunk_start)
        chunk = np.concatenate(
            [
                data[chunk_start : chunk_start + chunk_size + row_width],
                np.zeros(row_width, np.uint8),
            ]
        )
        positions = (
            np.arange(chunk_size + n_anchor_positions - 1, dtype=np.uint64)
            & position_mask
        )
        minimizers = _sliding_minimum(
            _hash_substrings(chunk, slice(len(positions)), _anchor_bytes(window))
            | positions,
            n_anchor_positions,
        )

        is_run_start = run_start_mask(minimizers >> _POSITION_BITS)
        boundaries = np.concatenate([offsets, window_start_limits]) - chunk_start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < chunk_size)]] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_offsets(is_run_start))
        doc_indices = (
            np.searchsorted(offsets, run_starts + chunk_start, side="right") - 1
        )
        keys = mix64(minimizers[run_starts] >> _POSITION_BITS << _POSITION_BITS)
        is_hot = np.searchsorted(hot_keys, keys, side="right") > np.searchsorted(
            hot_keys, keys
        )

        max_windows = np.where(is_hot, 1, n_anchor_positions)
        n_segments = np.where(
            run_starts + chunk_start < window_start_limits[doc_indices],
            -(-run_lengths // max_windows),
            0,
        )
        run_indices = np.repeat(np.arange(len(run_starts)), n_segments)
        offsets_in_run = (
            concat_ranges(np.zeros_like(n_segments), n_segments)
            * max_windows[run_indices]
        )
        segment_starts = run_starts[run_indices] + offsets_in_run
        headers = np.empty(len(run_indices), HEADER_DTYPE)
        headers["doc_id"], headers["variant"] = (
            doc_ids[doc_indices[run_indices]],
            variants[doc_indices[run_indices]],
        )
        headers["start"] = (
            segment_starts + chunk_start - offsets[doc_indices[run_indices]]
        )
        headers["n_windows"] = np.minimum(
            run_lengths[run_indices] - offsets_in_run, max_windows[run_indices]
        )
        headers["anchor"] = np.where(
            is_hot[run_indices],
            WHOLE_WINDOW,
            (minimizers[segment_starts].view(np.int64) - segment_starts)
            & position_mask,
        )
        if len(run_indices):
            yield Segments(
                window, headers, sliding_window_view(chunk, row_width)[segment_starts]
            )
