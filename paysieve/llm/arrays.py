"""NumPy and Arrow helpers shared by the text operators."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(byte_values)] = True
    return table


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
ASCII_LETTERS = byte_lookup_table(
    bytes(value for value in range(128) if chr(value).isalpha())
)
ASCII_DIGITS = byte_lookup_table(b"0123456789")
NON_ASCII = byte_lookup_table(bytes(range(128, 256)))
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def sum_by_item(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's integer or boolean elements; an empty item sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever a row differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every row in a run of two or more rows."""
    return ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and each text's offset. ``texts`` must have no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_binary_array`; ``offsets`` are in bytes, regardless of the dtype of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    ``byte_starts`` and ``text_starts`` are the byte offsets of each word and each text in the concatenated texts.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    byte_starts: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``word_bytes``; ``lower`` lowercases ASCII letters only."""
    data, text_offsets = flatten_binary_array(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = pc.dictionary_encode(
        binary_array(data[in_word], lengths_to_offsets(ends - starts))
    )
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, offsets, starts, text_offsets
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode each distinct row of a matrix as an integer, starting from 0 in order of first appearance."""
    offsets = np.arange(len(matrix) + 1) * (matrix.shape[1] * matrix.itemsize)
    return pc.dictionary_encode(binary_array(matrix, offsets)).indices.to_numpy()


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of items totalling at most ``limit`` elements; a larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group; the result is sorted by group and start."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_shifts = np.cumsum(run_start_mask(group_ids)) << 32
    max_ends = np.maximum.accumulate(ends + group_shifts)
    bounds = run_offsets(starts + group_shifts > np.append(0, max_ends)[:-1])
    return (
        group_ids[bounds[:-1]],
        starts[bounds[:-1]],
        (max_ends - group_shifts)[bounds[1:] - 1],
    )
