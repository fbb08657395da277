"""Suffix sorting and search over the corpus partition held by a single task."""

from collections.abc import Iterator

import numpy as np

from paysieve.llm.arrays import duplicate_run_mask, concat_ranges, run_start_mask

DIGIT_BYTES = 8


def iter_radix_digits(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> Iterator[np.ndarray]:
    """Yield ``length`` bytes at ``starts`` as 64-bit digits, most significant first; ``data`` needs 7 padding bytes."""
    for offset in range(0, length, DIGIT_BYTES):
        sliding_view = np.ndarray(
            len(data) - offset - DIGIT_BYTES + 1, ">u8", data, offset, strides=1
        )
        yield sliding_view[starts].astype(np.uint64) >> 8 * max(
            0, offset + DIGIT_BYTES - length
        )


def group_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at ``starts`` by their first ``depth`` bytes using an MSD radix sort.

    Each pass reorders only the groups split by the current digit and drops singleton groups, leaving exactly the
    suffixes with a duplicate ``depth``-byte prefix. Returns their indices into ``starts`` in sorted order, and a
    mask marking the first member of each group.
    """
    indices = np.arange(len(starts))
    is_group_start = indices == 0
    for offset in range(0, depth, DIGIT_BYTES):
        digit = next(iter_radix_digits(data, starts[indices] + offset, depth - offset))
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(len(indices) + 1, dtype=bool)
        is_split[group_ids[run_start_mask(digit) & ~is_group_start]] = True
        positions = np.flatnonzero(is_split[group_ids])
        digit_order = positions[np.argsort(digit[positions])]
        order = digit_order[
            np.sort(group_ids[digit_order] << 32 | np.arange(len(positions)))
            & 0xFFFFFFFF
        ]
        indices[positions], digit[positions] = indices[order], digit[order]
        is_group_start |= run_start_mask(digit)
        is_duplicate = duplicate_run_mask(is_group_start)
        indices = indices[is_duplicate]
        is_group_start = is_group_start[is_duplicate]
    return indices, is_group_start


class SuffixArray:
    """Suffix array over positive token ids. Texts are terminated by 0, so matches never cross text boundaries.

    Built by prefix doubling. Suffixes are sorted on their first ``depth`` tokens, the maximum query length.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        size, prefix_length = len(tokens), 1
        self.tokens, self.order = tokens, np.arange(size)
        ranks = np.append(tokens, 0).astype(np.int64)
        tied = np.arange(size)
        while len(tied) and prefix_length < max(depth, 2):
            suffixes = self.order[tied]
            keys = (
                ranks[suffixes] << 32
                | ranks[np.minimum(suffixes + prefix_length, size)]
            )
            key_order = np.argsort(keys)
            is_group_start = run_start_mask(keys[key_order])
            self.order[tied] = suffixes = suffixes[key_order]
            ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            tied = tied[duplicate_run_mask(is_group_start)]
            prefix_length = 2 * prefix_length

    def matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Search for the suffixes of ``query`` at ``starts``. Query texts end in a negative token that never matches.

        Yields rows of (query start, corpus start, length): the longest match at every position where a suffix
        matches at least its ``min_lengths`` tokens. All search ranges are narrowed together, one token at a time.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_at_least(targets, low, high, length)
            next_high = self._first_at_least(targets + 1, next_low, high, length)
            eligible = np.flatnonzero(min_lengths <= length)
            for begin, end in (
                (low[eligible], next_low[eligible]),
                (next_high[eligible], high[eligible]),
            ):
                positions = self.order[concat_ranges(begin, end - begin)]
                yield np.stack(
                    [
                        np.repeat(starts[eligible], end - begin),
                        positions,
                        np.full(len(positions), length),
                    ]
                )
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            length += 1

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int
    ) -> np.ndarray:
        """Binary search for each target's lower bound at ``offset``, among suffixes that share all earlier tokens."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.tokens[self.order[middle] + offset] < targets[active]
            low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
            active = active[low[active] < high[active]]
        return low
