"""A tree ensemble stored as flat arrays, for batch inference inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_CHUNK_ROWS = 1024
_TREES_PER_TABLE = 32
_ALL_LEAVES = np.iinfo(np.uint64).max


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Node arrays sorted by tree, then depth. ``feature`` indexes ``inputs`` and is -1 at a leaf.

    A row goes to ``left`` if its feature value is at most ``threshold``, or is missing and ``missing_left`` is set.
    ``value`` is a leaf's output, or the mean output of an internal node's subtree. Missing values are passed as NaN.
    """

    name: str
    inputs: tuple[str, ...]
    node_id: np.ndarray
    tree_no: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @cached_property
    def leaf_finder(self) -> "LeafFinder":
        return LeafFinder(self)

    def leaves(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and the leaf indices, per row and tree, for each cache-sized chunk of ``rows``."""
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            yield chunk, self.leaf_finder.find(rows[chunk])

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the sum of its leaf values across all trees."""
        margins = np.empty(len(rows))
        for chunk, leaves in self.leaves(rows):
            margins[chunk] = self.value.take(leaves).sum(axis=1)
        return margins

    def margins_with_swaps(self, rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Return margins per donor set, feature and row, with only that feature replaced by the donor's value."""
        margins = np.tile(self.margins(rows), (len(donors), len(self.inputs), 1))
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            for swap, row, old, new in self.leaf_finder.moves(
                rows[chunk], donors[:, chunk]
            ):
                margins[swap][chunk] += np.bincount(
                    row, self.value.take(new) - self.value.take(old), len(rows[chunk])
                )
        return margins

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's feature contributions: node value changes along its paths, summed by split feature."""
        path_contributions = self._path_credits
        totals = np.zeros(rows.shape)
        for chunk, leaves in self.leaves(rows):
            for tree_leaves in leaves.T:
                totals[chunk] += path_contributions[tree_leaves]
        return totals

    def inner_levels(self) -> list[np.ndarray]:
        """Return the internal node indices at each depth, starting from the roots."""
        return [
            np.flatnonzero((self.depth == depth) & (self.feature >= 0))
            for depth in range(self.depth.max())
        ]

    @cached_property
    def _path_credits(self) -> np.ndarray:
        contributions = np.zeros((len(self.value), len(self.inputs)))
        for parents in self.inner_levels():
            for children in (self.left[parents], self.right[parents]):
                contributions[children] = contributions[parents]
                contributions[children, self.feature[parents]] += (
                    self.value[children] - self.value[parents]
                )
        return contributions


@dataclass(frozen=True)
class _LeafMaskTable:
    """Bitmasks of the reachable leaves per threshold interval, for one feature and one group of trees."""

    row_of_interval: np.ndarray
    masks: np.ndarray

    def at(self, intervals: np.ndarray) -> np.ndarray:
        return self.masks.take(self.row_of_interval.take(intervals), axis=0)


class LeafFinder:
    """Finds leaves by bitmask lookup, because tree traversal is ten times slower in NumPy.

    Each leaf is a bit in its tree's mask, which is one or more 64-bit words. At every split on a feature, its
    value excludes the leaves of the branch not taken. The remaining leaves are precomputed per interval between
    thresholds. ANDing one table row per feature leaves exactly one bit set per tree (based on Lucchese et al.,
    "QuickScorer", 2015). Tables are built for small groups of trees, so that a group's tables fit in the CPU cache.
    """

    def __init__(self, trees: TreeEnsemble):
        self._trees = trees
        self._tree_of = np.cumsum(trees.depth == 0) - 1
        self._number_leaves()

        split_features = np.unique(trees.feature[trees.feature >= 0])
        by_threshold = np.argsort(trees.threshold)
        splits = {
            f: by_threshold[trees.feature[by_threshold] == f] for f in split_features
        }

        # NaN sorts after infinity, so only missing values fall into the last interval.
        self._edges = {
            f: np.append(trees.threshold[nodes], np.inf) for f, nodes in splits.items()
        }
        n_trees = len(self._whole_tree)
        groups = np.split(
            np.arange(n_trees), range(_TREES_PER_TABLE, n_trees, _TREES_PER_TABLE)
        )
        self._groups = [
            (group, {f: self._tabulate(nodes, group) for f, nodes in splits.items()})
            for group in groups
        ]

    def _number_leaves(self) -> None:
        """Assign each leaf a bit position and compute the leaf mask of each node's subtree."""
        trees = self._trees
        leaves = np.flatnonzero(trees.feature < 0)
        tree_idx = self._tree_of[leaves]
        bit = np.arange(len(leaves)) - np.searchsorted(tree_idx, tree_idx)
        self._n_words = bit.max() // 64 + 1
        self._leaf_at = np.zeros((tree_idx[-1] + 1, self._n_words * 64), dtype=np.intp)
        self._leaf_at[tree_idx, bit] = leaves

        self._below = np.zeros((len(trees.value), self._n_words), dtype=np.uint64)
        self._below[leaves, bit // 64] = np.uint64(1) << (bit % 64).astype(np.uint64)
        for parents in reversed(trees.inner_levels()):
            self._below[parents] = (
                self._below[trees.left[parents]] | self._below[trees.right[parents]]
            )
        self._whole_tree = self._below[trees.roots]

    def _tabulate(self, splits: np.ndarray, group: np.ndarray) -> _LeafMaskTable:
        """Build a tree group's mask table. ``splits`` are one feature's nodes in all trees, by ascending threshold."""
        trees = self._trees
        in_group = (self._tree_of[splits] >= group[0]) & (
            self._tree_of[splits] <= group[-1]
        )
        nodes = splits[in_group]
        row = np.arange(len(nodes))
        column = self._tree_of[nodes] - group[0]
        left_masks, right_masks = np.full(
            (2, len(nodes) + 1, len(group), self._n_words), _ALL_LEAVES
        )
        left_masks[row, column] = ~self._below[trees.right[nodes]]
        right_masks[row + 1, column] = ~self._below[trees.left[nodes]]
        masks = (
            np.bitwise_and.accumulate(right_masks)
            & np.bitwise_and.accumulate(left_masks[::-1])[::-1]
        )
        default_masks = np.where(
            trees.missing_left[nodes, None, None], left_masks[:-1], right_masks[1:]
        )
        missing_mask = np.bitwise_and.reduce(default_masks, axis=0, keepdims=True)
        return _LeafMaskTable(
            np.r_[0, np.cumsum(in_group), len(nodes) + 1],
            np.concatenate([masks, missing_mask]),
        )

    def find(self, rows: np.ndarray) -> np.ndarray:
        """Return the node index of the leaf that each row reaches in each tree."""
        intervals = self._intervals(rows)
        leaves = np.empty((len(rows), len(self._whole_tree)), dtype=np.intp)
        for group, tables in self._groups:
            reachable = np.tile(self._whole_tree[group], (len(rows), 1, 1))
            for feature, table in tables.items():
                reachable &= table.at(intervals[feature])
            leaves[:, group[0] : group[-1] + 1] = self._only_leaf(group, reachable)
        return leaves

    def moves(self, rows: np.ndarray, donors: np.ndarray) -> Iterator[tuple]:
        """Yield ((donor set, feature), rows, old leaves, new leaves) where swapping one feature changes a leaf.

        A row can only move to a leaf that no other feature excludes, so those leaves are computed once for all swaps.
        """
        original = self._intervals(rows)
        swapped = [self._intervals(donor_set) for donor_set in donors]
        for group, tables in self._groups:
            masks = {
                feature: table.at(original[feature])
                for feature, table in tables.items()
            }
            reachable = np.tile(self._whole_tree[group], (len(rows), 1, 1))
            excluded_once = np.zeros_like(reachable)
            for mask in masks.values():
                excluded_once = (excluded_once & mask) | (reachable & ~mask)
                reachable &= mask
            old_leaves = self._only_leaf(group, reachable)
            for feature, table in tables.items():
                excluded_by_feature = excluded_once & ~masks[feature]
                for donor_idx, intervals in enumerate(swapped):
                    new_masks = (
                        excluded_by_feature & table.at(intervals[feature])
                    ).reshape(-1, self._n_words)
                    changed = np.flatnonzero(new_masks != 0) // self._n_words
                    row = changed // len(group)
                    new_leaves = self._only_leaf(
                        group[0] + changed - row * len(group),
                        new_masks.take(changed, axis=0),
                    )
                    yield (donor_idx, feature), row, old_leaves.take(
                        changed
                    ), new_leaves

    def _intervals(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        return {
            feature: np.searchsorted(edges, rows[:, feature])
            for feature, edges in self._edges.items()
        }

    def _only_leaf(self, tree_idx: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Return the node index for the single set bit in each mask. The last axis holds a mask's 64-bit words."""
        bit_offset = tree_idx * self._leaf_at.shape[1]
        if self._n_words > 1:
            bit_offset = bit_offset + 64 * masks.argmax(axis=-1)
            masks = masks.max(axis=-1, keepdims=True)
        return self._leaf_at.take(
            bit_offset + np.bitwise_count(masks[..., 0] - np.uint64(1))
        )
