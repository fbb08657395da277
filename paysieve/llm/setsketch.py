"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element generates an ascending sequence of exponentially spaced points, each assigned to a random register.
A register stores the truncated logarithm of its smallest point. The sketch of a union is therefore the register-wise
maximum, and the probability that two sets have equal values in a register is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from paysieve.llm.arrays import GOLDEN_RATIO, mix64, offsets_to_parent_indices

REGISTER_DTYPE = np.dtype("<u2")
_SETS_PER_BATCH = 64


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. The defaults support sets of 1 to 10^18 elements with 16-bit registers."""

    n_registers: int
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers for each set ``hashes[offsets[i]:offsets[i + 1]]``; empty sets get zeros."""
        minima = np.empty((len(offsets) - 1, self.n_registers))
        for start in range(0, len(minima), _SETS_PER_BATCH):
            bounds = offsets[start : start + _SETS_PER_BATCH + 1]
            minima[start : start + _SETS_PER_BATCH] = self._minima(
                hashes[bounds[0] : bounds[-1]], bounds
            )
        register_values = np.floor(1 - np.log(minima) / math.log(self.base))
        return np.clip(register_values, 0, np.iinfo(REGISTER_DTYPE).max).astype(
            REGISTER_DTYPE
        )

    def _minima(self, rng_states: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute register minima, drawing points in growing batches until each element exceeds all its set's minima."""
        minima = np.full((len(offsets) - 1, self.n_registers), np.inf)
        set_indices = offsets_to_parent_indices(offsets).astype(np.int64)
        last_points = np.zeros(len(rng_states))
        batch_size = 1.0
        while len(rng_states):
            increments = (
                np.arange(1, int(batch_size) + 1, dtype=np.uint64)[:, None]
                * GOLDEN_RATIO
            )
            random_bits = mix64(rng_states + increments)
            points = last_points - np.cumsum(
                np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32), axis=0
            )
            register_indices = (
                (random_bits & 0xFFFFFFFF).view(np.int64) * self.n_registers
            ) >> 32
            np.minimum.at(
                minima.ravel(),
                (set_indices * self.n_registers + register_indices).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
            rng_states = rng_states[active] + increments[-1]
            set_indices = set_indices[active]
            last_points = points[-1, active]
            batch_size = batch_size * 1.3
        return minima / (self.rate * self.n_registers)

    @staticmethod
    def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.maximum(left, right)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> "JointEstimate":
        """Compare sketches row by row, given the set cardinalities. All sets must be non-empty."""
        n_higher = np.count_nonzero(left > right, axis=1)
        n_lower = np.count_nonzero(left < right, axis=1)
        return JointEstimate(
            self.base,
            n_higher,
            n_lower,
            self.n_registers - n_higher - n_lower,
            n_left / (n_left + n_right),
        )


@dataclass(frozen=True)
class JointEstimate:
    """Per sketch pair, the counts of higher, lower and equal left registers and the left set's relative cardinality."""

    base: float
    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    @property
    def ceiling(self) -> np.ndarray:
        """The upper bound on Jaccard similarity, reached when the smaller set is a subset of the larger."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        return min_share / (1 - min_share)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def compute_p_higher(share: np.ndarray) -> np.ndarray:
            return -np.log1p(
                (similarity * (1 - share) - share) * (1 - 1 / self.base)
            ) / math.log(self.base)

        p_higher = compute_p_higher(self.left_share)
        p_lower = compute_p_higher(1 - self.left_share)
        outcomes = (
            (self.higher, p_higher),
            (self.lower, p_lower),
            (self.equal, 1 - p_higher - p_lower),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood Jaccard similarity by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self.equal))
        high = self.ceiling
        for _ in range(16):
            mid, step = (low + high) / 2, (high - low) / 1000
            is_increasing = self.log_likelihood(mid + step) > self.log_likelihood(
                mid - step
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(
        self, threshold: float, false_negative_rate: float = 1e-7
    ) -> np.ndarray:
        """Flag pairs that may reach ``threshold`` by a likelihood-ratio test with at most ``false_negative_rate``."""
        estimate = self.similarity()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self.ceiling >= threshold - 1e-9) & (
            log_likelihood_ratio <= -math.log(false_negative_rate)
        )
