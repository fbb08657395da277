"""Bounded sampling of labelled texts and logistic calibration for the compression classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import text_bytes, iter_text_slices
from paysieve.llm.shingles import hash_shingle_sets
from paysieve.operators.dedup import deduplicate_by_key
from paysieve.operators.ordering import with_row_numbers
from paysieve.runtime import broadcast_if_small, create_local_df
from paysieve.sources.scratch import workspace

N_FOLDS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and bytes of text per label in a binary classifier's training sample."""

    rows: int = 10_000
    bytes: int = 8 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with binary labels. ``base_rate`` is the fraction of all labelled texts with label 1."""

    texts: pa.Array
    labels: np.ndarray
    base_rate: float

    def folds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (train, validation) row indices for stratified folds; every row is held out exactly once."""
        fold_ids = np.argsort(np.argsort(self.labels, kind="stable")) % N_FOLDS
        return (
            (np.flatnonzero(fold_ids != fold), np.flatnonzero(fold_ids == fold))
            for fold in np.unique(fold_ids)
        )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabelledSample:
    """Sample distinct texts in hash order from the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null and other labels are ignored, a text with both labels counts for each, and a text that exceeds the
    remaining byte budget is skipped rather than truncated.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "text_hash", F.length("text").alias("n_bytes")).join(
        valid_labels, "doc_id"
    )
    with workspace(docs.sparkSession, "labelled-texts") as work:
        ranked = with_row_numbers(
            work.store(sizes.drop("doc_id").distinct()), ["label"], ["text_hash"]
        )
        candidates = ranked.filter(F.col("row_no") <= limits.rows).collect()
    selected = []
    remaining_bytes = [limits.bytes] * 2
    n_texts = [0, 0]
    for row in sorted(candidates):
        n_texts[row.label] = row.group_rows
        if row.n_bytes <= remaining_bytes[row.label]:
            remaining_bytes[row.label] -= row.n_bytes
            selected.append((row.text_hash, row.label))
    base_rate = (n_texts[1] + 0.5) / (sum(n_texts) + 1)
    sample_keys = broadcast_if_small(
        create_local_df(docs.sparkSession, selected, "text_hash BIGINT, label BIGINT"),
        len(selected),
    )
    deduplicated = deduplicate_by_key(
        texts.drop("doc_id").join(sample_keys, "text_hash"),
        ["text_hash", "label"],
        ["text_hash"],
    )
    sample = deduplicated.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    sample = sample.filter(
        _near_dedup_mask(sample["text"].combine_chunks(), sample["label"].to_numpy())
    )
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), base_rate
    )


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that is false for near-duplicates of an earlier text with the same label.

    Near-duplicates would leak between folds. A text counts as one if at least half of its 16 lowest shingle hashes
    have already been seen.
    """
    seen, keep_mask = (set(), set()), []
    for row_slice in iter_text_slices(texts):
        for hashes, label in zip(
            hash_shingle_sets(texts[row_slice], 3), labels[row_slice]
        ):
            min_hashes = set(hashes[:16].tolist())
            keep_mask.append(
                not min_hashes or 2 * len(min_hashes & seen[label]) < len(min_hashes)
            )
            seen[label].update(min_hashes)
    return np.array(keep_mask, dtype=bool)


@dataclass(frozen=True)
class Calibration:
    """A logistic regression that maps a few text features to the probability of label 1.

    Features are clipped to ``ceilings``, the maxima seen in training, to avoid extrapolating on very large texts.
    """

    intercept: float
    weights: np.ndarray
    ceilings: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.intercept
            + (np.minimum(features, self.ceilings) * self.weights).sum(axis=1)
        )

    @staticmethod
    def fit(
        features: np.ndarray, sample: LabelledSample, ridge: float = 0.1
    ) -> "Calibration":
        """Fit by Newton's method, reweighting rows to match the base rate.

        The ``features`` of each text must come from a model that was not trained on it. If the sample has only one
        label, that label is the probability for every text; if it is empty, the probability is 0.
        """
        labels = sample.labels
        if len(set(labels.tolist())) < 2:
            return Calibration(
                np.inf if labels.any() else -np.inf, *np.zeros((2, features.shape[1]))
            )
        design = np.column_stack([np.ones(len(labels)), features])
        sample_weights = np.where(
            labels,
            sample.base_rate / labels.mean(),
            (1 - sample.base_rate) / (1 - labels.mean()),
        )

        def loss(weights: np.ndarray) -> float:
            margins = design @ weights
            return (
                sample_weights @ (np.logaddexp(0, margins) - labels * margins)
                + ridge / 2 * weights @ weights
            )

        weights = np.zeros(design.shape[1])
        for _ in range(30):
            probs = _sigmoid(design @ weights)
            hessian = (
                design.T * (sample_weights * probs * (1 - probs))
            ) @ design + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                hessian,
                design.T @ (sample_weights * (probs - labels)) + ridge * weights,
            )
            weights = min(
                (weights - step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
            )
        return Calibration(weights[0], weights[1:], features.max(axis=0))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
