"""Toxicity scoring by compression distance: toxic text compresses better with a dictionary trained on toxic text.

Each window's compressed lengths under the :mod:`two dictionaries <paysieve.llm.toxic_dictionaries>` are binned into a
grade. Each grade has a weight of evidence calibrated on held-out texts, and a text is scored by its span with the
highest total weight. A toxic passage therefore counts wherever it appears in a long text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    ASCII_DIGITS,
    ASCII_LETTERS,
    NON_ASCII,
    TokenizedTexts,
    offsets_to_parent_indices,
    split_words,
)
from paysieve.llm.batches import apply_text_kernel
from paysieve.llm.calibration import Calibration, SampleLimits, sample_labelled
from paysieve.llm.toxic_dictionaries import N_GRADES, Dictionaries, GradedWindows
from paysieve.runtime import broadcast_model

THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``evidence`` is the toxic-to-ordinary log frequency ratio per unigram and bigram grade."""

    dictionaries: Dictionaries
    evidence: np.ndarray
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            _compute_evidence_features(
                self.dictionaries.grade(_words(texts)), self.evidence
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``bound``, of the documents in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Null labels and ids are ignored. Every text scores 0 if no example is toxic, and 1 if all examples are toxic.
    """
    sample = sample_labelled(docs, labels, bound)
    fold_results = []
    counts = np.zeros((2, 2, N_GRADES))
    for train_idx, val_idx in sample.folds():
        dictionaries = Dictionaries.train(
            _words(sample.texts.take(train_idx)), sample.labels[train_idx] == 1
        )
        windows = dictionaries.grade(_words(sample.texts.take(val_idx)))
        np.add.at(
            counts,
            (
                sample.labels[val_idx][offsets_to_parent_indices(windows.offsets)],
                [[0], [1]],
                windows.grades,
            ),
            1,
        )
        fold_results.append((val_idx, windows))
    evidence = _compute_grade_weights(*counts)
    features = np.zeros((len(sample.labels), 2))
    for val_idx, windows in fold_results:
        features[val_idx] = _compute_evidence_features(windows, evidence)
    dictionaries = Dictionaries.train(_words(sample.texts), sample.labels == 1)
    return ToxicityModel(dictionaries, evidence, Calibration.fit(features, sample))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the document-level probability that the row's text is toxic.

    The score depends only on the text. A null text is scored as an empty string, which contributes no evidence. All
    rows and other columns are preserved, and an empty DataFrame stays empty.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return docs.withColumns(
        apply_text_kernel(lambda texts: [model_bc.value.score(texts)], "score DOUBLE")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving the input columns."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_LETTERS | ASCII_DIGITS | NON_ASCII, lower=True)


def _compute_grade_weights(
    ordinary_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the log frequency ratio of each grade, smoothed so that unseen grades carry no weight."""
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    toxic_counts = toxic_counts + 2 * base_rate
    ordinary_counts = ordinary_counts + 2 * (1 - base_rate)
    return np.log(toxic_counts / toxic_counts.sum()) - np.log(
        ordinary_counts / ordinary_counts.sum()
    )


def _compute_evidence_features(
    windows: GradedWindows, evidence: np.ndarray
) -> np.ndarray:
    """Compute each text's maximum subarray sum of evidence, over all windows and over first occurrences only.

    The maximum grows with the log of the text length by chance alone, so that term is subtracted.
    """
    n_words = np.diff(windows.offsets)
    weights = np.take_along_axis(evidence, windows.grades, axis=1)
    max_span_sums = np.zeros((len(n_words), 2))
    position_weights = np.stack(
        [weights.sum(axis=0), (weights * windows.is_first).sum(axis=0)]
    )
    for text_idx, (start, end) in enumerate(pairwise(windows.offsets)):
        prefix_sums = np.zeros((2, end - start + 1))
        np.cumsum(position_weights[:, start:end], axis=1, out=prefix_sums[:, 1:])
        max_span_sums[text_idx] = (
            prefix_sums - np.minimum.accumulate(prefix_sums, axis=1)
        ).max(axis=1)
    return np.arcsinh(
        np.maximum(max_span_sums - np.log1p(n_words / 100)[:, None], 0) / 4
    )
