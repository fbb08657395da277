"""Quality classifier that compares compressed sizes under zstandard dictionaries trained on good and bad text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from paysieve.llm.arrays import flatten_binary_array, lengths_to_offsets, sum_by_item
from paysieve.llm.batches import apply_text_kernel
from paysieve.llm.calibration import (
    Calibration,
    LabelledSample,
    SampleLimits,
    sample_labelled,
)
from paysieve.runtime import broadcast_model

THRESHOLD = 0.3
DICTIONARY_BYTES = 256 << 10
# In a long text the compressor eventually matches against earlier input instead of the dictionary, so the full text
# is compressed in independent chunks of this size.
CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @staticmethod
    def build(sample: LabelledSample, indices: np.ndarray) -> "Dictionaries":
        """Train both dictionaries with the same target size, since a larger one would compress any text better."""
        texts_by_label = (
            sample.texts.take(indices[sample.labels[indices] == label]).to_pylist()
            for label in (0, 1)
        )
        chunks_by_label = [
            [chunk for text in texts for chunk in _split_into_chunks(text)]
            for texts in texts_by_label
        ]
        size = min(
            DICTIONARY_BYTES, *(sum(map(len, chunks)) for chunks in chunks_by_label)
        )
        return Dictionaries(
            *(_build_dictionary(chunks, size) for chunks in chunks_by_label)
        )

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: per-byte savings of the good over the bad dictionary, and log compression ratio.

        The first is dampened beyond a few percent, where the label is already clear. The second captures highly
        repetitive text, which neither dictionary helps to compress.
        """
        chunks_by_text = [_split_into_chunks(text) for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(chunks) for chunks in chunks_by_text])
        all_chunks = [chunk for chunks in chunks_by_text for chunk in chunks]
        bad_sizes, good_sizes = (
            sum_by_item(_compressed_sizes(dictionary, all_chunks), offsets)
            for dictionary in (self.bad, self.good)
        )
        n_bytes = np.diff(flatten_binary_array(texts)[1]) + 1
        return np.column_stack(
            [
                3 * np.arcsinh(50 * (bad_sizes - good_sizes) / n_bytes),
                2 * np.log((good_sizes + 1) / n_bytes),
            ]
        )


def _build_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples; at that size the raw text works best as the dictionary.
        return b"".join(chunks)[:size]


def _compressed_sizes(dictionary: bytes, chunks: list[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.fromiter(
        map(len, map(compressor.compress, chunks)), np.int64, len(chunks)
    )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: Dictionaries
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.dictionaries.measures(texts))


def fit_quality(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit a model on a sample, limited by ``bound``, of the documents in ``labels`` (``doc_id``, ``label``; 1 is good).

    Calibration is fitted on out-of-fold features. Rows with a null label or id are ignored.
    Every text scores 0 if there are no good examples, and 1 if there are only good examples.
    """
    sample = sample_labelled(docs, labels, bound)
    features = np.zeros((len(sample.labels), 2))
    for train_idx, holdout_idx in sample.folds():
        features[holdout_idx] = Dictionaries.build(sample, train_idx).measures(
            sample.texts.take(holdout_idx)
        )
    return QualityModel(
        Dictionaries.build(sample, np.arange(len(features))),
        Calibration.fit(features, sample),
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the row's full text is of good quality.

    The score depends only on the text, and null text is scored as an empty string. All rows and other columns are
    preserved; empty input returns an empty DataFrame.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return docs.withColumns(
        apply_text_kernel(lambda texts: [model_bc.value.score(texts)], "score DOUBLE")
    )
