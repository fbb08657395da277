"""Train toxic and ordinary Zstandard dictionaries, and grade text windows by their compressed length under each.

Toxic documents differ from ordinary ones in only a few words, so Zstandard's built-in trainer, which favours frequent
strings, produces two dictionaries that differ mostly by noise. The dictionaries are trained contrastively instead. Both
start with the frequent words of ordinary text, which therefore cost the same under either. The toxic dictionary then
adds discriminative terms: words, forms of a stem that are too rare to be significant individually, and phrases of
harmless words. It also compresses their unseen inflections and compounds, which a word list would miss.

A window is a single word (unigram) or a pair of adjacent words (bigram).
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from paysieve.llm.arrays import (
    TokenizedTexts,
    flatten_binary_array,
    duplicate_run_mask,
    offsets_to_parent_indices,
    run_start_mask,
)

ORDINARY_BYTES = 128 << 10
TOXIC_BYTES = 32 << 10
PHRASE_BYTES = 8 << 10
# Prefix lengths used for stemming, and the maximum number of forms of one stem counted per text.
_STEM_BYTES = (10, 8, 7, 6, 5, 4)
_FORMS_PER_TEXT = 3
# A term's evidence is the log-likelihood ratio, in nats, of 90% of its documents being toxic versus the term being
# independent of the label. The threshold is raised until the mean number of terms passing under permuted labels is a
# small fraction of the number under the true labels, or below one. A single permutation would make it too noisy.
_EVIDENCE_THRESHOLDS = np.arange(4, 100, 0.5)
_MAX_FALSE_DISCOVERY_RATE = 0.03
_FALSE_DISCOVERY_ALLOWANCE = 0.5
_N_PERMUTATIONS = 12
# Bin edges in bytes: for the saving of the toxic dictionary over the ordinary one, and for a window's extra cost under
# the toxic dictionary relative to an exact match. The probe is always in the dictionary and provides that baseline.
_SAVING_STEPS = (1, 2, 3, 4, 5)
_COST_STEPS = (1, 2, 3, 5)
_PROBE = b"\x03\x04\x05\x06\x07"
N_GRADES = 1 + len(_SAVING_STEPS) * (len(_COST_STEPS) + 1)
# Zstandard stores very short inputs uncompressed. Padding both sides with a repeated byte forces compression.
_PADDING = b"\x01" * 16
_FILLER = b"\x02"


def _add_boundary_markers(window: bytes) -> bytes:
    """Add markers that anchor matches to word boundaries and make a four-letter stem long enough to match."""
    return b"<[%b>" % window


@dataclass(frozen=True)
class GradedWindows:
    """Window grades by word position: row 0 is the unigram at that position and row 1 the bigram starting there.

    A grade is 0 if the toxic dictionary saves no bytes. ``is_first`` marks a window's first occurrence in its text.
    """

    grades: np.ndarray
    is_first: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of two Zstandard dictionaries. Their lengths are equal, so shared matches have equal offset costs."""

    toxic: bytes
    ordinary: bytes

    @staticmethod
    def train(words: TokenizedTexts, is_toxic: np.ndarray) -> "Dictionaries":
        """Train both dictionaries from tokenized texts and their toxicity labels."""
        permutation_test = _PermutationTest(
            is_toxic,
            np.random.default_rng(0).permuted(
                np.tile(is_toxic, (_N_PERMUTATIONS, 1)), axis=1
            ),
        )
        text_ids, word_ids = _cap_occurrences(
            offsets_to_parent_indices(words.offsets), words.ids
        )
        scores = permutation_test.word_merits(words.vocabulary, text_ids, word_ids)
        ordinary_doc_freq = np.bincount(
            word_ids[~is_toxic[text_ids]], minlength=len(scores)
        )
        common = _build_dictionary_content(
            words.vocabulary, np.where(scores > 0, 0, ordinary_doc_freq), ORDINARY_BYTES
        ) + _add_boundary_markers(_PROBE)
        bigrams = _find_repeated_bigrams(words, is_harmless=scores == 0)
        toxic = _build_dictionary_content(
            bigrams.vocabulary, permutation_test.merits(bigrams), PHRASE_BYTES
        )
        toxic += _build_dictionary_content(words.vocabulary, scores, TOXIC_BYTES)
        return Dictionaries(common + toxic, common + _FILLER * len(toxic))

    def grade(self, words: TokenizedTexts) -> GradedWindows:
        grades = np.zeros((2, len(words.ids)), np.uint8)
        is_first = np.zeros((2, len(words.ids)), bool)
        positions = self._shared_joints(words)
        for row, (windows, cols) in enumerate(
            [(words, slice(None)), (_extract_bigrams(words, positions), positions)]
        ):
            grades[row, cols], is_first[row, cols] = self._grades(windows.vocabulary)[
                windows.ids
            ], _first_occurrence_mask(windows)
        return GradedWindows(grades, is_first, words.offsets)

    def _grades(self, vocabulary: pa.Array) -> np.ndarray:
        windows = [
            _PADDING + _add_boundary_markers(window) + _PADDING
            for window in (_PROBE, *vocabulary.to_numpy(False))
        ]
        toxic = _compressed_lengths(self.toxic, windows)
        ordinary = _compressed_lengths(self.ordinary, windows)
        saving_bin = np.digitize(ordinary[1:] - toxic[1:], _SAVING_STEPS)
        cost_bin = np.digitize(toxic[1:] - toxic[0], _COST_STEPS)
        return np.where(saving_bin > 0, saving_bin + len(_SAVING_STEPS) * cost_bin, 0)

    def _shared_joints(self, words: TokenizedTexts) -> np.ndarray:
        """Return the positions of bigrams whose separator, with two bytes on each side, occurs in the toxic dictionary.

        Only a match spanning the separator adds information over the unigrams, so other bigrams need not be compressed.
        """
        contexts = re.findall(rb"(?s)(?=(..) (..))", self.toxic)
        if not contexts:
            return np.zeros(0, np.int64)
        marked = [
            _add_boundary_markers(word) for word in words.vocabulary.to_numpy(False)
        ]
        suffixes = (
            np.frombuffer(b"".join(word[-3:-1] for word in marked), ">u2").astype(
                np.uint32
            )
            << 16
        )
        prefixes = np.frombuffer(b"".join(word[2:4] for word in marked), ">u2")
        context_keys = np.frombuffer(b"".join(map(b"".join, contexts)), ">u4")
        positions = words.window_starts(2)
        return positions[
            np.isin(
                suffixes[words.ids[positions]] | prefixes[words.ids[positions + 1]],
                context_keys,
            )
        ]


@dataclass(frozen=True)
class _PermutationTest:
    """Scores terms using true and permuted labels. A term's score (merit) is its evidence, or 0 if not significant."""

    is_toxic: np.ndarray
    by_chance: np.ndarray

    def merits(self, windows: TokenizedTexts) -> np.ndarray:
        text_ids, term_ids = _cap_occurrences(
            offsets_to_parent_indices(windows.offsets), windows.ids
        )
        return self._merits(text_ids, term_ids, len(windows.vocabulary))

    def word_merits(
        self, vocabulary: pa.Array, text_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Score each word. Words that are not significant individually are pooled by stem and tested again."""
        scores = self._merits(text_ids, word_ids, len(vocabulary))
        lengths = np.diff(flatten_binary_array(vocabulary)[1])
        for n_bytes in _STEM_BYTES:
            stems = pc.dictionary_encode(pc.binary_slice(vocabulary, 0, n_bytes))
            stem_ids = stems.indices.to_numpy()
            is_candidate = (scores == 0) & (lengths >= n_bytes)
            mask = is_candidate[word_ids]
            stem_occurrences = _cap_occurrences(
                text_ids[mask], stem_ids[word_ids[mask]], _FORMS_PER_TEXT
            )
            score_per_form = self._merits(
                *stem_occurrences, len(stems.dictionary)
            ) / np.bincount(stem_ids)
            scores = np.where(is_candidate, score_per_form[stem_ids], scores)
        return scores

    def _merits(
        self, text_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
    ) -> np.ndarray:
        term_counts = np.bincount(term_ids, minlength=n_terms)
        evidence = _log_likelihood_ratio(term_counts, term_ids[self.is_toxic[text_ids]])
        false_discoveries = np.mean(
            [
                _count_above_thresholds(
                    _log_likelihood_ratio(term_counts, term_ids[labels[text_ids]])
                )
                for labels in self.by_chance
            ],
            axis=0,
        )
        meets_fdr = false_discoveries <= np.maximum(
            _MAX_FALSE_DISCOVERY_RATE * _count_above_thresholds(evidence),
            _FALSE_DISCOVERY_ALLOWANCE,
        )
        return np.where(
            evidence > _EVIDENCE_THRESHOLDS[meets_fdr].min(initial=np.inf), evidence, 0
        )


def _count_above_thresholds(evidence: np.ndarray) -> np.ndarray:
    """Count the terms that exceed each evidence threshold."""
    passing = np.sort(evidence[evidence > _EVIDENCE_THRESHOLDS[0]])
    return len(passing) - np.searchsorted(passing, _EVIDENCE_THRESHOLDS, side="right")


def _log_likelihood_ratio(
    term_counts: np.ndarray, toxic_term_ids: np.ndarray
) -> np.ndarray:
    base_rate = (len(toxic_term_ids) + 0.5) / (term_counts.sum() + 1)
    n_toxic = np.bincount(toxic_term_ids, minlength=len(term_counts))
    alt_rate = max(0.9, (1 + base_rate) / 2)
    return n_toxic * np.log(alt_rate / base_rate) + (term_counts - n_toxic) * np.log(
        (1 - alt_rate) / (1 - base_rate)
    )


def _build_dictionary_content(
    terms: pa.Array, scores: np.ndarray, max_bytes: int
) -> bytes:
    """Concatenate the top-scoring terms that fit in ``max_bytes``, highest last, where match offsets are cheapest."""
    lengths = np.diff(flatten_binary_array(terms)[1]) + len(_add_boundary_markers(b""))
    ranked = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores > 0)]
    ranked = ranked[lengths[ranked] <= max_bytes // 100]
    selected = terms.take(ranked[np.cumsum(lengths[ranked]) <= max_bytes])
    return b"".join(map(_add_boundary_markers, reversed(selected.to_pylist())))


def _compressed_lengths(content: bytes, windows: list[bytes]) -> np.ndarray:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=19,
        hash_log=20,
        chain_log=18,
        search_log=6,
        min_match=6,
    )
    # The last eight bytes of a dictionary are never matched.
    dictionary = zstandard.ZstdCompressionDict(
        content + 8 * _FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _cap_occurrences(
    text_ids: np.ndarray, term_ids: np.ndarray, limit: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ids and term ids, keeping at most ``limit`` occurrences of each term per text."""
    keys = np.sort(text_ids.astype(np.int64) << 32 | term_ids)
    keys = np.concatenate([keys[:limit], keys[limit:][keys[limit:] != keys[:-limit]]])
    return (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)


def _first_occurrence_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask marking the first occurrence of each word within its text."""
    word_order = (
        np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
        & 0xFFFFFFFF
    )
    is_first = np.empty(len(word_order), dtype=bool)
    is_first[word_order] = run_start_mask(
        words.ids[word_order], offsets_to_parent_indices(words.offsets)[word_order]
    )
    return is_first


def _bigram_keys(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return words.ids[positions].astype(np.int64) << 32 | words.ids[positions + 1]


def _extract_bigrams(words: TokenizedTexts, positions: np.ndarray) -> TokenizedTexts:
    """Return the bigrams starting at ``positions`` (sorted ascending), each as a single space-joined token."""
    keys, ids = np.unique(_bigram_keys(words, positions), return_inverse=True)
    word_columns = words.vocabulary.take(keys >> 32), words.vocabulary.take(
        keys & 0xFFFFFFFF
    )
    vocabulary = pc.binary_join_element_wise(
        *word_columns, pa.scalar(b" ", words.vocabulary.type)
    )
    return TokenizedTexts(
        ids,
        vocabulary,
        np.searchsorted(positions, words.offsets),
        words.byte_starts[positions],
        words.text_starts,
    )


def _find_repeated_bigrams(
    words: TokenizedTexts, is_harmless: np.ndarray
) -> TokenizedTexts:
    """Return the bigrams that consist of two harmless words and occur more than once."""
    positions = words.window_starts(2)
    positions = positions[
        is_harmless[words.ids[positions]] & is_harmless[words.ids[positions + 1]]
    ]
    positions = positions[np.argsort(_bigram_keys(words, positions))]
    return _extract_bigrams(
        words,
        np.sort(
            positions[
                duplicate_run_mask(run_start_mask(_bigram_keys(words, positions)))
            ]
        ),
    )
