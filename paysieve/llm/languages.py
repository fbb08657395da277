"""Language identification that labels the spans of mixed-language text.

Each word's Unicode scripts restrict its candidates to the languages that use those scripts. The word is scored against
each candidate using character n-grams, and Viterbi decoding over all words, with a penalty for each language switch,
produces the spans.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    ASCII_LETTERS,
    NON_ASCII,
    GOLDEN_RATIO,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from paysieve.llm.batches import apply_text_kernel, text_bytes, iter_text_slices
from paysieve.runtime import broadcast_model, collect_small

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
MAX_LANGUAGES = 256
# Unicode ranges for the letters of widely used scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language uses a script if at least this fraction of its letters belong to it.
_MIN_SCRIPT_SHARE = 0.05
_NGRAM_ORDERS = 5
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
# Cap, in nats, on a single word's evidence against a language, since it may be a name or a loanword.
_MAX_WORD_EVIDENCE = 6.0
_WORDS_AT_ONCE = 1024
_WORD_BYTES = ASCII_LETTERS | NON_ASCII
_RESULT_DDL = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"


class _WordCodePoints:
    """Lowercased code points and script ids of distinct words, each padded with a space on both sides."""

    def __init__(self, vocabulary: pa.Array):
        joined = (
            b" %b \n" % b" \n ".join(vocabulary.to_numpy(False))
            if len(vocabulary)
            else b""
        )
        code_points = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        self.offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        self.owners = offsets_to_parent_indices(self.offsets)
        script_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        letters = np.array(
            [
                point
                for point in np.flatnonzero(np.bincount(code_points))
                if chr(point).isalpha()
            ],
            int,
        )
        script_lookup[letters] = _OTHER_SCRIPT
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                script_lookup[letters[(letters >= first) & (letters <= last)]] = (
                    script_id
                )
        self.points = code_points
        self.scripts = script_lookup[code_points]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram order, yield the word indices and hashed features of n-grams that contain a letter."""
        hashes = np.zeros(len(self.points), np.uint64)
        has_letter = np.zeros(len(hashes), dtype=bool)
        in_word = np.ones(len(hashes), dtype=bool)
        for order in range(_NGRAM_ORDERS):
            last_chars = self.points[order:]
            hashes = (
                hashes[: len(last_chars)]
                ^ (hashes[: len(last_chars)] >> 32)
                ^ last_chars
            ) * GOLDEN_RATIO
            has_letter = has_letter[: len(last_chars)] | (
                self.scripts[order:] != _NO_LETTER
            )
            in_word = in_word[: len(last_chars)] & (last_chars != ord("\n"))
            starts = np.flatnonzero(has_letter & in_word)
            yield self.owners[starts], (hashes[starts] >> (64 - _FEATURE_BITS)).view(
                np.int64
            )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (by document count), n-gram log frequencies and script masks."""

    languages: list[str]
    log_priors: np.ndarray
    log_frequencies: np.ndarray
    writes: np.ndarray

    def word_scores(
        self, code_points: _WordCodePoints, mismatch_score: float
    ) -> np.ndarray:
        """Return word log-likelihoods relative to the best language, or ``mismatch_score`` on a script mismatch."""
        shape = (len(self.languages), len(code_points.offsets) - 1)
        scores = np.zeros(shape)
        n_letters = np.zeros(shape)
        for lang_idx, script_mask in enumerate(self.writes):
            n_letters[lang_idx] = np.bincount(
                code_points.owners, script_mask[code_points.scripts], shape[1]
            )
        is_candidate = n_letters == n_letters.max(axis=0)
        for word_ids, features in code_points.ngrams():
            for lang_idx in np.flatnonzero(n_letters.any(axis=1)):
                scores[lang_idx] += np.bincount(
                    word_ids, self.log_frequencies[lang_idx, features], shape[1]
                )
        scores = np.where(
            is_candidate, scores * n_letters.any(axis=0) / _NGRAM_ORDERS, -np.inf
        )
        return np.where(
            is_candidate,
            np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE),
            mismatch_score,
        )

    def identify(self, penalty: float, texts: pa.Array) -> tuple:
        words = split_words(texts, _WORD_BYTES)
        code_points = _WordCodePoints(words.vocabulary)
        n_letters = np.bincount(
            code_points.owners, code_points.scripts != _NO_LETTER, len(words.vocabulary)
        )
        # A script mismatch must cost more than switching to another language and back.
        scores = (
            self.word_scores(code_points, -2 * penalty - _MAX_WORD_EVIDENCE)
            if self.languages
            else None
        )
        results = []
        for text, (start, end) in zip(texts, pairwise(words.offsets)):
            word_ids = words.ids[start:end]
            letter_offsets = lengths_to_offsets(n_letters[word_ids])
            if not self.languages or not letter_offsets[-1]:
                results.append((UNDETERMINED, 0.0, []))
                continue
            span_starts, path, totals = viterbi_decode(
                scores, word_ids, self.log_priors, penalty
            )
            letters_per_lang = np.bincount(
                path, np.diff(letter_offsets[[*span_starts, len(word_ids)]])
            )
            top_lang = letters_per_lang.argmax()
            other_totals = np.delete(totals, path)
            confidence = np.exp(
                -np.logaddexp.reduce(np.append(other_totals - totals[path].max(), 0))
            )
            boundaries = (
                words.byte_starts[start + np.array(span_starts[1:], int)]
                - words.text_starts[len(results)]
            )
            spans = _to_code_point_spans(
                text.as_py(),
                boundaries,
                [self.languages[lang_idx] for lang_idx in path],
            )
            results.append(
                (
                    self.languages[top_lang],
                    confidence * letters_per_lang[top_lang] / letters_per_lang.sum(),
                    spans,
                )
            )
        return tuple(zip(*results))


def _to_code_point_spans(
    text: bytes, boundaries: np.ndarray, languages: list[str]
) -> list[tuple[int, int, str]]:
    """Convert the byte offsets of language switches to code point spans."""
    lengths = [
        len(text[start:end].decode(errors="replace"))
        for start, end in pairwise([0, *boundaries, len(text)])
    ]
    return [
        (*span, language)
        for span, language in zip(
            pairwise(lengths_to_offsets(lengths).tolist()), languages
        )
    ]


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, initial: np.ndarray, penalty: float
) -> tuple[list[int], list[int], np.ndarray]:
    """Find the Viterbi path over ``scores[:, word_ids]``, where each state change costs ``penalty``.

    Returns the start position and state of each span, and each state's total score with no state changes. A path stays
    in one state after its last change, so each trellis row can be computed as a running maximum. Words are processed
    in chunks; each pass over a chunk allows one more state change, until the scores converge.
    """
    end_scores = initial
    last_starts = np.zeros(len(initial), np.int64)
    totals = initial
    best_states, best_starts = [], []
    for offset in range(0, len(word_ids), _WORDS_AT_ONCE):
        sums = np.cumsum(scores[:, word_ids[offset : offset + _WORDS_AT_ONCE]], axis=1)
        entry_scores = np.repeat(
            np.maximum(end_scores, end_scores.max() - penalty if offset else -np.inf)[
                :, None
            ],
            sums.shape[1],
            1,
        )
        trellis = entry_scores + sums
        while True:
            best_scores = trellis.max(axis=0)
            entry_scores[:, 1:] = best_scores[:-1] - penalty - sums[:, :-1]
            running_max = np.maximum.accumulate(entry_scores, axis=1)
            trellis = running_max + sums
            if np.array_equal(trellis.max(axis=0), best_scores):
                break
        starts = np.empty(sums.shape, np.int64)
        starts[:, 0] = np.where(entry_scores[:, 0] > end_scores, offset, last_starts)
        starts[:, 1:] = np.where(
            running_max[:, 1:] > running_max[:, :-1],
            offset + np.arange(1, sums.shape[1]),
            0,
        )
        starts = np.maximum.accumulate(starts, axis=1)
        best_states.append(trellis.argmax(axis=0))
        best_starts.append(starts[best_states[-1], np.arange(sums.shape[1])])
        end_scores = trellis[:, -1]
        last_starts = starts[:, -1]
        totals = totals + sums[:, -1]

    best_states = np.concatenate(best_states)
    best_starts = np.concatenate(best_starts)
    span_starts, states = [len(word_ids)], []
    while span_starts[-1]:
        states.append(int(best_states[span_starts[-1] - 1]))
        span_starts.append(int(best_starts[span_starts[-1] - 1]))
    return span_starts[:0:-1], states[::-1], totals


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of every row with a non-null ``lang``.

    Counts are aggregated in Spark, and model size depends only on the number of languages. Exceeding
    :data:`MAX_LANGUAGES` raises an error. Languages whose texts contain no letters are excluded.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    ).dropna()
    doc_counts = dict(
        sorted(
            collect_small(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        )
    )
    languages = list(doc_counts)
    partial_counts = labelled.mapInArrow(
        partial(_count_features, languages), "slot BIGINT, count BIGINT"
    )
    total_counts = (
        partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES + _N_SCRIPTS))
    counts.ravel()[total_counts["slot"].to_numpy()] = total_counts["count"].to_numpy()

    has_features = counts.any(axis=1)
    ngram_counts = counts[has_features, :_N_FEATURES]
    script_counts = counts[has_features, _N_FEATURES:]
    priors = np.array(list(doc_counts.values()), float)[has_features]
    # Use one smoothing floor for all languages; otherwise unseen n-grams would favour the one with the least text.
    floor = 0.5 / ngram_counts.sum(axis=1).max(initial=1)
    return LanguageModel(
        [language for language, include in zip(languages, has_features) if include],
        np.log(priors / priors.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + floor).astype(
            np.float32
        ),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def _count_features(
    languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by ``slot``, the flat index of a (language, n-gram feature or script) pair."""
    counts = np.zeros((len(languages), _N_FEATURES + _N_SCRIPTS))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngram_counts, script_counts = np.split(
                counts[languages.index(language.as_py())], [_N_FEATURES]
            )
            for row_slice in iter_text_slices(texts):
                words = split_words(texts[row_slice], _WORD_BYTES)
                code_points = _WordCodePoints(words.vocabulary)
                word_counts = np.bincount(words.ids).astype(float)
                for word_ids, features in code_points.ngrams():
                    ngram_counts += np.bincount(
                        features, word_counts[word_ids], _N_FEATURES
                    )
                script_counts[1:] += np.bincount(
                    code_points.scripts, word_counts[code_points.owners], _N_SCRIPTS
                )[1:]
    slots = np.flatnonzero(counts)
    yield pa.record_batch(
        {"slot": slots, "count": counts.ravel()[slots].astype(np.int64)}
    )


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_spans``, ``lang_pred`` and ``score``, based only on each row's full text.

    Spans cover the text without gaps or overlaps, as end-exclusive code point ranges. ``lang_pred`` is the language
    whose spans contain the most letters, with ties broken by name. ``score`` is its fraction of the letters, reduced if
    a language with no span scores almost as well. Text in an unknown script is assigned the most frequent language.

    If the text is null or has no letters, or the model has no languages, the result is ``und``, score 0 and no spans.
    All rows and other columns are preserved; empty input returns an empty DataFrame.
    """
    if penalty <= 0:
        raise ValueError("A change of language must cost something.")
    model_bc = broadcast_model(docs.sparkSession, model)
    return docs.withColumns(
        apply_text_kernel(
            lambda texts: model_bc.value.identify(penalty, texts), _RESULT_DDL
        )
    )
