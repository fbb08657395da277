"""Credential detection and redaction.

Three fixed patterns match well-known formats. In addition, any value in a credential context is scored by
:class:`~paysieve.llm.guessing.PasswordStrengthEstimator`. This distinguishes real secrets from "the password is
required" and ``pwd=changeme`` without an allowlist, because corpus words and placeholders are easy to guess.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import ASCII_DIGITS, ASCII_LETTERS, NON_ASCII, split_words
from paysieve.llm.batches import apply_text_kernel, text_bytes, iter_text_slices
from paysieve.llm.guessing import MAX_PATTERN_CHARS, PasswordStrengthEstimator
from paysieve.operators.ordering import with_row_numbers
from paysieve.runtime import broadcast_model
from paysieve.sources.scratch import workspace

MIN_GUESS_BITS = 30.0
PLACEHOLDER = "[SECRET]"

# Maps each kind to (regex, minimum secret length). The "value" group captures the secret.
FIXED_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
KINDS = (*FIXED_PATTERNS, "credential")

# Keywords that indicate a credential, and patterns for the value that follows.
_CREDENTIAL_KEYWORDS = r"pass(?:word|wd|wort|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key"
_VALUE_PATTERN = (
    r"""(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s"']*[^\s"'.,;)]))"""
)
_CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_KEYWORDS})["']?(?:[ \t]*(?::=|=>|[:=])| (?:is|was)[: ])[ \t]*{_VALUE_PATTERN}""",
    rf"(?i:--(?:{_CREDENTIAL_KEYWORDS})|\bbearer|authorization: *basic) +{_VALUE_PATTERN}",
    r"://[^\s/:@]*:(?P<bare>[^\s/@]+)@",
)
# Template placeholders such as ${NAME}, {{name}}, <name>, [NAME] and $NAME.
_TEMPLATE_PATTERN = r"\$?\{+[\w .-]*\}+|<[\w -]*>|\[[A-Z_]+\]|\$[A-Z_]+"
# Must match every text that any fixed or context pattern can match.
_PREFILTER_PATTERN = rf"(?i:{_CREDENTIAL_KEYWORDS}|bearer|authorization)|://[^\s/:@]*:|AKIA|[0-9a-f]{{24}}"
_SLICES_PER_BATCH = 16
_SPANS_DDL = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value_start: BIGINT, guess_bits: DOUBLE>>"


class Secret(NamedTuple):
    """A detected span, with offsets in code points. The secret value runs from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float


def fit_strength_estimator(
    docs: DataFrame, n_words: int = 30_000, min_count: int = 5
) -> PasswordStrengthEstimator:
    """Fit a password strength estimator on the ``n_words`` most frequent alphabetic words across all of ``docs``."""
    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        _count_words, "word BINARY, uses BIGINT"
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    words = word_counts.withColumn(
        "word", F.expr("make_valid_utf8(string(word))")
    ).filter(F.col("word").rlike(r"^\p{L}+$"))
    with workspace(docs.sparkSession, "word-counts") as scratch:
        ranked_words = with_row_numbers(
            scratch.store(words.selectExpr("word", "-uses AS rarity")),
            [],
            ["rarity", "word"],
        )
        top_words = (
            ranked_words.filter(F.col("row_no") <= n_words)
            .select("row_no", "word")
            .toArrow()
        )
    return PasswordStrengthEstimator(
        word.lower() for word in top_words.sort_by("row_no")["word"].to_pylist()
    )


def with_secrets(
    docs: DataFrame,
    guesser: PasswordStrengthEstimator,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Add or replace ``secrets``: every :class:`Secret` in the row's full text, sorted by start and then kind.

    Each fixed pattern yields leftmost, non-overlapping matches; those below its minimum length are dropped. A value in
    a credential context is reported as ``credential`` if its estimated strength is at least ``min_bits``. Spans of
    different kinds may overlap.

    Null or empty text has no secrets. All rows and other columns are preserved, and empty input gives an empty result.
    """
    scan = partial(_scan_texts, broadcast_model(docs.sparkSession, guesser), min_bits)
    return docs.withColumns(
        apply_text_kernel(lambda texts: [scan(texts)], f"secrets {_SPANS_DDL}")
    )


def redact_secrets(
    docs: DataFrame,
    guesser: PasswordStrengthEstimator,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Replace each value :func:`with_secrets` detects in ``text`` with :data:`PLACEHOLDER`, preserving the rest."""
    scan = partial(_scan_texts, broadcast_model(docs.sparkSession, guesser), min_bits)

    def redact(texts: pa.Array) -> list:
        return [
            [
                _redact_text(_decode_text(text), secrets) if secrets else None
                for text, secrets in zip(texts, scan(texts))
            ]
        ]

    return docs.withColumn(
        "text",
        F.coalesce(apply_text_kernel(redact, "redacted STRING")["redacted"], "text"),
    )


def find_secrets(
    text: str, guesser: PasswordStrengthEstimator, min_bits: float = MIN_GUESS_BITS
) -> list[Secret]:
    secrets = {
        Secret(kind, *match.span(), match.start("value"), guesser.bits(match["value"]))
        for kind, (pattern, min_length) in FIXED_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    }
    for context_pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(context_pattern, text, re.ASCII):
            value, (start, end) = match[match.lastgroup], match.span(match.lastgroup)
            if (
                not re.fullmatch(_TEMPLATE_PATTERN, value)
                and (bits := guesser.bits(value)) >= min_bits
            ):
                secrets.add(Secret("credential", start, end, start, bits))
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")


def _scan_texts(
    guesser: Broadcast, min_bits: float, texts: pa.Array
) -> list[list[Secret]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        (
            find_secrets(_decode_text(text), guesser.value, min_bits)
            if is_candidate
            else []
        )
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not parts:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice_words(texts: pa.Array) -> pa.Table:
        words = split_words(texts, ASCII_LETTERS | ASCII_DIGITS | NON_ASCII, lower=True)
        counts = pa.table(
            {"word": words.vocabulary.cast(pa.binary()), "uses": np.bincount(words.ids)}
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(counts["word"]), MAX_PATTERN_CHARS)
        )

    slice_counts = (
        count_slice_words(batch["text"][rows])
        for batch in batches
        for rows in iter_text_slices(batch["text"])
    )
    for count_tables in batched(slice_counts, _SLICES_PER_BATCH):
        totals = (
            pa.concat_tables(count_tables)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from totals.rename_columns({"uses_sum": "uses"}).to_batches()
