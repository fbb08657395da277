"""Rule-based document quality checks, with rejection of hosts that have a high failure rate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    TokenizedTexts,
    byte_lookup_table,
    flatten_binary_array,
    factorize_rows,
    offsets_to_parent_indices,
    split_words,
    sum_by_item,
)
from paysieve.llm.batches import apply_text_kernel
from paysieve.operators.skew import salt_column, explode_salts
from paysieve.runtime import MAX_BROADCAST_ROWS
from paysieve.sources.scratch import materialize

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_UTF8_START_BYTES = ~byte_lookup_table(bytes(range(0x80, 0xC0)))
_REPEAT_NGRAM_SIZE = 3
_METRICS_DDL = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, n_lines BIGINT"
# An optional scheme, user and "www.", then the host, which ends at a port, path, query or fragment.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_dup_line_share: float = 0.7
    max_mean_word_chars: float = 20.0
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Compute text metrics for each row, apply the rules, and join in its host's failure rate.

    Words are split on ASCII whitespace. In addition to ``doc_id``, each output row has:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines`` (non-blank),
      ``n_dup_lines`` (non-blank lines that repeat an earlier one) and ``n_repeat_words`` (words in a repeated trigram);
    - ``base_failed`` if the text is too short or too repetitive, and ``failed`` if it violates any rule;
    - ``host``, the domain in the ``origin`` column (a URL, a host or a plain name), and ``host_failure_rate``;
    - ``kept`` if both the document and its host pass.

    Host failure rates are smoothed with a beta prior fitted to all hosts, so a small host is not rejected because of
    a few documents. Null text has no words and fails. Rows without a host get a null rate and skip the host check. All
    rows are counted and returned regardless of id. Other columns are ignored; empty input returns an empty DataFrame.
    """
    df = docs.select("doc_id", "text", _extract_host(F.col(origin)).alias("host"))
    metrics = df.withColumns(
        apply_text_kernel(_compute_text_metrics, _METRICS_DDL)
    ).drop("text")
    rule_results = materialize(
        metrics.withColumns(_failure_conditions(rules)), "quality-measures"
    )

    salted = rule_results.select("*", salt_column(rule_results, "doc_id"))
    count_exprs = [
        F.count("*").alias("n_documents"),
        F.count_if("failed").alias("n_failed"),
    ]
    host_stats = (
        salted.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(*count_exprs, F.collect_set("salt").alias("salts"))
    )
    host_stats = materialize(host_stats, "quality-hosts")
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    host_rates = host_stats.select(
        "host", "salts", smoothed_rate.alias("host_failure_rate")
    )
    if host_stats.count() <= MAX_BROADCAST_ROWS:
        joined = rule_results.join(
            F.broadcast(host_rates.drop("salts")), "host", "left"
        )
    else:
        joined = salted.join(explode_salts(host_rates), ["host", "salt"], "left")
    host_failed = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return joined.select(
        *rule_results.columns,
        "host_failure_rate",
        (~F.col("failed") & ~host_failed).alias("kept"),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates (``n_failed`` / ``n_documents``) by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. The variance of the rates is corrected
    for the binomial sampling noise of small hosts.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_weight, max_weight = _PRIOR_WEIGHTS
    between_host_var = (
        (variance - mean * (1 - mean) * noise) / (1 - noise) if noise < 1 else 0.0
    )
    weight = (
        mean * (1 - mean) / between_host_var - 1 if between_host_var > 0 else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _extract_host(origin: Column) -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(origin.cast("string"))), _HOST_PATTERN, 1),
        F.lit(""),
    )


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    other_failed = (
        (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_dup_line_share * F.col("n_lines"))
        | (F.col("word_chars") > rules.max_mean_word_chars * n_words)
    )
    return {"base_failed": base_failed, "failed": base_failed | other_failed}


def _compute_text_metrics(texts: pa.Array) -> tuple:
    words = split_words(texts)
    vocab_bytes, offsets = flatten_binary_array(words.vocabulary)
    word_chars, n_symbols = (
        sum_by_item(sum_by_item(lookup[vocab_bytes], offsets)[words.ids], words.offsets)
        for lookup in (_UTF8_START_BYTES, _SYMBOLS)
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    n_dup_lines = n_lines - [len(set(lines)) for lines in lines_by_text]
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    columns = [
        offsets_to_parent_indices(words.offsets)[starts],
        *(words.ids[starts + k] for k in range(_REPEAT_NGRAM_SIZE)),
    ]
    ngram_ids = factorize_rows(np.column_stack(columns))
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(words.ids), dtype=bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return sum_by_item(in_repeated_ngram, words.offsets)
