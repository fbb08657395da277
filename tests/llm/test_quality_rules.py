"""Tests for document quality metrics and host filtering with a fitted prior. All hosts are synthetic."""

import numpy as np
import pytest
from pytest import approx

from paysieve.llm import quality_rules
from paysieve.llm.quality_rules import apply_quality_rules, fit_beta_prior
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_ids,
    make_edge_case_documents,
)

VALID_WORDS = [f"word{i}" for i in range(60)]
HOSTS_DDL = "n_documents BIGINT, n_failed BIGINT"


def collect_quality_results(spark, rows: list[tuple]) -> list:
    docs_df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id BIGINT, text STRING, source STRING",
    )
    return apply_quality_rules(docs_df).orderBy("doc_id").collect()


def test_quality_metrics_match_expected_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "é🙂 <b> #\x1c": (2, 8, 3, 0, 0),
        "a b\n \n \na b\na b \nA b": (8, 8, 0, 1, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "x x x": (3, 3, 0, 0, 0),
    }
    rows = collect_quality_results(spark, [(text, "host") for text in cases])
    actual = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ]
    assert actual == list(cases.values())


def test_rules_at_threshold_boundaries(spark):
    word_lists = [
        VALID_WORDS[:49],
        VALID_WORDS[:50],
        VALID_WORDS[:45] + VALID_WORDS[:15],
        VALID_WORDS[:44] + VALID_WORDS[:16],
        [f"{word}|" for word in VALID_WORDS],
    ]
    rows = collect_quality_results(
        spark, [(" ".join(words), None) for words in word_lists]
    )
    assert [row.base_failed for row in rows] == [True, False, False, True, False]
    assert [row.kept for row in rows] == [False, True, True, False, False]


def test_recovers_beta_prior_from_noisy_host_counts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        create_local_df(spark, [*host_counts, (10**9, 10**9)], HOSTS_DDL)
    ) == approx((2, 8), rel=0.1)


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_rejects_valid_documents_from_low_quality_host_unless_sample_is_small(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_ROWS", broadcast_limit)

    def make_host_rows(source: str, n_valid: int, n_invalid: int) -> list[tuple]:
        return [(" ".join(VALID_WORDS), source)] * n_valid + [
            ("too short", source)
        ] * n_invalid

    rows = (
        make_host_rows("HTTPS://www.Spam.example:8080/a?b", 3, 40)
        + make_host_rows("spam.example", 2, 40)
        + make_host_rows("tiny.example", 1, 2)
    )
    rows = collect_quality_results(
        spark,
        rows
        + [row for i in range(30) for row in make_host_rows(f"site{i}.example", 18, 2)],
    )
    host_results = {
        (row.host, row.kept)
        for row in rows
        if not row.failed and not row.host.startswith("site")
    }
    assert host_results == {("spam.example", False), ("tiny.example", True)}
    assert sum(row.kept for row in rows) == 1 + 30 * 18
    failure_rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        0.1
        < failure_rates["site0.example"]
        < failure_rates["tiny.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 80 / 85
    )


def test_evaluates_all_edge_case_rows(spark):
    rows = apply_quality_rules(make_edge_case_documents(spark)).collect()
    assert collect_sorted_ids(rows) == collect_sorted_ids(EDGE_CASE_ROWS) and all(
        row.kept in (True, False) for row in rows
    )
    assert [
        (row.host_failure_rate, row.kept) for row in rows if row.doc_id == -(2**62)
    ] == [(None, True)]
    assert max(row.n_words for row in rows) == 450_000
