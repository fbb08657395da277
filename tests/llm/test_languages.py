"""Tests for Viterbi decoding against the standard recurrence, and for span detection on synthetic languages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import languages, queries
from paysieve.llm.inputs import read_table
from paysieve.llm.languages import viterbi_decode, fit_language_model, with_languages
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    words,
)

SYLLABLES = {
    "aa": "ba ko mi ru te lo",
    "bb": "sch ung äu ßt kei tz",
    "cc": "да ко ми ру те ло",
    "dd": "猫 犬 山 川 日 本",
}


def make_language_text(language: str, n_words: int, seed: int = 1000) -> str:
    return " ".join(words(n_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(6)
    ]
    rows += [
        (make_language_text("aa", 200), "aa"),
        (make_language_text("bb", 5000), None),
        (None, "aa"),
        ("123", "no letters"),
    ]
    return fit_language_model(create_local_df(spark, rows, "text STRING, lang STRING"))


@given(
    st.integers(0, 10**6),
    st.integers(1, 4),
    st.integers(1, 60),
    st.sampled_from([0.5, 3.0, 9.0]),
    st.booleans(),
)
@settings(deadline=None, max_examples=300)
def test_viterbi_path_score_matches_reference_recurrence(
    seed, n_states, n_words, penalty, with_ties
):
    rng = np.random.default_rng(seed)
    scores = -rng.uniform(0, 4, (n_states, n_words + 1)).round(0 if with_ties else 9)
    initial, scores = scores[:, 0], scores[:, 1:]
    best_scores = initial + scores[:, 0]
    for word_scores in scores.T[1:]:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(languages, "_WORDS_AT_ONCE", 7)
        span_starts, states, _ = viterbi_decode(
            scores, np.arange(n_words), initial, penalty
        )
    path = np.repeat(states, np.diff([*span_starts, n_words]))
    path_score = (
        initial[path[0]]
        + scores[path, np.arange(n_words)].sum()
        - penalty * (len(states) - 1)
    )
    assert path_score == pytest.approx(best_scores.max())


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = {
        "aa": make_language_text("aa", 30),
        "bb": make_language_text("bb", 3000).upper(),
        "cc": "ми…",
        "dd": make_language_text("dd", 10),
    }
    row = with_languages(
        make_documents(spark, [" ".join(segments.values())]), model
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end].strip()) for span in row.lang_spans
    ] == list(segments.items())
    assert row.lang_pred == "bb" and 0.95 < row.score < 1


def test_single_loanword_does_not_trigger_language_switch(spark, model):
    row = with_languages(
        make_documents(
            spark,
            [f"{make_language_text('aa', 20)} schungtz {make_language_text('aa', 20)}"],
        ),
        model,
    ).first()
    assert list(map(tuple, row.lang_spans)) == [(0, len(row.text), "aa")]


def test_handles_texts_without_letters_or_in_unknown_scripts(spark, model):
    rows = (
        with_languages(
            make_documents(spark, [None, "", "12 — 3 🙂 ²", "שלום", "ко"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [(row.lang_pred, row.score, row.lang_spans) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert (
        rows[3].lang_pred == "aa"
        and rows[3].score < 0.4
        and rows[4].lang_pred == "cc"
        and rows[4].score > 0.99
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = (
        with_languages(docs, fit_language_model(docs))
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert collect_sorted_ids(rows) == collect_sorted_ids(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert collect_sorted_ids([row for row in rows if row.lang_pred == "und"]) == [
        0,
        1,
        2,
        4,
        8,
        None,
    ]
    assert {
        row.lang_pred
        for row in with_languages(docs, fit_language_model(docs.limit(0))).collect()
    } == {"und"}


def test_held_out_accuracy_on_sample_tables(spark, medium_tables):
    labels = read_table(spark, medium_tables, "documents").select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, medium_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
