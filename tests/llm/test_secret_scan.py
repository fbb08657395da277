"""Tests for password strength estimation and secret scanning. All credentials are synthetic."""

import math
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm.guessing import (
    MAX_BITS,
    SEGMENT_PENALTY_BITS,
    PasswordStrengthEstimator,
    brute_force_bits,
)
from paysieve.llm.secret_scan import (
    fit_strength_estimator,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import LONG_TEXT, make_documents, make_edge_case_documents
from tests.support import assert_same_rows

GUESSER = PasswordStrengthEstimator(["summer", "horse", "staple"])
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "9f3b7c1e5a8d2046fb91c7e3"


@given(
    st.lists(
        st.sampled_from("horse P@ss 1999 12.05. qwe rt x 7 aa é !".split()), max_size=6
    )
)
@settings(deadline=None)
def test_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)

    @cache
    def min_cost(start: int) -> float:
        brute_force_costs = [
            (end, sum(map(brute_force_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        pattern_costs = (
            [match[1:] for match in GUESSER.patterns(value, start)]
            if brute_force_costs
            else []
        )
        return min(
            (
                SEGMENT_PENALTY_BITS + cost + min_cost(end)
                for end, cost in brute_force_costs + pattern_costs
            ),
            default=0.0,
        )

    bits, segments = GUESSER.segment(value)
    assert (
        bits == pytest.approx(min_cost(0))
        and "".join(text for _, text in segments) == value
    )


def test_each_pattern_is_recognized():
    segments = {
        "word": "Summ3r",
        "date": "24.12.1987",
        "brute_force": "k#8Lz",
        "walk": "1qaz",
        "repeat": "hmhmhm",
    }
    assert GUESSER.segment("".join(segments.values()))[1] == list(segments.items())


def test_scores_megabyte_values_and_rates_repeated_characters_as_weak():
    assert GUESSER.bits("x" * 5_000_000) == pytest.approx(
        SEGMENT_PENALTY_BITS + math.log2(26 * 5_000_000)
    )
    assert GUESSER.bits("x" * 5_000_000 + HEX) > 100
    assert GUESSER.segment(LONG_TEXT.replace(" ", "")) == (MAX_BITS, [])


def spans(
    spark, texts: list[str | None], estimator: PasswordStrengthEstimator = GUESSER
) -> list[list[tuple[str, str]]]:
    rows = (
        with_secrets(make_documents(spark, texts), estimator)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets]
        for row in rows
    ]


def test_fixed_patterns_and_minimum_lengths(spark):
    cases = {
        "🙂é ApiKey\" : 'aaaaaa' x": [("assign", "ApiKey\" : 'aaaaaa")],
        "token=aaaaa": [],
        "toKen=aaaaaa paſswd=aaaaaa": [],
        "token\t=aaaaaa": [],
        "token=token = aaaaaa": [],
        f"x{ACCESS_KEY}z {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"{HEX[:-1]} {HEX.upper()} g{HEX}0g": [("hex", f"{HEX}0")],
        f"secret={HEX}": [
            ("assign", f"secret={HEX}"),
            ("hex", HEX),
            ("credential", HEX),
        ],
        None: [],
    }
    assert spans(spark, list(cases)) == list(cases.values())


def test_flags_only_strong_values_in_credential_contexts(spark):
    contexts = [
        "pwd: {}",
        "The passphrase is {}.",
        "postgres://app:{}@db.example",
        "--password {}",
        "Bearer {}",
    ]
    strong_value, weak_values = "k#8Lz!q2Vw", [
        "changeme",
        "Summer2024",
        "qwerty123",
        "xxxxxxxxxxxx",
        "${DB_SECRET_77}",
        "required",
    ]
    assert spans(spark, [context.format(strong_value) for context in contexts]) == [
        [("credential", strong_value)]
    ] * len(contexts)
    assert not any(
        spans(
            spark,
            [
                strong_value,
                *(
                    context.format(value)
                    for context in contexts
                    for value in weak_values
                ),
            ],
        )
    )


def test_fitted_estimator_treats_corpus_words_as_weak(spark):
    sentence = "Das Passwort: erforderlich"
    assert spans(spark, [sentence]) == [[("credential", "erforderlich")]]
    estimator = fit_strength_estimator(
        make_documents(spark, [f"Erforderlich, {HEX}"] * 5 + [None])
    )
    assert spans(spark, [sentence], estimator) == [[]] and HEX not in estimator.ranks


def test_redaction_replaces_values_and_leaves_no_detectable_secrets(spark):
    texts = [
        f'é token = "{HEX}" and {ACCESS_KEY}',
        f"{LONG_TEXT} pwd=k#8Lz!q2Vw",
        "password=aaaaaa",
    ]
    redacted = [
        row.text
        for row in redact_secrets(make_documents(spark, texts), GUESSER)
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted == [
        'é token = "[SECRET]" and [SECRET]',
        f"{LONG_TEXT} pwd=[SECRET]",
        "password=[SECRET]",
    ]
    assert not any(spans(spark, redacted))


def test_redacts_only_hex_string_in_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    estimator = fit_strength_estimator(docs_df)
    assert_same_rows(
        redact_secrets(docs_df, estimator),
        docs_df.withColumn("text", F.expr("if(doc_id = 6, '[SECRET]', text)")),
    )
    assert (
        with_secrets(docs_df, estimator).agg(F.sum(F.size("secrets"))).first()[0] == 1
    )
