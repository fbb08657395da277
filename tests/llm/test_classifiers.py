"""Held-out accuracy tests for the compression classifiers. The insults and low-quality texts are synthetic."""

from random import Random
from string import ascii_lowercase

import pytest

from paysieve.llm import queries
from paysieve.llm.calibration import SampleLimits, sample_labelled
from paysieve.llm.inputs import read_table
from paysieve.llm.quality_classifier import fit_quality, with_quality
from paysieve.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    make_text,
    words,
    write_tables,
)
from tests.support import assert_same_rows, roc_auc

INSULTS = ["grubwit", "snivelpox", "dreckmonger", "blatherhog"]


def insulting(seed: int, ending: str = "") -> str:
    """Generate neutral text with three insults inserted, one of them as part of a compound word."""
    rng, tokens = Random(seed), words(100, seed)
    for insult, suffix in zip(rng.sample(INSULTS, 3), ["", "", tokens[0]]):
        tokens.insert(rng.randrange(100), insult + suffix + ending)
    return " ".join(tokens)


def make_text_with_passages(seed: int, *passages: str) -> str:
    rng, tokens = Random(seed), words(100, seed)
    for passage in passages:
        tokens.insert(rng.randrange(100), passage)
    return " ".join(tokens)


def junk(seed: int) -> str:
    tokens = words(100, seed)
    return ["### ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)][
        seed % 3
    ]


def make_labelled_documents(spark, positives: list[str], negatives: list[str]):
    labels = [
        (doc_id, int(doc_id < len(positives)))
        for doc_id in range(len(positives + negatives))
    ]
    labels += [labels[0], (None, 1), (1, None), (2, 7), (10**6, 1)]
    return make_documents(spark, positives + negatives), create_local_df(
        spark, labels, "doc_id BIGINT, label INT"
    )


def collect_scores(scored) -> list[float]:
    return [
        row.score
        for row in scored.select("doc_id", "score").orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(
        *make_labelled_documents(
            spark,
            [*map(insulting, range(40))],
            [make_text(100, seed) for seed in range(40, 400)],
        )
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(
        *make_labelled_documents(
            spark,
            [make_text(100, seed) for seed in range(300)],
            [*map(junk, range(300, 390))],
        )
    )


def test_detects_toxic_passages_at_any_position_and_in_unseen_forms(spark, toxicity):
    inflected = insulting(1001, ending="ish!").upper()
    toxic_texts = [insulting(1000), inflected, f"{LONG_TEXT} {insulting(1002)}"]
    docs = make_documents(
        spark, [*toxic_texts, make_text(100, 1003), LONG_TEXT, junk(1), "", None]
    )
    assert [
        score >= 0.3 for score in collect_scores(with_toxicity(docs, toxicity))
    ] == [True] * 3 + [False] * 5
    assert collect_sorted_ids(drop_toxic(docs, toxicity)) == [3, 4, 5, 6, 7]


def test_learns_toxic_stem_from_unique_inflections(spark):
    def make_inflected_text(seed: int) -> str:
        endings = (
            "".join(Random(3 * seed + i).choices(ascii_lowercase, k=4))
            for i in range(3)
        )
        return make_text_with_passages(
            seed, *(f"grubwit{ending}" for ending in endings)
        )

    model = fit_toxicity(
        *make_labelled_documents(
            spark,
            [*map(make_inflected_text, range(12))],
            [make_text(100, seed) for seed in range(12, 200)],
        )
    )
    docs = make_documents(
        spark,
        [
            *map(make_inflected_text, range(1000, 1005)),
            *(make_text(100, seed) for seed in range(1005, 1030)),
        ],
    )
    assert collect_sorted_ids(drop_toxic(docs, model)) == sorted(range(5, 30), key=str)


def test_detects_toxic_phrases_made_of_benign_words(spark):
    def make_toxic_text(seed: int) -> str:
        return make_text_with_passages(seed, "Kick rocks!", "pound sand", "drop dead")

    def make_benign_text(seed: int) -> str:
        return make_text_with_passages(
            seed, "rocks kick ba", "sand pound ko", "dead drop mi"
        )

    model = fit_toxicity(
        *make_labelled_documents(
            spark,
            [*map(make_toxic_text, range(40))],
            [*map(make_benign_text, range(40, 400))],
        )
    )
    docs = make_documents(
        spark,
        [
            make_toxic_text(1000),
            f"{LONG_TEXT} {make_toxic_text(1001)}",
            make_benign_text(1002),
            "kick",
            "rocks pound",
            "sand",
        ],
    )
    assert collect_sorted_ids(drop_toxic(docs.coalesce(1), model)) == [2, 3, 4, 5]


def test_quality_score_uses_full_text(spark, quality):
    junk_with_clean_prefix = " ".join([make_text(400), *map(junk, range(90))])
    docs = make_documents(
        spark,
        [
            make_text(100, 1000),
            LONG_TEXT,
            *map(junk, range(1001, 1004)),
            junk_with_clean_prefix,
        ],
    )
    assert [score >= 0.3 for score in collect_scores(with_quality(docs, quality))] == [
        True
    ] * 2 + [False] * 4


def test_edge_case_rows_get_valid_probabilities(spark, toxicity, quality):
    docs = make_edge_case_documents(spark)
    for scored in (with_toxicity(docs, toxicity), with_quality(docs, quality)):
        rows = scored.select("doc_id", "score").collect()
        assert scored.columns == docs.columns and collect_sorted_ids(
            rows
        ) == collect_sorted_ids(EDGE_CASE_ROWS)
        assert (
            all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
        )
    assert_same_rows(
        drop_toxic(docs, toxicity).select("doc_id", "score"),
        docs.select("doc_id", "score"),
    )


@pytest.mark.parametrize(
    "fit, apply", [(fit_toxicity, with_toxicity), (fit_quality, with_quality)]
)
def test_fit_handles_tiny_training_sets(spark, fit, apply):
    def fit_and_score(positives: list, negatives: list) -> list[float]:
        return collect_scores(
            apply(
                make_documents(spark, [None, make_text(30)]),
                fit(*make_labelled_documents(spark, positives, negatives)),
            )
        )

    assert fit_and_score([], [make_text(9)]) == [0, 0] and fit_and_score(
        [make_text(9), ""], []
    ) == [1, 1]
    assert all(0 < score < 1 for score in fit_and_score([None], [make_text(9)]))


def test_sample_respects_limits_keeps_full_texts_and_deduplicates(spark):
    duplicates = [f"{make_text(60)} {i % 50}" for i in range(200)]
    negatives = [make_text(60, seed) for seed in range(1, 200)]
    sample = sample_labelled(
        *make_labelled_documents(spark, [*duplicates, LONG_TEXT], negatives),
        SampleLimits(rows=100, bytes=5000),
    )
    sampled_negatives = sample.texts.filter(sample.labels == 0).to_pylist()
    assert sample.labels.sum() == 1 and sample.base_rate == pytest.approx(
        51 / 250, abs=0.01
    )
    assert 4500 < sum(map(len, sampled_negatives)) <= 5000 and {
        text.decode() for text in sampled_negatives
    } <= set(negatives)


@pytest.mark.parametrize(
    "query, label, least_accuracy, least_auc",
    [
        (queries.toxicity_scores, "toxic", 0.92, 0.75),
        (queries.quality_scores, "quality", 0.95, 0.9),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, medium_tables, query, label, least_accuracy, least_auc
):
    scored = query(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toArrow().to_pandas()
    assert (held_out.predicted == (held_out.score >= 0.3)).all()
    assert (held_out.predicted == held_out[label]).mean() >= least_accuracy
    assert roc_auc(held_out[label], held_out.score) >= least_auc


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_tables, tmp_path, query
):
    baseline = query(spark, small_tables).toArrow()
    held_out_ids = set(baseline.filter(baseline["held_out"])["doc_id"].to_pylist())
    docs = [
        (row.doc_id, row.text, None, "other", 0)
        for row in read_table(spark, small_tables, "documents").collect()
    ]
    label_rows = read_table(spark, small_tables, "labels").collect()
    flipped = [
        (doc_id, *(1 - label if doc_id in held_out_ids else label for label in labels))
        for doc_id, *labels in label_rows
    ]
    assert_same_rows(
        query(
            spark, write_tables(spark, tmp_path, documents=docs[::-1], labels=flipped)
        ),
        baseline,
    )
