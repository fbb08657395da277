"""Tests for radix sorting and substring deduplication against brute-force sliding-window implementations."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import repeats, segments
from paysieve.llm.repeats import remove_duplicate_substrings
from paysieve.llm.segments import Segments, split_into_segments
from paysieve.llm.suffixes import group_by_prefix
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    make_text,
)

NO_KEYS = np.zeros(0, np.uint64)
small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=150).map(bytes)


@given(small_alphabet_bytes, st.integers(1, 20))
@settings(deadline=None)
def test_group_by_prefix_returns_sorted_duplicate_windows(text, depth):
    text *= 2
    starts = np.arange(max(len(text) - depth + 1, 0))
    duplicate_starts, first_in_group = group_by_prefix(
        np.frombuffer(text + bytes(8), np.uint8), starts, depth
    )
    counts = Counter(text[start : start + depth] for start in starts)
    actual = [text[start : start + depth] for start in duplicate_starts]
    assert actual == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert [
        window for window, is_first in zip(actual, first_in_group) if is_first
    ] == sorted(set(actual))


def make_text_batch(texts: list[bytes], ids: list[int] | None = None) -> pa.RecordBatch:
    doc_ids = np.array(ids or range(len(texts)), np.int64)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "variant": np.zeros_like(doc_ids),
            "text": pa.array(texts, pa.binary()),
        }
    )


def iter_windows(batch: Segments):
    for header, segment_bytes, key in zip(batch.headers, batch.text, batch.keys()):
        for offset in range(header["n_windows"]):
            yield header["doc_id"], header["start"] + offset, bytes(
                segment_bytes[offset : offset + batch.window]
            ), key


@given(st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 30), st.booleans())
@settings(deadline=None)
def test_segments_cover_each_window_once_with_content_based_key(
    texts, window, use_hot_keys
):
    def extract_windows(hot_keys: np.ndarray) -> list[tuple]:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(segments, "_BYTES_AT_ONCE", 64)
            batches = list(
                split_into_segments(make_text_batch(texts), window, hot_keys)
            )
        return [
            row
            for batch in batches
            for row in iter_windows(Segments.unpack(window, batch.pack()))
        ]

    actual = extract_windows(
        np.unique(np.array([key for *_, key in extract_windows(NO_KEYS)], np.uint64))[
            ::2
        ]
        if use_hot_keys
        else NO_KEYS
    )
    assert [row[:3] for row in actual] == [
        (doc_id, start, text[start : start + window])
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert len({row[2:] for row in actual}) == len({row[2] for row in actual})


def test_deduplicates_identical_texts_and_rows_before_shuffle():
    def count_remaining_segments(ids: list[int]) -> int:
        batch = make_text_batch([make_text(100).encode()] * len(ids), ids)
        return len(
            Segments.concatenate(list(split_into_segments(batch, 50, NO_KEYS)))
            .distinct()
            .settle()[1]
        )

    assert (
        count_remaining_segments([*range(200)])
        == count_remaining_segments([7] * 200)
        == count_remaining_segments([7])
    )


def remove_repeats_by_brute_force(texts: list[str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        substrings, removal_mask = [
            text[start : start + window] for start in range(len(text) - window + 1)
        ], [False] * len(text)
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + window] = [True] * window
        seen.update(substrings)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in removed_runs],
                kept_bytes,
            )
        )
    return rows


@pytest.mark.parametrize(
    "window, limits",
    [
        (50, {}),
        (7, {}),
        (
            50,
            {
                "TASK_BYTES": 6000,
                "FAN_OUT": 3,
                "BUFFER_SEGMENTS": 1,
                "HOT_PROBE_EVERY": 1,
                "HOT_SEGMENTS": 5,
            },
        ),
    ],
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, window, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    rng = Random(0)
    passage = make_text(40, seed=1).replace("a", "ä")
    texts = [
        f"{make_text(20, 10 + i)} {passage[rng.randrange(60) :]} {make_text(20, 500 + i)}"
        for i in range(70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[make_text(60, seed=2)] * 40,
        "Q" * 49,
        "Q" * 49,
        "R" * 50,
        "R" * 51,
        "S" * 200,
    ]
    texts = [*rng.sample(texts, len(texts)), "T" * 30, "U" * 30, "T" * 30 + "U" * 30]
    rows = (
        remove_duplicate_substrings(make_documents(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in rows
    ]
    assert actual == remove_repeats_by_brute_force(texts, window)


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    passage = "0123456789" * 6
    _, long_row = (
        remove_duplicate_substrings(
            make_documents(spark, [passage, LONG_TEXT + passage])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert long_row.kept_bytes == LONG_TEXT.encode()


def test_preserves_edge_case_rows(spark):
    result = remove_duplicate_substrings(make_edge_case_documents(spark)).collect()
    assert collect_sorted_ids(result) == collect_sorted_ids(EDGE_CASE_ROWS) and all(
        len(row.kept_bytes) == row.n_bytes for row in result
    )


def test_rows_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (1, "abcd"),
        (2, "-abcd-"),
        (2, "-abcd-"),
        (2, "wxyz"),
        (2, "wxyz+abcd"),
        (3, "=wxyz"),
        (None, "abcd"),
    ]
    result = remove_duplicate_substrings(
        create_local_df(spark, rows, "doc_id INT, text STRING"), 4
    ).collect()
    assert sorted(row.kept_bytes for row in result) == [
        b"--",
        b"--",
        b"=",
        b"abcd",
        b"abcd",
        b"wxyz",
        b"wxyz+",
    ]
