"""Tests for suffix arrays and benchmark matching against brute-force reference implementations."""

import re
import tracemalloc
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import decontamination
from paysieve.llm.arrays import split_words
from paysieve.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    find_longest_matches,
)
from paysieve.llm.suffixes import SuffixArray
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    make_text,
    words,
)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


@given(st.lists(st.integers(0, 3), max_size=120), st.integers(1, 130))
@settings(deadline=None)
def test_suffixes_are_sorted_up_to_depth(tokens, depth):
    tokens = [*tokens, 0]
    order = SuffixArray(np.array(tokens), depth).order.tolist()
    prefixes = [
        tokens[start : min(start + depth, tokens.index(0, start) + 1)]
        for start in order
    ]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def matches_by_brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_tokens, matches = split(text), set()
    for item_id, item_tokens in (
        (str(item_id), split(item)) for item_id, item in items
    ):
        for start in range(len(doc_tokens)):
            for item_start in range(len(item_tokens)):
                pairs = enumerate(
                    zip(
                        [*doc_tokens[start : start + len(item_tokens)], 0],
                        [*item_tokens[item_start:], 1],
                    )
                )
                length = next(
                    i for i, (doc_token, item_token) in pairs if doc_token != item_token
                )
                if length >= min(window, len(item_tokens)):
                    matches.add((start, start + length, item_id))
    maximal = [
        m
        for m in matches
        if not any(
            o != m and o[2] == m[2] and o[0] <= m[0] and m[1] <= o[1] for o in matches
        )
    ]
    return (
        len(doc_tokens),
        sorted(maximal),
        len({i for start, end, _ in matches for i in range(start, end)}),
    )


@pytest.mark.parametrize("window, block_bytes", [(10, 1 << 20), (3, 300)])
def test_matches_equal_brute_force(spark, monkeypatch, window, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = Random(0)
    long_items = [words(25, seed) for seed in range(4)]
    items = [
        *enumerate(map(" ".join, long_items), 8),
        (1, "Short, one!"),
        (2, None),
        (3, "?!"),
        (4, "la " * 12),
    ]
    items += [items[0], (5, "É 猫")]
    texts = [
        *EDGE_CASE_TEXTS,
        "SHORT\none",
        "short",
        "one",
        "la " * 30,
        "la " * 9,
        "é 猫",
        "É-猫",
    ]
    for i in range(40):
        excerpts = [
            item[rng.randrange(12) :][: rng.randint(8, 25)]
            for item in rng.choices(long_items, k=2)
        ]
        texts.append(
            f"{make_text(i % 5, 100 + i)} {', '.join(excerpts[0]).upper()} {' '.join(excerpts[1])}"
        )
    rows = (
        find_benchmark_matches(
            make_documents(spark, texts), make_benchmark(spark, items), window
        )
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_words, [tuple(match)[:3] for match in row.matches], row.n_hit)
        for row in rows
    ]
    assert actual == [matches_by_brute_force(text, items, window) for text in texts]


def test_finds_longest_match_per_item_across_shards(spark):
    item = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(excerpt)
        for excerpt in (item[:12], ["x", "y", *item[5:25]], item[:9], item[10:])
    ]
    longest = find_longest_matches(
        make_documents(spark, texts),
        make_benchmark(spark, [(7, " ".join(item)), (8, "absent")]),
    )
    assert list(map(tuple, longest.collect())) == [("7", 20, 1, 2, 5)]


def test_edge_case_rows_are_kept_unless_contaminated(spark):
    docs = make_edge_case_documents(spark)
    items = make_benchmark(
        spark, [(None, " ".join(LONG_TEXT.split()[-10:])), (1, None)]
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted_ids(
        clean_docs
    ) == collect_sorted_ids(EDGE_CASE_ROWS[:-1])
    assert collect_sorted_ids(
        drop_contaminated(docs, make_benchmark(spark, []))
    ) == collect_sorted_ids(EDGE_CASE_ROWS)
    hits = find_benchmark_matches(docs, items).filter("n_hit > 0").collect()
    assert [(row.doc_id, row.n_hit, row.matches[0].item_id) for row in hits] == [
        (50, 10, "")
    ]


def test_peak_memory_is_bounded_on_repetitive_text():
    benchmark_block = decontamination._BenchmarkBlock(
        pa.array(["1"]), split_words(pa.array([b"ha " * 300]))
    )
    tracemalloc.start()
    _, matches = decontamination._search_shard(
        SimpleNamespace(value=benchmark_block), 10, pa.array([b"ha " * 20_000])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(matches[0]) == 20_000 - 300 + 1 and peak_bytes < 20 << 20
