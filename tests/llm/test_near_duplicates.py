"""Tests for the theoretical properties of sketches, and for near-duplicate grouping against an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pytest import approx

from paysieve.llm import components, prefix_filter
from paysieve.llm.arrays import mix64, lengths_to_offsets
from paysieve.llm.components import EDGE_DDL, connected_components
from paysieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from paysieve.llm.setsketch import SetSketch
from paysieve.runtime import create_local_df
from paysieve.sources.scratch import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    words,
)

SKETCH = SetSketch(280)


def build_sketches(*sets: range) -> np.ndarray:
    hashes = mix64(
        np.array([element for members in sets for element in members], np.uint64)
    )
    return SKETCH.of_sets(
        hashes, lengths_to_offsets([len(members) for members in sets])
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, singleton, empty, union = build_sketches(
        range(700), range(400, 9000), range(9000, 9001), range(0), range(9001)
    )
    assert np.array_equal(SKETCH.union(SKETCH.union(left, right), singleton), union)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "n_left, n_right, n_shared",
    [(70, 70, 60), (300, 400, 300), (4, 3, 3), (500, 100, 50)],
)
def test_joint_estimate_is_unbiased_and_never_excludes_true_jaccard(
    n_left, n_right, n_shared
):
    bases = range(0, 300_000, 1000)
    left = build_sketches(*(range(base, base + n_left) for base in bases))
    right = build_sketches(
        *(
            range(base + n_left - n_shared, base + n_left - n_shared + n_right)
            for base in bases
        )
    )
    estimate = SKETCH.compare(
        left, right, np.full(len(bases), n_left), np.full(len(bases), n_right)
    )
    jaccard = n_shared / (n_left + n_right - n_shared)
    assert (left == right).mean() == approx(jaccard, abs=0.01)
    assert estimate.similarity().mean() == approx(jaccard, abs=0.01)
    assert (
        estimate.similarity().std()
        <= 1.1 * (jaccard * (1 - jaccard) / SKETCH.n_registers) ** 0.5
    )
    assert (
        estimate.may_reach(jaccard).all()
        and not estimate.may_reach(min(jaccard + 0.3, 0.99)).any()
    )


def find_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_connected_components_on_long_chain_star_and_isolated_pair(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    chain = rng.sample(range(-200, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7000, 7001),
        (7001, 7000),
    ]
    with workspace(spark, "test") as scratch:
        actual = connected_components(
            create_local_df(spark, rng.sample(edges, len(edges)), EDGE_DDL), scratch
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def groups_by_brute_force(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingles.append(
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(tokens: list[str], n_edits: int, rng: Random) -> list[str]:
    positions = rng.sample(range(len(tokens)), n_edits)
    return [
        f"edit{rng.random()}" if i in positions else token
        for i, token in enumerate(tokens)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate variants around the threshold, a chain, template families, and one group with a third of the texts."""
    rng = Random(1)
    stream = words(400, seed=1)
    template = words(150, seed=2)
    families = [template + words(35, seed=10 + family) for family in range(12)]
    unique_tokens = [f"w{i}" for i in range(45)]
    texts = [
        *(
            apply_random_edits(words(200, seed=3), rng.randint(0, 2), rng)
            for _ in range(110)
        ),
        *(
            apply_random_edits(words(120, seed=4), rng.randint(1, 5), rng)
            for _ in range(70)
        ),
        *(stream[start : start + 100] for start in range(0, 300, 10)),
        *(apply_random_edits(family, 1, rng) for family in families for _ in range(5)),
        *(unique_tokens[:count] for count in (34, 44)),
        *(unique_tokens[::-1][:count] for count in (34, 45)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "One\ttwo  THREE",
        "one two three",
        "one two",
        "É",
        "é",
        None,
        "",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_members", [512, 4])
def test_groups_equal_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(prefix_filter, "BLOCK_MEMBERS", block_members)
    texts = make_near_duplicate_texts()
    assert sorted(
        map(tuple, group_near_duplicates(make_documents(spark, texts)).collect())
    ) == groups_by_brute_force(texts)


def test_finds_near_duplicates_when_bucket_representative_is_dissimilar(spark):
    """The last text contains the other two's common prefix, so it shares nearly every register they agree on."""
    common = words(3000, seed=5)
    texts = [
        " ".join([*common, "left"]),
        " ".join([*common, "right"]),
        " ".join(common + words(1200, seed=6)),
    ]
    groups = group_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(bands=1, band_registers=1)
    )
    assert sorted(map(tuple, groups.collect())) == groups_by_brute_force(texts)


def test_prefix_filter_keeps_only_template_variants_sharing_a_rare_shingle(spark):
    shingle_sets = {
        node: {*range(80), *range(1000 * node, 1000 * node + 20)}
        for node in range(1, 300)
    }
    shingle_sets[0] = shingle_sets[7] - {0, 7000} | {-1, -2}
    rows = [
        (node, node, len(shingles), shingle)
        for node, shingles in shingle_sets.items()
        for shingle in shingles
    ]
    shingles_df = create_local_df(
        spark, rows, "node BIGINT, component BIGINT, n_shingles INT, shingle BIGINT"
    )
    with workspace(spark, "test") as scratch:
        assert {
            row.node
            for row in prefix_filter.build_prefix_tiles(
                shingles_df, 75, scratch
            ).collect()
        } == {0, 7}


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and deduplicated.filter("kept != 'extra' OR `odd.name` != 'extra'").isEmpty()
    )
    assert collect_sorted_ids(deduplicated) == sorted(
        [*range(9), None, None, -(2**62), 2**62, 50], key=str
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    docs = create_local_df(
        spark,
        [(1, "a b"), (1, "c d"), (2, "a b"), (3, "c d")],
        "doc_id INT, text STRING",
    )
    groups = group_near_duplicates(docs).collect()
    assert collect_sorted_ids(groups) == [1, 2, 3] and sorted(
        row.kept for row in groups
    ) == [False, True, True]
