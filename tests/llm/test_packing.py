"""Tests for best-fit packing, using a brute-force scan of all bins and packing invariants."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import packing
from paysieve.llm.packing import pack_best_fit, pack, pack_documents
from paysieve.llm.tokenizing import Encoder, get_tokenizer_path
from paysieve.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_ids,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

ITEM_DDL = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"
bits = st.sampled_from([0, 1, 2, 4, 1 << 70])


@given(
    st.lists(st.tuples(st.integers(0, 20), bits, bits), max_size=80), st.integers(1, 3)
)
@settings(deadline=None)
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks, per_source):
    bins = []
    for (length, source, cluster), (bin_id, offset) in zip(
        chunks, pack_best_fit(chunks, 20, per_source), strict=True
    ):
        candidate_sizes = {
            i: sum(lengths)
            for i, (lengths, sources, clusters) in enumerate(
                zip(*bin_chunks) for bin_chunks in bins
            )
            if sum(lengths) + length <= 20
            and not (source and sources.count(source) >= per_source)
            and not (cluster and cluster in clusters)
        }
        assert (
            candidate_sizes[bin_id] == offset == max(candidate_sizes.values())
            if candidate_sizes
            else (bin_id, offset) == (len(bins), 0)
        )
        bins += [[]] * (not candidate_sizes)
        bins[bin_id].append((length, source, cluster))


@pytest.mark.parametrize("per_source", [1, 2])
def test_packs_skewed_corpus_efficiently_without_token_loss_or_conflicts(
    spark, monkeypatch, per_source
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 700)
    rng = Random(0)

    def skew_key(value):
        return type(value)(0) if rng.random() < 1 / 3 else value

    items = [
        (i, rng.randint(1, 250), skew_key(str(i % 19)), skew_key(i // 2))
        for i in range(2000)
    ]
    packed = pack(create_local_df(spark, items, ITEM_DDL), 100, per_source).toArrow()
    assert_same_rows(
        pack(
            create_local_df(spark, items[::-1], ITEM_DDL).repartition(3),
            100,
            per_source,
        ),
        packed,
    )

    chunks = packed.to_pandas()
    for key, offset_col in (("doc_id", "token_start"), ("bin_id", "bin_offset")):
        sorted_chunks = chunks.sort_values([key, offset_col])
        assert (
            sorted_chunks.groupby(key).n_tokens.cumsum() - sorted_chunks.n_tokens
            == sorted_chunks[offset_col]
        ).all()
    assert chunks.groupby("doc_id").n_tokens.sum().tolist() == [
        item[1] for item in items
    ]
    assert chunks.groupby("doc_id").size().tolist() == [
        -(-item[1] // 100) for item in items
    ]
    assert chunks.groupby(["bin_id", "source"]).size().max() == per_source
    assert chunks.groupby(["bin_id", "cluster"]).size().max() == 1
    bin_sizes = chunks.groupby("bin_id").n_tokens.sum()
    unconstrained_df = pack(
        create_local_df(spark, [(*item[:2], None, None) for item in items], ITEM_DDL),
        100,
    )
    assert (
        bin_sizes.max() == 100
        and len(bin_sizes)
        <= 1.04 * unconstrained_df.select("bin_id").distinct().count()
    )


def test_bin_count_is_near_lower_bound_with_skewed_source(spark):
    rng = Random(0)
    items = [
        (i, int(rng.lognormvariate(6.5, 1)), str(i % 19 if i % 3 else 0), None)
        for i in range(3000)
    ]
    packed_df = pack(create_local_df(spark, items, ITEM_DDL))
    lower_bound = (
        "greatest(sum(n_tokens) / 2048, count_if(source = '0' OR n_tokens = 2048))"
    )
    assert (
        packed_df.selectExpr(f"count(DISTINCT bin_id) / {lower_bound}").first()[0]
        < 1.01
    )


def test_null_lengths_sources_and_clusters_do_not_conflict(spark):
    items = [
        (1, None, None, None),
        (2, -5, None, None),
        (None, 4, None, None),
        (None, 4, None, None),
    ]
    packed = pack(create_local_df(spark, items, ITEM_DDL), 8).collect()
    assert Counter((row.bin_id, row.n_tokens) for row in packed) == {
        (0, 0): 2,
        (0, 4): 2,
    }


def test_packs_all_edge_case_rows_and_separates_duplicate_texts(spark):
    packed = pack_documents(
        make_edge_case_documents(spark), Encoder(get_tokenizer_path()), per_source=100
    ).collect()
    assert collect_sorted_ids(
        [(row.doc_id,) for row in packed if row.token_start == 0]
    ) == collect_sorted_ids(EDGE_CASE_ROWS)
    assert [row.n_tokens for row in packed if row.doc_id in (0, 1)] == [1, 1]
    assert len({row.bin_id for row in packed if row.doc_id == 2**62}) == 3
    assert len({row.bin_id for row in packed if row.doc_id in (3, 9)}) == 2


def test_packing_duplicate_rows_is_independent_of_expansion_batch_size(
    spark, monkeypatch
):
    items_df = create_local_df(
        spark,
        [(None, 3, None, None)] * 25 + [(1, 9, "one", None)] * 8 + [(2, 1, "one", 0)],
        ITEM_DDL,
    )
    expected = pack(items_df, 8).toArrow()
    monkeypatch.setattr(packing, "COPIES_PER_LOT", 4)
    assert expected.num_rows == 25 + 2 * 8 + 1
    assert_same_rows(pack(items_df, 8), expected)
