"""End-to-end tests for the named corpus queries and the pipeline. Injected insults and credentials are synthetic."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paysieve.llm import queries, queries_sql
from paysieve.llm.inputs import read_table
from paysieve.llm.token_files import read_token_files
from paysieve.llm.tokenizing import get_tokenizer_path
from paysieve.runtime import create_local_df
from paysieve.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    make_edge_case_documents,
    run_sql,
    read_sample_texts,
    write_tables,
)
from tests.support import assert_same_rows

QUERIES = [
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.token_file_index,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.quality_rule_verdicts,
    queries.repeated_passages,
    queries.quality_scores,
    corpus_pipeline.run,
]
SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.quality_rule_verdicts: queries_sql.QUALITY_MEASURES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


def parametrize_queries(query_functions):
    return pytest.mark.parametrize(
        "query", query_functions, ids=lambda query: query.__name__
    )


@pytest.fixture(scope="module")
def tables(spark, small_tables, tmp_path_factory) -> str:
    """Write the sample tables with edge-case texts appended and return their directory."""
    rows_by_table = {
        name: read_table(spark, small_tables, name).collect() for name in TABLES
    }
    rows_by_table["documents"] += [
        (10**6 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **rows_by_table)


@parametrize_queries(SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, tables, query):
    expected = run_sql(SQL_BY_QUERY[query], tables)
    assert_same_rows(query(spark, tables).select(*expected.column_names), expected)


@parametrize_queries(QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).collect() == []


@parametrize_queries(
    [
        queries.toxicity_scores,
        queries.document_languages,
        queries.benchmark_contamination,
        queries.secret_spans,
    ]
)
def test_scans_use_single_python_udf_and_no_shuffle(spark, tables, capsys, query):
    query(spark, tables).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("compute(") == 1
        and "Exchange" not in plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_token_index_matches_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in read_sample_texts(tables).items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, tables).collect()))
        == expected
    )


def test_secret_digests_match_reference_regexes(spark, medium_tables):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]{6,}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    rows = queries.secret_spans(spark, medium_tables).orderBy("doc_id").collect()
    n_matches = 0
    for row, text in zip(rows, read_sample_texts(medium_tables).values(), strict=True):
        matches = [
            (kind, *match.span())
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        ]
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert [row[f"n_{kind}"] for kind in patterns] == [
            sum(span[0] == kind for span in matches) for kind in patterns
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        n_matches += len(matches)
    assert n_matches


def run_pipeline_stages(spark, docs_df, data_dir: str) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return results


def test_each_stage_removes_its_injected_defect(spark, medium_tables):
    def make_clean_text(prefix: str) -> str:
        return " ".join(f"the {prefix}{i} of" for i in range(40))

    benchmark_text = read_table(spark, medium_tables, "benchmark").first().text
    texts = [
        make_clean_text("a"),
        f"idiot moron {make_clean_text('b')} loser worthless",
        f"{make_clean_text('a')} nearly",
        f"{make_clean_text('c')} {benchmark_text}",
        f"{make_clean_text('d')} password=k8Lzq2Vw9x",
    ]
    rows = [
        (doc_id, text, "en", f"source{doc_id}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_local_df(spark, rows, TABLES["documents"])
    results = run_pipeline_stages(spark, docs_df, medium_tables)
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_df.collect())
        for name, stage_df in results.items()
    }
    assert list(ids_by_stage.values()) == [
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 4],
        [0, 4],
        [0, 4],
    ]
    assert all(
        stage_df.dtypes == docs_df.dtypes for stage_df in list(results.values())[:-1]
    )
    expected_redacted = [
        (text, len(text))
        for text in (make_clean_text("a"), f"{make_clean_text('d')} password=[SECRET]")
    ]
    assert (
        sorted(map(tuple, results["secrets"].select("text", "n_chars").collect()))
        == expected_redacted
    )


def test_all_stages_handle_edge_case_rows(spark, medium_tables):
    docs_df = make_edge_case_documents(spark)
    results = run_pipeline_stages(spark, docs_df, medium_tables)
    assert results["secrets"].dtypes == docs_df.dtypes
    assert (
        results["secrets"].count()
        == results["packing"].filter("token_start = 0").count()
        == 14
    )


def test_pipeline_packs_most_documents_without_duplicates_or_contamination(
    spark, tables, tmp_path
):
    packed_df = corpus_pipeline.run(spark, tables, token_folder=str(tmp_path))
    texts = read_sample_texts(tables)
    packed_ids = {row.doc_id for row in packed_df.collect()}
    assert (
        0.7 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )
    assert (
        queries.benchmark_contamination(spark, tables)
        .filter("contaminated")
        .join(packed_df, "doc_id")
        .isEmpty()
    )
    token_counts_df = packed_df.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    assert_same_rows(
        token_counts_df,
        read_token_files(spark, str(tmp_path)).select("doc_id", "n_tokens"),
    )
    assert (
        packed_df.groupBy("bin_id")
        .sum("n_tokens")
        .agg(F.max("sum(n_tokens)"))
        .first()[0]
        == 2048
    )
