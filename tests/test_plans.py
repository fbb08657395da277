"""Test physical plan properties that determine whether a job scales to large tables."""

import re
from types import SimpleNamespace

import pytest

from paysieve import runtime
from paysieve.functions.values import drop_incomplete_rows
from paysieve.operators.dedup import filter_new_rows
from paysieve.plans import features, ingest, runs
from paysieve.schema import INPUTS

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


def get_explain_output(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, medium_tables, capsys
):
    plan = get_explain_output(features.build_features(spark, medium_tables), capsys)
    assert (
        plan.count("Exchange "),
        plan.count("- Sort "),
        plan.count("FileScan "),
    ) == (1, 1, 1)
    assert "SinglePartition" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.build_features,
        features.stateless_features,
        ingest.message_validation,
        ingest.csv_typed_scan,
    ],
    ids=lambda query: query.__name__,
)
def test_wide_projections_stay_below_jit_method_size_limit(
    spark, medium_tables, capsys, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_explain_output(query(session, medium_tables), capsys, "codegen"),
    )
    assert method_sizes and max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_status_filter_does_not_reparse_messages(spark, small_tables, capsys):
    decoded_df = ingest.message_validation(spark, small_tables)
    base_plan, filtered_plan = (
        get_explain_output(df, capsys, "formatted")
        for df in (decoded_df, decoded_df.filter("status = 'ok'"))
    )
    assert base_plan.count("from_json") == filtered_plan.count("from_json") == 2


def test_completeness_filter_on_derived_features_keeps_plan_small(
    spark, awkward_tables, capsys
):
    features_df = features.build_features(spark, awkward_tables)
    complete_df = drop_incomplete_rows(features_df, INPUTS)
    conditions = re.findall(
        "Condition : (.*)", get_explain_output(complete_df, capsys, "formatted")
    )
    assert conditions and not any("v1" in condition for condition in conditions)
    assert (
        complete_df.count()
        == features_df.toArrow().select(list(INPUTS)).drop_null().num_rows
        < features_df.count()
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, medium_tables, capsys):
    plan = get_explain_output(
        features.time_order(spark, medium_tables), capsys, "formatted"
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<tx_id:bigint,tx_time:double>"
    }
    assert "In(tx_class, [0,1])" in get_explain_output(
        runs.score_reliability(spark, medium_tables), capsys, "formatted"
    )


def test_batch_keys_are_broadcast_only_within_row_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for max_rows, expect_broadcast in (
        (10, True),
        (runtime.MAX_BROADCAST_ROWS + 1, False),
    ):
        new_rows_df = filter_new_rows(
            session.range(10), session.range(3, 100), ["id"], max_rows
        )
        assert (
            "BroadcastExchange" in get_explain_output(new_rows_df, capsys)
        ) == expect_broadcast
        assert sorted(row.id for row in new_rows_df.collect()) == [0, 1, 2]


def test_scratch_dir_requires_shared_storage_on_cluster(spark):
    assert runtime.new_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
