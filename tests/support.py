"""Helpers for building small test inputs and comparing results. All transactions and messages are synthetic."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.inputs import TABLES, table_path
from paysieve.runtime import create_local_df
from paysieve.schema import COMPONENTS, FIELDS, HISTORY_DDL, MESSAGE_DDL, WIRE_NAMES

NAN, INF = math.nan, math.inf
EPOCH = datetime(2025, 1, 1, tzinfo=UTC)


def make_df(spark: SparkSession, rows: Iterable[dict], ddl: str) -> DataFrame:
    """Create a DataFrame from dicts, defaulting components to 0 and all other columns to null."""
    column_names = [column.split()[0] for column in ddl.split(",")]
    defaults = dict.fromkeys(COMPONENTS, 0.0)
    return create_local_df(
        spark,
        [tuple((defaults | row).get(name) for name in column_names) for row in rows],
        ddl,
    )


def make_history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, HISTORY_DDL)


def random_transactions(
    n_rows: int, seed: int = 0, dirt: float = 0.01, fraud_rate: float = 0.1
) -> list[dict]:
    """Generate out-of-order transactions with a learnable fraud signal.

    About a third share one timestamp. ``dirt`` controls the rate of injected nulls, NaNs, infinities,
    signed zeros and invalid labels.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for tx_id in rng.permutation(n_rows).tolist():
        is_fraud = int(rng.random() < fraud_rate)
        components = rng.normal(size=len(COMPONENTS)).round(3)
        components[:4] += 2 * is_fraud
        row = dict(
            zip(COMPONENTS, components.tolist()),
            tx_id=5_000_000_000 + 3 * tx_id,
            tx_class=is_fraud,
        )
        row["tx_time"] = (
            90_000.0
            if rng.random() < 1 / 3
            else float(rng.integers(-4_000, 500_000)) / 2
        )
        row["amount"] = round(float(rng.lognormal(3, 1.5)) - 2, 2)
        for name in FIELDS:
            if rng.random() < dirt:
                row[name] = [None, NAN, INF, -INF, 0.0, -0.0][rng.integers(6)]
        if rng.random() < 3 * dirt:
            row["tx_class"] = [None, 2][rng.integers(2)]
        rows.append(row)
    return rows


def make_uid(index: int) -> str:
    return f"{index * 2654435761 % 2**32:08x}-abcd-4000-8000-{index:012x}"


def make_json_body(**overrides: object) -> str:
    """Return a valid JSON transaction with the given field overrides applied."""
    return json.dumps(
        {**dict.fromkeys(WIRE_NAMES, 0.5), "Time": 1000.0, "Amount": 10.0, **overrides}
    )


def to_json_body(row: dict) -> str:
    return json.dumps(
        {
            wire_name: NAN if row[name] is None else row[name]
            for name, wire_name in zip(FIELDS, WIRE_NAMES)
        }
    )


def make_messages(
    spark: SparkSession, rows: Iterable[tuple[int, int, str | None]]
) -> DataFrame:
    """Create messages from (partition, offset, payload) rows, each received ``offset`` seconds after :data:`EPOCH`."""
    messages = [
        (partition, offset, EPOCH + timedelta(seconds=offset), payload)
        for partition, offset, payload in rows
    ]
    return create_local_df(spark, messages, MESSAGE_DDL)


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by pairwise comparison of fraud and non-fraud scores."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for field, actual_col, expected_col in zip(
        actual.schema,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            rtol = 1e-9 if field.type == pa.float64() else 1e-6
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))
