"""Edge-case test tables with skewed keys and dirty data. All rows, including the corrupted text, are synthetic."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from paysieve.plans.inputs import TABLES, table_path
from paysieve.schema import COMPONENTS, FIELDS, WIRE_NAMES
from tests.support import (
    EPOCH,
    INF,
    NAN,
    make_json_body,
    to_json_body,
    random_transactions,
    make_uid,
)

MODEL_TABLES = ("tree_nodes", "network_units", "model_inputs")
HEADER = ",".join([*WIRE_NAMES, "Class"])


def write_empty_tables(output_dir: Path, sample_dir: str) -> str:
    """Write empty data tables plus the sample models, keeping only their first trees with scaled-up node values."""
    for name in TABLES:
        table = pq.read_table(table_path(sample_dir, name))
        if name == "tree_nodes":
            table = table.filter(pc.field("tree_no") <= 100)
            column_index = table.schema.get_field_index("node_value")
            table = table.set_column(
                column_index, "node_value", pc.multiply(table["node_value"], 5)
            )
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, sample_dir: str) -> str:
    data_dir = write_empty_tables(output_dir, sample_dir)
    rng = Random(0)
    transactions = random_transactions(900, seed=1, dirt=0.004)
    for row in transactions[:40]:
        row.update(tx_time=7.0, amount=39931.32)
    frauds = pq.read_table(
        table_path(sample_dir, "card_transactions"), filters=[("tx_class", "=", 1)]
    ).to_pylist()
    online_rows = [
        row | {"tx_uid": make_uid(i)}
        for i, row in enumerate(_make_live_rows(rng, 700, frauds))
    ]
    tables = {
        "card_transactions": transactions,
        "export_lines": _make_export_lines(rng),
        "tx_messages": _make_messages(rng, _make_live_rows(rng, 700, frauds)),
        "score_requests": [
            {"request_id": i, "received_at": EPOCH, "request_body": body}
            for i, body in enumerate(
                _make_bodies(rng, _make_live_rows(rng, 120, frauds))
            )
        ],
        "online_tx": online_rows,
        "online_inserts": _make_insert_attempts(rng),
        **_make_run_logs(rng, transactions),
    }
    for name, rows in tables.items():
        path = table_path(data_dir, name)
        pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    return data_dir


def to_csv_line(row: dict) -> str:
    return ",".join(
        "NA" if row[name] is None else str(row[name]) for name in (*FIELDS, "tx_class")
    )


def _make_live_rows(rng: Random, n_rows: int, frauds: list[dict]) -> list[dict]:
    """Generate transactions; about a third duplicate one row, and some scale up a known fraud to get flagged."""
    rows = random_transactions(n_rows, rng.randrange(1000), dirt=0.004)
    for row in rows[::9]:
        fraud = rng.choice(frauds)
        row.update({name: fraud[name] and 2 * fraud[name] for name in COMPONENTS})
    return [rows[1] if rng.random() < 1 / 3 else row for row in rows]


def _make_bodies(rng: Random, rows: list[dict]) -> list[str | None]:
    edge_cases = [
        None,
        "",
        "[]",
        "{}",
        make_json_body()[:-9],
        make_json_body() + make_json_body(),
        make_json_body(Class=1),
        make_json_body(V3=None),
        make_json_body(V4="12,5", Amount=[1]),
        make_json_body(V5=" -1.5e3 ", Time="NaN"),
        make_json_body().replace('"V7"', '"v7"'),
        make_json_body()[:-1] + ', "Amount": 3}',
    ]
    return [
        rng.choice(edge_cases) if rng.random() < 0.2 else to_json_body(row)
        for row in rows
    ]


def _make_messages(rng: Random, transactions: list[dict]) -> list[dict]:
    rows = [
        {
            "msg_partition": rng.choice([0, 0, 0, 0, 0, 0, 1, 7]),
            "msg_offset": 2**40 + 2 * i,
            "received_at": EPOCH + timedelta(minutes=3 * (i - i % 4)),
            "payload": payload,
        }
        for i, payload in enumerate(_make_bodies(rng, transactions))
    ]
    rows += rng.choices(rows, k=50) + [rows[5]] * 350
    rng.shuffle(rows)
    return rows


def _make_export_lines(rng: Random) -> list[dict]:
    files = {
        "big.csv": [],
        "Big.csv": [],
        "_odd name/100%+ü.csv": [],
        "header only.csv": [],
    }
    for row in random_transactions(700, seed=5, dirt=0.003):
        line = to_csv_line(row)
        quoted = ",".join(f'" {cell}"' for cell in line.split(","))
        edge_cases = [
            None,
            " ",
            HEADER,
            line + ",0",
            line[:-2],
            line[:-1] + "-1",
            line.replace(",", ";"),
            quoted,
        ]
        text = rng.choice(edge_cases) if rng.random() < 0.2 else line
        files[rng.choice(["big.csv", *list(files)[:3]])].append(text)
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate([HEADER, *texts], 1)
    ]
    return [line | {"line_id": 2 * i} for i, line in enumerate(lines)]


def _make_insert_attempts(rng: Random) -> list[dict]:
    rows = []
    for i, row in enumerate(random_transactions(90, seed=6)):
        new_uid = make_uid(1000 + i // 2)
        uids = [
            make_uid(5000),
            make_uid(5000).upper(),
            make_uid(5000),
            make_uid(i),
            new_uid,
            new_uid.upper(),
            None,
            new_uid + "\n",
            "x",
        ]
        rows.append(
            row
            | {"insert_seq": 3 * i, "tx_uid": rng.choice(uids), "tx_time": 9e4 + i % 3}
        )
    rows += rows[:10]
    rng.shuffle(rows)
    return rows


def _make_run_logs(rng: Random, transactions: list[dict]) -> dict[str, list[dict]]:
    model_kinds = [
        "boosted_large",
        "network",
        "boosted_subsampled",
        "network",
        "boosted_large",
        "autoencoder",
    ]
    runs = [
        {
            "run_id": run,
            "run_name": "same" if run % 2 else None,
            "model_kind": kind,
            "started_at": EPOCH,
        }
        | {"log_prefix": [None, "", "val_"][run % 3]}
        for run, kind in enumerate(model_kinds)
    ]
    scores = []
    for row in rng.choices(
        [*transactions, {"tx_id": -1, "tx_class": 1}, *transactions[:1] * 400], k=1500
    ):
        run, is_fraud = rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 99]), row["tx_class"] == 1
        score = (
            rng.gauss(2 * is_fraud, 2)
            if run == 0
            else round(rng.betavariate(1 + 2 * is_fraud, 2), 2)
        )
        if rng.random() < 0.15:
            score = rng.choice(
                [None, NAN, INF, 0.0, -0.0, 0.5, 0.7, 1.0, 1.5, -150.0, 800.0]
            )
        tx_class = 0 if run == 4 else row["tx_class"]
        scores.append(
            {
                "run_id": run,
                "tx_id": row["tx_id"],
                "tx_class": tx_class,
                "score": 0.5 if run == 3 else score,
            }
        )
    losses = [
        {
            "run_id": run,
            "epoch_no": epoch,
            "batch_no": batch,
            "batch_rows": 256 - 50 * batch,
        }
        | {"loss": rng.choice([None, NAN, INF]) if rng.random() < 0.1 else rng.random()}
        for run in (1, 5, 99)
        for epoch in (0, 1, 4)
        for batch in range(4)
    ]
    return {
        "training_runs": runs,
        "run_scores": scores,
        "batch_losses": losses + losses[::5],
    }
