"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.inputs import table_path
from paysieve.runtime import create_local_df

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_NAMES = """
row node other text_hash digest registers n_shingles component component_id kept n_rows score label n_bytes spans
matches n_words secrets lang_pred host salt failed cluster n_tokens length piece shard start count _place odd.name
""".split()


def words(
    n_words: int, seed: int = 0, syllables: str = "ba ko mi ru te lo sa ne di fu go ja"
) -> list[str]:
    rng = Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int = 0) -> str:
    return " ".join(words(n_words, seed))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


LONG_TEXT = make_text(450_000, seed=99)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\x00",
    "É é ß İ 猫 🙂",
    "a" * 3000,
    "to " * 700,
    "12 345 ?!",
    "x",
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "one", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None),
    (None, make_text(80, seed=1), "en", "one", 1),
    (-(2**62), make_text(80, seed=2), None, None, None),
    *[(2**62, make_text(80, seed=3), "fr", "two", 2)] * 3,
    (50, LONG_TEXT, "fr", "two", len(LONG_TEXT)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of :data:`EDGE_CASE_ROWS` with a column set to "extra" for each of :data:`CLASHING_NAMES`."""
    return create_local_df(spark, EDGE_CASE_ROWS, TABLES["documents"]).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def collect_sorted_ids(rows: DataFrame | list[tuple]) -> list:
    id_rows = rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
    return sorted((row[0] for row in id_rows), key=str)


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(table_path(data_dir, "documents")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_tables(spark: SparkSession, output_dir: Path, **rows: list[tuple]) -> str:
    """Write the given rows as Parquet tables, leaving the other tables empty, and return the data directory."""
    for name, ddl in TABLES.items():
        pq.write_table(
            create_local_df(spark, rows.get(name, []), ddl).toArrow(),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": "", "threads": 4}) as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()
