"""Ingestion of CSV exports with arbitrary column order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import run_concurrently
from paysieve.sources.csv_exports import (
    EXPORT_SCHEMA,
    header_notices,
    hidden_file_notices,
    read_export_files,
    type_lines_by_header,
)
from paysieve.sources.scratch import workspace
from paysieve.sources.tables import overwrite


def load_csv_exports(
    spark: SparkSession, exports_dir: str, output_dir: str
) -> list[DataFrame]:
    """Load the CSV files under ``exports_dir``, mapping columns by each file's header.

    Overwrites and returns three tables under ``output_dir``: ``transactions`` (typed records), ``quarantine``
    (malformed lines and all lines of files with a missing column) and ``notices`` (files with a nonstandard
    header or a hidden file name).
    """
    lines = read_export_files(spark, exports_dir)
    with workspace(spark, "typed-lines") as scratch:
        parsed = type_lines_by_header(lines)
        parsed = scratch.store(
            parsed.selectExpr(
                "* EXCEPT (line_text)",
                "if(status = 'ok', NULL, line_text) AS line_text",
            )
        )
        tables = {
            "transactions": parsed.filter("status = 'ok'").select(
                "file_name", "line_no", *EXPORT_SCHEMA
            ),
            "quarantine": parsed.filter("status LIKE 'bad%'").select(
                "file_name", "line_no", "status", "line_text"
            ),
            "notices": header_notices(lines).union(
                hidden_file_notices(spark, exports_dir)
            ),
        }
        return run_concurrently(
            spark,
            [
                partial(overwrite, df, f"{output_dir}/{name}")
                for name, df in tables.items()
            ],
        )
