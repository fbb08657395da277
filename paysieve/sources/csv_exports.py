"""Read and validate labelled CSV exports with the header ``Time,V1,...,V28,Amount,Class``.

Spark's CSV reader cannot report line numbers, supports only one null marker and accepts number formats that
exports never use. Files are therefore read as text, numbered by line, and parsed against the export schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.values import prevent_inlining
from paysieve.operators.ordering import with_running_totals
from paysieve.runtime import broadcast_if_small, checkpoint, create_local_df
from paysieve.schema import FIELDS, WIRE_NAMES
from paysieve.sources import files
from paysieve.sources.numbers import DECIMAL_NUMBER

# Expected columns and their types, in file order.
EXPORT_SCHEMA = {**dict.fromkeys(FIELDS, "DOUBLE"), "tx_class": "BIGINT"}
HEADER = (*WIRE_NAMES, "Class")
MISSING_MARKERS = ("NaN", "NA", "")

# Valid values contain no commas or quotes, so a single regex can validate a whole line.
_VALUE = f" *+(?>{DECIMAL_NUMBER}|{'|'.join(MISSING_MARKERS)}) *+"
_FIELD = f'(?>"{_VALUE}"|{_VALUE})'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD}){{{len(EXPORT_SCHEMA) - 1}}}\z"
# Matches any cell and its trailing comma; columns outside the schema may contain quoted commas.
_CELL = r'\G((?:"[^"]*+")++|[^,]*+),'

NOTICES_DDL = "file_name STRING, problem STRING, absent_names STRING, header STRING"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text scan with its source file path and input split offset."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id`` to the output of :func:`with_file_metadata`.

    Large files stay split across tasks. Each split is read in order, so a line's number is its position within
    the split plus the line count of the preceding splits.
    """
    lines = checkpoint(text_df.withColumn("place", F.monotonically_increasing_id()))
    split_keys = ["file_name", "split_start"]
    splits_df = checkpoint(
        lines.groupBy(*split_keys).agg(
            F.count("*").alias("lines"), F.max("place").alias("last_place")
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = with_running_totals(splits_df, [], split_keys, ["lines"]).select(
        *split_keys,
        F.expr("running_lines - last_place").alias("id_offset"),
        (F.sum("lines").over(file_window) - F.col("last_place")).alias("line_offset"),
    )
    return lines.join(
        broadcast_if_small(offsets_df, splits_df.count()), split_keys
    ).selectExpr(
        "place + id_offset AS line_id",
        "file_name",
        "place + line_offset AS line_no",
        "line_text",
    )


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read and number the lines of a CSV file, or of all files under a directory in path order."""
    return with_line_numbers(
        with_file_metadata(spark.read.text(location, recursiveFileLookup=True))
    )


def type_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed columns of :data:`EXPORT_SCHEMA`, which are null unless the status is ``ok``.

    The header and blank lines are ``skipped``. A line is ``ok`` if it has exactly the expected fields, each
    a decimal number or a missing-value marker, and its class is 0, 1 or missing. All other lines are ``bad``.
    """
    text = F.col("line_text")
    is_skipped = (F.col("line_no") == 1) | text.isNull() | (F.trim(text) == "")
    stripped_text = F.replace(F.replace(text, F.lit('"')), F.lit(" "))
    cells = F.when(~is_skipped & text.rlike(_WELL_FORMED), F.split(stripped_text, ","))
    label = F.element_at("_cells", -1)
    is_valid = (
        label.isin(*MISSING_MARKERS)
        | (label.try_cast("double") == 0)
        | (label.try_cast("double") == 1)
    )
    validated_df = lines.withColumn("_cells", prevent_inlining(cells)).withColumn(
        "status", F.when(is_skipped, "skipped").when(is_valid, "ok").otherwise("bad")
    )
    numeric_df = validated_df.selectExpr(
        "*",
        "transform(transform(if(status = 'ok', _cells, NULL), cell -> try_cast(cell AS DOUBLE)), "
        "number -> if(abs(number) < double('inf'), number, NULL)) AS _numbers",
    )
    cast_exprs = (
        f"CAST(_numbers[{i}] AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(EXPORT_SCHEMA.items())
    )
    return numeric_df.selectExpr(*lines.columns, "status", *cast_exprs)


def _split_csv_line(column: str) -> Column:
    return F.regexp_extract_all(F.concat(column, F.lit(",")), F.lit(_CELL), 1)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into ``names`` and ``places``, the expected columns' 1-based indexes (0 if missing)."""
    names = F.transform(
        _split_csv_line("header"),
        lambda cell: F.regexp_replace(cell, r'\A"(.*)"\z', "$1"),
    )
    headers_df = lines.filter("line_no = 1").selectExpr(
        "file_name", "ifnull(line_text, '') AS header"
    )
    positions = F.transform(
        F.lit(list(HEADER)), lambda name: F.array_position("names", name).cast("int")
    )
    return headers_df.withColumn("names", prevent_inlining(names)).withColumn(
        "places", positions
    )


def type_lines_by_header(lines: DataFrame) -> DataFrame:
    """Like :func:`type_lines`, but resolve columns by name using each file's header.

    Names must match exactly, apart from enclosing quotes. For duplicate names the first is used, and extra columns
    are ignored. If a file is missing a required column, all its data lines are ``bad_header``.
    """
    headers_df = checkpoint(
        _parse_headers(lines).select(
            "file_name", "places", F.size("names").alias("n_cells")
        )
    )
    joined_df = lines.join(
        broadcast_if_small(headers_df, headers_df.count()), "file_name"
    ).withColumns(
        {"original": F.col("line_text"), "is_refused": F.array_contains("places", 0)}
    )
    reorder_expr = """
        CASE WHEN trim(original) = '' THEN ''
             WHEN is_refused OR size(cells) != n_cells THEN '?'
             ELSE array_join(transform(places, place -> element_at(cells, place)), ',') END"""
    cells_df = joined_df.withColumn(
        "cells", prevent_inlining(_split_csv_line("original"))
    )
    typed_df = type_lines(cells_df.withColumn("line_text", F.expr(reorder_expr)))
    status_expr = "if(is_refused AND status = 'bad', 'bad_header', status) AS status"
    return typed_df.withColumn("line_text", F.col("original")).selectExpr(
        *lines.columns, status_expr, *EXPORT_SCHEMA
    )


def header_notices(lines: DataFrame) -> DataFrame:
    """Return a notice per unexpected file header: ``absent_columns`` if any are missing, otherwise ``other_layout``."""
    expected_names = F.lit(list(HEADER))
    problem = (
        F.when(F.array_contains("places", 0), "absent_columns")
        .otherwise("other_layout")
        .alias("problem")
    )
    missing_names = F.array_join(F.array_except(expected_names, "names"), ",").alias(
        "absent_names"
    )
    return (
        _parse_headers(lines)
        .filter(F.col("names") != expected_names)
        .select("file_name", problem, missing_names, "header")
    )


def hidden_file_notices(spark: SparkSession, location: str) -> DataFrame:
    """Return a ``hidden_name`` notice for each file or directory that Spark skips due to a leading ``_`` or ``.``."""
    notices = [
        (name, "hidden_name", None, None)
        for name in files.list_hidden_entries(spark, location)
    ]
    return create_local_df(spark, notices, NOTICES_DDL)


def drop_valid_line_text(typed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null except on bad lines, which roughly halves the storage size of parsed lines."""
    return typed_df.withColumn(
        "line_text", F.expr("if(status LIKE 'bad%', line_text, NULL)")
    )


def select_bad_lines(typed_df: DataFrame) -> DataFrame:
    """Select the file name, line number and full text of each bad line for quarantine."""
    return typed_df.filter("status LIKE 'bad%'").select(
        "file_name", "line_no", "line_text"
    )
