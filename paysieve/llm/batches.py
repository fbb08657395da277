"""Run NumPy kernels over DataFrames of texts, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.arrays import (
    iter_bounded_slices,
    flatten_binary_array,
    run_start_mask,
)

SLICE_BYTES = 2 << 20


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about :data:`SLICE_BYTES` each, to bound a kernel's working memory."""
    return iter_bounded_slices(flatten_binary_array(texts)[1], SLICE_BYTES)


def apply_text_kernel(
    kernel: Callable[..., Sequence], ddl: str, *extra_columns: Column
) -> dict[str, Column]:
    """Compute the columns declared in ``ddl`` in one pass over each row's text, and return them keyed by name.

    ``kernel`` takes a binary array of texts and an array for each of ``extra_columns``, and returns one sequence per
    output column. Only these inputs leave the JVM, so a table's other columns may have any names and types.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def run_kernel(*inputs: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_text_slices(inputs[0]):
            columns = kernel(*(values[row_slice] for values in inputs))
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        # Spark keeps idle Python workers alive, so any memory Arrow has not released would stay allocated.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    result = F.arrow_udf(run_kernel, schema)(text_bytes(), *extra_columns)
    return {field.name: result[field.name] for field in fields}


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        group_starts = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        if len(group_starts) > 1:
            yield pa.concat_batches([*pending, batch[: group_starts[-1]]])
            pending = [batch[group_starts[-1] :]]
        elif len(group_starts):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
