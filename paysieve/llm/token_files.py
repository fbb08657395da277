"""Read and write token ids as flat binary files that a trainer can memory-map.

A token folder contains parts in ascending document id order. Each part consists of three headerless little-endian files:

- ``NAME.tokens``: the concatenated token ids of its documents, as uint16, or uint32 for a large vocabulary;
- ``NAME.offsets``: uint64 offsets into those ids, one for the start of each document and one for the end of the last;
- ``NAME.doc_ids``: the int64 id of each document.

The Parquet table ``manifest`` lists the parts. A part's ``base`` is the total token count of all preceding parts, so
base plus offset is a global position in the corpus. The manifest is written last and every task attempt uses a unique
file name, so a lost executor may leave orphaned files, but the manifest never references an incomplete part.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import binary_array, iter_bounded_slices
from paysieve.llm.batches import text_bytes, iter_text_slices
from paysieve.llm.tokenizing import Encoder
from paysieve.runtime import broadcast_model, create_local_df
from paysieve.sources import files

OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")
_PART_DDL = "part INT, name STRING, id_bytes BIGINT, n_documents BIGINT, n_without_id BIGINT, n_tokens BIGINT"
MANIFEST_DDL = f"{_PART_DDL}, base BIGINT"
_DOCUMENT_DDL = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
_DOCUMENTS_AT_ONCE = 1 << 16
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, n_parts: int | None = None
) -> None:
    """Tokenize every text and write the ids to a new token folder, which must be accessible to all executors.

    Rows are range-partitioned by id into ``n_parts`` partitions (sized by Spark by default), each streamed to one part.
    A null text is treated as empty and yields only the end id. Every row is written: null ids sort first, and duplicate
    ids are ordered by text hash. Other columns are ignored. An empty DataFrame produces no parts.
    """
    spark = docs.sparkSession
    folder = _qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already.")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = (
        texts.repartitionByRange(n_parts, *sort_keys)
        if n_parts
        else texts.repartitionByRange(*sort_keys)
    )
    write_partition = partial(_write_part, folder, broadcast_model(spark, encoder))
    parts = sorted(
        partitioned.sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _PART_DDL)
        .collect()
    )
    bases = accumulate((part.n_tokens for part in parts), initial=0)
    manifest = [
        (index, *part[1:], base) for index, (part, base) in enumerate(zip(parts, bases))
    ]
    create_local_df(spark, manifest, MANIFEST_DDL).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, global ``start`` offset, ``n_tokens``, ``token_ids``.

    ``token_ids`` holds little-endian uint32 values, regardless of their width on disk.
    """
    folder = _qualify_path(spark, folder)
    manifest = spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionById(max(1, manifest.count()), "part")
    return partitioned_manifest.mapInArrow(partial(_read_parts, folder), _DOCUMENT_DDL)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so that tasks resolve it to the same location as Spark."""
    filesystem, path = files.get_fs_and_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path. Local files are memory-mapped; HDFS and object stores use range reads."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_part(
    folder: str, encoder: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:07d}-{uuid.uuid4().hex}"
    n_documents = n_without_id = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk["text"])
            token_file.write(ids)
            offset_file.write((offsets[1:] + n_tokens).astype(OFFSET))
            doc_id_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype(DOC_ID))
            n_documents += chunk.num_rows
            n_without_id += chunk["doc_id"].null_count
            n_tokens += len(ids)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "id_bytes": [encoder.value.id_type.itemsize],
            "n_documents": [n_documents],
            "n_without_id": [n_without_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_parts(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            yield from _read_part(folder, part)


def _read_array_slice(
    file: pa.NativeFile, kind: np.dtype, start: int, end: int
) -> np.ndarray:
    file.seek(start * kind.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * kind.itemsize), kind, end - start
    )


def _read_part(folder: str, part: dict) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    stem = f"{path}/{part['name']}"
    id_type = np.dtype(f"<u{part['id_bytes']}")
    with (
        filesystem.open_input_file(f"{stem}.tokens") as token_file,
        filesystem.open_input_file(f"{stem}.offsets") as offset_file,
        filesystem.open_input_file(f"{stem}.doc_ids") as doc_id_file,
    ):
        for start in range(0, part["n_documents"], _DOCUMENTS_AT_ONCE):
            end = min(start + _DOCUMENTS_AT_ONCE, part["n_documents"])
            offsets = _read_array_slice(offset_file, OFFSET, start, end + 1).astype(
                np.int64
            )
            is_null_id = np.arange(start, end) < part["n_without_id"]
            doc_ids = pa.array(
                _read_array_slice(doc_id_file, DOC_ID, start, end), mask=is_null_id
            )
            for rows in iter_bounded_slices(offsets, _TOKENS_PER_BATCH):
                row_offsets = offsets[rows.start : rows.stop + 1]
                ids = _read_array_slice(
                    token_file, id_type, row_offsets[0], row_offsets[-1]
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": part["base"] + row_offsets[:-1],
                        "n_tokens": np.diff(row_offsets),
                        "token_ids": binary_array(
                            ids, (row_offsets - row_offsets[0]) * ids.itemsize
                        ).cast(pa.binary()),
                    }
                )
