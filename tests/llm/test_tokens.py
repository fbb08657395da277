"""Tests that encoding matches whole-text tokenization and that token files round-trip."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from paysieve.llm import batches, token_files
from paysieve.llm.token_files import read_token_files, write_token_files
from paysieve.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    make_text,
)

TEXT_FRAGMENTS = [
    *"ab Z9.,!'\n\n  \t\r\x00\x1c\x85  　é×猫🙂",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "́",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path())


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=1000)
def test_splitting_texts_preserves_token_ids(encoder, plain_ids, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_invalid_bytes_are_encoded_as_replacement_characters(encoder, plain_ids):
    assert encoder.encode(pa.array([b"cut \xc3 short\xff"]))[0].tolist() == plain_ids(
        "cut \ufffd short\ufffd"
    )


def test_other_tokenizer_types_encode_without_splitting():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two Words, and\nmore.  Here"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path, end_id=70_000).encode(pa.array([text.encode()]))[
        0
    ].tolist() == [*expected, 70_000]


def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, plain_ids):
    monkeypatch.setattr(token_files, "_DOCUMENTS_AT_ONCE", 4)
    output_dir = str(tmp_path / "two words%")
    write_token_files(
        make_edge_case_documents(spark),
        output_dir,
        Encoder(get_tokenizer_path()),
        n_parts=3,
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    actual = [
        (str(row.doc_id), np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    assert sorted(actual) == sorted(
        (str(row[0]), plain_ids(row[1])) for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("end_id, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_without_spark(
    spark, tmp_path, plain_ids, end_id, id_type
):
    texts = [make_text(i, i) for i in range(60)]
    write_token_files(
        make_documents(spark, texts),
        str(tmp_path),
        Encoder(get_tokenizer_path(), end_id),
        n_parts=4,
    )
    parts = spark.read.parquet(str(tmp_path / "manifest")).orderBy("part").collect()
    total_tokens = 0
    assert len(parts) == 4 and sum(part.n_documents for part in parts) == 60
    for part in parts:
        dtypes = {"tokens": id_type, "offsets": "<u8", "doc_ids": "<i8"}
        tokens, offsets, doc_ids = (
            np.memmap(tmp_path / f"{part.name}.{extension}", dtype, "r")
            for extension, dtype in dtypes.items()
        )
        assert part.base == total_tokens and offsets[-1] == len(tokens)
        for i, doc_id in enumerate(doc_ids):
            assert tokens[offsets[i] : offsets[i + 1]].tolist() == [
                *plain_ids(texts[doc_id])[:-1],
                end_id,
            ]
        total_tokens += len(tokens)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, texts), str(tmp_path), Encoder(get_tokenizer_path())
        )


def test_ignores_partial_file_from_failed_task_attempt(
    spark, tmp_path, monkeypatch, plain_ids
):
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and b"last" in texts.to_pylist():
                raise OSError("made-up executor failure")
            return super().encode(texts)

    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = [make_text(9), make_text(12), "last"]
    write_token_files(
        make_documents(spark, texts),
        str(tmp_path),
        FailOnceEncoder(get_tokenizer_path()),
        n_parts=1,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows] == list(
        map(plain_ids, texts)
    )
