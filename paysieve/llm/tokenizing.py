"""Encode texts with a tokenizer from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from paysieve.llm.arrays import (
    ASCII_LETTERS,
    binary_array,
    iter_bounded_slices,
    byte_lookup_table,
    flatten_binary_array,
    lengths_to_offsets,
)
from paysieve.llm.batches import apply_text_kernel
from paysieve.runtime import broadcast_model

_VISIBLE_ASCII = byte_lookup_table(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_TWO_BYTE_LEADS = byte_lookup_table(bytes(range(0xC3, 0xE0)))
_CACHE_BYTES = 4 << 20
_JOINED_PIECES = 64
_BYTES_PER_CALL = 64 << 10


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each text as the ids from ``Tokenizer.encode(text, add_special_tokens=False)`` followed by ``end_id``.

    A byte-level tokenizer never merges across a word boundary, so texts are split at guaranteed boundaries and
    each distinct segment is tokenized only once. This is several times faster and keeps memory usage low for very
    long texts. Other tokenizer types receive whole texts. The tokenizer definition is serialized with the encoder,
    so executors do not need a copy of the file.
    """

    def __init__(self, path: str, end_id: int = 0):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        config = json.loads(self.definition)
        vocab_size = max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        self.id_type = np.dtype(
            "<u2" if max(vocab_size, end_id + 1) <= 1 << 16 else "<u4"
        )
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._cuts_words = _splits_at_word_boundaries(config)
        self._punctuation = byte_lookup_table(b".,;:!?") & ~byte_lookup_table(
            added_token_bytes
        )
        self._known = self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id: the character count of a byte-level token, or the UTF-8 length of an added token."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = flatten_binary_array(_sanitize_utf8(texts))
        ids, starts = (
            self._encode_by_piece if self._cuts_words else self._encode_whole
        )(data, offsets)
        return np.insert(ids, starts[1:], self.end_id), starts + np.arange(len(starts))

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts, ids = [
            data[start:end].tobytes().decode() for start, end in pairwise(offsets)
        ], []
        for rows in iter_bounded_slices(offsets, _BYTES_PER_CALL):
            ids += [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    texts[rows], add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), self.id_type), lengths_to_offsets(
            [len(seq) for seq in ids]
        )

    def _encode_by_piece(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = self._certain_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(binary_array(data, boundaries))
        encoded, byte_offsets = flatten_binary_array(
            self._ids_of_pieces(segments.dictionary).take(segments.indices)
        )
        return (
            encoded.view(self.id_type),
            byte_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def _certain_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Mark safe splits: visible character to space or newline, letter to punctuation, and after a lone newline."""
        visible = _VISIBLE_ASCII[data]
        ends_visible = visible.copy()
        ends_visible[1:] |= _TWO_BYTE_LEADS[data[:-1]]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_newline = data == ord("\n")
        is_boundary[1:-1] = ends_visible[:-1] & (
            (data[1:] == ord(" ")) | is_newline[1:]
        )
        is_boundary[1:-1] |= ASCII_LETTERS[data[:-1]] & self._punctuation[data[1:]]
        is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & visible[2:]
        return is_boundary

    def _ids_of_pieces(self, segments: pa.Array) -> pa.Array:
        """Return each distinct segment's ids as bytes. Caches the first segments seen, which covers the common ones."""
        match_indices = pc.index_in(self._known, segments)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_ids = self._encode_new(new_segments)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            len(flatten_binary_array(self._known)[0])
            + len(flatten_binary_array(new_segments)[0])
            <= _CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_segments])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Concatenate segments at safe boundaries, encode them, then split the ids per segment by byte length."""
        data, offsets = flatten_binary_array(segments)
        needs_split = ~self._certain_boundaries(data)[offsets]
        needs_split[::_JOINED_PIECES] = True
        ids, _ = self._encode_whole(data, offsets[needs_split])
        return binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ids.itemsize,
        )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer applies the byte-level regex to unmodified text and tokenizes it losslessly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            character in config["model"]["vocab"]
            for character in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def with_token_counts(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace ``n_tokens``. The count includes the end id, so it is 1 for a null or empty text."""
    encoder_bc = broadcast_model(docs.sparkSession, encoder)
    return docs.withColumns(
        apply_text_kernel(
            lambda texts: [np.diff(encoder_bc.value.encode(texts)[1])],
            "n_tokens BIGINT",
        )
    )
