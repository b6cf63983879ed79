"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millpond.llm.frames import arrow_type
from millpond.llm.words import as_bytes, text_slices

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_REMEMBERED_BYTES = 48 << 20
_TEXT_BYTES_AT_ONCE = 4 << 20
_WORD_BYTES_PER_CALL = 4 << 10
# A rare word appended to each word in a batched tokenizer call to delimit that word's token ids.
_MARK = b"^"
# A fast path is used only if it encodes this text to the same ids as full-text tokenization.
_PROBE = " It's a  Plain\tTEXT,\n\nwith 12 words.\r\nAnd (é)\x0bmore, Qzxvy.\x0c. "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append `eos_token_id`, and split every `max_tokens` ids. See PIECE_SCHEMA.

    `tokenizer_path` is a `tokenizers` JSON file that must be readable on the driver. The tokenizer adds no special
    tokens. A null or empty text produces only the EOS token. All rows are processed, including duplicates and rows
    with a null doc_id. Other columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    # Workers retain broadcast values across tasks, so the encoder and its word cache are stored there for reuse.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    piece_type = arrow_type(PIECE_SCHEMA)
    eos_bytes = _packed([eos_token_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (encoder := broadcast_state.value.get("encoder")) is None:
            encoder = broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _TEXT_BYTES_AT_ONCE)
        ):
            pieces = []
            for doc_id, text_ids in zip(
                sub_batch["doc_id"].to_pylist(),
                encoder.encode(sub_batch["text"]).to_pylist(),
            ):
                ids = text_ids + eos_bytes
                token_count = len(ids) // ID_BYTES
                for start in range(0, token_count, max_tokens):
                    piece = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                    pieces.append(
                        (doc_id, start, len(piece) // ID_BYTES, token_count, piece)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


class TextEncoder:
    """Encodes texts as token ids, caching the ids of each word if the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits on punctuation, "Word," and "word" share a cache entry.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._mark_ids = self._ids_of(_MARK)
        probe = pa.array([_PROBE])
        strategies = (self._by_bare_word, self._by_word, self._one_by_one)
        self._way = next(
            strategy
            for strategy in strategies
            if strategy(probe) == self._one_by_one(probe)
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return self._way(texts.cast(pa.string()).fill_null(""))

    def _by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        return _encode_by_word(texts, self._remembered)

    def _by_bare_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        return _encode_by_word(
            texts, lambda words: self._by_word(_normalize_words(words))
        )

    def _remembered(self, words: pa.StringArray) -> pa.BinaryArray:
        is_requested = pc.is_in(self._words, words)
        cached_words = self._words.filter(is_requested)
        cached_ids = self._ids.filter(is_requested)
        new_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
        encoded_batches = [
            self._in_one_call(new_words[rows])
            for rows in text_slices(new_words, _WORD_BYTES_PER_CALL)
        ]
        new_ids = pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            pc.index_in(words, pa.concat_arrays([cached_words, new_words]))
        )

    def _in_one_call(self, words: pa.StringArray) -> pa.BinaryArray:
        ids = np.array(
            self._ids_of((b" %b " % _MARK).join([*as_bytes(words), b""])), "<u4"
        )
        delimiter_indices = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(delimiter_indices) != len(words):
            return self._one_by_one(words)
        offsets = (
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices)))
            * ID_BYTES
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, delimiter_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _one_by_one(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            [_packed(self._ids_of(text)) for text in as_bytes(texts)], pa.binary()
        )

    def _ids_of(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


def _encode_by_word(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.BinaryArray]
) -> pa.BinaryArray:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            words.offsets, encode(dict_array.dictionary).take(dict_array.indices)
        ),
        b"",
    )


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase ASCII-alphabetic words, and split off a trailing period or comma that follows a lowercase letter."""
    lowercased = pc.if_else(
        pc.ascii_is_alpha(pc.ascii_rtrim(words, ".,")), pc.ascii_lower(words), words
    )
    return pc.replace_substring_regex(lowercased, r"([a-z])([.,])$", r"\1 \2")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
