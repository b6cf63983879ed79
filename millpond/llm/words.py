"""Words and word shingles of UTF-8 texts, for the operators that scan texts inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from millpond.llm.arrays import bounded_slices, sizes_to_offsets

# Texts are worked on in slices of this size, which bounds a task's memory and keeps its arrays in the CPU's cache.
SLICE_BYTES = 1 << 19
# 2^64 divided by the golden ratio: an odd factor that spreads every bit of a hash over the higher ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
# Words up to this length are hashed together, a chunk at a time. The few longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Two notions of a word, as tables that put A-Z in lower case and turn separators into blanks. Spaced words stand
# between ASCII white space. Plain ones are runs of ASCII letters, digits and non-ASCII characters.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def split_words(text: bytes, folding: bytes) -> list[bytes]:
    return text.translate(folding).split()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8. Null becomes empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts into slices of about `size` bytes. No text is divided."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), size)


class WordSequence:
    """The words of several texts, end to end, found and hashed without making an object of each.

    Those of text i are at the positions `bounds[i]:bounds[i + 1]`. `starts`, `ends` and `text_starts` are byte offsets
    into all the texts together.
    """

    def __init__(self, texts: list[bytes], folding: bytes) -> None:
        self._folded = b" ".join([b"", *texts, b" " * _CHUNK_BYTES]).translate(folding)
        is_blank = np.frombuffer(self._folded, np.uint8) == ord(" ")
        edges = np.flatnonzero(is_blank[1:] != is_blank[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def passage(self, start: int, end: int) -> bytes:
        """The words from one position up to another, joined by single blanks."""
        return b" ".join(self._folded[self.starts[start] : self.ends[end - 1]].split())

    def shingles(self, width: int) -> np.ndarray:
        """A hash of the `width` words from each position on, including positions too near the end of their text."""
        count = max(len(self.hashes) - width + 1, 0)
        shingles = self.hashes[:count].copy()
        for step in range(1, width):
            shingles *= HASH_MULTIPLIER
            shingles += self.hashes[step : step + count]
        return shingles

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each position lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _hash_words(self) -> np.ndarray:
        chunk_at = np.ndarray(
            len(self._folded) - _CHUNK_BYTES + 1, "<u8", self._folded, strides=1
        )
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * HASH_MULTIPLIER
        unfinished = slice(None)
        for done in range(0, _SHORT_WORD_BYTES, _CHUNK_BYTES):
            chunks = chunk_at[self.starts[unfinished] + done] & _CHUNK_MASKS.take(
                sizes[unfinished] - done, mode="clip"
            )
            hashes[unfinished] = _mix_bits(hashes[unfinished] ^ chunks)
            unfinished = np.flatnonzero(sizes > done + _CHUNK_BYTES)
        for position in unfinished:
            hashes[position] = xxh3_64_intdigest(self.passage(position, position + 1))
        return hashes


def rehash(hashes: np.ndarray, function_no: int) -> np.ndarray:
    """32 bits of each hash under one of a family of independent multiply-shift functions, as min-hashing needs."""
    factor = np.uint64(xxh3_64_intdigest(b"%d" % function_no) | 1)
    return ((hashes * factor) >> np.uint64(32)).astype(np.uint32)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix, in place, after which every bit depends on all the others."""
    for _ in range(2):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
