"""A size-bounded Bloom filter that narrows a scan to the passages that could contain a benchmark window."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.llm.arrays import merge_overlaps, sizes_to_offsets
from millpond.llm.frames import map_texts
from millpond.llm.words import HASH_MULTIPLIER, ALPHANUMERIC_TABLE, WordSequence

SUSPECTS_TYPE = (
    "struct<n_words: long, passages: array<struct<start: int, passage: string>>>"
)

_BITS_PER_WINDOW = 64
# Caps the bitmap at 32 MiB. A benchmark that saturates it causes more false positives, but no false negatives.
_MAX_ADDRESS_BITS = 28


@dataclass(frozen=True)
class ContainmentRule:
    """A document span contains a window of equal length if at least `share` of its shingles match by position."""

    shingle_words: int
    share: float

    def width(self, window_length: int) -> int:
        """Return the shingle size, in words, for a window of `window_length` words."""
        return min(self.shingle_words, window_length)

    def shingles(self, window_length: int) -> int:
        return window_length - self.width(window_length) + 1

    def needed(self, window_length: int) -> int:
        return math.ceil(Fraction(str(self.share)) * self.shingles(window_length))


@dataclass(frozen=True)
class ShingleBloomFilter:
    """A single-hash Bloom filter over the benchmark windows, keyed by shingle and window length."""

    containment: ContainmentRule
    lengths: list[int]
    address_bits: int
    bitmap: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, containment: ContainmentRule) -> ShingleBloomFilter:
        """Build a filter from (window, length) rows, where each window is its normalized words joined by spaces."""
        window_count, lengths = windows.agg(
            F.count("*"), F.collect_set("length")
        ).first()
        address_bits = min(
            ((window_count + 1) * _BITS_PER_WINDOW).bit_length(), _MAX_ADDRESS_BITS
        )

        def hash_windows(texts: list[bytes]) -> list[np.ndarray]:
            words = WordSequence(texts, ALPHANUMERIC_TABLE)
            counts = words.counts.tolist()
            indices_by_length = {
                length: _compute_bit_indices(words, length, containment, address_bits)
                for length in set(counts)
            }
            return [
                indices_by_length[n][start : start + containment.shingles(n)]
                for n, start in zip(counts, words.bounds)
            ]

        nonzero_blocks = (
            windows.select(
                F.explode(map_texts(hash_windows, "array<int>", "window")).alias(
                    "address"
                )
            )
            .groupBy(F.shiftright("address", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, address))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << address_bits - 6, "<i8")
        bitmap[nonzero_blocks["word"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(containment, sorted(lengths), address_bits, bitmap.view(np.uint8))

    def suspects(self, text: Column | str) -> Column:
        """Return a SUSPECTS_TYPE column with the word count and the disjoint passages that have enough filter hits."""
        return map_texts(self._suspects, SUSPECTS_TYPE, text)

    def _suspects(
        self, texts: list[bytes]
    ) -> list[tuple[int, list[tuple[int, bytes]]]]:
        words = WordSequence(texts, ALPHANUMERIC_TABLE)
        starts = ends = np.empty(0, np.int64)
        for length in self.lengths:
            match_starts = self._suspect_starts(words, length)
            starts = np.concatenate([starts, match_starts])
            ends = np.concatenate([ends, match_starts + length])
        first_indices, ends = merge_overlaps(starts, ends)

        candidates = [(word_count, []) for word_count in words.counts.tolist()]
        for text_index, start, end in zip(
            words.text_at(starts[first_indices]), starts[first_indices], ends
        ):
            candidates[text_index][1].append(
                (start - words.bounds[text_index], words.passage(start, end))
            )
        return candidates

    def _suspect_starts(self, words: WordSequence, length: int) -> np.ndarray:
        bit_indices = _compute_bit_indices(
            words, length, self.containment, self.address_bits
        )
        cumulative_hits = sizes_to_offsets(
            self.bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
        )
        shingle_count = self.containment.shingles(length)
        starts = np.flatnonzero(
            cumulative_hits[shingle_count:] - cumulative_hits[:-shingle_count]
            >= self.containment.needed(length)
        )
        return starts[starts + length <= words.bounds[words.text_at(starts) + 1]]


def _compute_bit_indices(
    words: WordSequence, length: int, containment: ContainmentRule, address_bits: int
) -> np.ndarray:
    hashes = (
        words.shingles(containment.width(length)) + np.uint64(length)
    ) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - address_bits)).astype(np.int32)
