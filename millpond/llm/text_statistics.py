"""Text features that separate prose from lists, all-caps, symbol noise and repetition in space-delimited languages."""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column

from millpond.llm.frames import map_texts

# Counts are log-transformed and proportions are log-odds, so each feature is approximately normally distributed.
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capital_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_SENTENCE_MARKS = ".,"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS)))
_BYTE_CLASSES = np.array(
    [
        [chr(code) in chars for code in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _SENTENCE_MARKS,
            _SYMBOLS,
            string.whitespace,
        )
    ],
    np.int64,
)


def text_statistics(text: Column | str) -> Column:
    """Return the transformed STATISTICS of the full text as an array of doubles, or null for a null or blank text."""
    return map_texts(
        lambda texts: list(map(_compute_statistics, texts)), "array<double>", text
    )


def _compute_statistics(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    *class_counts, whitespace_bytes = (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    non_whitespace_bytes = len(text) - whitespace_bytes
    word_count = len(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_frequencies = Counter(words)
    return [
        math.log(word_count),
        math.log(non_whitespace_bytes / word_count),
        math.log(word_count / len(lines)),
        *(_log_odds(class_count, non_whitespace_bytes) for class_count in class_counts),
        _log_odds(len(word_frequencies), word_count),
        _log_odds(max(word_frequencies.values()), word_count),
        _log_odds(sum(map(eq, words, words[1:])), word_count),
        _log_odds(word_count - 1 - len(set(zip(words, words[1:]))), word_count),
        _log_odds(len(lines) - len(set(lines)), len(lines)),
    ]


def _log_odds(count: int, total: int) -> float:
    """Return log-odds smoothed by a fixed 1%, so that a zero count does not become a proxy for text length."""
    proportion = count / total
    return math.log((proportion + 0.01) / (1.01 - proportion))
