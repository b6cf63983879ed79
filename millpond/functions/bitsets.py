"""Bitsets of sequence numbers, stored as 64-bit words.

Grouping by `word_index` and aggregating with `bitset_agg` deduplicates like DISTINCT, but adjacent sequence numbers
share a row. This reduces a run's row count by up to 64x before a shuffle or write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.integers import as_column

WORD_BITS = 64


def word_index(seq: Column | str) -> Column:
    """Return the index of the word containing `seq`."""
    return F.shiftright(seq, 6)


def bit_mask(seq: Column | str) -> Column:
    """Return a mask with only the bit for `seq` set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        as_column(seq).bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def bitset_agg(seq: Column | str) -> Column:
    """Aggregate a group's sequence numbers into a bitset word, or 0 if they are all null."""
    return F.coalesce(F.bit_or(bit_mask(seq)), F.lit(0))


def bitset_difference(word: Column | str, other: Column | str) -> Column:
    """Return the bits set in `word` but not in `other`."""
    return as_column(word).bitwiseAND(F.bitwise_not(other))


def bitset_contains(word: Column | str, seq: Column | str) -> Column:
    """Check whether the bit for `seq` is set. `word` must be the word at `word_index(seq)`."""
    return as_column(word).bitwiseAND(bit_mask(seq)) != 0


def highest(number: Column | str, word: Column | str) -> Column:
    """Return the largest sequence number in the word at index `number`, or null if no bits are set."""
    return F.when(
        as_column(word) != 0,
        as_column(number) * WORD_BITS + (F.length(F.bin(word)) - 1),
    )


def lowest(number: Column | str, word: Column | str) -> Column:
    """Return the smallest sequence number in the word at index `number`, or null if no bits are set."""
    return F.when(
        as_column(word) != 0,
        as_column(number) * WORD_BITS + (F.instr(F.reverse(F.bin(word)), "1") - 1),
    )


def members(number: Column | str, word: Column | str) -> Column:
    """Return the sequence numbers in the word at index `number`, in ascending order."""
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda bit: F.bit_get(word, bit) == 1,
    )
    return F.transform(set_bits, lambda bit: as_column(number) * WORD_BITS + bit)
