"""Bin packing of token pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

The packing plan depends only on the histogram of piece lengths, which has at most `capacity` entries regardless of
corpus size. The plan lists patterns of lengths and a repeat count for each. Pieces are then assigned to slots by their
rank among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm.frames import arrow_type, stored
from millpond.llm.tokens import ID_BYTES

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int, shard_pieces: int = 256) -> DataFrame:
    """Assign each piece (doc_id, start, length, ...) a sequence_id and an offset, both zero-based and without gaps.

    Lengths must be between 1 and `capacity`, as produced by `tokenize_into_pieces`. Every row gets its own slot,
    including duplicates and rows with a null doc_id, and the assignment is independent of row order. Existing
    sequence_id and offset columns are replaced; all others pass through. Pieces of the same length are ranked in shards
    of about `shard_pieces` rows, or the square root of their count if that is larger. Empty input gives empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = pa.Table.from_struct_array(
        pa.array(_plan_slots(histogram, capacity), arrow_type(_SLOT_SCHEMA))
    )
    max_count = max(histogram.values(), default=1)
    ranked_df = _rank_within_length(
        pieces, math.ceil(max_count / max(shard_pieces, math.isqrt(max_count)))
    )
    # The slot table is bounded: each pattern at least halves the count of some length and leaves it below `capacity`.
    joined_df = ranked_df.join(
        F.broadcast(pieces.sparkSession.createDataFrame(slots, _SLOT_SCHEMA)), "length"
    )
    return joined_df.filter("rank >= first_rank and rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length as offset",
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence_id with its concatenated `ids`, unpadded token count and ordered pieces.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns {length: count} and their repeat counts until all pieces are assigned.

    Each pattern combines the longest remaining piece with the subset that best fills the rest of the sequence, and is
    repeated as often as the remaining counts allow.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, lengths, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def solve_subset_sum(
    available: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter[int]:
    """Return the multiset from `available` with the largest sum that does not exceed `capacity`.

    `lengths` must be the keys of `available` in ascending order. Bit s of `reachable` is set if some subset sums to s.
    Copies of a length are added in chunks of 1, 2, 4 and so on (binary splitting). The longest pieces are tried first
    and the search stops at an exact fit, which saves short pieces for filling gaps in later sequences.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        chunk_size = 1
        while remaining:
            steps.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining -= chunk_size
            chunk_size = min(2 * chunk_size, remaining)
        if reachable >> capacity:
            break

    subset: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, chunk_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            subset[length] += chunk_size
            total -= length * chunk_size
    return subset


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return _SLOT_SCHEMA rows that map each length's rank ranges to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * count
        first_sequence += repeats
    return slots


def _rank_within_length(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Return (piece, length, rank) with zero-based ranks per length, sharded to avoid a single partition per length."""
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_shards)).alias("shard")
    shard_sizes = pieces.groupBy("length", shard).count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    sharded_df = pieces.select(F.struct("*").alias("piece"), "length", shard).join(
        shard_sizes.select("length", "shard", shard_offset.alias("before")),
        ["length", "shard"],
    )
    window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    return sharded_df.select(
        "piece",
        "length",
        (F.col("before") + F.row_number().over(window) - 1).alias("rank"),
    )
