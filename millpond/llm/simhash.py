"""Near-duplicate document detection with SimHash and a grid-based similarity join on per-segment bit counts.

Each fingerprint is embedded as the bit counts of its 32 two-bit segments. A differing bit changes one count by at most
one, so the Manhattan distance between two embeddings is a lower bound on the fingerprints' Hamming distance. Points
within Manhattan distance d differ on at most d axes. The axes are therefore split into groups, with one grid for each
way to omit d groups, which guarantees that two such points share a cell in at least one grid.

Points are shuffled only to a few coarse grids, with cells sized to fit one task. Each task subdivides its cells using
finer grids over the remaining axes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millpond.llm.arrays import bounded_slices, concat_ranges
from millpond.llm.components import connected_components, local_connected_components
from millpond.llm.frames import (
    document_key,
    map_texts,
    semi_join_documents,
    stored,
    anti_join_documents,
)
from millpond.llm.words import HASH_MULTIPLIER, WHITESPACE_TABLE, split_words

SHINGLE_SEED = 42
SEGMENTS = 32

_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same bit count.
_SEGMENT_COLLISION_PROBABILITY = 3 / 8
# Approximate cost of sorting a point into one more grid, measured in pair comparisons.
_PAIRS_PER_SORT = 20
_PAIR_BATCH_SIZE = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than `shingle_words` is treated as one
    shingle. A null or blank text has fingerprint 0.
    """
    return map_texts(
        lambda texts: [_compute_fingerprint(value, shingle_words) for value in texts],
        "long",
        text,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the doc_id, fingerprint, component_id and `document_key` for each (doc_id, text) row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. component_id is the smallest
    doc_id in the connected component. Null and blank texts are matched like any others. Duplicate rows are preserved.
    Rows with a null doc_id are excluded from matching and get a null component_id. Other columns are ignored.
    Texts are never truncated, and empty input produces an empty result.
    """
    fingerprints = stored(
        docs.select(
            "doc_id",
            simhash("text", shingle_words).alias("fingerprint"),
            document_key(),
        )
    )
    points = stored(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
        .dropna()
    )
    roots = connected_components(build_fingerprint_edges(points, max_distance))
    groups = points.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("root")
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("root")).alias(
        "component_id"
    )
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id, "document"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `find_near_duplicate_groups`, with all its columns.

    Duplicate rows are reduced to one. All rows with a null doc_id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        F.col("doc_id").isNotNull()
    )
    is_first = (F.col("doc_id") == F.col("component_id")).alias("is_first")
    duplicates = stored(
        groups.groupBy("document", is_first).count().filter("not is_first or count > 1")
    )
    unique_docs = anti_join_documents(docs, duplicates)
    canonical_duplicates = duplicates.filter("is_first")
    if canonical_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, canonical_duplicates).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def build_fingerprint_edges(
    points: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Build (node, root) edges with the same connected components as all pairs within `max_distance`.

    `points` must hold distinct (node, fingerprint) rows. A cell with more than `tile_size` points is split into parts
    of about that size, and each pair of parts forms a tile that any task can process. Smaller cells are bucketed
    together. Each task returns a spanning forest of its matches instead of every pair.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    point_count = points.count()
    counts = segment_counts(F.col("fingerprint"))
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in choose_coarse_grids(point_count, max_distance, tile_size)
        )
    )
    cell = F.xxhash64("mask", counts.bitwiseAND(F.col("mask")))
    cell_assignments = points.select(
        "node", "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("cell", cell)
    skewed_cells = (
        cell_assignments.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_size).alias("parts"))
        .filter("parts > 1")
    )

    own_part = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_part = F.col("other")
    other_parts = F.explode_outer(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), own_part)
    )
    tile = F.xxhash64(
        "cell", F.least(own_part, other_part), F.greatest(own_part, other_part)
    )
    bucket = F.when(
        other_part.isNull(), F.pmod(tile, F.lit(point_count // tile_size + 1))
    ).otherwise(tile)
    tile_assignments = (
        cell_assignments.join(stored(skewed_cells), "cell", "left")
        .withColumn("other", other_parts)
        .select(
            "node",
            "fingerprint",
            counts.alias("counts"),
            "mask",
            tile.alias("tile"),
            bucket.alias("bundle"),
        )
    )

    def find_edges(tiles: pa.Table) -> pa.Table:
        return _find_tile_edges(tiles, max_distance)

    return tile_assignments.groupBy("mask", "bundle").applyInArrow(
        find_edges, "node long, root long"
    )


def segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01, 11), so XOR and popcount give the Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def choose_coarse_grids(
    point_count: int, max_distance: int, target_cell_size: int
) -> list[int]:
    """Return embedding masks for the fewest grids with at most `target_cell_size` expected collisions per point."""
    group_count = max_distance + 1
    while (
        group_count < SEGMENTS
        and _expected_collisions(point_count, SEGMENTS, group_count, max_distance)
        > target_cell_size
    ):
        group_count += 1
    return _build_grid_masks(range(SEGMENTS), group_count, max_distance)


def _choose_fine_grids(
    point_count: int, max_distance: int, coarse_mask: int
) -> list[int]:
    """Return the grids over the remaining axes that minimize the cost of searching a cell of `point_count` points."""
    axes = [axis for axis in range(SEGMENTS) if not coarse_mask >> 2 * axis & 1]

    def estimate_cost(group_count: int) -> float:
        collisions = _expected_collisions(
            point_count, len(axes), group_count, max_distance
        )
        return math.comb(group_count, max_distance) * (_PAIRS_PER_SORT + collisions)

    return _build_grid_masks(
        axes,
        min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost),
        max_distance,
    )


def _expected_collisions(
    point_count: int, axis_count: int, group_count: int, max_distance: int
) -> float:
    return point_count * _SEGMENT_COLLISION_PROBABILITY ** (
        axis_count * (group_count - max_distance) / group_count
    )


def _build_grid_masks(
    axes: Sequence[int], group_count: int, max_distance: int
) -> list[int]:
    masks = [
        sum(0b11 << 2 * axis for axis in axes[group::group_count])
        for group in range(group_count)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(masks, group_count - max_distance)
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = split_words(text, WHITESPACE_TABLE)
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_tile_edges(points: pa.Table, max_distance: int) -> pa.Table:
    node_ids = points["node"].to_numpy()
    fingerprints, counts, tiles = (
        points[name].to_numpy().view(np.uint64)
        for name in ("fingerprint", "counts", "tile")
    )
    max_tile_size = np.unique(tiles, return_counts=True)[1].max()
    nodes = roots = np.empty(0, np.int64)
    for mask in np.array(
        _choose_fine_grids(max_tile_size, max_distance, points["mask"][0].as_py())
    ).view(np.uint64):
        for left, right in _iter_candidate_pairs(
            tiles * HASH_MULTIPLIER + (counts & mask)
        ):
            in_range = np.bitwise_count(counts[left] ^ counts[right]) <= max_distance
            left, right = left[in_range], right[in_range]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            nodes, roots = local_connected_components(
                np.append(nodes, node_ids[left[is_match]]),
                np.append(roots, node_ids[right[is_match]]),
            )
    return pa.table({"node": nodes, "root": roots})


def _iter_candidate_pairs(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of points that share a cell, in batches of bounded size."""
    order = np.argsort(cells)
    positions = np.arange(len(cells))
    pair_counts = np.searchsorted(cells[order], cells[order], "right") - positions - 1
    for batch in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        yield np.repeat(order[batch], pair_counts[batch]), order[
            concat_ranges(positions[batch] + 1, pair_counts[batch])
        ]
