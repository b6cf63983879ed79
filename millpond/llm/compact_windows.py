"""MinHash signatures for all passages of a text, represented as compact windows (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's hashed tokens, the root of each subtree is its minimum hash. Every passage that lies
within the subtree and contains the root has that MinHash, so one node represents all of them. Subtrees too narrow for a
passage are never built, which leaves about two nodes per passage length instead of one per token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millpond.llm.arrays import sizes_to_offsets, concat_ranges
from millpond.llm.words import HASH_MULTIPLIER


class Windows(NamedTuple):
    """Compact windows: passages starting in [`first`, `last`] have their leftmost minimum hash at `root`."""

    first: np.ndarray
    last: np.ndarray
    root: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> Windows:
    """Build the windows for all passages of `length` tokens within the texts [start, end), ordered by position.

    The trees of all texts are built together, one level per pass. Tied minima in a subtree form a chain of right
    children that is processed in a single pass, so a text of one repeated word needs no extra levels.
    """
    levels = [(np.empty(0, np.int64),) * 3]
    candidates = _find_candidate_roots(hashes, length)
    while (is_wide_enough := ends - starts >= length).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        lows = np.searchsorted(candidates, starts)
        highs = np.searchsorted(candidates, ends)
        positions = candidates[concat_ranges(lows, highs - lows)]
        offsets = sizes_to_offsets(highs - lows)[:-1]
        values = hashes[positions]
        minima = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets), highs - lows)
        )
        subtree = np.searchsorted(offsets, minima, "right") - 1
        roots = positions[minima]

        is_chain_start = np.concatenate([[True], subtree[1:] != subtree[:-1]])
        left_bounds = np.where(
            is_chain_start, starts[subtree], np.concatenate([[0], roots[:-1] + 1])
        )
        levels.append(
            (
                np.maximum(left_bounds, roots - length + 1),
                np.minimum(roots, ends[subtree] - length),
                roots,
            )
        )
        is_chain_end = np.concatenate([is_chain_start[1:], [True]])
        starts = np.concatenate([left_bounds, roots[is_chain_end] + 1])
        ends = np.concatenate([roots, ends])

    first, last, root = map(np.concatenate, zip(*levels))
    order = np.argsort(root)
    order = order[first[order] <= last[order]]
    return Windows(first[order], last[order], root[order])


def join_windows(
    tokens: np.ndarray, windows_per_hash: list[Windows]
) -> tuple[Windows, np.ndarray]:
    """Intersect the windows of several hash functions to group the passages that share all their MinHash values.

    Returns the intersected windows, with the first function's roots, and a signature of the tokens at all their roots.
    """
    first = np.unique(np.concatenate([windows.first for windows in windows_per_hash]))
    covering_indices = [
        np.searchsorted(windows.first, first, "right") - 1
        for windows in windows_per_hash
    ]
    signatures = np.zeros(len(first), np.uint64)
    for windows, indices in zip(windows_per_hash, covering_indices):
        signatures = (signatures * HASH_MULTIPLIER) ^ tokens[windows.root[indices]]
    last = np.min(
        [
            windows.last[indices]
            for windows, indices in zip(windows_per_hash, covering_indices)
        ],
        axis=0,
    )
    return (
        Windows(first, last, windows_per_hash[0].root[covering_indices[0]]),
        signatures,
    )


def _find_candidate_roots(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the positions of tokens that could have the minimum hash of a passage.

    A passage containing a token covers the block before or after that token's block. Most tokens are pruned because
    their hash exceeds the minima of both.
    """
    block_size = max((length + 1) // 3, 1)
    if length == 1 or not len(hashes):
        return np.arange(len(hashes))
    minima = np.pad(
        np.minimum.reduceat(hashes, np.arange(0, len(hashes), block_size)), 1
    )
    return np.flatnonzero(
        hashes
        <= np.repeat(np.maximum(minima[:-2], minima[2:]), block_size)[: len(hashes)]
    )
