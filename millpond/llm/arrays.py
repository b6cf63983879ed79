"""Indexing helpers for batches of rows flattened into NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments whose sizes total at most `limit`. An oversized segment gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping [start, end) intervals. Return each merged group's first interval index and end position."""
    if not len(starts):
        return np.empty(0, np.int64), ends
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.concatenate([[True], starts[order[1:]] >= running_max_end[:-1]])
    return order[is_group_start], running_max_end[np.roll(is_group_start, -1)]
