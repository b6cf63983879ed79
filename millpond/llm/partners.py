"""Near-duplicate search for passages among all earlier windows with the same signature.

A shingle is covered (the `settled` column) if it lies within a span that has already been found. A passage can only add
to the spans if it has an uncovered shingle that also occurs in an earlier window. Prefix filtering on its rarest
shingles narrows the search to a few candidate windows. Most passages have no candidates, and are filtered out in bulk
across many signatures.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millpond.llm.arrays import merge_overlaps, sizes_to_offsets, concat_ranges
from millpond.llm.passages import PASSAGE_BATCH_SIZE, PassageRule, compare, distinct
from millpond.llm.words import WHITESPACE_TABLE, WordSequence, as_bytes, text_slices

# One row per window: the word offset of its first passage, and a hash and a coverage flag for each of its shingles.
HOLDER_SCHEMA = "signature long, doc_id long, text_hash long, start int, shingles binary, settled binary"
HOLDER_ORDER = ["signature", "doc_id", "text_hash", "start"]
MATCH_SCHEMA = "document struct<doc_id: long, text_hash: long>, span struct<start: int, end: int, source_id: long>"

# Shingles are only compared within a signature, so the high bytes of their hashes are enough to distinguish them.
_HASH_BYTES = 5
_HOLDERS_AT_ONCE = 2048
# Floating-point tolerance, so that bounds do not exclude pairs exactly at the similarity threshold.
_ROUNDING = 1e-9


def read_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Expand (doc_id, text_hash, text, windows, spans) rows into deduplicated HOLDER_SCHEMA rows.

    Each window is a (signature, root_and_reach) struct. `spans` holds the spans already found in the text, if any.
    """
    for batch in batches:
        if chunks := [
            _build_window_batch(batch[rows], rule)
            for rows in text_slices(batch["text"])
        ]:
            sorted_windows = pa.Table.from_batches(chunks).sort_by(
                [(name, "ascending") for name in HOLDER_ORDER]
            )
            yield from _deduplicate_windows(sorted_windows).to_batches(_HOLDERS_AT_ONCE)


def match_holders(
    batches: Iterator[pa.RecordBatch], rule: PassageRule, result: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Yield additional duplicate spans as MATCH_SCHEMA batches. Input windows must be sorted by HOLDER_ORDER."""
    for windows in _rebatch_by_signature(batches):
        matches = list(_ShingleIndex(_deduplicate_windows(windows), rule).matches())
        yield pa.RecordBatch.from_struct_array(pa.array(matches, result))


def _build_window_batch(batch: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    words = WordSequence(as_bytes(batch["text"]), WHITESPACE_TABLE)
    text_idx, starts, ends = _flatten_struct_lists(batch["spans"], "start", "end")
    starts = starts + words.bounds[text_idx]
    is_covered = np.zeros(len(words.hashes), bool)
    first_idx, ends = merge_overlaps(starts, ends + words.bounds[text_idx])
    is_covered[
        concat_ranges(
            starts[first_idx], ends - starts[first_idx] - rule.shingle_words + 1
        )
    ] = True

    text_idx, signatures, packed = _flatten_struct_lists(
        batch["windows"], "signature", "root_and_reach"
    )
    first = (packed >> 32) - (packed >> 16 & 0xFFFF)
    last = np.minimum(
        (packed >> 32) - (packed & 0xFFFF), words.counts[text_idx] - rule.words
    )
    text_idx, signatures, first, last = (
        values[first <= last] for values in (text_idx, signatures, first, last)
    )
    lengths = last - first + rule.shingles
    positions = concat_ranges(words.bounds[text_idx] + first, lengths)
    hashes = (
        words.shingles(rule.shingle_words)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_HASH_BYTES]
    )
    return pa.record_batch(
        {
            "signature": signatures,
            "doc_id": batch["doc_id"].take(text_idx),
            "text_hash": batch["text_hash"].take(text_idx),
            "start": first.astype(np.int32),
            "shingles": _as_binary(
                hashes.take(positions, axis=0), lengths * _HASH_BYTES
            ),
            "settled": _as_binary(is_covered[positions], lengths),
        }
    )


def _flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent list indices, followed by one array per field."""
    parent_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    structs = lists.flatten()
    return [parent_idx, *(structs.field(name).to_numpy() for name in fields)]


def _as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _deduplicate_windows(windows: pa.Table) -> pa.Table:
    indexed = windows.append_column("row", pa.array(np.arange(len(windows))))
    first_rows = indexed.group_by(
        ["signature", "shingles"], use_threads=False
    ).aggregate([("row", "min")])
    return windows.take(np.sort(first_rows["row_min"].to_numpy()))


def _rebatch_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted windows into small tables without splitting a signature across tables."""
    pending = []
    for batch in batches:
        for chunk in _deduplicate_windows(pa.table(batch)).to_batches(_HOLDERS_AT_ONCE):
            signatures = chunk["signature"].to_numpy()
            if split_idx := int(np.searchsorted(signatures, signatures[-1])):
                yield pa.Table.from_batches([*pending, chunk[:split_idx]])
                pending = []
            pending.append(chunk[split_idx:])
    if pending:
        yield pa.Table.from_batches(pending)


class _PassageProbe(NamedTuple):
    """An index probe for a passage with `size` distinct shingles, restricted to the first `earlier` windows.

    A match that lacks the passage's r rarest shingles can share at most the rest, which bounds its size. `extents[r]`
    is the postings range of the next rarest shingle within that bound. The span of such a match is trimmed to the
    remaining shingles, so it can only cover positions whose `reach` is at least r.
    """

    start: int
    size: int
    earlier: int
    extents: np.ndarray
    reach: np.ndarray


class _ShingleIndex:
    """An inverted index over the concatenated shingles of the windows of several signatures.

    A passage is identified by the position of its first shingle. Token IDs are assigned per (signature, shingle), so
    windows with different signatures share no tokens.
    """

    def __init__(self, windows: pa.Table, rule: PassageRule) -> None:
        signatures, self._ids, self._text_hashes, starts = (
            windows[name].to_numpy() for name in HOLDER_ORDER
        )
        shingles, covered_flags = (
            windows[name].to_numpy() for name in ("shingles", "settled")
        )
        lengths = np.fromiter(map(len, covered_flags), np.int64)
        self._rule = rule
        self._bounds = sizes_to_offsets(lengths)
        self._passages = lengths - rule.shingles + 1
        # Per-window offsets that convert index positions to word positions in the original text.
        self._shifts = starts - self._bounds[:-1]
        self._owners = np.repeat(np.arange(len(windows), dtype=np.int32), lengths)
        self._starts = concat_ranges(self._bounds[:-1], self._passages)

        groups = np.unique(signatures, return_inverse=True)[1]
        doc_idx = np.cumsum(
            np.diff([groups, self._ids, self._text_hashes], prepend=0).any(axis=0)
        )
        self._text_order = doc_idx << 32 | starts
        keys = np.repeat((groups << 8 * _HASH_BYTES).astype(">i8"), lengths)
        hashes = np.frombuffer(b"".join(shingles), np.uint8).reshape(-1, _HASH_BYTES)
        keys.view(np.uint8).reshape(-1, 8)[:, -_HASH_BYTES:] = hashes
        _, tokens = np.unique(keys.astype(np.int64), return_inverse=True)
        self._tokens = tokens.astype(np.int32)
        self._frequencies = np.bincount(tokens)
        self._rows = sliding_window_view(self._tokens, rule.shingles)
        first_windows = np.full(len(self._frequencies), len(windows), np.int32)
        np.minimum.at(first_windows, tokens, self._owners)
        self._known = first_windows[tokens] < self._owners
        self._wanted = self._known & ~np.frombuffer(b"".join(covered_flags), bool)
        self._is_own = np.zeros(len(first_windows), bool)

    def matches(self) -> Iterator[tuple[tuple[int, int], tuple[int, int, int]]]:
        """Yield (document, span) for each match that covers a previously uncovered shingle."""
        starts = self._starts
        ends = self._starts + self._rule.shingles
        cum_uncovered = sizes_to_offsets(self._wanted)
        cum_seen = sizes_to_offsets(self._known)
        has_min_overlap = (
            cum_seen[ends] - cum_seen[starts]
            >= self._rule.similarity * self._sizes - _ROUNDING
        )
        starts = starts[has_min_overlap & (cum_uncovered[ends] > cum_uncovered[starts])]
        for offset in range(0, len(starts), PASSAGE_BATCH_SIZE):
            for probe in self._lookups(starts[offset : offset + PASSAGE_BATCH_SIZE]):
                yield from self._matches_of(probe)

    def _lookups(self, starts: np.ndarray) -> Iterator[_PassageProbe]:
        """Build probes for the passages whose rarest shingles occur in an earlier window."""
        (keys, _, earliest), width, threshold = (
            self._postings,
            self._rule.shingles,
            self._rule.similarity,
        )
        indices = starts[:, None] + np.argsort(self._rows[starts], axis=1)
        is_dup = np.diff(self._tokens[indices], prepend=-1) == 0
        frequencies = np.where(
            is_dup,
            len(keys) + 1,
            self._frequencies[self._tokens[indices]] * self._known[indices],
        )
        indices = np.take_along_axis(
            indices, np.argsort(frequencies, axis=1, kind="stable"), axis=1
        )
        ranks = np.argsort(indices, axis=1)
        misses = np.arange(width)
        sizes = width - is_dup.sum(axis=1)
        reach = np.minimum(
            np.maximum.accumulate(ranks, axis=1),
            np.maximum.accumulate(ranks[:, ::-1], axis=1)[:, ::-1],
        )

        max_sizes = np.minimum(
            ((sizes[:, None] - misses) / threshold - misses + _ROUNDING).astype(
                np.int64
            ),
            width,
        )
        eligible = (max_sizes >= threshold * sizes[:, None] - _ROUNDING) & self._known[
            indices
        ]
        eligible &= misses <= np.where(
            self._wanted[starts[:, None] + misses], reach, -1
        ).max(axis=1, keepdims=True)
        min_keys = self._tokens[indices[eligible]].astype(np.int64) * (width + 1)
        extents = np.zeros((*eligible.shape, 2), np.int64)
        extents[eligible] = np.searchsorted(
            keys, np.column_stack([min_keys, min_keys + max_sizes[eligible] + 1])
        )
        lows, highs = extents[..., 0], extents[..., 1]
        num_earlier = self._earlier_holders(starts)
        hits = ((lows < highs) & (earliest[highs - 1] < num_earlier[:, None])).any(
            axis=1
        )
        return map(
            _PassageProbe,
            starts[hits],
            sizes[hits],
            num_earlier[hits],
            extents[hits],
            reach[hits],
        )

    def _earlier_holders(self, starts: np.ndarray) -> np.ndarray:
        """Count each passage's earlier windows, excluding same-text windows with no passage entirely before it."""
        window_idx = self._owners[starts]
        max_sort_keys = (
            self._text_order[window_idx]
            + starts
            - self._bounds[window_idx]
            - self._rule.words
        )
        return np.minimum(
            np.searchsorted(self._text_order, max_sort_keys, "right"), window_idx
        )

    def _matches_of(
        self, probe: _PassageProbe
    ) -> Iterator[tuple[tuple[int, int], tuple[int, int, int]]]:
        rule = self._rule
        start = probe.start
        window = self._owners[probe.start]
        ids = self._ids
        shifts = self._shifts
        uncovered = self._wanted[start : start + rule.shingles]
        pos = start + shifts[window]
        for candidate_windows in self._possible_partners(probe):
            if not len(
                windows := self._sharing_enough(start, probe.size, candidate_windows)
            ):
                continue
            candidates = concat_ranges(self._bounds[windows], self._passages[windows])
            windows = self._owners[candidates]
            candidates = candidates[
                (ids[windows] < ids[window])
                | (candidates + shifts[windows] + rule.words <= pos)
            ]
            query = np.broadcast_to(self._rows[start], (len(candidates), rule.shingles))
            similar, leads, trails = compare(
                query, self._rows[candidates], rule.similarity
            )
            for lead, trail, source_id in zip(
                leads[similar], trails[similar], ids[self._owners[candidates[similar]]]
            ):
                if (newly_covered := uncovered[lead : rule.shingles - trail]).any():
                    newly_covered[:] = False
                    yield (ids[window], self._text_hashes[window]), (
                        pos + lead,
                        pos + rule.words - trail,
                        source_id,
                    )
                    if not uncovered.any():
                        return

    def _possible_partners(self, probe: _PassageProbe) -> Iterator[np.ndarray]:
        """Yield small batches of earlier candidate windows while a match could still cover more shingles."""
        start, _, num_earlier, extents, reach = probe
        (_, windows, _), uncovered = (
            self._postings,
            self._wanted[start : start + self._rule.shingles],
        )
        seen, step = set(), 2
        for rank in np.flatnonzero(extents[:, 0] < extents[:, 1]):
            low, high = extents[rank].tolist()
            while low < high and uncovered[reach >= rank].any():
                candidates = windows[low : min(low + step, high)]
                if unseen := sorted(
                    set(candidates[candidates < num_earlier].tolist()) - seen
                ):
                    seen.update(unseen)
                    yield np.array(unseen)
                low = low + step
                step = min(
                    2 * step, max(PASSAGE_BATCH_SIZE // (self._rule.shingles + 1), 1)
                )

    def _sharing_enough(self, start: int, size: int, windows: np.ndarray) -> np.ndarray:
        """Return the windows whose total shingle overlap with the passage is large enough to allow a match."""
        lengths = self._passages[windows] + self._rule.shingles - 1
        threshold = self._rule.similarity
        self._is_own[self._rows[start]] = True
        is_shared = self._is_own[
            self._tokens[concat_ranges(self._bounds[windows], lengths)]
        ]
        self._is_own[self._rows[start]] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return windows[
            overlap * (1 + threshold)
            >= threshold * (size + self._smallest[windows]) - _ROUNDING
        ]

    @cached_property
    def _sizes(self) -> np.ndarray:
        """The number of distinct shingles in each passage."""
        offsets = range(0, len(self._starts), PASSAGE_BATCH_SIZE)
        return np.concatenate(
            [
                distinct(self._rows[self._starts[i : i + PASSAGE_BATCH_SIZE]])
                for i in offsets
            ]
        )

    @cached_property
    def _smallest(self) -> np.ndarray:
        """The minimum distinct shingle count among each window's passages."""
        return np.minimum.reduceat(self._sizes, sizes_to_offsets(self._passages)[:-1])

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted (token, window's `_smallest`) keys, their window indices, and the running minimum index per token."""
        scale = self._rule.shingles + 1
        num_windows = len(self._ids)
        keys = self._tokens.astype(np.int64) * scale + self._smallest[self._owners]
        keys, windows = np.divmod(
            np.sort(keys * num_windows + self._owners), num_windows
        )
        offsets = keys // scale * num_windows
        return (
            keys,
            windows.astype(np.int32),
            (np.minimum.accumulate(windows - offsets) + offsets).astype(np.int32),
        )
