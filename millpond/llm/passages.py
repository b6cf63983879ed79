"""Executor-side steps of substring deduplication: compute passage signatures, verify candidates and remove spans."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millpond.llm.arrays import bounded_slices, merge_overlaps, concat_ranges
from millpond.llm.compact_windows import build_compact_windows, join_windows
from millpond.llm.words import (
    HASH_MULTIPLIER,
    WHITESPACE_TABLE,
    WordSequence,
    as_bytes,
    rehash,
    text_slices,
)

# Positions are word offsets, and the byte range covers every passage that contains the root. The reach is the distance
# from the root back to the first and last passage starts. There is one row every few words, so values are bit-packed
# into longs, high bits first.
WINDOW_SCHEMA = "signature long, recurs boolean, salt int, doc_id long, root_and_reach long, bytes_from_and_length long"
SPANS_TYPE = "array<struct<start: int, end: int, source_id: long>>"
VERDICTS_TYPE = (
    f"struct<spans: {SPANS_TYPE}, unmatched: array<struct<start: int, hash: long>>>"
)
CUT_TYPE = f"struct<text: string, spans: {SPANS_TYPE}>"

PASSAGE_BATCH_SIZE = 1 << 12
_SIGNATURE_BATCH_BYTES = 10 << 20


@dataclass(frozen=True)
class PassageRule:
    """Settings for near-duplicate passage detection with MinHash LSH.

    Two passages of `words` words are duplicates if the Jaccard similarity of their shingles is at least `similarity`.
    They become candidates if all `hashes_per_band` MinHash values match in any of the `bands`. With the defaults,
    recall is 100% for identical passages and 95% at the similarity threshold.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.words < 1 << 16:
            raise ValueError("a passage must have from shingle_words to 65,535 words")
        if not 0 < self.similarity <= 1 or min(self.bands, self.hashes_per_band) < 1:
            raise ValueError(
                "similarity must be in (0, 1], and there must be a band with a hash"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def sign_passages(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the compact windows of (doc_id, text) rows for every LSH band, as WINDOW_SCHEMA batches.

    When a signature `recurs` within a chunk of texts processed together, only its earliest window gets `salt` 0.
    """
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _SIGNATURE_BATCH_BYTES)
    ):
        ids, texts = chunk.sort_by("doc_id").columns
        parts = (
            _compute_signatures(ids[rows].to_numpy(), as_bytes(texts[rows]), rule)
            for rows in text_slices(texts)
        )
        signatures, *columns = map(np.concatenate, zip(*chain.from_iterable(parts)))
        _, first_idx, groups, counts = np.unique(
            signatures, return_index=True, return_inverse=True, return_counts=True
        )
        salts = np.arange(1, len(signatures) + 1, dtype=np.int32)
        salts[first_idx] = 0
        arrays = [signatures, counts[groups] > 1, salts, *columns]
        yield pa.record_batch(arrays, names=WINDOW_SCHEMA.replace(",", "").split()[::2])


def _compute_signatures(
    doc_ids: np.ndarray, texts: list[bytes], rule: PassageRule
) -> Iterator[tuple[np.ndarray, ...]]:
    words = WordSequence(texts, WHITESPACE_TABLE)
    tokens = words.shingles(rule.shingle_words)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    for band in range(rule.bands):
        seeds = range(band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band)
        token_ends = ends - rule.shingle_words + 1
        trees = [
            build_compact_windows(
                rehash(tokens, seed), starts, token_ends, rule.shingles
            )
            for seed in seeds
        ]
        (first, last, root), signatures = join_windows(tokens, trees)
        text_idx = words.text_at(root)
        byte_starts = words.starts[
            np.maximum(root - rule.shingles + 1, starts[text_idx])
        ]
        byte_ends = words.ends[np.minimum(root + rule.words, ends[text_idx]) - 1]
        yield (
            (signatures * HASH_MULTIPLIER + np.uint64(band)).view(np.int64),
            doc_ids[text_idx],
            (root - starts[text_idx]) << 32 | (root - first) << 16 | (root - last),
            (byte_starts - words.text_starts[text_idx]) << 32
            | (byte_ends - byte_starts),
        )


def verify_candidates(
    texts: list[bytes], candidates: list[list[dict]], rule: PassageRule
) -> list[tuple[list, list]]:
    """Return a VERDICTS_TYPE value per text: spans that match a candidate, and hashes of passages with no full match.

    Each candidate lists `windows` whose passages may duplicate those in an `excerpt` from document `source_id`. The
    excerpt's first word is aligned with word `aligned_at` of the text. If the excerpt is null, the text is compared
    with itself at that offset.
    """
    query_idx = np.repeat(np.arange(len(texts)), [len(group) for group in candidates])
    rows = [
        row
        for group in candidates
        for row in sorted(group, key=itemgetter("source_id"))
    ]
    aligned_at, source_ids = (
        np.array([row[name] for row in rows], np.int64)
        for name in ("aligned_at", "source_id")
    )
    excerpts = {row["excerpt"] for row in rows} - {None}
    words = WordSequence([*texts, *excerpts], WHITESPACE_TABLE)
    excerpt_idx = dict(zip(excerpts, count(len(texts))))
    source_idx = np.array(
        [excerpt_idx.get(row["excerpt"], i) for row, i in zip(rows, query_idx)]
    )
    has_excerpt = source_idx != query_idx
    tokens = words.shingles(rule.shingle_words)
    candidate_idx, first, last = _merge_windows([row["windows"] for row in rows])
    sizes = np.maximum(
        np.minimum(last, words.counts[query_idx[candidate_idx]] - rule.words)
        - first
        + 1,
        0,
    )

    is_checked = np.zeros(len(words.hashes), bool)
    is_matched = is_checked.copy()
    results = [([], []) for _ in texts]
    for chunk in bounded_slices(sizes, PASSAGE_BATCH_SIZE):
        pairs = np.repeat(candidate_idx[chunk], sizes[chunk])
        starts = concat_ranges(first[chunk], sizes[chunk])
        query_pos = words.bounds[query_idx[pairs]] + starts
        source_pos = starts - aligned_at[pairs]
        is_checked[query_pos] = True
        valid = (source_pos >= 0) & (
            source_pos + rule.words <= words.counts[source_idx[pairs]]
        )
        valid &= has_excerpt[pairs] | (source_pos + rule.words <= starts)
        pairs, query_pos, source_pos = (
            pairs[valid],
            query_pos[valid],
            (words.bounds[source_idx[pairs]] + source_pos)[valid],
        )
        if not len(query_pos):
            continue
        passages = sliding_window_view(tokens, rule.shingles)
        similar, lead, trail = compare(
            passages[query_pos], passages[source_pos], rule.similarity
        )
        # A trimmed span may be too short to remove, so its passage must still be checked for exact duplicates.
        is_matched[query_pos[similar & (lead + trail == 0)]] = True
        span_starts = (query_pos + lead)[similar]
        first_idx, span_ends = merge_overlaps(
            span_starts, (query_pos + rule.words - trail)[similar]
        )
        for start, end, pair in zip(
            span_starts[first_idx], span_ends, pairs[similar][first_idx]
        ):
            text_offset = words.bounds[query_idx[pair]]
            results[query_idx[pair]][0].append(
                (start - text_offset, end - text_offset, source_ids[pair])
            )

    unmatched = np.flatnonzero(is_checked & ~is_matched)
    hashes = np.zeros(len(unmatched), np.uint64)
    for offset in range(rule.words):
        hashes = hashes * HASH_MULTIPLIER + words.hashes[unmatched + offset]
    text_idx = words.text_at(unmatched)
    hashed_passages = zip(
        (unmatched - words.bounds[text_idx]).tolist(), hashes.view(np.int64).tolist()
    )
    for (_, unmatched_passages), size in zip(results, np.bincount(text_idx).tolist()):
        unmatched_passages.extend(islice(hashed_passages, size))
    return results


def _merge_windows(
    windows: list[list[int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping windows within each list. Return each merged window's list index and first and last start."""
    packed = np.fromiter(chain.from_iterable(windows), np.int64)
    list_idx = np.repeat(np.arange(len(windows)), list(map(len, windows)))
    # Put the list index in the high 32 bits so that positions from different lists never overlap.
    roots = list_idx << 32 | packed >> 32
    first = roots - (packed >> 16 & 0xFFFF)
    last = roots - (packed & 0xFFFF)
    first_idx, ends = merge_overlaps(first, last + 1)
    return list_idx[first_idx], first[first_idx] & 0xFFFFFFFF, ends - 1 & 0xFFFFFFFF


def compare(
    query: np.ndarray, source: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row-wise Jaccard match mask and the counts of leading and trailing shingles found only in `query`."""
    similar = (query == source).all(axis=1)
    lead, trail = np.zeros((2, len(query)), np.int64)
    unequal = np.flatnonzero(~similar)
    # Hashes truncated to 32 bits sort faster and give a lower bound on the union size, which prunes most pairs.
    truncated = np.hstack([query, source], dtype=np.uint32, casting="unsafe")[unequal]
    min_union_size = distinct(truncated)
    unequal = unequal[
        (truncated.shape[1] - min_union_size) / min_union_size >= threshold
    ]
    query, source = query[unequal], source[unequal]
    union_size = distinct(np.hstack([query, source]))
    is_match = (
        distinct(query) + distinct(source) - union_size
    ) / union_size >= threshold
    is_shared = (query[is_match, :, None] == source[is_match, None, :]).any(axis=2)
    similar[unequal[is_match]] = True
    lead[unequal[is_match]], trail[unequal[is_match]] = is_shared.argmax(
        axis=1
    ), is_shared[:, ::-1].argmax(axis=1)
    return similar, lead, trail


def distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)


def cut_spans(
    texts: list[bytes], spans: list[list[dict] | None], rule: PassageRule
) -> list[tuple | None]:
    """Merge each text's overlapping spans and remove those that are at least one passage long.

    Return a CUT_TYPE value (cleaned text, removed spans) per text, or null if nothing was removed. Each span is removed
    with its trailing whitespace, or with its leading whitespace if it ends the text.
    """
    return [
        _remove_spans(text, doc_spans, rule.words) if doc_spans else None
        for text, doc_spans in zip(texts, spans)
    ]


def _remove_spans(
    text: bytes, spans: list[dict], min_words: int
) -> tuple[str, list[tuple[int, int, int]]] | None:
    starts, source_ids, ends = np.array(
        sorted(map(itemgetter("start", "source_id", "end"), spans))
    ).T
    first_idx, ends = merge_overlaps(starts, ends)
    merged = [
        span
        for span in zip(starts[first_idx], ends, source_ids[first_idx])
        if span[1] - span[0] >= min_words
    ]
    if not merged:
        return None
    words = WordSequence([text], WHITESPACE_TABLE)
    word_starts = np.append(words.starts - words.text_starts[0], len(text))
    boundaries = [
        0,
        *(word_starts[word_idx] for span in merged for word_idx in span[:2]),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    return (
        cleaned_text.rstrip() if boundaries[-2] == len(text) else cleaned_text
    ).decode(errors="replace"), merged
