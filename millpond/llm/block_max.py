"""Exact top-k search by dot product over sparse, non-negative vectors, with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from millpond.llm.arrays import sizes_to_offsets

_BLOCKS_PER_SEGMENT = 16
# Number of postings copied as a single array element.
_PAGE_SIZE = 32
# Maximum number of common terms in a segment, as a multiple of the average.
_MAX_TERM_SHARE = 8
# Batch size limits that bound search memory and keep most arrays in the CPU cache.
_QUERIES_AT_ONCE = 64
_PRODUCTS_AT_ONCE = 1 << 20
_WEIGHTS_AT_ONCE = 1 << 16


class SparseVector(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray


class _Segment(NamedTuple):
    """Consecutive blocks, with the column indices, dense weights and per-block maxima of their common terms."""

    columns: np.ndarray
    table: np.ndarray
    block_max: np.ndarray


class BlockMaxIndex:
    """Index that stores common terms in dense blocks with per-block maxima, and all other terms in posting lists.

    Each segment of blocks has its own common terms, `common_terms` on average, so similar vectors should be adjacent.
    Weights are stored in single precision, and dot products are accumulated in double precision. The vectors are
    streamed in two passes, so building the index takes little more memory than the index itself.
    """

    def __init__(
        self,
        vectors: Iterable[SparseVector],
        term_count: int,
        block_size: int = 64,
        common_terms: int = 192,
    ) -> None:
        segment_size = _BLOCKS_PER_SEGMENT * block_size
        segment_terms, posting_counts = _select_common_terms(
            vectors, term_count, segment_size, common_terms
        )
        self._shape = len(segment_terms), _BLOCKS_PER_SEGMENT, block_size
        # Column 0 is a placeholder for terms that are not common in any segment, and is never read.
        all_common = np.unique(np.concatenate([np.empty(0, np.int64), *segment_terms]))
        self._columns = np.zeros(term_count, np.min_scalar_type(len(all_common)))
        self._width = len(all_common) + 1
        self._columns[all_common] = np.arange(1, self._width)

        self._starts = sizes_to_offsets(posting_counts).astype(np.uint32)
        self._numbers = np.zeros(
            self._starts[-1] + _PAGE_SIZE,
            np.min_scalar_type(len(segment_terms) * segment_size),
        )
        self._weights = np.zeros(self._starts[-1] + _PAGE_SIZE, np.float32)
        vector_iter = enumerate(vectors)
        cursors = self._starts.copy()
        self._segments = [
            self._fill(islice(vector_iter, segment_size), terms, cursors)
            for terms in segment_terms
        ]

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors sharing a term with the query. Smaller ids win ties."""
        return next(self.search_all([query], k))

    def search_all(
        self, queries: Iterable[SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `search` result of each query. Much faster than separate calls, as a batch shares segment scans."""
        batch_size = min(
            _QUERIES_AT_ONCE, 1 + _PRODUCTS_AT_ONCE // max(np.prod(self._shape), 1)
        )
        query_iter = iter(queries)
        while batch := list(islice(query_iter, batch_size)):
            yield from self._search_together(batch, k)

    def _fill(
        self,
        vectors: Iterable[tuple[int, SparseVector]],
        common: np.ndarray,
        cursors: np.ndarray,
    ) -> _Segment:
        """Build a segment from (id, vector) pairs. Write rare terms to the postings, advancing their `cursors`."""
        _, num_blocks, block_size = self._shape
        table = np.zeros((num_blocks * block_size, len(common)), np.float32)
        column_in_table = np.full(self._width, -1)
        column_in_table[self._columns[common]] = np.arange(len(common))
        for vec_id, (terms, weights) in vectors:
            columns = column_in_table[self._columns[terms]]
            is_rare = columns < 0
            table[vec_id % len(table), columns[~is_rare]] = weights[~is_rare]
            slots = cursors[terms[is_rare]]
            self._numbers[slots], self._weights[slots], cursors[terms[is_rare]] = (
                vec_id,
                weights[is_rare],
                slots + 1,
            )
        block_max = table.reshape(num_blocks, block_size, len(common)).max(axis=1)
        return _Segment(
            self._columns[common].astype(np.intp), table, block_max.astype(np.float64)
        )

    def _search_together(
        self, queries: list[SparseVector], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        batch = SparseVector(*map(np.concatenate, zip(*queries)))
        sizes = [len(query.terms) for query in queries]
        weights = np.zeros((len(queries), self._width))
        rare_scores = self._rare_products(*batch, sizes_to_offsets(sizes))
        weights[
            np.repeat(np.arange(len(queries)), sizes), self._columns[batch.terms]
        ] = batch.weights

        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for segment_id, query_ids, rows in self._contenders(weights, rare_scores, k):
            columns, table, _ = self._segments[segment_id]
            vec_ids = segment_id * len(table) + rows
            common_scores = np.multiply(
                table[rows], weights.take(columns, axis=1)[query_ids], order="C"
            ).sum(axis=1)
            results.append(
                (
                    query_ids,
                    vec_ids,
                    rare_scores.reshape(len(queries), -1)[query_ids, vec_ids]
                    + common_scores,
                )
            )
        query_ids, vec_ids, scores = map(np.concatenate, zip(*results))
        order = np.lexsort((vec_ids, -scores, query_ids))
        rankings = np.split(
            order, np.searchsorted(query_ids[order], np.arange(1, len(queries)))
        )
        return [(vec_ids[ranking[:k]], scores[ranking[:k]]) for ranking in rankings]

    def _contenders(
        self, weights: np.ndarray, rare_scores: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the top-k candidates as (segment id, query ids, rows within the segment).

        A query skips segments in which no block can reach its current k-th best score. The rest are scored in single
        precision, with a margin that exceeds the rounding error. The cheapest segments are scanned first, which raises
        the pruning threshold for the others.
        """
        rare_max = rare_scores.max(axis=3)
        top_scores = np.zeros((len(weights), k))
        widths = [len(segment.columns) for segment in self._segments]
        safety_factor = 1 - 2 * (max(widths, default=0) + 2) * float(
            np.finfo(np.float32).eps
        )
        thresholds = (
            safety_factor
            * _merge_top_k(top_scores, rare_max.reshape(len(weights), -1))[:, 0]
        )
        candidates = []
        for segment_id in np.argsort(widths, kind="stable"):
            columns, table, block_max = self._segments[segment_id]
            common_weights = weights.take(columns, axis=1)
            query_ids = np.flatnonzero(
                (common_weights @ block_max.T + rare_max[:, segment_id]).max(axis=1)
                > thresholds
            )
            if not len(query_ids):
                continue
            approx_scores = rare_scores[query_ids, segment_id]
            approx_scores += (
                common_weights[query_ids].astype(np.float32) @ table.T
            ).reshape(approx_scores.shape)
            top_scores[query_ids] = _merge_top_k(
                top_scores[query_ids], approx_scores.max(axis=1)
            )
            thresholds = np.maximum(thresholds, safety_factor * top_scores[:, 0])
            cells = np.flatnonzero(approx_scores > thresholds[query_ids, None, None])
            candidates.append(
                (
                    segment_id,
                    query_ids[cells // len(table)],
                    cells % len(table),
                    approx_scores.take(cells),
                )
            )

        for segment_id, query_ids, rows, approx_scores in candidates:
            selected = np.flatnonzero(approx_scores > thresholds[query_ids])
            step = 1 + _WEIGHTS_AT_ONCE // (1 + len(self._segments[segment_id].columns))
            for start in range(0, len(selected), step):
                yield segment_id, query_ids[selected[start : start + step]], rows[
                    selected[start : start + step]
                ]

    def _rare_products(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the postings' contribution to the dot products of concatenated queries delimited by `offsets`.

        Postings are copied in whole pages. Entries in a term's last page that belong to other terms are multiplied by 0.
        """
        starts = self._starts[terms].astype(np.int64)
        sizes = self._starts[terms + 1] - starts
        page_counts = -(-sizes // _PAGE_SIZE)
        first_pages = sizes_to_offsets(page_counts)
        page_starts = np.repeat(
            starts - _PAGE_SIZE * first_pages[:-1], page_counts
        ) + _PAGE_SIZE * np.arange(first_pages[-1])
        factors = np.column_stack([weights, np.zeros(len(terms))])
        repeats = np.column_stack([sizes, -sizes % _PAGE_SIZE])

        # Each chunk holds terms from a single query; long queries are split into several chunks.
        splits = np.union1d(
            offsets,
            np.searchsorted(
                first_pages,
                np.arange(0, first_pages[-1], _WEIGHTS_AT_ONCE // _PAGE_SIZE),
            ),
        )
        id_pages = _page_view(self._numbers)
        weight_pages = _page_view(self._weights)
        scores = np.zeros((len(offsets) - 1, *self._shape))
        for query_id, start, end in zip(
            np.searchsorted(offsets, splits, "right") - 1, splits, splits[1:]
        ):
            positions = page_starts[first_pages[start] : first_pages[end]]
            contributions = factors[start:end].repeat(repeats[start:end].ravel())
            contributions *= weight_pages[positions].view(np.float32)
            vec_ids = id_pages[positions].view(self._numbers.dtype).astype(np.intp)
            np.add.at(scores[query_id].reshape(-1), vec_ids, contributions)
        return scores


def _select_common_terms(
    vectors: Iterable[SparseVector],
    term_count: int,
    segment_size: int,
    common_terms: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the common terms of each segment and the number of remaining postings per term.

    Selects the terms that save a query the most posting reads, assuming queries and vectors have similar term frequencies.
    """
    posting_counts = np.zeros(term_count, np.int32)
    candidates = []
    vector_iter = iter(vectors)
    for first in vector_iter:
        doc_freqs = np.zeros(term_count, np.int32)
        doc_freqs[first.terms] = 1
        for vector in islice(vector_iter, segment_size - 1):
            doc_freqs[vector.terms] += 1
        present_terms = np.flatnonzero(doc_freqs)
        terms = present_terms[
            np.argsort(-doc_freqs[present_terms], kind="stable")[
                : _MAX_TERM_SHARE * common_terms
            ]
        ]
        candidates.append(
            np.stack([np.full(len(terms), len(candidates)), terms, doc_freqs[terms]])
        )
        posting_counts += doc_freqs

    segment_ids, terms, doc_freqs = np.hstack([np.empty((3, 0), np.int64), *candidates])
    selected = np.argsort(-doc_freqs * posting_counts[terms], kind="stable")[
        : common_terms * len(candidates)
    ]
    np.subtract.at(posting_counts, terms[selected], doc_freqs[selected])
    return [
        terms[selected[segment_ids[selected] == i]] for i in range(len(candidates))
    ], posting_counts


def _merge_top_k(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each row's top k values across both arrays, with the minimum first. k is the width of `top_scores`."""
    return np.partition(np.hstack([top_scores, scores]), scores.shape[1], axis=1)[
        :, scores.shape[1] :
    ]


def _page_view(values: np.ndarray) -> np.ndarray:
    """Return a sliding-window view whose element i is the raw bytes of the page starting at `values[i]`."""
    return np.ndarray(
        len(values) - _PAGE_SIZE + 1,
        f"V{_PAGE_SIZE * values.itemsize}",
        values,
        strides=values.itemsize,
    )
