"""Exact nearest neighbours by cosine similarity, using a block matrix join pruned by int8 quantisation error bounds."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TILE_ROWS = 1024
# Tolerance for rounding error in the bounds themselves, which are computed in single precision.
_ROUNDING = 1e-5


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_values: int = 1 << 20
) -> DataFrame:
    """Return the `k` nearest vectors for each query as (query_id, rank, vec_id, score).

    Ranks start at 1, and the score is the cosine similarity in double precision.

    Both inputs have (vec_id, embedding) and are hash-partitioned into blocks of about `block_values` components. Each
    task processes one block from each side, so nothing is broadcast and copies of a vector are distributed evenly.

    Vectors with the query's id or a different dimension are not candidates. Ties go to the smaller vec_id. Rows that
    share an id count once, with their best score. Rows are dropped if the id is null, or if the vector is null, empty,
    all zeros or has a null or non-finite component. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_query_blocks = _block_count(queries, block_values)
    num_vector_blocks = _block_count(vectors, block_values)
    left = _replicate_across_blocks(
        queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
    )
    right = _replicate_across_blocks(
        vectors, "vector_block", num_vector_blocks, "query_block", num_query_blocks
    )

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block, k)

    group_keys = ["dimensions", "query_block", "vector_block"]
    blocks = left.groupBy(*group_keys).cogroup(right.groupBy(*group_keys))
    candidates = blocks.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by id hash, and replicate it once for every block on the other side of the join."""
    return vectors.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
        F.size("embedding").alias("dimensions"),
        F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(other_col),
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors with int8 codes of their unit vectors. `errors` is the quantisation error |vector / norm - scale * code|."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        # Scaling by a power of two preserves cosine similarity and keeps the squares of extreme components finite.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            ids,
            vectors,
            norms,
            codes,
            scales.astype(np.float32),
            errors.astype(np.float32),
        )

    def cosine_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine, using Cauchy-Schwarz on the two quantisation errors."""
        # BLAS has no integer matrix multiplication, but floats represent these sums of int8 products exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        estimates = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        margins = np.outer(1 + self.errors, 1 + other.errors) - (1 - _ROUNDING)
        return estimates - margins, estimates + margins

    def cosines(
        self, row: int, other: QuantisedVectors, columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact cosines pair by pair, avoiding BLAS so that equal vectors get equal scores in any tile."""
        return (other.vectors[columns] * self.vectors[row]).sum(axis=1) / (
            other.norms[columns] * self.norms[row]
        )


def _split_into_tiles(block: pa.Table) -> list[QuantisedVectors]:
    ids = block["id"].to_numpy()
    vectors = (
        block["vector"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(ids), -1)
    )
    starts = range(0, len(ids), _TILE_ROWS)
    return [
        QuantisedVectors.of(ids[i : i + _TILE_ROWS], vectors[i : i + _TILE_ROWS])
        for i in starts
    ]


def _search_block(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` in one block, using a min-heap of (score, -vec_id) with the worst match on top."""
    heaps: dict[int, list[tuple[float, int]]] = {}
    if query_block.num_rows and vector_block.num_rows:
        vector_tiles = _split_into_tiles(vector_block)
        for queries in _split_into_tiles(query_block):
            tile_heaps = [
                heaps.setdefault(query_id, []) for query_id in queries.ids.tolist()
            ]
            for vectors in vector_tiles:
                _search_tile(queries, vectors, tile_heaps, k)
    rows = [
        (query_id, -negated_id, score)
        for query_id, heap in heaps.items()
        for score, negated_id in heap
    ]
    row_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def _search_tile(
    queries: QuantisedVectors, vectors: QuantisedVectors, heaps: list[list], k: int
) -> None:
    lower, upper = queries.cosine_bounds(vectors)
    ids_differ = queries.ids[:, None] != vectors.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    # Until a heap is full, derive its threshold from the lower bounds of enough rows to guarantee k distinct ids.
    required_rows = k + len(vectors.ids) - len(np.unique(vectors.ids))
    if (
        required_rows <= len(vectors.ids)
        and (is_unfilled := np.isinf(thresholds)).any()
    ):
        lower_bounds = np.where(ids_differ[is_unfilled], lower[is_unfilled], -np.inf)
        thresholds[is_unfilled] = np.partition(lower_bounds, -required_rows, axis=1)[
            :, -required_rows
        ]

    is_candidate = ids_differ & (upper >= thresholds[:, None])
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        columns = np.flatnonzero(is_candidate[row])
        scores = queries.cosines(row, vectors, columns)
        ids = vectors.ids[columns]
        for index in np.lexsort((ids, -scores))[:required_rows]:
            _push_top_k(heaps[row], (float(scores[index]), -int(ids[index])), k)


def _push_top_k(
    heap: list[tuple[float, int]], entry: tuple[float, int], k: int
) -> None:
    for index, existing in enumerate(heap):
        if existing[1] == entry[1]:
            heap[index] = max(existing, entry)
            heapq.heapify(heap)
            return
    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
