import math

import numpy as np
import pytest

from millpond.llm import neighbours, queries
from millpond.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine(left, right):
    return math.fsum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def assert_equals_brute_force(actual, query_rows, corpus_rows, k):
    expected = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        scored = [(-cosine(query, vector), vec_id) for vec_id, vector in candidates]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    actual, expected = sorted(actual.collect()), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize("block_values", [1 << 20, 700])
def test_matches_brute_force_with_ties_and_edge_cases(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 32)
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(150, 16))
    centre = rng.normal(size=16)
    # These vectors differ by less than one int8 quantisation step, if at all.
    clustered = centre + rng.normal(size=(60, 16)) * 1e-3
    rows = list(
        enumerate(
            [
                *scattered.tolist(),
                *clustered.tolist(),
                *[scattered[0].tolist()] * 70,
                [1.0, 2.0],
                [2.0, 1.0],
            ]
        )
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] + [1.0] * 15,
        [None] + [1.0] * 15,
    ]
    edge_cases = [
        *((1000 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, centre.tolist()),
        *rows[:8],
        *rows[150:160],
    ]

    vectors_df = with_conflicting_columns(
        table(spark, rows + edge_cases, VECTORS_SCHEMA)
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=5, block_values=block_values
    )
    assert_equals_brute_force(result_df, rows[::5], rows, 5)


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_bounds_contain_exact_similarity(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_cauchy(size=(80, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(
        np.arange(80), vectors * 10.0 ** rng.integers(-200, 200, size=(80, 1))
    )
    lower, upper = quantised.cosine_bounds(quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert [
        nearest_neighbours(*inputs).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_query_has_full_recall_on_sample_data(spark, data_root):
    rows = queries.read_corpus_table(
        spark, f"{data_root}/sf0.01", "embeddings"
    ).collect()
    result_df = queries.nearest_embeddings(spark, f"{data_root}/sf0.01")
    assert_equals_brute_force(
        result_df, [row for row in rows if row.vec_id % 50 == 0], rows, 5
    )
