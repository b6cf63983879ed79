import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from millpond.llm import queries
from millpond.llm.block_max import BlockMaxIndex, SparseVector
from millpond.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic placeholders for abusive words.
SLURS = ["grobnik", "snarfle", "vexlüm", "drubbish"]


def sparse(row):
    return SparseVector(np.flatnonzero(row), row[row > 0].astype(float))


@pytest.fixture(scope="module")
def corpus():
    """Return 600 documents keyed by doc_id; every fifth contains abusive words."""
    generator = RandomTextGenerator(1, vocabulary=300)
    return {
        n: " ".join(
            generator.words(generator.rng.randrange(20, 200))
            + generator.rng.choices(SLURS, k=3 * (n % 5 == 0))
        )
        for n in range(600)
    }


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs = table(spark, [*corpus.items(), (5, corpus[5]), (None, "no id"), (601, None)])
    return fit_toxicity(
        with_conflicting_columns(docs), table(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("common_terms", [0, 10, 30])
@pytest.mark.parametrize(("block_size", "k"), [(1, 3), (8, 10), (64, 1000)])
def test_index_search_matches_full_scan(block_size, k, common_terms):
    rng = np.random.default_rng(block_size)
    # Small integer weights produce many exact ties.
    dense = rng.integers(1, 4, size=(500, 30)) * (
        rng.random((500, 30)) < np.linspace(0.6, 0.01, 30)
    )
    vectors = [
        SparseVector(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense
    ]
    index = BlockMaxIndex(vectors, 30, block_size, common_terms)
    for query, scores in zip(vectors[:60], dense @ dense.T):
        top_ids = [
            vector_id
            for vector_id in np.argsort(-scores, kind="stable")[:k]
            if scores[vector_id]
        ]
        assert [array.tolist() for array in index.search(query, k)] == [
            top_ids,
            scores[top_ids].tolist(),
        ]


@pytest.mark.parametrize(
    ("block_size", "common_terms", "k"),
    [(2, 5, 4), (8, 40, 15), (64, 0, 15), (64, 192, 2000)],
)
def test_batch_search_matches_full_scan(block_size, common_terms, k):
    rng = np.random.default_rng(k)
    # Simulate three languages, where terms common in one are rare in the others.
    term_probs = np.repeat(
        [
            np.roll(np.geomspace(0.9, 0.02, 300), 100 * language)
            for language in range(3)
        ],
        500,
        axis=0,
    )
    dense = rng.integers(1, 4, size=term_probs.shape) * (
        rng.random(term_probs.shape) < term_probs
    )
    query_matrix = np.vstack(
        [
            np.zeros(300),
            dense[::10],
            np.ones(300),
            np.zeros((2, 300)),
            np.eye(300)[::50],
            np.zeros(300),
        ]
    )
    index = BlockMaxIndex(list(map(sparse, dense)), 300, block_size, common_terms)
    for result, scores in zip(
        index.search_all(map(sparse, query_matrix), k),
        query_matrix @ dense.T,
        strict=True,
    ):
        top_ids = [
            vector_id
            for vector_id in np.argsort(-scores, kind="stable")[:k]
            if scores[vector_id]
        ]
        assert [array.tolist() for array in result] == [
            top_ids,
            scores[top_ids].tolist(),
        ]


def test_ranking_is_exact_for_scores_that_tie_in_float32():
    index = BlockMaxIndex(list(map(sparse, np.eye(100))), 100, block_size=2)
    ((top_ids, _),) = index.search_all([sparse(1 + 1e-12 * np.arange(100))], 3)
    assert top_ids.tolist() == [99, 98, 97]


def test_batch_search_matches_single_query_search():
    rng = np.random.default_rng(0)
    vectors = list(
        map(
            sparse,
            rng.random((1500, 300))
            * (rng.random((1500, 300)) < np.geomspace(0.9, 0.02, 300)),
        )
    )
    index = BlockMaxIndex(vectors, 300)
    for query, batch_result in zip(vectors, index.search_all(vectors[:100], 15)):
        assert [array.tolist() for array in batch_result] == [
            array.tolist() for array in index.search(query, 15)
        ]


def test_index_build_peak_memory_is_close_to_postings_size():
    vectors = [
        SparseVector(np.arange(n % 20, 10_000, 20), np.ones(500)) for n in range(2000)
    ]
    tracemalloc.start()
    try:
        BlockMaxIndex(vectors, 10_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 12 * 2000 * 500


def test_scores_unseen_documents_correctly_with_evidence(spark, corpus, model):
    assert sorted(model.terms) == sorted(SLURS)
    for row in score_toxicity(
        table(spark, list(corpus.items())[400:]), model
    ).collect():
        is_toxic = row.doc_id % 5 == 0
        assert row.score == pytest.approx(int(is_toxic), abs=0.05)
        assert set(row.terms) == set(SLURS).intersection(corpus[row.doc_id].split())
        assert (
            row.evidence[0].example_id < 400 and row.evidence[0].toxic_share == is_toxic
        )


def test_document_frequencies_come_from_all_documents(corpus, model):
    terms = [*model.terms, *corpus[7].split()]
    doc_freqs = [
        sum(term in text.split() for text in [*corpus.values(), corpus[5], "no id"])
        for term in terms
    ]
    idf = model.space.idf(model.space.axes_of(terms))
    assert idf == pytest.approx(1 + np.log((1 + 603) / (1 + np.array(doc_freqs))))


def test_evidence_lists_nearest_neighbors_over_full_vocabulary(spark, corpus):
    docs = table(spark, corpus.items())
    model = fit_toxicity(
        docs, table(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    )
    counts = [Counter(text.split()) for text in corpus.values()]
    vocabulary = sorted(set().union(*counts))
    frequencies = np.array(
        [[doc_counts[word] for word in vocabulary] for doc_counts in counts]
    )
    idf = 1 + np.log((1 + 600) / (1 + np.count_nonzero(frequencies, axis=0)))
    vectors = np.sqrt(frequencies) * idf * np.where(np.isin(vocabulary, SLURS), 4, 1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in score_toxicity(docs, model).collect():
        cosines = vectors[:400] @ vectors[row.doc_id]
        assert [neighbor.example_id for neighbor in row.evidence] == np.argsort(
            -cosines
        )[:3].tolist()
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            -np.sort(-cosines)[:3]
        )


def test_duplicate_of_toxic_example_is_flagged_without_toxic_terms(spark, corpus):
    # Synthetic example of an implicit insult.
    implicit_insult = "nobody would notice your absence"
    docs = table(spark, [*corpus.items(), (1000, implicit_insult)])
    model = fit_toxicity(
        docs,
        table(
            spark, [(n, int(n % 5 == 0)) for n in (*range(400), 1000)], LABELS_SCHEMA
        ),
    )
    duplicate, unrelated = sorted(
        score_toxicity(
            table(spark, [(1, implicit_insult), (2, "xyzzy qwx")]), model
        ).collect()
    )
    assert (
        duplicate.score > 0.5
        and duplicate.terms == []
        and duplicate.evidence[0].example_id == 1000
    )
    assert (unrelated.score, unrelated.evidence) == (0, [])


def test_drop_toxic_handles_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "plain"),
        (None, "plain"),
        (4, RandomTextGenerator(2).text(200_000)),
    ]
    toxic_rows = [
        (5, "GROBNIK!! VEXLÜM!!"),
        (None, "you snarfle, you drubbish"),
        (None, "you snarfle, you drubbish"),
    ]
    rows = drop_toxic(
        with_conflicting_columns(table(spark, clean_rows + toxic_rows)), model
    ).collect()
    assert [row[:2] for row in rows] == clean_rows
    assert_conflicting_columns_preserved(rows)


def test_training_examples_are_deduplicated_and_capped(spark, corpus):
    generator = RandomTextGenerator(3)
    duplicated_text = f"{generator.text(300)} {SLURS[0]}"
    docs = [
        *corpus.items(),
        *((1000 + 5 * n, generator.edited(duplicated_text, n % 2)) for n in range(200)),
    ]
    labels = table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs], LABELS_SCHEMA
    )
    model = fit_toxicity(table(spark, docs), labels, max_examples=500)
    assert sorted(model.terms) == sorted(SLURS)
    assert 300 < sum(group.clean + group.toxic for group in model.groups) < 450


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 0)]])
def test_drops_nothing_without_toxic_examples(spark, labels):
    docs = table(spark, [(1, "some words"), (2, "other words"), (3, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 3
    )


def test_empty_table_returns_no_scores(spark):
    docs = table(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    labels = queries.read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    scored = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .join(labels, "doc_id")
        .drop("evidence")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.93
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.01
