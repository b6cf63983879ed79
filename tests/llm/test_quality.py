import zlib

import numpy as np
import pytest

from millpond.llm import queries
from millpond.llm.quality import fit_quality, score_quality
from millpond.llm.text_statistics import STATISTICS
from tests.llm.corpus import RandomTextGenerator, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, label int"


def test_log_odds_match_regularised_discriminant_analysis(spark):
    rng = np.random.default_rng(1)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(size=(n, num_features))
        @ rng.normal(size=(num_features, num_features))
        + label
        for label, n in enumerate((5, 200))
    ]
    features = np.vstack(class_samples)
    labels = [0] * 5 + [1] * 200
    features_df = table(
        spark, enumerate(features.tolist()), "doc_id long, statistics array<double>"
    )
    model = fit_quality(
        features_df.union(features_df.limit(9)),
        table(spark, enumerate(labels), LABELS_SCHEMA),
        0.3,
        0.2,
    )

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = np.average(class_covs, axis=0, weights=[5, 200])
    log_densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * np.diag(
            np.diag(pooled_cov)
        )
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        log_densities.append(
            np.log(len(samples))
            - (np.linalg.slogdet(shrunk_cov)[1] + mahalanobis_sq) / 2
        )
    assert model.log_odds(features) == pytest.approx(
        log_densities[1] - log_densities[0], rel=1e-6
    )


def test_detects_low_quality_text_and_scores_edge_cases(spark):
    text_gen = RandomTextGenerator(1)

    def make_text(n):
        # Every fourth text is deliberately corrupted for the test.
        words = text_gen.words(text_gen.rng.randrange(40, 400))
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:9] * 12)),
        ]
        return " ".join(words) + "." if n % 4 else corrupted_texts[n % 3]

    edge_cases = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (None, make_text(1)),
        (905, "x"),
        (908, "#" * 500_000),
    ]
    docs = [(n, make_text(n)) for n in range(300)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (900, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(table(spark, docs + edge_cases + edge_cases))
    scored = score_quality(docs_df, table(spark, labels, LABELS_SCHEMA)).collect()

    scores = dict(scored)
    assert len(scored) == len(docs) + 2 * len(edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(200, 300))
    assert (
        scores[900] == scores[901] == scores[902] == 0
        and scores[None] > 0.5 > scores[908]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (2, 1)], 0.5)],
)
def test_scores_documents_with_insufficient_labels(spark, labels, score):
    scored_df = score_quality(
        table(spark, [(1, "same words"), (2, "same words")]),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert sorted(scored_df.collect()) == [(1, score), (2, score)]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(table(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    labels_df = queries.read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    scored_pdf = (
        queries.quality_scores(spark, f"{data_root}/sf0.1")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.95
