"""Document quality scoring using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.llm.frames import stored
from millpond.llm.labels import clean_labels
from millpond.llm.text_statistics import STATISTICS, text_statistics

# Variance floor for features that are constant across all labelled documents.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """The Gaussian density of one class. `whitening` caches the inverse of the covariance's Cholesky factor L."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, count: int, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(count) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant, using the squared Mahalanobis distance |L^-1 (x - mean)|^2."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor and good documents. A density is None if its class has no training examples."""

    poor: ClassDensity | None
    good: ClassDensity | None

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good, given its `text_statistics`.

        Texts with no words score 0. If only one class had training examples, that class is always predicted; if neither
        had any, the probability is 0.5.
        """

        def predict_proba(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            features = column.flatten().to_numpy().reshape(-1, len(STATISTICS))
            scores[column.is_valid().to_numpy(zero_copy_only=False)] = (
                1 + np.tanh(self.log_odds(features) / 2)
            ) / 2
            return pa.array(scores)

        return F.arrow_udf(predict_proba, "double")(statistics)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        if self.good and self.poor:
            return self.good.log_density(features) - self.poor.log_density(features)
        return np.full(
            len(features), np.inf if self.good else -np.inf if self.poor else 0.0
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
) -> DataFrame:
    """Train on `labels` (doc_id, label) and return (doc_id, score) for every row of `docs` (doc_id, text).

    Each text is read once, in full. Duplicate rows and rows with a null doc_id are scored normally, null and blank
    texts score 0, and other columns are ignored. Empty input gives empty output.
    """
    stats_df = stored(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality(stats_df, labels, pooling, shrinkage)
    return stats_df.select("doc_id", model.score("statistics").alias("score"))


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model to the (doc_id, statistics) rows labelled 1 (good) or 0 (poor), collecting only their moments.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the pooled diagonal by
    `shrinkage`, which keeps it invertible even with very few examples. Null, conflicting and unmatched labels are
    ignored, and duplicate rows count once.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    examples = (
        stats_df.select("doc_id", "statistics")
        .dropna()
        .join(clean_labels(labels), "doc_id")
        .distinct()
    )
    moments = _compute_class_moments(examples)
    total = sum(count for count, _, _ in moments.values())
    pooled_covariance = sum(
        count / total * covariance for count, _, covariance in moments.values()
    )

    densities = {}
    for label, (count, mean, covariance) in moments.items():
        blended_covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        target = np.diag(np.maximum(np.diag(pooled_covariance), _MIN_VARIANCE))
        densities[label] = ClassDensity.of(
            count, mean, (1 - shrinkage) * blended_covariance + shrinkage * target
        )
    return QualityModel(densities.get(0), densities.get(1))


def _compute_class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the example count, feature means and covariance matrix for each label."""
    products = F.array(
        *(
            F.avg(F.col("value") * F.col("statistics")[i])
            for i in range(len(STATISTICS))
        )
    )
    rows = (
        examples.select(
            "label", "statistics", F.posexplode("statistics").alias("number", "value")
        )
        .groupBy("label", "number")
        .agg(
            F.count("*").alias("examples"),
            F.avg("value").alias("mean"),
            products.alias("products"),
        )
        .collect()
    )
    moments = {}
    for label in {row.label for row in rows}:
        group = sorted(row for row in rows if row.label == label)
        mean = np.array([row.mean for row in group])
        moments[label] = (
            group[0].examples,
            mean,
            np.array([row.products for row in group]) - np.outer(mean, mean),
        )
    return moments
