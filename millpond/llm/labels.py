"""Training labels for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1, dropping null ids and conflicting labels."""
    label = F.col("label").cast("int")
    per_document = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
    )
    return per_document.filter("label = highest").select("doc_id", "label")
