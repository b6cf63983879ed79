"""Cluster records into latency regimes using k-means on log latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.sources.published import count_records
from millpond.storage.workspace import materialize


def find_regimes(
    records: DataFrame, start_centres: Sequence[float], max_iterations: int
) -> DataFrame:
    """Return one row per 1-based `regime` with its final centre in ln(1 + ms), record count and latency range.

    Records with equal latency always share a cluster, so each iteration runs over a histogram instead of the records
    and collects one row per cluster. In one dimension clusters are contiguous ranges, so unchanged counts imply
    unchanged assignments.
    """
    log_latency = F.log1p(F.greatest("latency_ms", F.lit(0)))
    histogram = materialize(
        count_records(records, "latency_ms").withColumn("x", log_latency)
    )
    centres, sizes = [float(centre) for centre in start_centres], None
    for _ in range(max(max_iterations, 1)):
        regimes = _assign_clusters(histogram, centres)
        stats = {row.regime: row for row in regimes.collect()}
        centres = [
            stats[regime].mean_x if regime in stats else centre
            for regime, centre in enumerate(centres, 1)
        ]
        previous_sizes = sizes
        sizes = {regime: row.records for regime, row in stats.items()}
        if sizes == previous_sizes:
            break
    regime_ids = records.sparkSession.range(1, len(centres) + 1, numPartitions=1)
    return (
        regime_ids.select(F.col("id").cast("int").alias("regime"))
        .join(regimes, "regime", "left")
        .select(
            "regime",
            F.element_at(F.lit(centres), F.col("regime")).alias("centre"),
            "records",
            "min_ms",
            "max_ms",
        )
        .fillna(0, ["records"])
    )


def _assign_clusters(histogram: DataFrame, centres: list[float]) -> DataFrame:
    """Aggregate the histogram by nearest centre, breaking ties by the lower regime number."""
    distances = F.array(*(F.abs(F.col("x") - centre) for centre in centres))
    return histogram.groupBy(
        F.array_position(distances, F.array_min(distances)).cast("int").alias("regime")
    ).agg(
        F.sum("records").alias("records"),
        (F.sum(F.col("x") * F.col("records")) / F.sum("records")).alias("mean_x"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
