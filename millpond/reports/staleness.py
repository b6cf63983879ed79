"""Detect runs whose latencies are distorted by stale entries in an uncleared registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import utc_epoch_ms_ceiling
from millpond.operators.emissions import EVENT_KEY_COLUMNS, get_first_emissions
from millpond.operators.first_seen import valid_entries
from millpond.operators.skew import join_lookup


def summarize_stale_entries(
    entries: DataFrame, emissions: DataFrame, bench_runs: DataFrame
) -> DataFrame:
    """Count each run's events, registered events, and events whose registry timestamp predates run submission."""
    submission_times = bench_runs.select(
        "run_id", utc_epoch_ms_ceiling("submitted_at").alias("submitted_ms")
    )
    registry_entries = join_lookup(
        valid_entries(entries), submission_times, ["run_id"], "left"
    )
    return (
        get_first_emissions(emissions)
        .join(registry_entries, EVENT_KEY_COLUMNS, "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("events"),
            F.count("first_seen_ms").alias("registered"),
            F.count_if(F.col("first_seen_ms") < F.col("submitted_ms")).alias("stale"),
            F.max(F.col("emitted_ms") - F.col("first_seen_ms")).alias("max_shift_ms"),
        )
        .join(submission_times, "run_id", "left")
        .withColumn("stale", F.when(F.col("submitted_ms").isNotNull(), F.col("stale")))
        .drop("submitted_ms")
    )
