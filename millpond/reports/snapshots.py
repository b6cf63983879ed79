"""Snapshot reports: completion statistics, buffer contents and latency impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.functions.records import payload_bytes
from millpond.operators.emissions import get_latest_versions
from millpond.operators.percentiles import (
    build_distribution,
    mean,
    median,
    percentile,
    row_count,
)
from millpond.operators.positions import get_source_snapshots
from millpond.operators.running import running_max, running_sum, with_running_aggregates
from millpond.operators.skew import join_lookup
from millpond.plans.chain import Stage
from millpond.reports.latency import compute_latency_distribution
from millpond.sources.published import parse_records
from millpond.storage.workspace import materialize
from millpond.task_sizes import scoped_task_sizing

_REGION_KEYS = ["run_id", "region_no"]
_TIME_BUCKET_KEYS = ["run_id", "cell"]
_TIME_BUCKET_MS = 8_000


def is_completed() -> Column:
    """Return a predicate matching snapshots that were not aborted and completed at or after their start time."""
    return F.col("completed_ms") >= F.col("started_ms")


def summarize_snapshots(snapshot_log: DataFrame) -> DataFrame:
    """Return snapshot counts, durations, maximum size and longest gap between completions per run and region."""
    duration = F.col("completed_ms") - F.col("started_ms")
    totals = snapshot_log.groupBy(*_REGION_KEYS).agg(
        F.count("*").alias("started"),
        F.count_if(is_completed()).alias("completed"),
        F.max(F.when(is_completed(), duration)).alias("max_duration_ms"),
        F.max(F.when(is_completed(), F.col("state_bytes"))).alias("max_state_bytes"),
    )
    completed_snapshots = snapshot_log.filter(is_completed())
    medians = (
        build_distribution(
            completed_snapshots.withColumn("duration_ms", duration),
            _REGION_KEYS,
            "duration_ms",
        )
        .groupBy(*_REGION_KEYS)
        .agg(median("duration_ms").alias("median_duration_ms"))
    )
    completion_times = completed_snapshots.select(
        *_REGION_KEYS, "completed_ms"
    ).distinct()
    gaps = (
        with_running_aggregates(
            completion_times,
            _REGION_KEYS,
            "completed_ms",
            {"previous_ms": running_max("completed_ms")},
        )
        .groupBy(*_REGION_KEYS)
        .agg(F.max(F.col("completed_ms") - F.col("previous_ms")).alias("gap_ms"))
    )
    longest_gap = F.when(F.col("completed") >= 2, F.coalesce("gap_ms", F.lit(0))).alias(
        "longest_gap_ms"
    )
    metrics = [
        "started",
        "completed",
        "median_duration_ms",
        "max_duration_ms",
        "max_state_bytes",
        longest_gap,
    ]
    return (
        totals.join(medians, _REGION_KEYS, "left")
        .join(gaps, _REGION_KEYS, "left")
        .select(*_REGION_KEYS, *metrics)
    )


def compare_latency_during_snapshots(
    topic_records: DataFrame, snapshot_log: DataFrame
) -> DataFrame:
    """Compare each run's latency with and without a snapshot in progress in any region.

    Time is bucketed, and each record joins to a single row holding the snapshots that start in its bucket and the
    latest end time of all earlier ones. This avoids join fan-out from overlapping or very long snapshots.
    """
    group_keys = ["run_id", "during_snapshot"]
    with scoped_task_sizing(topic_records.sparkSession, topic_records.count()):
        latencies = compute_latency_distribution(
            _with_snapshot_flag(topic_records, snapshot_log), *group_keys
        )
    return latencies.groupBy(*group_keys).agg(
        row_count().alias("records"),
        mean("latency_ms").alias("mean_ms"),
        percentile("latency_ms", 50).alias("p50_ms"),
        percentile("latency_ms", 99).alias("p99_ms"),
    )


def _with_snapshot_flag(topic_records: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    snapshots_by_bucket = (
        snapshot_log.filter(is_completed())
        .groupBy("run_id", "started_ms")
        .agg(F.max("completed_ms").alias("completed_ms"))
        .groupBy("run_id", floor_div("started_ms", _TIME_BUCKET_MS).alias("cell"))
        .agg(
            F.collect_list(F.struct("started_ms", "completed_ms")).alias("spans"),
            F.max("completed_ms").alias("end"),
        )
    )
    time_bucket = floor_div("appended_ms", _TIME_BUCKET_MS).alias("cell")
    buckets = (
        topic_records.select("run_id", time_bucket)
        .distinct()
        .join(snapshots_by_bucket, _TIME_BUCKET_KEYS, "full")
    )
    snapshot_coverage = with_running_aggregates(
        buckets, ["run_id"], "cell", {"reach_ms": running_max("end")}
    )

    appended_ms = F.col("appended_ms")
    during_snapshot = (appended_ms <= F.col("reach_ms")) | F.exists(
        "spans", lambda s: appended_ms.between(s.started_ms, s.completed_ms)
    )
    records = join_lookup(
        parse_records(topic_records).select("*", time_bucket),
        snapshot_coverage,
        _TIME_BUCKET_KEYS,
    )
    return records.withColumn(
        "during_snapshot", F.coalesce(during_snapshot, F.lit(False))
    )


def summarize_buffers_at_snapshots(
    snapshot_log: DataFrame, emissions: DataFrame, stage: Stage, parallelism: int
) -> DataFrame:
    """Return the entry count, seq range and bytes of each of a stage's buffers at every completed source snapshot.

    Buffers are not rebuilt. Their contents are derived from running event counts and byte sums, as the difference
    between the values at the snapshot position and at the oldest retained event.
    """
    buffer_keys = ["run_id", "partition_no"]
    snapshots = (
        get_source_snapshots(snapshot_log)
        .filter(F.col("position").isNotNull())
        .withColumnRenamed("position", "seq")
    )
    events = get_latest_versions(
        emissions.withColumn("size", payload_bytes()), "size"
    ).withColumns(
        {
            "partition_no": stage.route.partition("seq", parallelism),
            "is_event": F.lit(True),
        }
    )
    positions = (
        snapshots.select("run_id", "seq")
        .distinct()
        .withColumn(
            "partition_no", F.explode(F.sequence(F.lit(0), F.lit(parallelism - 1)))
        )
        .withColumn("is_event", F.lit(False))
    )
    running_aggs = {
        "events_before": running_sum(F.col("is_event").cast("long")),
        "bytes_before": running_sum("size"),
        "newest_seq": running_max(F.when(F.col("is_event"), F.col("seq"))),
    }
    timeline = events.unionByName(positions, allowMissingColumns=True)
    timeline = materialize(
        with_running_aggregates(
            timeline, buffer_keys, "seq", running_aggs, ties=["is_event"]
        )
    )

    retained_count = F.least("events_before", F.lit(stage.capacity))
    evicted_count = F.col("events_before") - retained_count
    buffer_ends = timeline.filter(
        ~F.col("is_event") & (retained_count > 0)
    ).withColumns({"kept": retained_count, "rank": evicted_count})
    buffer_starts = timeline.filter("is_event").select(
        *buffer_keys,
        F.col("events_before").alias("rank"),
        F.col("seq").alias("oldest_seq"),
        F.col("size").alias("oldest_size"),
        F.col("bytes_before").alias("bytes_dropped"),
    )
    padding_bytes = (stage.capacity - F.col("kept")) * F.col("oldest_size")
    buffer_stats = join_lookup(
        buffer_ends, buffer_starts, [*buffer_keys, "rank"]
    ).withColumn(
        "payload_bytes", F.col("bytes_before") - F.col("bytes_dropped") + padding_bytes
    )
    return join_lookup(snapshots, buffer_stats, ["run_id", "seq"]).select(
        "snapshot_id",
        "partition_no",
        "run_id",
        "kept",
        "oldest_seq",
        "newest_seq",
        "payload_bytes",
    )
