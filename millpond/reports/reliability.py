"""Run reliability reports: replay consistency, availability and recommended snapshot intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.operators.emissions import EVENT_KEY_COLUMNS
from millpond.operators.intervals import merge_intervals
from millpond.operators.positions import SOURCE_REGION
from millpond.operators.running import aggregate_as_of, running_min
from millpond.operators.skew import join_lookup
from millpond.reports.snapshots import is_completed
from millpond.storage.workspace import materialize


def count_divergent_replays(emissions: DataFrame) -> DataFrame:
    """Count each run's events, replayed events, and events replayed with a different payload or earlier timestamp.

    Recovery rebuilds the same state only if replays are deterministic. Payloads are compared by a 64-bit hash to
    avoid shuffling them.
    """
    payload_hash = F.xxhash64("payload")
    event_flags = emissions.groupBy(*EVENT_KEY_COLUMNS).agg(
        (F.min("attempt") < F.max("attempt")).alias("replayed"),
        (F.min(payload_hash) < F.max(payload_hash)).alias("payload_changed"),
        (F.min("emitted_ms") < F.min_by("emitted_ms", "attempt")).alias(
            "clock_went_back"
        ),
    )
    flag_counts = (
        F.count_if(name).alias(name)
        for name in ("replayed", "payload_changed", "clock_went_back")
    )
    return event_flags.groupBy("run_id").agg(F.count("*").alias("events"), *flag_counts)


def compute_availability(emissions: DataFrame, run_failures: DataFrame) -> DataFrame:
    """Compute availability and outage statistics between the first and last emission of each run with emissions.

    Overlapping or adjacent failure reports are merged into one outage, so a failure seen by several monitors counts
    once. A report without `restored_ms` ends at the first emission of a later attempt, or at the end of the run if
    there is none; `open_reports` counts these reports.
    """
    attempt_ranges = materialize(
        _get_emission_time_ranges(emissions, "run_id", "attempt")
    )
    run_ranges = attempt_ranges.groupBy("run_id").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    failed_attempts = run_failures.select("run_id", "attempt").distinct()
    resume_aggs = {"resumed_ms": running_min("first_ms")}
    resume_times = aggregate_as_of(
        failed_attempts,
        attempt_ranges,
        ["run_id"],
        "attempt",
        resume_aggs,
        inclusive=False,
        descending=True,
    )
    failure_intervals = join_lookup(
        join_lookup(run_failures, resume_times, failed_attempts.columns),
        run_ranges,
        ["run_id"],
    ).select(
        "run_id",
        F.greatest("failed_ms", "first_ms").alias("from_ms"),
        F.least(F.coalesce("restored_ms", "resumed_ms"), "last_ms").alias("to_ms"),
    )
    open_report_counts = run_failures.groupBy("run_id").agg(
        F.count_if(F.col("restored_ms").isNull()).alias("open_reports")
    )
    duration = F.col("to_ms") - F.col("from_ms")
    outages = (
        merge_intervals(
            failure_intervals.filter(duration > 0),
            ["run_id"],
            "from_ms",
            "to_ms",
            max_gap=0,
            measures={},
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("outages"),
            F.sum(duration).alias("down_ms"),
            F.max(duration).alias("longest_outage_ms"),
        )
    )
    availability = (1 - F.try_divide("down_ms", "span_ms")).alias("availability")
    return (
        run_ranges.withColumn("span_ms", F.col("last_ms") - F.col("first_ms"))
        .join(outages, "run_id", "left")
        .join(open_report_counts, "run_id", "left")
        .fillna(0, ["outages", "down_ms", "open_reports"])
        .select(
            "run_id",
            "span_ms",
            "outages",
            "down_ms",
            "longest_outage_ms",
            availability,
            "open_reports",
        )
    )


def recommend_snapshot_intervals(
    emissions: DataFrame, snapshot_log: DataFrame, run_failures: DataFrame
) -> DataFrame:
    """Return the observed and optimal source snapshot intervals for each run with emissions.

    Frequent snapshots add overhead, while infrequent ones increase reprocessing after a failure. The total cost is
    minimized at sqrt(2 * snapshot time * time between failures): J. W. Young, Communications of the ACM 17(9), 1974.
    The recommendation is null for a run with no completed snapshots or no failures.
    """
    snapshot_stats = (
        snapshot_log.filter(is_completed() & (F.col("region_no") == SOURCE_REGION))
        .groupBy("run_id")
        .agg(
            F.avg(F.col("completed_ms") - F.col("started_ms")).alias("snapshot_ms"),
            F.try_divide(
                F.max("started_ms") - F.min("started_ms"), F.count("*") - 1
            ).alias("interval_ms"),
        )
    )
    failure_counts = run_failures.groupBy("run_id").agg(
        F.count_distinct("attempt").alias("failures")
    )
    mtbf_ms = (F.col("last_ms") - F.col("first_ms")) / F.col("failures")
    return (
        _get_emission_time_ranges(emissions, "run_id")
        .join(snapshot_stats, "run_id", "left")
        .join(failure_counts, "run_id", "left")
        .select(
            "run_id",
            "snapshot_ms",
            mtbf_ms.alias("between_failures_ms"),
            "interval_ms",
            F.sqrt(2 * F.col("snapshot_ms") * mtbf_ms).alias("advised_interval_ms"),
        )
    )


def _get_emission_time_ranges(emissions: DataFrame, *keys: str) -> DataFrame:
    return emissions.groupBy(*keys).agg(
        F.min("emitted_ms").alias("first_ms"), F.max("emitted_ms").alias("last_ms")
    )
