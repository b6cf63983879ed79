"""Failure recovery reports: resume offsets, replayed events and catch-up times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.integers import epoch_second
from millpond.operators.emissions import get_latest_versions
from millpond.operators.positions import (
    filter_replayable,
    restore_point,
    get_source_snapshots,
)
from millpond.operators.running import (
    aggregate_as_of,
    running_max,
    running_min,
    with_running_aggregates,
)
from millpond.operators.skew import join_lookup
from millpond.storage.workspace import materialize


def get_pending_events(emissions: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Return the latest version of each event that a restart from `resume_points` would replay."""
    return get_latest_versions(
        filter_replayable(emissions, resume_points), "attempt", "payload", "emitted_ms"
    )


def summarize_resume_points(
    emissions: DataFrame, resume_points: DataFrame, pending_events: DataFrame
) -> DataFrame:
    """Return each run's resume point, pending event count and highest emitted seq."""
    return (
        emissions.groupBy("run_id")
        .agg(F.max("seq").alias("last_seq"))
        .join(resume_points, "run_id", "left")
        .join(
            pending_events.groupBy("run_id").agg(F.count("*").alias("pending_events")),
            "run_id",
            "left",
        )
        .fillna(0, ["resume_seq", "pending_events"])
        .select("run_id", "snapshot_id", "resume_seq", "pending_events", "last_seq")
    )


def compute_attempt_ranges(emissions: DataFrame) -> DataFrame:
    """Compute each attempt's seq range, replayed event count and pause since the previous attempt."""
    range_aggs = {
        "first_seq": F.min,
        "last_seq": F.max,
        "first_ms": F.min,
        "last_ms": F.max,
    }
    seq_bitsets = emissions.groupBy(
        "run_id", bitsets.word_index("seq").alias("word_no"), "attempt"
    ).agg(
        bitsets.bitset_agg("seq").alias("seqs"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("emitted_ms").alias("first_ms"),
        F.max("emitted_ms").alias("last_ms"),
    )
    prior_attempts = (
        Window.partitionBy("run_id", "word_no")
        .orderBy("attempt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    attempts = (
        seq_bitsets.withColumn(
            "again",
            F.col("seqs").bitwiseAND(
                F.coalesce(F.bit_or("seqs").over(prior_attempts), F.lit(0))
            ),
        )
        .groupBy("run_id", "attempt")
        .agg(
            *(agg_func(name).alias(name) for name, agg_func in range_aggs.items()),
            F.sum(F.bit_count("seqs")).alias("events"),
            F.sum(F.bit_count("again")).alias("replayed"),
        )
    )
    running_aggs = {"previous": running_max(F.struct("attempt", "last_ms"))}
    pause_ms = F.col("first_ms") - F.col("previous.last_ms")
    return with_running_aggregates(
        attempts, ["run_id"], "attempt", running_aggs
    ).select(
        "run_id",
        "attempt",
        "first_seq",
        "last_seq",
        "events",
        "replayed",
        pause_ms.alias("pause_ms"),
    )


def compute_recovery_times(run_failures: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the highest seq published before each failure and the times until output resumed and exceeded it.

    To avoid joining each failure to all of its run's records, failures are unioned with a timeline of time buckets.
    A forward pass finds the high-water mark and the buckets that advance it. A backward pass finds the next bucket
    and the next advance. Only the records in that advancing bucket are then searched for the exact catch-up time.
    """
    failure_times = run_failures.select(
        "run_id", F.col("failed_ms").alias("time_ms")
    ).distinct()
    timeline = _aggregate_progress(records, failure_times).unionByName(
        failure_times, allowMissingColumns=True
    )
    is_failure = F.col("seq").isNull()
    forward = with_running_aggregates(
        timeline,
        ["run_id"],
        "time_ms",
        {"high_seq": running_max("seq")},
        ties=[is_failure],
    )
    exceeds_high_seq = F.col("seq") > F.coalesce("high_seq", F.lit(-1))
    backward_aggs = {
        "resumed_ms": running_min(F.when(~is_failure, F.col("time_ms"))),
        "second": running_min(F.when(exceeds_high_seq, epoch_second("time_ms"))),
    }
    backward = with_running_aggregates(
        forward,
        ["run_id"],
        "time_ms",
        backward_aggs,
        descending=True,
        ties=[~is_failure],
    )
    recoveries = materialize(
        backward.filter(is_failure)
        .drop("seq")
        .withColumnRenamed("time_ms", "failed_ms")
    )

    # Failures with the same high-water mark catch up at the same time, so deduplicate them before the lookup.
    target_keys = ["run_id", "second", "goal_seq"]
    recoveries = recoveries.withColumn(
        "goal_seq", F.coalesce("high_seq", F.lit(-1)) + 1
    )
    bucketed_records = records.withColumn("second", epoch_second("appended_ms"))
    catch_up_times = (
        join_lookup(
            bucketed_records,
            recoveries.select(*target_keys).distinct(),
            ["run_id", "second"],
        )
        .filter(F.col("seq") >= F.col("goal_seq"))
        .groupBy(*target_keys)
        .agg(F.min("appended_ms").alias("caught_up_ms"))
    )
    return join_lookup(
        run_failures,
        join_lookup(recoveries, catch_up_times, target_keys, "left"),
        ["run_id", "failed_ms"],
    ).select(
        "failure_id",
        "run_id",
        "high_seq",
        (F.col("resumed_ms") - F.col("failed_ms")).alias("resume_after_ms"),
        (F.col("caught_up_ms") - F.col("failed_ms")).alias("catch_up_after_ms"),
    )


def audit_restores(
    run_failures: DataFrame, snapshot_log: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Check whether the attempt after each failure resumed from the latest snapshot completed as of that failure."""
    snapshots_by_time = get_source_snapshots(snapshot_log).groupBy(
        "run_id", F.col("completed_ms").alias("failed_ms")
    )
    restore_points = aggregate_as_of(
        run_failures.select("run_id", "failed_ms").distinct(),
        snapshots_by_time.agg(F.max(restore_point()).alias("completed")),
        ["run_id"],
        "failed_ms",
        {"point": running_max("completed")},
    )
    attempt_starts = emissions.groupBy(
        "run_id", F.col("attempt").cast("long").alias("next_attempt")
    ).agg(F.min("seq").alias("actual_seq"))
    failures = run_failures.withColumn(
        "next_attempt", F.col("attempt").cast("long") + 1
    )
    actual = F.col("actual_seq")
    expected = F.coalesce("point.resume_seq", F.lit(0))
    verdict = (
        F.when(actual == expected, "exact")
        .when(actual < expected, "rewound")
        .when(actual > expected, "skipped")
    )
    with_restore_points = join_lookup(failures, restore_points, ["run_id", "failed_ms"])
    return join_lookup(
        with_restore_points, attempt_starts, ["run_id", "next_attempt"], "left"
    ).select(
        "failure_id",
        "run_id",
        "point.snapshot_id",
        expected.alias("expected_seq"),
        actual,
        verdict.otherwise("unknown").alias("verdict"),
    )


def _aggregate_progress(records: DataFrame, failure_times: DataFrame) -> DataFrame:
    """Return the earliest `time_ms` and highest `seq` per second, or per millisecond in seconds with a failure."""
    failure_seconds = failure_times.select(
        "run_id", epoch_second("time_ms").alias("second"), F.lit(True).alias("eventful")
    )
    bucketed_records = records.withColumn("second", epoch_second("appended_ms"))
    return (
        join_lookup(
            bucketed_records, failure_seconds.distinct(), ["run_id", "second"], "left"
        )
        .groupBy("run_id", "second", F.when(F.col("eventful"), F.col("appended_ms")))
        .agg(F.min("appended_ms").alias("time_ms"), F.max("seq").alias("seq"))
        .select("run_id", "time_ms", "seq")
    )
