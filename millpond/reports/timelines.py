"""Per-second throughput and backlog timelines for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import epoch_second
from millpond.operators.emissions import EVENT_KEY_COLUMNS
from millpond.operators.running import running_max, running_sum, with_running_aggregates
from millpond.operators.skew import join_lookup
from millpond.sources.published import count_records

_SECOND_KEYS = ["run_id", "epoch_second"]


def compute_throughput(records: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Compute the record count, new event count and preceding idle time for each second with output."""
    records_with_second = records.withColumn(
        "epoch_second", epoch_second("appended_ms")
    )
    new_events = (
        records_with_second.groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.min("epoch_second").alias("epoch_second"))
        .groupBy(*_SECOND_KEYS)
        .agg(F.count("*").alias("new_events"))
    )
    counts_per_second = count_records(records_with_second, *_SECOND_KEYS).join(
        new_events, _SECOND_KEYS, "left"
    )
    timeline = with_running_aggregates(
        counts_per_second,
        ["run_id"],
        "epoch_second",
        {"previous": running_max("epoch_second")},
    )
    rate_limits = bench_runs.filter(F.col("rps") >= 1).select("run_id", "rps")
    return join_lookup(timeline, rate_limits, ["run_id"], "left").select(
        *_SECOND_KEYS,
        "records",
        F.coalesce("new_events", F.lit(0)).alias("new_events"),
        F.coalesce(F.col("epoch_second") - F.col("previous") - 1, F.lit(0)).alias(
            "idle_seconds"
        ),
        (F.col("records") / F.col("rps")).alias("limit_share"),
    )


def compute_backlog(emissions: DataFrame, records: DataFrame) -> DataFrame:
    """Count the events that entered, exited and remained in flight for each second with activity.

    An event enters at its first emission and exits at its first record, clamped to no earlier than its entry time.
    """
    observations = emissions.select(
        *EVENT_KEY_COLUMNS, "attempt", "emitted_ms"
    ).unionByName(
        records.select(*EVENT_KEY_COLUMNS, "appended_ms"), allowMissingColumns=True
    )
    events = (
        observations.groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            F.min_by("emitted_ms", "attempt").alias("entered_ms"),
            F.min("appended_ms").alias("published_ms"),
        )
        .filter(F.col("entered_ms").isNotNull())
    )
    exited_ms = F.when(
        F.col("published_ms").isNotNull(), F.greatest("entered_ms", "published_ms")
    )
    counts_per_second = (
        events.select(
            "run_id",
            F.posexplode(F.array("entered_ms", exited_ms)).alias("is_exit", "time_ms"),
        )
        .filter(F.col("time_ms").isNotNull())
        .groupBy("run_id", epoch_second("time_ms").alias("epoch_second"))
        .agg(
            F.sum(1 - F.col("is_exit")).alias("entered"),
            F.sum("is_exit").alias("exited"),
        )
    )
    backlog_delta = F.col("entered") - F.col("exited")
    timeline = with_running_aggregates(
        counts_per_second,
        ["run_id"],
        "epoch_second",
        {"before": running_sum(backlog_delta)},
    )
    return timeline.select(
        *_SECOND_KEYS,
        "entered",
        "exited",
        (F.col("before") + backlog_delta).alias("backlog"),
    )
