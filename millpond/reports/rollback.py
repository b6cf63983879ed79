"""Rollback cost of each failure for its region: state to reload, time rolled back and events to reprocess.

Rollback intervals overlap, so failures are never joined directly to their run's rows. An emission counts toward each
interval that contains it, unless that interval also contains a higher attempt of the same seq, earlier or later.
Inclusion-exclusion expresses this as at most four weighted time spans per emission. The cost of a failure is the total
weight of the spans contained in its interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.records import payload_bytes
from millpond.operators.emissions import EMISSION_KEY_COLUMNS, EVENT_KEY_COLUMNS
from millpond.operators.positions import SOURCE_REGION
from millpond.operators.running import (
    aggregate_as_of,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from millpond.operators.skew import join_lookup
from millpond.reports.snapshots import is_completed
from millpond.storage.workspace import materialize

_REGION_KEYS = ["run_id", "region_no"]
_INTERVAL_KEYS = ["run_id", "since_ms", "failed_ms"]
_COST_COLUMNS = ["redo_events", "redo_bytes"]
_SIGNED_SPAN_TYPE = "struct<starts_before: bigint, failed_ms: bigint, sign: int>"
_MIN_TIMESTAMP_MS = -(1 << 63)


def compute_rollback_costs(
    run_failures: DataFrame, snapshot_log: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Return each failure's latest completed region snapshot, and the events and payload bytes emitted since it began.

    A null region defaults to the source region. Without a snapshot, everything up to the failure is reprocessed.
    """
    failures = materialize(
        _join_latest_snapshots(
            run_failures.fillna(SOURCE_REGION, "region_no"), snapshot_log
        )
    )
    replay_costs = _compute_replay_costs(
        failures.select(*_INTERVAL_KEYS).distinct(), emissions
    )
    failure_costs = join_lookup(failures, replay_costs, _INTERVAL_KEYS)
    return failure_costs.select(
        "failure_id",
        *_REGION_KEYS,
        "snapshot_id",
        "state_bytes",
        "rollback_ms",
        *_COST_COLUMNS,
    )


def _join_latest_snapshots(failures: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    latest_snapshot = F.max(
        F.struct("completed_ms", "snapshot_id", "started_ms", "state_bytes")
    ).alias("completed")
    completions = snapshot_log.filter(is_completed()).groupBy(
        *_REGION_KEYS, F.col("completed_ms").alias("failed_ms")
    )
    failure_times = failures.select(*_REGION_KEYS, "failed_ms").distinct()
    restore_points = aggregate_as_of(
        failure_times,
        completions.agg(latest_snapshot),
        _REGION_KEYS,
        "failed_ms",
        {"snapshot": running_max("completed")},
    )
    return join_lookup(failures, restore_points, failure_times.columns).select(
        "failure_id",
        *failure_times.columns,
        "snapshot.snapshot_id",
        "snapshot.state_bytes",
        (F.col("failed_ms") - F.col("snapshot.started_ms")).alias("rollback_ms"),
        F.coalesce("snapshot.started_ms", F.lit(_MIN_TIMESTAMP_MS)).alias("since_ms"),
    )


def _compute_replay_costs(intervals: DataFrame, emissions: DataFrame) -> DataFrame:
    """Compute the events and bytes to reprocess for each rollback interval.

    A span begins within an interval only if its `starts_before` count is greater than the interval's. Matching on the
    highest bit in which the two counts differ pairs each such span with the interval exactly once. A running sum then
    includes only the spans that also end within the interval.
    """
    start_times = intervals.select("run_id", "since_ms").distinct()
    start_times = materialize(
        with_running_aggregates(
            start_times,
            ["run_id"],
            "since_ms",
            {"starts_before": running_count(total="starts")},
        )
    )
    cost_aggs = [F.sum(name).alias(name) for name in _COST_COLUMNS]
    spans = (
        _aggregate_spans(emissions, start_times, intervals)
        .groupBy("run_id", "starts_before", "failed_ms")
        .agg(*cost_aggs)
    )
    spans_by_prefix = spans.select(
        "*", _explode_bit_prefixes("starts_before", bit=1)
    ).groupBy("run_id", "bit", "prefix", "failed_ms")
    ranked_intervals = join_lookup(intervals, start_times, ["run_id", "since_ms"])
    probes = ranked_intervals.select(
        *_INTERVAL_KEYS, _explode_bit_prefixes("starts", bit=0)
    )
    running_aggs = {name: running_sum(name) for name in _COST_COLUMNS}
    partial_costs = aggregate_as_of(
        probes,
        spans_by_prefix.agg(*cost_aggs),
        ["run_id", "bit", "prefix"],
        "failed_ms",
        running_aggs,
    )
    return partial_costs.groupBy(*_INTERVAL_KEYS).agg(*cost_aggs)


def _explode_bit_prefixes(max_value_col: str, bit: int) -> Column:
    """Generate a (bit, prefix) row per position where `starts_before` has `bit`, up to `max_value_col`'s bit length."""
    positions_sql = f"filter(sequence(0, length(bin({max_value_col})) - 1), place -> bit_get(starts_before, place) = {bit})"
    prefix_sql = (
        "named_struct('bit', place, 'prefix', shiftright(starts_before, place + 1))"
    )
    return F.inline(F.expr(f"transform({positions_sql}, place -> {prefix_sql})"))


def _aggregate_spans(
    emissions: DataFrame, start_times: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return each span's weights, count of interval starts at or before its start, and first failure at or after its end."""
    versions = emissions.select(
        *EMISSION_KEY_COLUMNS,
        F.col("emitted_ms").alias("time_ms"),
        payload_bytes().alias("bytes"),
    )
    times = versions.select("run_id", "time_ms").distinct()
    start_counts = start_times.selectExpr(
        "run_id", "since_ms as time_ms", "starts_before + 1 as begun"
    )
    times = aggregate_as_of(
        times,
        start_counts,
        ["run_id"],
        "time_ms",
        {"starts_before": running_max("begun")},
    ).dropna()
    end_times = intervals.selectExpr("run_id", "failed_ms as time_ms").distinct()
    times = aggregate_as_of(
        times,
        end_times,
        ["run_id"],
        "time_ms",
        {"failed_ms": running_min("time_ms")},
        descending=True,
    ).dropna()

    current_point = F.struct("time_ms", "starts_before", "failed_ms")
    higher_attempts_window = (
        Window.partitionBy(*EVENT_KEY_COLUMNS)
        .orderBy(F.desc("attempt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_point = F.array_max(
        F.filter("higher", lambda other: other.time_ms <= F.col("time_ms"))
    )
    next_point = F.array_min(
        F.filter("higher", lambda other: other.time_ms > F.col("time_ms"))
    )
    signed_spans = (
        F.struct(start.starts_before, end.failed_ms, F.lit(sign)).cast(
            _SIGNED_SPAN_TYPE
        )
        for start, end, sign in (
            (current_point, current_point, 1),
            (prev_point, current_point, -1),
            (current_point, next_point, -1),
            (prev_point, next_point, 1),
        )
    )
    return (
        join_lookup(versions.distinct(), times, ["run_id", "time_ms"])
        .withColumn("higher", F.collect_set(current_point).over(higher_attempts_window))
        .select("run_id", "bytes", F.inline(F.array(*signed_spans)))
        .dropna()
        .withColumns(
            {"redo_events": F.col("sign"), "redo_bytes": F.col("sign") * F.col("bytes")}
        )
    )
