"""Reports comparing runs with one, two and three snapshot regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import epoch_second, floor_div
from millpond.operators.emissions import count_events
from millpond.operators.percentiles import (
    build_distribution,
    median,
    percentile,
    row_count,
)
from millpond.operators.running import running_sum, with_running_aggregates
from millpond.operators.skew import join_lookup
from millpond.plans.chain import STAGE_REGIONS
from millpond.plans.runs import resolve_run_settings
from millpond.reports.latency import compute_latency_distribution
from millpond.sources.published import count_records
from millpond.storage.workspace import materialize

_GROUP_KEYS = ["region_mode", "statesize"]
_BASELINE_MODE = 0


def compare_modes(
    records: DataFrame, bench_runs: DataFrame, run_failures: DataFrame
) -> DataFrame:
    """Summarize latency, duplicates and downtime per region mode and state size for runs with published records."""
    run_groups = _get_run_groups(bench_runs)
    latency_stats = (
        compute_latency_distribution(
            join_lookup(records, run_groups, ["run_id"]), *_GROUP_KEYS
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            row_count().alias("records"),
            percentile("latency_ms", 50).alias("p50_ms"),
            percentile("latency_ms", 99).alias("p99_ms"),
        )
    )
    # Several monitors may report the same failed attempt, so keep the longest downtime.
    downtimes = (
        run_failures.groupBy("run_id", "attempt")
        .agg(
            F.max(F.col("restored_ms") - F.col("failed_ms"))
            .cast("double")
            .alias("downtime_ms")
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("failures"),
            F.count("downtime_ms").alias("timed"),
            F.sum("downtime_ms").alias("down"),
        )
    )
    group_stats = (
        count_events(records)
        .join(run_groups, "run_id")
        .join(downtimes, "run_id", "left")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.sum("events").alias("events"),
            F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"),
            F.try_divide(F.sum("down"), F.sum("timed")).alias("mean_downtime_ms"),
        )
    )
    duplicate_share = (1 - F.col("events") / F.col("records")).alias("duplicate_share")
    return group_stats.join(latency_stats, _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "runs",
        "records",
        duplicate_share,
        "p50_ms",
        "p99_ms",
        "failures",
        "mean_downtime_ms",
    )


def compute_distribution_shift(records: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of each mode's latencies from the one-region baseline, by state size."""
    counts = count_records(
        join_lookup(records, _get_run_groups(bench_runs), ["run_id"]),
        *_GROUP_KEYS,
        "latency_ms",
    )
    pivoted_counts = counts.groupBy("statesize", "latency_ms").agg(
        *(
            F.sum(
                F.when(F.col("region_mode") == mode, F.col("records")).otherwise(0)
            ).alias(f"at_{mode}")
            for mode in STAGE_REGIONS
        )
    )
    running_aggs = {
        f"below_{mode}": running_sum(f"at_{mode}", total=f"size_{mode}")
        for mode in STAGE_REGIONS
    }

    def empirical_cdf(mode: int) -> Column:
        return F.try_divide(
            F.col(f"below_{mode}") + F.col(f"at_{mode}"), F.col(f"size_{mode}")
        )

    comparisons = (
        F.struct(
            F.lit(mode).alias("region_mode"),
            F.col(f"size_{mode}").alias("records"),
            F.col(f"size_{_BASELINE_MODE}").alias("baseline_records"),
            F.abs(empirical_cdf(mode) - empirical_cdf(_BASELINE_MODE)).alias("gap"),
        )
        for mode in STAGE_REGIONS
        if mode != _BASELINE_MODE
    )
    return (
        with_running_aggregates(
            pivoted_counts, ["statesize"], "latency_ms", running_aggs
        )
        .select("statesize", F.inline(F.array(*comparisons)))
        .filter(F.col("gap").isNotNull())
        .groupBy("statesize", "region_mode", "records", "baseline_records")
        .agg(F.max("gap").alias("distance"))
    )


def compute_latency_by_failure_offset(
    records: DataFrame,
    run_failures: DataFrame,
    bench_runs: DataFrame,
    seconds_before: int,
    seconds_after: int,
) -> DataFrame:
    """Summarize latency by region mode and `offset_s` (seconds since a failure) in [-seconds_before, seconds_after).

    The range join is bucketed into periods of that length, so each record is joined only to nearby failures.
    Matching pairs are aggregated map-side, so only the counts are shuffled.
    """
    period_ms = (seconds_before + seconds_after) * 1000
    join_keys = ["run_id", "period"]
    first_period = floor_div(F.col("failed_ms") - seconds_before * 1000, period_ms)
    failures = join_lookup(
        run_failures.select("run_id", "failed_ms").distinct(),
        _get_run_groups(bench_runs),
        ["run_id"],
    )
    failure_periods = materialize(
        failures.withColumn(
            "period", F.explode(F.array(first_period, first_period + 1))
        )
    )
    bucketed_records = records.drop("seq").withColumn(
        "period", floor_div("appended_ms", period_ms)
    )
    candidate_records = join_lookup(
        bucketed_records, failure_periods, join_keys, "left_semi"
    ).distinct()

    offset_keys = ["region_mode", "offset_s"]
    failure_keys = ["run_id", "failed_ms"]
    counts = materialize(
        join_lookup(candidate_records, failure_periods, join_keys)
        .withColumn(
            "offset_s",
            epoch_second(F.col("appended_ms") - F.col("failed_ms")).cast("int"),
        )
        .filter(F.col("offset_s").between(-seconds_before, seconds_after - 1))
        .groupingSets(
            [[*offset_keys, "latency_ms"], [*offset_keys, *failure_keys]],
            *offset_keys,
            "latency_ms",
            *failure_keys,
        )
        .agg(F.count("*").alias("pairs"))
    )
    latency_stats = (
        build_distribution(counts, offset_keys, "latency_ms", weight="pairs")
        .groupBy(*offset_keys)
        .agg(
            row_count().alias("pairs"),
            median("latency_ms").alias("median_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    failure_counts = counts.groupBy(*offset_keys).agg(
        F.count("failed_ms").alias("failures")
    )
    return latency_stats.join(failure_counts, offset_keys).select(
        *offset_keys, "pairs", "failures", "median_ms", "max_ms"
    )


def _get_run_groups(bench_runs: DataFrame) -> DataFrame:
    return resolve_run_settings(bench_runs).select("run_id", *_GROUP_KEYS)
