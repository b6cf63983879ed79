"""State size reports: region sizes, buffer occupancy and maximum capacity within a budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.functions.records import payload_bytes
from millpond.operators.keyed_buffers import drop_null_keys
from millpond.operators.padded_buffers import (
    count_back,
    each_route,
    fill_levels,
    padded_chain,
)
from millpond.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from millpond.operators.skew import join_lookup
from millpond.plans.chain import CHAIN_ROUTES, Stage
from millpond.plans.runs import (
    get_accepted_runs,
    region_for_stage,
    resolve_run_settings,
    compute_stage_budgets,
)


def compute_region_sizes(
    emissions: DataFrame,
    bench_runs: DataFrame,
    stages: Sequence[Stage],
    parallelism: int,
) -> DataFrame:
    """Compute the entries and payload bytes, including padding, that each region saves under its run's region mode."""
    emission_sizes = emissions.select(
        "run_id", "seq", "attempt", payload_bytes().alias("size")
    )
    return (
        padded_chain(emission_sizes, stages, parallelism)
        .groupBy("run_id", "stage")
        .agg(
            F.sum("copies").alias("entries"),
            F.sum(F.col("copies") * F.col("size")).alias("payload_bytes"),
        )
        .join(resolve_run_settings(bench_runs), "run_id", "left")
        .groupBy(
            "run_id",
            region_for_stage(F.col("stage"), F.col("region_mode")).alias("region_no"),
        )
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def compute_buffer_occupancy(emissions: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Compute the final occupancy of every buffer, using each accepted run's own parallelism and capacities.

    Buffers are not materialized, so a capacity may far exceed what fits in a task's memory.
    """
    accepted_runs = get_accepted_runs(bench_runs)
    routed_events = join_lookup(
        emissions, accepted_runs.select("run_id", "parallelism"), ["run_id"]
    ).select("run_id", "seq", each_route(CHAIN_ROUTES, F.col("parallelism")))
    capacities = compute_stage_budgets(accepted_runs).select(
        "run_id", "route", "stage", "capacity"
    )
    return fill_levels(
        join_lookup(count_back(routed_events), capacities, ["run_id", "route"])
    ).drop("route")


def find_max_capacities_within_budgets(
    events: DataFrame, budget_percents: Sequence[int]
) -> DataFrame:
    """Find the largest per-key capacity whose payloads fit each budget, given as a percentage of total payload bytes.

    Raising the capacity to c adds every key's c-th newest event, so one running sum gives the size at every capacity.
    """
    event_sizes = (
        drop_null_keys(events)
        .select("event_key", "event_id", payload_bytes().alias("size"))
        .distinct()
    )
    increments = (
        with_running_aggregates(
            event_sizes,
            ["event_key"],
            "event_id",
            {"newer": running_count()},
            descending=True,
        )
        .groupBy((F.col("newer") + 1).alias("capacity"))
        .agg(F.count("*").alias("events"), F.sum("size").alias("size"))
    )
    running_aggs = {
        "events_before": running_sum("events"),
        "size_before": running_sum("size", total="total_size"),
    }
    cumulative_sizes = with_running_aggregates(increments, [], "capacity", running_aggs)
    retained_events = F.col("events_before") + F.col("events")
    retained_bytes = F.col("size_before") + F.col("size")
    metrics = {
        "capacity": F.col("capacity"),
        "retained_events": retained_events,
        "retained_bytes": retained_bytes,
    }

    budget_results = []
    for percent in budget_percents:
        budget = floor_div(F.col("total_size") * percent, 100)
        # All three metrics increase with capacity, so their maxima come from the same row.
        max_metrics = (
            F.max(F.when(retained_bytes <= budget, value)).alias(name)
            for name, value in metrics.items()
        )
        budget_results.append(
            F.struct(
                F.lit(percent).alias("budget_percent"),
                F.max(budget).alias("budget_bytes"),
                *max_metrics,
            )
        )
    return (
        cumulative_sizes.agg(F.array(*budget_results).alias("choices"))
        .select(F.inline("choices"))
        .fillna(0)
    )
