"""Queries for configured state budgets and the resulting state sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.plans.runs import (
    get_rejected_runs,
    compute_stage_budgets,
    get_unlisted_runs,
)
from millpond.queries import sql_terms as sql
from millpond.queries.standard import SETTINGS
from millpond.reports.snapshots import summarize_buffers_at_snapshots
from millpond.reports.state_sizes import (
    compute_buffer_occupancy,
    find_max_capacities_within_budgets,
    compute_region_sizes,
)
from millpond.sources.tables import read_table, read_tables
from millpond.storage.workspace import new_work_folder, write_table


def state_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's state settings and compute the capacity and region of each of its five stages."""
    return compute_stage_budgets(read_table(spark, data_dir, "bench_runs")).drop(
        "route"
    )


STATE_BUDGET_SQL = f"""
with {sql.BUDGETS} select run_id, stage, valid, units, units * 1024 as capacity, region_no from budgets
"""


def configured_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report final buffer occupancy under each run's settings, and quarantine runs with invalid or missing settings."""
    emissions, runs = read_tables(spark, data_dir, "source_events", "bench_runs")
    rejected_runs = get_rejected_runs(runs).unionByName(
        get_unlisted_runs(emissions, runs), allowMissingColumns=True
    )
    write_table(rejected_runs, new_work_folder(spark, "quarantined-runs"))
    return compute_buffer_occupancy(emissions, runs)


CONFIGURED_RUNS_JOB_SQL = f"""
with {sql.BUDGETS}, routed as (
    select distinct run_id, stage, units * 1024 as capacity, seq,
           if(stage_no in (3, 4), {sql.floor_mod(sql.floor_div("seq", "n"), "n")}, {sql.floor_mod("seq", "n")})::int as partition_no
    from source_events join budgets using (run_id) where valid and n >= 1
), aged as (
    select *, row_number() over (partition by run_id, stage, partition_no order by seq desc) as age from routed
)
select run_id, stage, partition_no, capacity, count(*) as events, count(*) filter (age <= capacity) as kept,
       capacity - count(*) filter (age <= capacity) as padding, min(seq) filter (age <= capacity) as oldest_seq
from aged group by run_id, stage, partition_no, capacity
"""


def region_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state size in entries and bytes per run and snapshot region."""
    emissions, runs = read_tables(spark, data_dir, "source_events", "bench_runs")
    return compute_region_sizes(emissions, runs, SETTINGS.stages, SETTINGS.parallelism)


REGION_STATE_SIZE_SQL = f"""
with {sql.PADDED}, {sql.RUNS}
select run_id, {sql.REGION_NO} as region_no, sum(copies)::bigint as entries,
       sum(copies * coalesce(strlen(payload), 0))::bigint as payload_bytes
from padded left join runs using (run_id) group by all
"""


def capacity_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest per-key capacity that retains at most 10, 25, 50 and 90 percent of the payload bytes."""
    return find_max_capacities_within_budgets(
        read_table(spark, data_dir, "keyed_events"), budget_percents=[10, 25, 50, 90]
    )


CAPACITY_FOR_BUDGET_SQL = f"""
with {sql.KEYED}, steps as (
    select age as capacity, count(*) as events, sum(coalesce(strlen(payload), 0)) as size from keyed group by all
    union all select 0, 0, 0
), priced as (
    select capacity, sum(events) over (order by capacity) as events, sum(size) over (order by capacity) as size,
           sum(size) over () as total
    from steps
)
select share as budget_percent, (total * share // 100)::bigint as budget_bytes, max(capacity) as capacity,
       max(events)::bigint as retained_events, max(size)::bigint as retained_bytes
from priced, (values (10), (25), (50), (90)) shares(share) where size <= total * share // 100 group by all
"""


def state_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the first stage's buffer state at each completed snapshot, to validate or size a restore."""
    snapshots, emissions = read_tables(spark, data_dir, "snapshot_log", "source_events")
    return summarize_buffers_at_snapshots(
        snapshots, emissions, SETTINGS.stages[0], SETTINGS.parallelism
    )


STATE_AT_SNAPSHOT_SQL = f"""
with {sql.EVENTS}, covered as (
    select snapshot_id, {sql.floor_mod("seq", 4)}::int as partition_no, run_id, seq, coalesce(strlen(payload), 0) as size
    from snapshot_log join run_events using (run_id)
    where region_no = 0 and completed_ms is not null and seq < next_seqs[-1]
    qualify row_number() over (partition by snapshot_id, partition_no order by seq desc) <= 1024
)
select snapshot_id, partition_no, run_id, count(*) as kept, min(seq) as oldest_seq, max(seq) as newest_seq,
       (sum(size) + (1024 - count(*)) * arg_min(size, seq))::bigint as payload_bytes
from covered group by all
"""
