"""Queries for snapshots, failures and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.queries import sql_terms as sql
from millpond.reports import recovery, reliability, rollback, snapshots
from millpond.sources.published import read_records
from millpond.sources.tables import read_table, read_tables


def replay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emitted offset range and replayed event count for each attempt."""
    return recovery.compute_attempt_ranges(read_table(spark, data_dir, "source_events"))


REPLAY_RANGES_SQL = """
with emissions as (
    select distinct run_id, seq, attempt, emitted_ms, attempt > min(attempt) over (partition by run_id, seq) as again
    from source_events
)
select run_id, attempt, min(seq) as first_seq, max(seq) as last_seq, count(*) as events,
       count(*) filter (again) as replayed,
       min(emitted_ms) - lag(max(emitted_ms)) over (partition by run_id order by attempt) as pause_ms
from emissions group by run_id, attempt
"""


def recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long output took to resume after each failure, and to pass the highest pre-failure offset."""
    return recovery.compute_recovery_times(
        read_table(spark, data_dir, "run_failures"), read_records(spark, data_dir)
    )


RECOVERY_TIME_SQL = f"""
with {sql.RECORDS}, reached as (
    select failure_id, run_id, failed_ms, max(seq) filter (appended_ms <= failed_ms) as high_seq
    from run_failures left join records using (run_id) group by all
)
select failure_id, run_id, high_seq, min(appended_ms - failed_ms) filter (appended_ms > failed_ms) as resume_after_ms,
       min(appended_ms - failed_ms) filter (appended_ms > failed_ms and (high_seq is null or seq > high_seq))
           as catch_up_after_ms
from reached left join records using (run_id) group by all
"""


def restore_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the source resumed from the offset in its latest completed snapshot after each failure."""
    return recovery.audit_restores(
        *read_tables(spark, data_dir, "run_failures", "snapshot_log", "source_events")
    )


RESTORE_AUDIT_SQL = """
with compared as (
    select failure_id, f.run_id, snapshot_id, coalesce(next_seqs[-1], 0) as expected_seq,
           (select min(seq) from source_events e where e.run_id = f.run_id and e.attempt = f.attempt::bigint + 1)
               as actual_seq
    from run_failures f
    left join snapshot_log s on s.run_id = f.run_id and s.region_no = 0 and completed_ms <= failed_ms
    qualify row_number() over (partition by failure_id order by completed_ms desc, snapshot_id desc) = 1
)
select *, case when actual_seq is null then 'unknown' when actual_seq = expected_seq then 'exact'
               when actual_seq < expected_seq then 'rewound' else 'skipped' end as verdict
from compared
"""


def region_rollback_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failure's cost to its region: state to restore, time rolled back and events to reprocess."""
    return rollback.compute_rollback_costs(
        *read_tables(spark, data_dir, "run_failures", "snapshot_log", "source_events")
    )


REGION_ROLLBACK_COST_SQL = """
with restored as (
    select failure_id, f.run_id, coalesce(f.region_no, 0) as region_no, failed_ms, snapshot_id, state_bytes, started_ms
    from run_failures f
    left join snapshot_log s on s.run_id = f.run_id and s.region_no = coalesce(f.region_no, 0)
                            and completed_ms between started_ms and failed_ms
    qualify row_number() over (partition by failure_id order by completed_ms desc, snapshot_id desc) = 1
), redone as (
    select failure_id, seq, arg_max(coalesce(strlen(payload), 0), attempt) as bytes
    from restored join source_events using (run_id)
    where emitted_ms between coalesce(started_ms, emitted_ms) and failed_ms group by all
)
select failure_id, run_id, region_no, snapshot_id, state_bytes, failed_ms - started_ms as rollback_ms,
       count(seq) as redo_events, coalesce(sum(bytes), 0)::bigint as redo_bytes
from restored left join redone using (failure_id) group by all
"""


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot counts, durations and the longest gap between completed snapshots per run and region."""
    return snapshots.summarize_snapshots(read_table(spark, data_dir, "snapshot_log"))


SNAPSHOT_SUMMARY_SQL = f"""
with completed as (
    select snapshot_id, completed_ms - started_ms as duration, state_bytes as size,
           completed_ms - lag(completed_ms) over (partition by run_id, region_no order by completed_ms) as gap
    from snapshot_log where completed_ms >= started_ms
)
select run_id, region_no, count(*) as started, count(duration) as completed,
       {sql.percentile("duration", 500)} as median_duration_ms, max(duration) as max_duration_ms,
       max(size) as max_state_bytes, max(gap) as longest_gap_ms
from snapshot_log left join completed using (snapshot_id) group by run_id, region_no
"""


def replay_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per run that were replayed with a different payload or an earlier timestamp than the original."""
    return reliability.count_divergent_replays(
        read_table(spark, data_dir, "source_events")
    )


REPLAY_DIVERGENCE_SQL = """
with compared as (
    select *, first(attempt) over event as first_attempt, first(payload) over event as first_payload,
           first(emitted_ms) over event as first_ms
    from source_events window event as (partition by run_id, seq order by attempt)
)
select run_id, count(distinct seq) as events, count(distinct seq) filter (attempt > first_attempt) as replayed,
       count(distinct seq) filter (payload is distinct from first_payload) as payload_changed,
       count(distinct seq) filter (emitted_ms < first_ms) as clock_went_back
from compared group by run_id
"""


def run_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping failure intervals into outages and compute each run's availability (uptime fraction)."""
    return reliability.compute_availability(
        *read_tables(spark, data_dir, "source_events", "run_failures")
    )


RUN_AVAILABILITY_SQL = f"""
with {sql.RUN_TIME_RANGES}, reports as (
    select distinct run_id, greatest(failed_ms, first_ms) as from_ms, least(ended_ms, last_ms) as to_ms
    from (select *, coalesce(restored_ms, (
              select min(emitted_ms) from source_events e where e.run_id = f.run_id and e.attempt > f.attempt
          )) as ended_ms from run_failures f)
    join spans using (run_id) where to_ms > from_ms
), reached as (
    select *, max(to_ms) over (
        partition by run_id order by from_ms, to_ms rows between unbounded preceding and 1 preceding) as reach
    from reports
), outages as (
    select run_id, max(to_ms) - min(from_ms) as length
    from (select *, count(*) filter (from_ms > reach) over (partition by run_id order by from_ms) as nth from reached)
    group by run_id, nth
)
select run_id, span_ms, count(length) as outages, coalesce(sum(length), 0)::bigint as down_ms,
       max(length) as longest_outage_ms, 1 - down_ms / nullif(span_ms, 0) as availability,
       (select count(*) from run_failures f where f.run_id = spans.run_id and restored_ms is null) as open_reports
from spans left join outages using (run_id) group by run_id, span_ms
"""


def snapshot_interval_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's snapshot interval with the optimal interval for its snapshot duration and failure rate."""
    tables = read_tables(
        spark, data_dir, "source_events", "snapshot_log", "run_failures"
    )
    return reliability.recommend_snapshot_intervals(*tables)


SNAPSHOT_INTERVAL_ADVICE_SQL = f"""
with {sql.RUN_TIME_RANGES}, snapshots as (
    select run_id, completed_ms - started_ms as duration,
           started_ms - lag(started_ms) over (partition by run_id order by started_ms) as pause
    from snapshot_log where region_no = 0 and completed_ms >= started_ms
), failures as (
    select run_id, span_ms / count(distinct attempt) as between_failures_ms
    from run_failures join spans using (run_id) group by run_id, span_ms
)
select run_id, avg(duration) as snapshot_ms, between_failures_ms, avg(pause) as interval_ms,
       sqrt(2 * avg(duration) * between_failures_ms) as advised_interval_ms
from spans left join snapshots using (run_id) left join failures using (run_id) group by run_id, between_failures_ms
"""
