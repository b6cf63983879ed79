"""Queries that backfill and ingest latency records and analyze them by run and region mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.jobs.backfill import backfill_records
from millpond.jobs.ingest import RecordStore
from millpond.queries import sql_terms as sql
from millpond.reports import latency, region_modes, snapshots
from millpond.sources.published import LOG_POSITION_COLUMNS, read_records
from millpond.sources.tables import read_table, read_tables
from millpond.storage.workspace import new_work_folder


def latency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a latency record for every stored emission, with one output directory per topic."""
    emissions, runs = read_tables(spark, data_dir, "source_events", "bench_runs")
    records = backfill_records(emissions, runs, new_work_folder(spark, "topics"))
    return records.select(
        "run_id",
        "seq",
        "topic",
        F.col("key").alias("record_key"),
        "latency_ms",
        "latency",
        "value",
    )


LATENCY_RECORDS_SQL = f"""
with timed as (select *, max(emitted_ms) over (partition by run_id) - emitted_ms as latency_ms from source_events)
select run_id, seq, coalesce(topic, 'test') as topic, null::varchar as record_key, latency_ms,
       latency_ms / 1e6 as latency, {sql.record_text("seq", "latency")} as value
from timed left join bench_runs using (run_id)
"""


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest published records into a typed table, quarantine invalid ones, and return both with their status."""
    store = RecordStore(spark, new_work_folder(spark, "record-store"))
    store.load(read_table(spark, data_dir, "topic_records"))
    valid_records = store.records().withColumn("status", F.lit("ok"))
    all_records = valid_records.unionByName(
        store.quarantined(), allowMissingColumns=True
    )
    return all_records.select(
        *LOG_POSITION_COLUMNS, "appended_ms", "status", "seq", "latency_ms"
    )


TOPIC_INGEST_SQL = f"""
with {sql.RECORDS}
select distinct run_id, log_partition, log_offset, appended_ms,
       case when seq is not null then 'ok' when coalesce(value, '') = '' then 'missing' else 'malformed' end as status,
       seq, latency_ms
from topic_records left join records using (run_id, log_partition, log_offset, appended_ms)
"""


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency statistics per run: count, min, max, mean, standard deviation and exact percentiles."""
    return latency.summarize_latency(read_records(spark, data_dir))


LATENCY_SUMMARY_SQL = f"""
with {sql.RECORDS}
select run_id, count(*) as records, min(latency_ms) as min_ms, max(latency_ms) as max_ms, avg(latency_ms) as mean_ms,
       stddev_samp(latency_ms) as stddev_ms,
       {sql.percentile("latency_ms", 500)} as p50_ms, {sql.percentile("latency_ms", 900)} as p90_ms,
       {sql.percentile("latency_ms", 990)} as p99_ms, {sql.percentile("latency_ms", 999)} as p999_ms
from records group by run_id
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a latency histogram per run with power-of-two buckets and the cumulative share for plotting."""
    return latency.compute_log2_histogram(read_records(spark, data_dir))


LATENCY_HISTOGRAM_SQL = f"""
with {sql.RECORDS}, buckets as (
    select run_id, list_max([-1] || [b for b in [0] || [1::bigint << e for e in range(45)] if b <= latency_ms])
               as bucket_ms,
           count(*) as records
    from records group by all
)
select *, sum(records) over (run order by bucket_ms) / sum(records) over run as cumulative_share
from buckets window run as (partition by run_id)
"""


def slowest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten slowest events of each run, with their payload and the number of attempts that emitted them."""
    emissions = read_table(spark, data_dir, "source_events")
    return latency.get_slowest_events_per_run(
        read_records(spark, data_dir), emissions, places=10
    )


SLOWEST_EVENTS_SQL = f"""
with {sql.RECORDS}, {sql.EVENTS}, worst as (select run_id, seq, max(latency_ms) as worst_ms from records group by all)
select run_id, row_number() over (partition by run_id order by worst_ms desc, seq)::int as place, seq, worst_ms,
       coalesce(attempts, 0) as attempts, payload
from worst left join run_events using (run_id, seq) qualify place <= 10
"""


def straggler_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stragglers by comparing each partition's median latency with the median for its run."""
    return latency.compute_partition_medians(
        read_records(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


STRAGGLER_PARTITIONS_SQL = f"""
with {sql.RECORDS}, {sql.RUNS}, partitions as (
    select run_id, (seq % n)::int as partition_no, count(*) as records, {sql.percentile("latency_ms", 500)} as median_ms
    from records join runs using (run_id) where n >= 1 group by run_id, partition_no
), whole as (
    select run_id, {sql.percentile("latency_ms", 500)} as run_ms from records group by run_id
)
select partitions.*, median_ms - run_ms as excess_ms from partitions join whole using (run_id)
"""


def latency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported latencies against source log and broker timestamps."""
    return latency.audit_latency(
        read_records(spark, data_dir), read_table(spark, data_dir, "source_events")
    )


LATENCY_AUDIT_SQL = f"""
with {sql.RECORDS}, {sql.EVENTS}, compared as (
    select run_id, latency_ms - (appended_ms - first_ms) as excess from records left join run_events using (run_id, seq)
)
select run_id, count(excess) as matched, count(*) - count(excess) as unmatched,
       count(*) filter (excess > 0) as overstated, min(excess) as min_excess_ms, max(excess) as max_excess_ms,
       avg(excess) as mean_excess_ms
from compared group by run_id
"""


def region_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the benchmark results table: latency, duplicates and downtime per region mode and state size."""
    runs, failures = read_tables(spark, data_dir, "bench_runs", "run_failures")
    return region_modes.compare_modes(read_records(spark, data_dir), runs, failures)


REGION_MODE_COMPARISON_SQL = f"""
with {sql.RECORDS}, {sql.RUNS}, pools as (
    select region_mode, statesize, count(distinct run_id) as runs, count(*) as records,
           1 - count(distinct (run_id, seq)) / count(*) as duplicate_share,
           {sql.percentile("latency_ms", 500)} as p50_ms, {sql.percentile("latency_ms", 990)} as p99_ms
    from records join runs using (run_id) group by region_mode, statesize
), downtimes as (
    select region_mode, statesize, count(*) as failures, avg(downtime) as mean_downtime_ms
    from (select run_id, attempt, max(restored_ms - failed_ms) as downtime from run_failures group by all)
    join runs using (run_id) where run_id in (select run_id from records) group by all
)
select pools.*, coalesce(failures, 0) as failures, mean_downtime_ms
from pools left join downtimes using (region_mode, statesize)
"""


def latency_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of each mode's latency distribution from the single-region baseline."""
    return region_modes.compute_distribution_shift(
        read_records(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


LATENCY_DISTRIBUTION_SHIFT_SQL = f"""
with {sql.RECORDS}, {sql.RUNS}, steps as (
    select statesize, compared,
           count(*) filter (region_mode > 0) over pair as records,
           count(*) filter (region_mode = 0) over pair as baseline_records,
           count(*) filter (region_mode > 0) over (pair order by latency_ms) as below,
           count(*) filter (region_mode = 0) over (pair order by latency_ms) as baseline_below
    from records join runs using (run_id) join (values (1), (2)) modes(compared) on region_mode in (0, compared)
    window pair as (partition by statesize, compared)
)
select statesize, compared as region_mode, records, baseline_records,
       max(abs(below / records - baseline_below / baseline_records)) as distance
from steps where records > 0 and baseline_records > 0 group by all
"""


def snapshot_latency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latency of records published during and outside snapshots."""
    return snapshots.compare_latency_during_snapshots(
        *read_tables(spark, data_dir, "topic_records", "snapshot_log")
    )


SNAPSHOT_LATENCY_IMPACT_SQL = f"""
with {sql.RECORDS}, flagged as (
    select *, exists (
        select 1 from snapshot_log s where s.run_id = r.run_id and appended_ms between started_ms and completed_ms
    ) as during_snapshot
    from records r
)
select run_id, during_snapshot, count(*) as records, avg(latency_ms) as mean_ms,
       {sql.percentile("latency_ms", 500)} as p50_ms, {sql.percentile("latency_ms", 990)} as p99_ms
from flagged group by run_id, during_snapshot
"""


def latency_around_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency by region mode and time relative to failure, from 5 seconds before to 30 seconds after."""
    failures, runs = read_tables(spark, data_dir, "run_failures", "bench_runs")
    records = read_records(spark, data_dir)
    return region_modes.compute_latency_by_failure_offset(
        records, failures, runs, seconds_before=5, seconds_after=30
    )


LATENCY_AROUND_FAILURES_SQL = f"""
with {sql.RECORDS}, {sql.RUNS}
select region_mode, {sql.floor_div("appended_ms - failed_ms", 1000)}::int as offset_s, count(*) as pairs,
       count(distinct (run_id, failed_ms)) as failures, {sql.percentile("latency_ms", 500)} as median_ms,
       max(latency_ms) as max_ms
from (select distinct run_id, failed_ms from run_failures) join runs using (run_id) join records using (run_id)
where appended_ms between failed_ms - 5000 and failed_ms + 29999 group by region_mode, offset_s
"""
