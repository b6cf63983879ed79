"""Delivery queries covering data loss, duplicates, ordering and throughput of published records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.queries import sql_terms as sql
from millpond.reports import delivery, timelines
from millpond.sources.published import read_records
from millpond.sources.tables import read_table


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's delivery guarantee by counting lost, duplicate and phantom (no matching emission) events."""
    return delivery.reconcile_deliveries(
        read_table(spark, data_dir, "source_events"), read_records(spark, data_dir)
    )


DELIVERY_RECONCILIATION_SQL = f"""
with {sql.RECORDS}, {sql.EVENTS}, counts as (
    select run_id, count(attempts) as emitted, count(times) as delivered, count(*) - count(times) as lost,
           count(*) - count(attempts) as phantom, coalesce(sum(times - 1), 0)::bigint as duplicates
    from run_events full join (select run_id, seq, count(*) as times from records group by all) using (run_id, seq)
    group by run_id
)
select *, if(lost = 0, if(duplicates = 0, 'exactly_once', 'at_least_once'), if(duplicates = 0, 'at_most_once', 'none'))
           as guarantee
from counts
"""


def lost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset ranges that were emitted but never published, so they can be replayed."""
    return delivery.find_unpublished_ranges(
        read_table(spark, data_dir, "source_events"), read_records(spark, data_dir)
    )


LOST_RANGES_SQL = f"""
with {sql.RECORDS}, lost as (
    select *, seq::hugeint - dense_rank() over (partition by run_id order by seq) as island
    from source_events anti join records using (run_id, seq)
)
select run_id, min(seq) as first_seq, max(seq) as last_seq, count(distinct seq) as events,
       min(emitted_ms) as first_emitted_ms
from lost group by run_id, island
"""


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order delivery caused by routing and replays, per run and log partition."""
    return delivery.summarize_out_of_order_records(read_records(spark, data_dir))


OUT_OF_ORDER_DELIVERIES_SQL = f"""
with {sql.RECORDS}, lags as (
    select *, max(seq) over (partition by run_id, log_partition order by log_offset) - seq as lag from records
)
select run_id, log_partition, count(*) as records, count(*) filter (lag > 0) as behind, max(lag) as max_lag
from lags group by all
"""


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's per-second throughput with its rate limit to reveal stalls and replayed output."""
    return timelines.compute_throughput(
        read_records(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


THROUGHPUT_TIMELINE_SQL = f"""
with {sql.RECORDS}, seconds as (
    select run_id, {sql.floor_div("appended_ms", 1000)} as epoch_second, count(*) as records,
           count(*) filter (nth = 1) as new_events
    from (select *, row_number() over (partition by run_id, seq order by appended_ms) as nth from records) group by all
)
select seconds.*,
       coalesce(epoch_second - lag(epoch_second) over (partition by run_id order by epoch_second) - 1, 0)
           as idle_seconds,
       case when rps >= 1 then records / rps end as limit_share
from seconds left join bench_runs using (run_id)
"""


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-second backlog of events that were emitted but not yet published."""
    return timelines.compute_backlog(
        read_table(spark, data_dir, "source_events"), read_records(spark, data_dir)
    )


BACKLOG_TIMELINE_SQL = f"""
with {sql.RECORDS}, {sql.EVENTS}, moves as (
    select run_id, first_ms as time_ms, true as enters from run_events
    union all
    select run_id, greatest(first_ms, min(appended_ms)), false
    from run_events join records using (run_id, seq) group by run_id, seq, first_ms
), seconds as (
    select run_id, {sql.floor_div("time_ms", 1000)} as epoch_second, count(*) filter (enters) as entered,
           count(*) filter (not enters) as exited
    from moves group by all
)
select *, sum(entered - exited) over (partition by run_id order by epoch_second)::bigint as backlog from seconds
"""
