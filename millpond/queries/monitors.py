"""Streaming monitors on the output topic. Each returns its result table after consuming the entire topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.queries import sql_terms as sql
from millpond.reports.delivery import compute_frontier
from millpond.sources.published import parse_records
from millpond.sources.replay import replay_table
from millpond.storage.workspace import new_work_folder
from millpond.streaming import monitors


def stream_windowed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each run's latency and record count over 30-second windows that slide every 10 seconds."""
    records, work_dir = _create_record_stream(spark, data_dir)
    windows = monitors.track_windowed_latency(
        records, work_dir, length_ms=30_000, slide_ms=10_000
    ).read_after_restart()
    mean_ms = F.col("total_ms") / F.col("records")
    return windows.select(
        "run_id", "window_start_ms", "records", mean_ms.alias("mean_ms"), "max_ms"
    )


STREAM_LATENCY_WINDOWS_SQL = f"""
with {sql.RECORDS}
select run_id, ({sql.floor_div("appended_ms", 10_000)} - back) * 10000 as window_start_ms, count(*) as records,
       avg(latency_ms) as mean_ms, max(latency_ms) as max_ms
from records, range(3) slides(back) group by all
"""


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replays and retries in the output topic, keeping the first delivery of each event."""
    return monitors.track_first_deliveries(
        *_create_record_stream(spark, data_dir)
    ).read_after_restart()


STREAM_FIRST_DELIVERIES_SQL = f"""
with {sql.RECORDS}
select run_id, seq, appended_ms, log_partition, log_offset, latency_ms from records
qualify row_number() over (partition by run_id, seq order by appended_ms, log_partition, log_offset) = 1
"""


def stream_delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the emission and output streams, and flag emissions that were not published within five seconds."""
    records, work_dir = _create_record_stream(spark, data_dir)
    emissions = replay_table(spark, data_dir, "source_events")
    return monitors.track_delivery_timeouts(
        emissions, records, work_dir, timeout_ms=5_000
    ).read_after_restart()


STREAM_DELIVERY_TIMEOUTS_SQL = f"""
with {sql.RECORDS}, transits as (
    select run_id, seq, attempt,
           min(appended_ms - emitted_ms) filter (appended_ms - emitted_ms between 0 and 5000) as transit_ms
    from (select distinct * from source_events) left join records using (run_id, seq) group by all
)
select *, transit_ms is null as timed_out from transits
"""


def stream_delivery_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track where each run's contiguous delivered offsets end and how many later ones are missing from the output."""
    return compute_frontier(
        monitors.track_delivered_seqs(
            *_create_record_stream(spark, data_dir)
        ).read_after_restart()
    )


STREAM_DELIVERY_FRONTIER_SQL = f"with {sql.RECORDS} {sql.frontier('records')}"


def stream_latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records with latency above one second into session windows with a two-second gap."""
    records, work_dir = _create_record_stream(spark, data_dir)
    return monitors.track_latency_spikes(
        records, work_dir, slow_ms=1_000, quiet_ms=2_000
    ).read_after_restart()


STREAM_LATENCY_SPIKES_SQL = f"""
with {sql.RECORDS}, slow as (
    select *, appended_ms - lag(appended_ms) over (partition by run_id order by appended_ms) as pause
    from records where latency_ms > 1000
), numbered as (
    select *, count(*) filter (pause >= 2000) over (partition by run_id order by appended_ms) as episode from slow
)
select run_id, min(appended_ms) as start_ms, max(appended_ms) as end_ms, count(*) as records, max(latency_ms) as peak_ms
from numbered group by run_id, episode
"""


def _create_record_stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return parse_records(
        replay_table(spark, data_dir, "topic_records")
    ), new_work_folder(spark, "monitor")
