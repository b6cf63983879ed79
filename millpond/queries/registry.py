"""Queries for first-seen registry lookups, maintenance and staleness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from millpond.operators.expiry import register_with_expiry
from millpond.operators.positions import filter_replayable, get_resume_points
from millpond.queries import sql_terms as sql
from millpond.queries.standard import DAY_MS
from millpond.reports.staleness import summarize_stale_entries
from millpond.sources.replay import replay_table
from millpond.sources.tables import read_table, read_tables
from millpond.storage.workspace import materialize, new_work_folder
from millpond.streaming.monitors import track_first_seen_by_key

FIRST_SEEN_ENRICH_SQL = f"""
with {sql.FIRST_SEEN}
select distinct run_id, seq, attempt, emitted_ms, first_seen_ms, from_registry, emitted_ms - first_seen_ms as delay_ms
from source_events join first_seen using (run_id, seq)
"""


REGISTRY_MERGE_SQL = f"""
with {sql.EVENTS}, {sql.VALID_ENTRIES}
select run_id, seq, coalesce(stored_ms, first_ms) as first_seen_ms, if(stored_ms is null, 'added', 'kept') as origin
from valid_entries full join run_events using (run_id, seq)
"""


REGISTRY_PRUNE_SQL = f"""
with {sql.VALID_ENTRIES}, {sql.RESUME_POINTS}
select run_id, seq, stored_ms as first_seen_ms, coalesce(next_seq, 0) as resume_seq
from valid_entries left join resume_points using (run_id) where seq >= coalesce(next_seq, 0)
"""


def registry_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's stale first-seen timestamps from earlier executions and report the maximum time shift."""
    return summarize_stale_entries(
        *read_tables(spark, data_dir, "registry_entries", "source_events", "bench_runs")
    )


REGISTRY_STALENESS_SQL = f"""
with {sql.EVENTS}, {sql.VALID_ENTRIES}
select run_id, count(*) as events, count(stored_ms) as registered,
       if(count(submitted_at) = 0, null, count(*) filter (stored_ms::hugeint * 1000 < epoch_us(submitted_at))) as stale,
       max(first_ms - stored_ms) as max_shift_ms
from run_events left join valid_entries using (run_id, seq) left join bench_runs using (run_id) group by run_id
"""


def first_seen_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each keyed event in a first-seen registry with a one-day TTL, re-registering keys that have expired."""
    return register_with_expiry(read_table(spark, data_dir, "keyed_events"), DAY_MS)


FIRST_SEEN_WITH_EXPIRY_SQL = f"""
with recursive timed as (
    select distinct event_id, event_key, emitted_ms from keyed_events
    where event_key is not null and emitted_ms is not null
), entries as (
    select event_key, min(emitted_ms) as first_seen_ms, 1::bigint as generation from timed group by event_key
    union all
    select event_key, min(emitted_ms), generation + 1 from entries join timed using (event_key)
    where emitted_ms >= first_seen_ms + {DAY_MS} group by event_key, generation
)
select event_id, event_key, first_seen_ms, generation from timed join entries using (event_key)
where emitted_ms >= first_seen_ms and emitted_ms < first_seen_ms + {DAY_MS}
"""


def stream_first_seen_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the earliest timestamp per key from the keyed event stream."""
    events = replay_table(spark, data_dir, "keyed_events")
    return track_first_seen_by_key(
        events, new_work_folder(spark, "first-seen")
    ).read_after_restart()


STREAM_FIRST_SEEN_BY_KEY_SQL = """
select event_key, min(emitted_ms) as first_seen_ms, first(event_id order by emitted_ms, event_id) as first_event_id
from keyed_events where event_key is not null and emitted_ms is not null group by event_key
"""
