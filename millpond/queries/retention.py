"""Buffer retention queries over stored logs, streams and restored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.routes import Route
from millpond.jobs.buffer_loads import KeyedBufferStore
from millpond.jobs.restore import update_key_state, update_partition_state
from millpond.operators.keyed_buffers import (
    find_evictions,
    build_keyed_stage_buffers,
    get_latest_per_key,
)
from millpond.operators.padded_buffers import padded_chain
from millpond.plans.chain import Stage
from millpond.plans.settings import ENTRIES_PER_UNIT
from millpond.queries import sql_terms as sql
from millpond.queries.standard import DAY_MS, KEY_CAPACITY, KEYED_STAGES, SETTINGS
from millpond.sources.replay import replay_table
from millpond.sources.tables import read_table, read_tables
from millpond.storage.topics import SinkConfig
from millpond.storage.workspace import new_work_folder
from millpond.streaming.keyed_buffers import maintain_keyed_buffers
from millpond.streaming.padded_buffers import PaddedBuffers, pass_through

_PADDED_ENTRY = ["run_id", "seq", "partition_no", "payload", "copies"]

_KEYED_STAGES_SQL = """stages(stage, capacity) as (values
    ('stateful1', 8), ('stateful2', 16), ('stateful3', 24), ('stateful4', 16), ('stateful5', 16))"""


def last_n_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest eight events for each key."""
    latest = get_latest_per_key(_read_keyed_payloads(spark, data_dir), KEY_CAPACITY)
    return latest.select("event_key", "slot", "event_id", "payload")


LAST_N_KEYED_SQL = f"""
with {sql.KEYED} select event_key, (least(k, 8) - age + 1)::int as slot, event_id, payload from keyed where age <= 8
"""


def last_n_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest events per run and modulo partition, padded to 1024 entries with copies of the first."""
    emissions = _read_emission_payloads(spark, data_dir)
    return padded_chain(emissions, SETTINGS.stages[:1], SETTINGS.parallelism).select(
        *_PADDED_ENTRY
    )


LAST_N_PADDED_SQL = f"""
with {sql.PADDED} select run_id, seq, partition_no, payload, copies from padded where stage_no = 1
"""


def retention_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final state of the sequenced job's five padded stages from the stored emissions."""
    return padded_chain(
        _read_emission_payloads(spark, data_dir), SETTINGS.stages, SETTINGS.parallelism
    )


RETENTION_CHAIN_SQL = f"with {sql.PADDED} select run_id, stage, seq, partition_no, payload, copies from padded"


def retention_chain_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final state of five keyed stages from the stored keyed events."""
    buffers = build_keyed_stage_buffers(
        _read_keyed_payloads(spark, data_dir), KEYED_STAGES
    )
    return buffers.select("stage", "event_key", "slot", "event_id", "payload")


RETENTION_CHAIN_KEYED_SQL = f"""
with {sql.KEYED}, {_KEYED_STAGES_SQL}
select stage, event_key, (least(k, capacity) - age + 1)::int as slot, event_id, payload
from keyed join stages on age <= capacity
"""


def stream_last_n_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the latest eight events per key over a stream and return the saved state."""
    events = replay_table(spark, data_dir, "keyed_events")
    return maintain_keyed_buffers(
        events, new_work_folder(spark, "keyed-buffers"), KEY_CAPACITY
    ).read_after_restart()


STREAM_LAST_N_KEYED_SQL = (
    f"with {sql.KEYED} select event_key, event_id, payload from keyed where age <= 8"
)


def stream_last_n_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a 1024-entry padded buffer per run and block partition over a stream and return the saved state."""
    work_dir = new_work_folder(spark, "padded-buffers")
    stages = [Stage("buffer", Route.BLOCK, ENTRIES_PER_UNIT)]
    buffers = PaddedBuffers(spark, f"{work_dir}/buffers", stages, SETTINGS.parallelism)
    emissions = replay_table(spark, data_dir, "source_events")
    pass_through(
        emissions, buffers, SinkConfig.discard(), work_dir
    ).drain_with_restart()
    return buffers.contents().select(*_PADDED_ENTRY)


STREAM_LAST_N_PADDED_SQL = f"""
with {sql.PADDED}
select run_id, seq, partition_no, payload, if(age = k, 1024 - k + 1, 1) as copies
from routed where stage_no = 3 and age <= 1024
"""


def keyed_state_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the keyed events to saved buffers, persist the updated buffers and return their entries."""
    saved_state, events = read_tables(
        spark, data_dir, "saved_key_state", "keyed_events"
    )
    return update_key_state(
        saved_state, events, KEYED_STAGES, new_work_folder(spark, "saved-key-state")
    )


KEYED_STATE_RESTORE_SQL = f"""
with {sql.KEYED}, {_KEYED_STAGES_SQL}, entries as (
    select stage, capacity, event_key, unnest(payloads) as payload, null::bigint as event_id,
           unnest(range(len(payloads))) as place
    from saved_key_state join stages using (stage)
    union all
    select stage, capacity, event_key, payload, event_id, null from keyed, stages
), kept as (
    select * from entries window buffer as (partition by stage, event_key)
    qualify count(event_id) over buffer = 0
         or row_number() over (buffer order by event_id desc nulls last, place desc) <= capacity
)
select stage, event_key,
       row_number() over (partition by stage, event_key order by event_id nulls first, place)::int as slot,
       payload, event_id
from kept
"""


def padded_state_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the emissions to saved padded buffers of any length, then persist and summarize the updated buffers."""
    saved_state, emissions = read_tables(
        spark, data_dir, "saved_partition_state", "source_events"
    )
    path = new_work_folder(spark, "saved-partition-state")
    return update_partition_state(
        saved_state, emissions, SETTINGS.stages, SETTINGS.parallelism, path
    )


PADDED_STATE_RESTORE_SQL = f"""
with {sql.PADDED}, saved as (
    select * from saved_partition_state join stages using (stage) where partition_no between 0 and 3
), entries as (
    select run_id, stage, partition_no, capacity, unnest(payloads) as payload, null::bigint as seq,
           unnest(range(len(payloads))) as place, 1 as copies
    from saved
    union all
    select run_id, stage, partition_no, routed.capacity, payload, seq, null,
           if(age = k, greatest(routed.capacity + 1 - coalesce(len(payloads), 0), 0), 1)
    from routed left join saved using (run_id, stage, partition_no)
), trimmed as (
    select *, if(count(seq) over buffer = 0, copies, least(copies, capacity + copies - sum(copies) over (
               buffer order by seq desc nulls last, place desc rows unbounded preceding))) as kept
    from entries window buffer as (partition by run_id, stage, partition_no)
)
select run_id, stage, partition_no, sum(kept)::bigint as entries, count(place) as restored_entries,
       sum(kept * coalesce(strlen(payload), 0))::bigint as payload_bytes,
       first(payload order by seq nulls first, place) as oldest_payload
from trimmed where kept > 0 group by all
"""


def keyed_buffer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly loads into a table of the latest eight events per key and report the changes per load."""
    store = KeyedBufferStore(
        spark, new_work_folder(spark, "stored-buffers"), KEY_CAPACITY
    )
    store.catch_up(read_table(spark, data_dir, "keyed_events"), period_ms=7 * DAY_MS)
    return store.ledger()


KEYED_BUFFER_UPSERT_SQL = f"""
with {sql.KEYED}, loaded as (
    select *, {sql.floor_div("emitted_ms", 7 * DAY_MS)} as arrived from keyed where emitted_ms is not null
), loads as (
    select arrived as load_no, count(*) as offered from loaded group by all
), held as (
    select * from loads join loaded on arrived <= load_no
    qualify row_number() over (partition by load_no, event_key order by event_id desc) <= 8
), sizes as (
    select load_no, offered, count(*) filter (arrived = load_no) as inserted, count(*) as table_rows
    from held group by all
)
select load_no, offered, inserted, lag(table_rows, 1, 0) over (order by load_no) + inserted - table_rows as evicted,
       table_rows
from sizes
"""


def buffer_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events evicted from an eight-entry keyed buffer, with the evicting event and retention time."""
    return find_evictions(read_table(spark, data_dir, "keyed_events"), KEY_CAPACITY)


BUFFER_EVICTIONS_SQL = f"""
with {sql.KEYED}
select gone.event_id, event_key, newer.event_id as evicted_by, newer.emitted_ms - gone.emitted_ms as retained_ms
from keyed gone join keyed newer using (event_key) where newer.age = gone.age - 8
"""


def _read_keyed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_events").drop("emitted_ms")


def _read_emission_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_events").drop("emitted_ms")
