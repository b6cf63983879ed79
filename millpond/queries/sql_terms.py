"""Shared expressions and CTEs for the queries' SQL statements, in DuckDB's dialect."""


def floor_mod(value: str, divisor: str | int) -> str:
    """Return SQL for the non-negative remainder."""
    return f"((({value})::hugeint % ({divisor}) + ({divisor})) % ({divisor}))"


def floor_div(value: str, divisor: str | int) -> str:
    """Return SQL for floor division."""
    return (
        f"((({value})::hugeint - {floor_mod(value, divisor)}) // ({divisor}))::bigint"
    )


def percentile(value: str, per_mille: int) -> str:
    """Return SQL for the nearest-rank percentile: the value at ascending rank ceil(per_mille * n / 1000)."""
    sorted_values = f"list({value} order by {value}) filter ({value} is not null)"
    return f"({sorted_values})[(count({value}) * {per_mille} + 999) // 1000]"


def record_text(seq: str, latency: str) -> str:
    """Return SQL that formats a record's value. DuckDB prints the same digits but uses different exponent rules."""
    digits = f"trim(replace(split_part(abs({latency})::varchar, 'e', 1), '.', ''), '0')"
    return f"""{seq} || ',' || case
        when {latency} = 0 or (abs({latency}) >= 1e-3 and abs({latency}) < 1e7) then {latency}::varchar
        else if({latency} < 0, '-', '') || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')
             || 'E' || split_part(printf('%.14e', {latency}), 'e', 2)::int end"""


def frontier(relation: str) -> str:
    """Return a query for each run's first missing seq in `relation`, with counts of missing seqs and gaps."""
    return f"""
select run_id, coalesce(min(expected) filter (seq > expected), max(seq)::hugeint + 1)::bigint as frontier_seq,
       max(seq) as high_seq, sum(seq - expected)::bigint as missing, count(*) filter (seq > expected) as holes
from (select run_id, seq, lag(seq, 1, -1) over (partition by run_id order by seq) + 1 as expected
      from (select distinct run_id, seq from {relation}))
group by run_id
"""


def padded_period(period_no: int) -> str:
    """Return a CTE that applies a period's `arrivals` to the previous period's padded buffers."""
    return f"""period_{period_no} as (
    select run_id, stage, partition_no, origin, place, payload,
           if(max(origin) over buffer < {period_no}, weight, least(weight, capacity + weight - sum(weight) over (
               buffer order by origin desc, place desc rows unbounded preceding))) as copies
    from (
        select *, coalesce(held, if(place > min(place) filter (origin = {period_no}) over buffer, 1,
                                    greatest(capacity + 1 - coalesce(sum(held) over buffer, 0), 0))) as weight
        from (select run_id, stage, partition_no, origin, place, payload, copies as held from period_{period_no - 1}
              union all
              select run_id, stage, partition_no, origin, seq, payload, null from arrivals where origin = {period_no})
        join periods using (stage) where period_no = {period_no}
        window buffer as (partition by run_id, stage, partition_no)
    ) window buffer as (partition by run_id, stage, partition_no) qualify copies > 0)"""


def keyed_period(period_no: int) -> str:
    """Return a CTE that applies a period's `arrivals` to the previous period's keyed buffers."""
    return f"""period_{period_no} as (
    select stage, event_key, origin, place, payload
    from (from period_{period_no - 1}
          union all select stage, event_key, origin, event_id, payload from arrivals where origin = {period_no})
    join periods using (stage) where period_no = {period_no} window buffer as (partition by stage, event_key)
    qualify max(origin) over buffer < {period_no}
         or row_number() over (buffer order by origin desc, place desc) <= capacity)"""


IS_RECORD = r"regexp_full_match(value, '[0-9]{1,18},-?[0-9]{1,7}\.[0-9]+(E-[0-9])?')"

RECORD_ROWS = f"""record_rows as (
    select run_id, log_partition, log_offset, appended_ms, try_cast(split_part(value, ',', 1) as bigint) as seq,
           round(try_cast(split_part(value, ',', 2) as decimal(28, 20)) * 1000000)::bigint as latency_ms
    from topic_records where {IS_RECORD})"""

RECORDS = f"{RECORD_ROWS}, records as (select distinct * from record_rows)"

EVENTS = """run_events as (
    select run_id, seq, first(payload order by attempt desc) as payload, arg_min(emitted_ms, attempt) as first_ms,
           count(distinct attempt) as attempts
    from source_events group by all)"""

RUN_TIME_RANGES = """spans as (
    select run_id, min(emitted_ms) as first_ms, max(emitted_ms) as last_ms, last_ms - first_ms as span_ms
    from source_events group by run_id)"""

FIRST_SEEN = f"""{EVENTS}, first_seen as (
    select e.run_id, e.seq, coalesce(r.time_ms, e.first_ms) as first_seen_ms, r.time_ms is not null as from_registry
    from run_events e left join (
        select distinct run_id, entry_key, try_cast(entry_value as bigint) as time_ms
        from registry_entries where regexp_full_match(entry_value, '[0-9]{{1,18}}')
    ) r on r.run_id = e.run_id and r.entry_key = e.seq::varchar)"""

VALID_ENTRIES = """valid_entries as (
    select distinct run_id, try_cast(entry_key as bigint) as seq, try_cast(entry_value as bigint) as stored_ms
    from registry_entries
    where regexp_full_match(entry_key, '0|[1-9][0-9]{0,17}') and regexp_full_match(entry_value, '[0-9]{1,18}'))"""

RESUME_POINTS = """resume_points as (
    select run_id, snapshot_id, next_seqs[-1] as next_seq
    from snapshot_log where region_no = 0 and completed_ms is not null
    qualify row_number() over (partition by run_id order by completed_ms desc, snapshot_id desc) = 1)"""

RUNS = """runs as (
    select run_id, if(sg in (1, 2), sg, 0) as region_mode, coalesce(statesize, 0) as statesize,
           coalesce(parallelism, 1) as n, string_split(coalesce(stateratio, '20,20,20,20,20'), ',') as pieces
    from bench_runs)"""

REGION_NO = "case region_mode when 1 then [0, 0, 1, 1, 1][stage_no] when 2 then [0, 0, 1, 1, 2][stage_no] else 0 end"

BUDGETS = rf"""{RUNS}, checked_runs as (
    select *, statesize >= 0
              and len([p for p in pieces[1:5] if regexp_full_match(p, ' *[0-9]+(\.[0-9]+)? *')]) = 5 as valid
    from runs
), budgets as (
    select run_id, n, stage_no, 'stateful' || stage_no as stage, valid, {REGION_NO} as region_no,
           case when not valid then null when statesize = 0 then 0
                else least(trunc(try_cast(pieces[stage_no] as double) / 100.0::double * statesize), 2147483647)
           end::bigint as units
    from checked_runs, range(1, 6) stages(stage_no))"""

KEYED = """keyed as (
    select *, row_number() over (partition by event_key order by event_id desc) as age,
           count(*) over (partition by event_key) as k
    from (select distinct * from keyed_events where event_key is not null))"""

STAGES = """stages(stage_no, stage, capacity) as (values
    (1, 'stateful1', 1024), (2, 'stateful2', 2048), (3, 'stateful3', 3072), (4, 'stateful4', 2048),
    (5, 'stateful5', 2048))"""

PERIODS = """periods as (
    select stage, 1 as period_no, capacity from stages
    union all select stage, 2, [2048, 1024, 1024, 4096, 0][stage_no] from stages)"""

PADDED = f"""{EVENTS}, {STAGES}, routed as (
    select *, row_number() over (partition by run_id, stage, partition_no order by seq desc) as age,
           count(*) over (partition by run_id, stage, partition_no) as k
    from (select *, if(stage_no in (3, 4), {floor_mod(floor_div("seq", 4), 4)}, {floor_mod("seq", 4)})::int as partition_no
          from run_events, stages)
), padded as (
    select *, if(age = k, capacity - k + 1, 1) as copies from routed where age <= capacity)"""
