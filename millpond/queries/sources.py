"""Source queries: sequence numbering, rate limiting and resuming after a restart."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.integers import epoch_second
from millpond.operators.numbering import number_events
from millpond.operators.positions import get_resume_points
from millpond.queries import sql_terms as sql
from millpond.reports.delivery import check_sequence_continuity
from millpond.reports.recovery import get_pending_events, summarize_resume_points
from millpond.sources.replay import open_stream, replay_table
from millpond.sources.tables import read_table
from millpond.storage.workspace import materialize, new_work_folder, write_table
from millpond.streaming.numbering import assign_stream_sequence_numbers
from millpond.streaming.throttle import release_into_table


def sequence_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based offsets to the keyed events in event_id order."""
    return number_events(
        read_table(spark, data_dir, "keyed_events").drop("event_key"), "event_id"
    )


SEQUENCE_NUMBERING_SQL = """
select row_number() over (order by event_id) - 1 as seq, *
from (select distinct event_id, payload, emitted_ms from keyed_events)
"""


def stream_sequence_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based offsets to streamed messages, resuming from the saved offset after a restart."""
    messages = replay_table(spark, data_dir, "text_messages")
    return assign_stream_sequence_numbers(
        messages, new_work_folder(spark, "numbering")
    ).read_after_restart()


def rate_limited_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the keyed events, throttled to a quarter of the rows per second, and return their release times."""
    rows_per_second = max(
        1, math.ceil(read_table(spark, data_dir, "keyed_events").count() / 4)
    )
    work_dir = new_work_folder(spark, "throttle")
    throttled = release_into_table(
        open_stream(spark, data_dir, "keyed_events", rows_per_second),
        work_dir,
        rows_per_second,
    )
    throttled.flow.drain()
    released_second = epoch_second("released_ms").alias("released_second")
    return throttled.table.read().select(
        "event_id", "event_key", "payload", released_second
    )


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's resume offset and persist the events that it would replay."""
    emissions = read_table(spark, data_dir, "source_events")
    resume_points = materialize(
        get_resume_points(read_table(spark, data_dir, "snapshot_log"))
    )
    pending_events = write_table(
        get_pending_events(emissions, resume_points),
        new_work_folder(spark, "pending-events"),
    )
    return summarize_resume_points(emissions, resume_points, pending_events)


RESUME_POSITIONS_SQL = f"""
with {sql.RESUME_POINTS}
select run_id, snapshot_id, coalesce(next_seq, 0) as resume_seq,
       count(distinct seq) filter (seq >= coalesce(next_seq, 0)) as pending_events, max(seq) as last_seq
from source_events left join resume_points using (run_id) group by all
"""


def source_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's seqs are contiguous from 0, and report the first missing seq and the missing count."""
    return check_sequence_continuity(read_table(spark, data_dir, "source_events"))


SOURCE_CONTINUITY_SQL = f"""
select run_id, negative_seqs, coalesce(frontier_seq, 0) as frontier_seq, high_seq, coalesce(missing, 0) as missing,
       coalesce(holes, 0) as holes, negative_seqs = 0 and coalesce(holes, 0) = 0 as is_continuous
from (select run_id, count(distinct seq) filter (seq < 0) as negative_seqs from source_events group by run_id)
left join ({sql.frontier("(from source_events where seq >= 0)")}) using (run_id)
"""
